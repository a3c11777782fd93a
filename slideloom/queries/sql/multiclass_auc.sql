WITH pooled AS (
    SELECT run, fold, split, avg((p.score > n.score)::INT + (p.score = n.score)::INT / 2) AS micro
    FROM class_scores p JOIN class_scores n USING (run, fold, split)
    WHERE p.positive AND NOT n.positive
    GROUP BY ALL
)
SELECT run, fold, split, n_slides, max(auc) FILTER (class_no = 0) AS auc_0, max(auc) FILTER (class_no = 1) AS auc_1,
       max(auc) FILTER (class_no = 2) AS auc_2, if(max(n_present) = 1, -1, avg(auc)) AS macro_auc,
       if(max(n_present) = 1, -1, max(micro)) AS micro_auc
FROM (
    SELECT run, fold, split, count(*) AS n_slides, count(DISTINCT y) AS n_present
    FROM final_outputs WHERE len(probs) = 3 GROUP BY ALL
)
JOIN pooled USING (run, fold, split)
LEFT JOIN class_aucs USING (run, fold, split)
GROUP BY run, fold, split, n_slides

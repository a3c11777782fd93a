WITH accuracies AS (
    SELECT run, fold, split, max(len(probs)) AS n_classes, avg((y_hat = y)::INT) AS acc
    FROM final_outputs WHERE split IN ('val', 'test') GROUP BY ALL
),
by_split AS (
    SELECT run, fold, split, acc, coalesce(avg(auc) FILTER (n_classes > 2 OR class_no = 1), -1) AS auc
    FROM accuracies LEFT JOIN class_aucs USING (run, fold, split) GROUP BY ALL
)
SELECT run, fold, max(auc) FILTER (split = 'val') AS val_auc, max(auc) FILTER (split = 'test') AS test_auc,
       max(acc) FILTER (split = 'val') AS val_acc, max(acc) FILTER (split = 'test') AS test_acc
FROM by_split
GROUP BY ALL

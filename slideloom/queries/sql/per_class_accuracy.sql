SELECT run, fold, split, y, count(output_id) AS n_slides, count(*) FILTER (y_hat = y) AS n_correct,
       n_correct / nullif(n_slides, 0) AS accuracy
FROM (SELECT DISTINCT run, fold, split, class_no AS y FROM class_scores)
LEFT JOIN final_outputs USING (run, fold, split, y)
GROUP BY run, fold, split, y

SELECT DISTINCT run, fold, split, class_no, dense_rank() OVER falling AS point_no, score AS threshold,
       count(*) FILTER (positive) OVER falling AS tp, count(*) FILTER (NOT positive) OVER falling AS fp,
       tp / nullif(count(*) FILTER (positive) OVER curve, 0) AS tpr,
       fp / nullif(count(*) FILTER (NOT positive) OVER curve, 0) AS fpr
FROM class_scores
WINDOW curve AS (PARTITION BY run, fold, split, class_no),
       falling AS (PARTITION BY run, fold, split, class_no ORDER BY score DESC)

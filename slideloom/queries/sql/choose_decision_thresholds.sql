WITH validation AS (SELECT * FROM class_scores WHERE split = 'val'),
tried AS (
    SELECT run, fold, class_no, threshold,
           count(*) FILTER (positive) AS n_positive, count(*) FILTER (positive AND score >= threshold) AS n_found,
           count(*) FILTER (NOT positive) AS n_negative,
           count(*) FILTER (NOT positive AND score < threshold) AS n_cleared
    FROM (SELECT DISTINCT run, fold, class_no, score AS threshold FROM validation)
    JOIN validation USING (run, fold, class_no)
    GROUP BY ALL
),
chosen AS (
    SELECT run, fold, class_no,
           first(threshold ORDER BY n_found * n_negative + n_cleared * n_positive DESC, threshold DESC) AS threshold
    FROM tried WHERE n_positive > 0 AND n_negative > 0
    GROUP BY ALL
)
SELECT run, fold, class_no, threshold,
       count(*) FILTER (positive AND score >= threshold) AS tp,
       count(*) FILTER (NOT positive AND score >= threshold) AS fp,
       count(*) FILTER (positive AND score < threshold) AS fn,
       count(*) FILTER (NOT positive AND score < threshold) AS tn,
       tp / nullif(tp + fn, 0) AS sensitivity, tn / nullif(tn + fp, 0) AS specificity
FROM class_scores JOIN chosen USING (run, fold, class_no)
WHERE split = 'test'
GROUP BY run, fold, class_no, threshold

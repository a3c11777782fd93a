SELECT task, fold, name AS label, count(*) FILTER (split = 'train') AS n_train,
       count(*) FILTER (split = 'val') AS n_val, count(*) FILTER (split = 'test') AS n_test
FROM (SELECT DISTINCT task, fold FROM split_files)
JOIN classes USING (task)
LEFT JOIN (SELECT * FROM listed JOIN classed USING (task, slide_id)) USING (task, fold, y)
GROUP BY ALL

SELECT task, fold, slide_id, case_id, y, bool_or(split = 'train') AS in_train, bool_or(split = 'val') AS in_val,
       bool_or(split = 'test') AS in_test, bool_or(split != 'test') AS in_train_or_val
FROM listed JOIN classed USING (task, slide_id)
GROUP BY ALL

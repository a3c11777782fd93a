SELECT task, fold, kind, unit_id, bool_or(split = 'train') AS in_train, bool_or(split = 'val') AS in_val,
       bool_or(split = 'test') AS in_test
FROM (
    SELECT task, fold, split, 'slide' AS kind, slide_id AS unit_id FROM listed
    UNION SELECT task, fold, split, 'case', case_id FROM listed JOIN data_set USING (slide_id) WHERE case_id IS NOT NULL
)
GROUP BY task, fold, kind, unit_id
HAVING count(*) > 1

SELECT task, y, n_slides, n_cases, n_cases - 2 * tenth AS n_train, tenth AS n_val, tenth AS n_test
FROM (
    SELECT *, n_cases // 10 + (n_cases % 10 > 5 OR n_cases % 20 = 15)::INT AS tenth
    FROM (
        SELECT task, y,
               (SELECT count(case_id) FROM classed s WHERE s.task = c.task AND s.y = c.y) AS n_slides,
               (SELECT count(*) FROM case_votes v
                WHERE v.task = c.task AND if(v.task = 'tumor', y_max, y_majority) = c.y) AS n_cases
        FROM classes c
    )
)

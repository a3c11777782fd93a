WITH slide_means AS (
    SELECT source, slide_id, dim, avg(value::DOUBLE) AS value
    FROM (
        SELECT source, slide_id, (generate_subscripts(features, 1) - 1)::INT AS dim, unnest(features) AS value
        FROM bag_patches JOIN data_set USING (slide_id) WHERE source IS NOT NULL
    )
    GROUP BY ALL
),
cohort AS (SELECT dim, avg(value) AS centre, stddev_pop(value) AS spread FROM slide_means GROUP BY ALL)
SELECT source, dim, count(*) AS n_slides, avg(value) AS mean, stddev_pop(value) AS deviation,
       avg((value - centre) / nullif(spread, 0)) AS shift
FROM slide_means JOIN cohort USING (dim)
GROUP BY ALL

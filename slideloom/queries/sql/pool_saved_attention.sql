WITH paired AS (
    SELECT slide_id, features, exp(score::DOUBLE - max(score) OVER (PARTITION BY slide_id)) AS odds
    FROM bag_patches JOIN ranked_scores USING (patch_id, slide_id)
    WHERE grid = 'coarse'
)
SELECT slide_id, dim::INT AS dim, count(*) AS n_patches, sum(odds * features[dim + 1]) / sum(odds) AS value
FROM paired, range(32) dims(dim)
GROUP BY ALL

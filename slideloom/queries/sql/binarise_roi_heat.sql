WITH judged AS (
    SELECT *,
           rank() OVER (PARTITION BY slide_id ORDER BY score) + (count(*) OVER (PARTITION BY slide_id, score) - 1) / 2
               >= count(*) OVER (PARTITION BY slide_id) / 2 AS positive
    FROM ranked_scores JOIN rois USING (slide_id)
    WHERE grid = 'dense' AND x BETWEEN x1 AND x2 AND y BETWEEN y1 AND y2
)
SELECT slide_id, cell_x, cell_y, count(*) AS n_patches, count(*) FILTER (positive) AS n_positive,
       2 * n_positive > n_patches AS hot
FROM (
    SELECT *, (ceil((x::BIGINT - x1) / 32) + dx)::INT AS cell_x, (ceil((y::BIGINT - y1) / 32) + dy)::INT AS cell_y
    FROM judged, range(8) across(dx), range(8) down(dy)
)
WHERE cell_x < trunc(x2 / 32) - trunc(x1 / 32) AND cell_y < trunc(y2 / 32) - trunc(y1 / 32)
GROUP BY slide_id, cell_x, cell_y

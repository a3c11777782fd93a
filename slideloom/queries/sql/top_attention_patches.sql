WITH kept AS (
    SELECT * FROM ranked_scores LEFT JOIN rois USING (slide_id)
    WHERE grid = 'coarse' AND (x1 IS NULL OR (x BETWEEN x1 AND x2 AND y BETWEEN y1 AND y2))
)
SELECT slide_id, mode, (place - 1)::INT AS pick_no, patch_id, x, y, 100 * average_rank / n_scores AS percentile
FROM (
    SELECT *, 'topk' AS mode, row_number() OVER (PARTITION BY slide_id ORDER BY score DESC, patch_id) AS place FROM kept
    UNION ALL SELECT *, 'reverse_topk', row_number() OVER (PARTITION BY slide_id ORDER BY score, patch_id) FROM kept
)
WHERE place <= 15

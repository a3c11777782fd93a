SELECT d.patch_id, slide_id, count(*) FILTER (c.score < d.score) AS n_below,
       count(*) FILTER (c.score = d.score) AS n_equal,
       100 * if(n_equal = 0, n_below, n_below + (n_equal + 1) / 2) / count(*) AS percentile
FROM (SELECT * FROM ranked_scores WHERE grid = 'dense') d
JOIN (SELECT * FROM ranked_scores WHERE grid = 'coarse') c USING (slide_id)
GROUP BY d.patch_id, slide_id

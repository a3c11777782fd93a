SELECT 'segment' AS stage, count(*) AS n_runs, sum(seg_secs) AS total_secs, avg(seg_secs) AS mean_secs
FROM entries WHERE seg_secs >= 0
UNION ALL SELECT 'patch', count(*), sum(patch_secs), avg(patch_secs) FROM entries WHERE patch_secs >= 0
UNION ALL SELECT 'stitch', count(*), sum(stitch_secs), avg(stitch_secs) FROM entries WHERE stitch_secs >= 0

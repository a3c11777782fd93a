WITH epochs AS (
    SELECT o.run, o.fold, o.epoch, round(avg(cross_entropy), 6) AS loss
    FROM outputs o LEFT JOIN usable_outputs USING (output_id)
    WHERE o.split = 'val' AND o.epoch IS NOT NULL
    GROUP BY ALL
),
judged AS (
    SELECT *, coalesce(loss <= min(loss) OVER (PARTITION BY run, fold ORDER BY epoch), false) AS improves FROM epochs
),
watched AS (
    SELECT *, count(*) FILTER (NOT improves) OVER (PARTITION BY run, fold ORDER BY epoch ROWS 19 PRECEDING) AS misses
    FROM judged
),
stops AS (SELECT run, fold, min(epoch) FILTER (epoch > 50 AND misses = 20) AS stop_epoch FROM watched GROUP BY ALL)
SELECT s.run, s.fold, stop_epoch, max(epoch) AS best_epoch, arg_max(loss, epoch) AS best_loss
FROM stops s
LEFT JOIN judged j ON j.run = s.run AND j.fold = s.fold AND improves AND (stop_epoch IS NULL OR epoch <= stop_epoch)
GROUP BY ALL

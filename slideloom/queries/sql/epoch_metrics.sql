SELECT o.run, o.fold, o.epoch, o.split, count(u.y) AS n_bags, count(*) - count(u.y) AS n_unusable,
       avg(cross_entropy) AS loss, avg((y_hat != u.y)::INT) AS error, avg(u.inst_loss) AS inst_loss
FROM outputs o LEFT JOIN usable_outputs u USING (output_id)
WHERE o.epoch IS NOT NULL
GROUP BY ALL

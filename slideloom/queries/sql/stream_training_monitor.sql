SELECT run, fold, epoch, split, y, count(*) AS n_bags, count(*) FILTER (y_hat = y) AS n_correct,
       n_correct / n_bags AS accuracy
FROM usable_outputs
WHERE epoch IS NOT NULL
GROUP BY run, fold, epoch, split, y

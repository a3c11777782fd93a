WITH numbered AS (SELECT *, row_number() OVER () AS row_no FROM class_scores),
placements AS (
    SELECT own.run, own.fold, own.split, own.class_no, own.row_no, own.positive,
           avg(if(own.score = other.score, 0.5, ((own.score > other.score) = own.positive)::INT)::DOUBLE) AS placement
    FROM numbered own LEFT JOIN class_scores other
        ON own.run = other.run AND own.fold = other.fold AND own.split = other.split
        AND own.class_no = other.class_no AND own.positive != other.positive
    GROUP BY ALL
),
errors AS (
    SELECT run, fold, split, class_no,
           count(*) FILTER (positive) AS n_positive, count(*) FILTER (NOT positive) AS n_negative,
           avg(placement) FILTER (positive) AS auc,
           sqrt(var_samp(placement) FILTER (positive) / n_positive
                + var_samp(placement) FILTER (NOT positive) / n_negative) AS std_error
    FROM placements
    GROUP BY run, fold, split, class_no
)
-- The factor is the 97.5 percent quantile of the normal distribution.
SELECT *, if(std_error IS NULL, NULL, greatest(auc - 1.959963984540054 * std_error, 0)) AS low,
       if(std_error IS NULL, NULL, least(auc + 1.959963984540054 * std_error, 1)) AS high
FROM errors

WITH raised AS (
    SELECT *, [logits[j]::DOUBLE + (j != y + 1)::INT FOR j IN range(1, len(logits) + 1)] AS z FROM usable_outputs
),
losses AS (SELECT *, list_max(z) - z[y + 1] + ln(list_sum([exp(v - list_max(z)) FOR v IN z])) AS svm FROM raised)
SELECT output_id, if(cross_entropy < 1e-6, 0, cross_entropy) AS ce_loss, if(svm < 1e-6, 0, svm) AS svm_loss,
       if(inst_loss IS NULL, ce_loss, 0.7 * ce_loss + 0.3 * inst_loss) AS total_loss
FROM losses

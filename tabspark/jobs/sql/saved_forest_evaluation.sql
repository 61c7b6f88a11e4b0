WITH tied AS (
    SELECT probability, sum(diagnosis) AS positives, sum(1 - diagnosis) AS negatives,
        sum(sum(diagnosis)) OVER so_far AS positives_so_far, sum(count(*)) OVER so_far AS rows_so_far
    FROM $scored_biopsies
    WHERE diagnosis IN (0, 1)
    GROUP BY probability
    WINDOW so_far AS (ORDER BY probability DESC)
)
SELECT
    sum(if(probability > 0.5, positives, 0))::BIGINT AS tp,
    sum(if(probability > 0.5, negatives, 0))::BIGINT AS fp,
    sum(positives)::BIGINT - tp AS fn,
    sum(negatives)::BIGINT - fp AS tn,
    (tp + tn) / (tp + fp + fn + tn) AS accuracy,
    coalesce(tp / nullif(tp + fp, 0), 0) AS precision_score,
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall_score,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1,
    sum(negatives * (positives_so_far - positives / 2)) / nullif(sum(positives) * sum(negatives), 0) AS roc_auc,
    if(roc_auc IS NULL, NULL, sum(positives * positives_so_far / rows_so_far) / sum(positives)) AS average_precision
FROM tied

WITH tied AS (
    SELECT feature, amount AS threshold, sum(diagnosis) AS positives, sum(1 - diagnosis) AS negatives
    FROM $biopsy_values
    WHERE diagnosis IN (0, 1)
    GROUP BY ALL
), points AS (
    SELECT feature, row_number() OVER so_far - 1 AS point_no, threshold,
        sum(negatives) OVER so_far / sum(negatives) OVER whole AS fpr,
        sum(positives) OVER so_far / sum(positives) OVER whole AS tpr
    FROM (SELECT * FROM tied UNION ALL SELECT DISTINCT feature, NULL, 0, 0 FROM tied)
    WINDOW whole AS (PARTITION BY feature), so_far AS (PARTITION BY feature ORDER BY threshold DESC NULLS FIRST)
), strips AS (
    SELECT *, (fpr - lag(fpr) OVER curve) * (tpr + lag(tpr) OVER curve) / 2 AS area
    FROM points
    WHERE isfinite(fpr + tpr)
    WINDOW curve AS (PARTITION BY feature ORDER BY point_no)
)
SELECT * EXCLUDE (area), sum(area) OVER (PARTITION BY feature) AS roc_auc FROM strips

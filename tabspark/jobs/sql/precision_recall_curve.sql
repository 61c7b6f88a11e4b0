WITH points AS (
    SELECT row_number() OVER so_far AS point_no, threshold,
        sum(sum(diagnosis)) OVER so_far / sum(count(*)) OVER so_far AS precision_score,
        sum(sum(diagnosis)) OVER so_far / sum(sum(diagnosis)) OVER () AS recall_score
    FROM (SELECT worst_area * worst_concavity AS threshold, diagnosis FROM biopsies)
    WHERE isfinite(threshold) AND diagnosis IN (0, 1)
    GROUP BY threshold
    WINDOW so_far AS (ORDER BY threshold DESC)
    UNION ALL
    SELECT 0, NULL, 1, 0
)
SELECT * EXCLUDE (gain), sum(precision_score * gain) OVER () AS average_precision
FROM (SELECT *, recall_score - lag(recall_score) OVER (ORDER BY point_no) AS gain FROM points)

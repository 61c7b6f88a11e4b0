WITH positions AS (
    SELECT column_name AS feature, row_number() OVER () AS position FROM (DESCRIBE SELECT * FROM biopsies)
), cells AS (SELECT * FROM $biopsy_values JOIN positions USING (feature))
SELECT a.feature AS feature_a, b.feature AS feature_b, count(*) AS n_rows, corr(a.amount, b.amount) AS correlation
FROM cells a JOIN cells b USING (biopsy_id)
WHERE a.position < b.position
GROUP BY ALL
HAVING isfinite(correlation) AND abs(correlation) >= 0.8

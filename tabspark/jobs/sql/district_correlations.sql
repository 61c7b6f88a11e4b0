WITH cells AS (
    SELECT * FROM districts UNPIVOT (amount FOR name IN (COLUMNS(* EXCLUDE (district_id)))) WHERE isfinite(amount)
)
SELECT a.name AS column_a, b.name AS column_b, count(*) AS n_rows, corr(a.amount, b.amount) AS correlation
FROM cells a JOIN cells b USING (district_id)
GROUP BY ALL

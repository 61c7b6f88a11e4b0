SELECT true_label AS actual, CASE WHEN petal_length < 2.5 THEN 0 WHEN petal_length < 5 THEN 1 ELSE 2 END AS predicted
FROM flowers
WHERE isfinite(petal_length) AND true_label IS NOT NULL

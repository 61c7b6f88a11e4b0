SELECT column_name, count(*) AS n_values, avg(amount) AS mean_value, stddev_samp(amount) AS std_value,
    min(amount) AS min_value, quantile_cont(amount, 0.25) AS q1, quantile_cont(amount, 0.5) AS q2,
    quantile_cont(amount, 0.75) AS q3, max(amount) AS max_value
FROM districts UNPIVOT (amount FOR column_name IN (COLUMNS(* EXCLUDE (district_id))))
WHERE isfinite(amount)
GROUP BY column_name

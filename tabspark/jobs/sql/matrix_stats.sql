SELECT matrix_name, side,
    count(*) FILTER (v != 0) AS n_nonzero,
    sum(v) / side::DOUBLE / side AS mean_value,
    if(count(*) < side::HUGEINT * side, least(min(v), 0), min(v))::BIGINT AS min_value,
    if(count(*) < side::HUGEINT * side, greatest(max(v), 0), max(v))::BIGINT AS max_value
FROM (SELECT *, 1 + max(greatest(i, j)) OVER () AS side FROM $matrix_cells)
GROUP BY matrix_name, side

WITH cells AS $matrix_cells, results AS (
    SELECT 'sum' AS operation, i, j, sum(v) AS v FROM cells WHERE matrix_name IN ('A', 'B') GROUP BY i, j
    UNION ALL
    SELECT 'product', a.i, b.j, sum(a.v * b.v)
    FROM cells a JOIN cells b ON a.j = b.i
    WHERE a.matrix_name = 'A' AND b.matrix_name = 'B'
    GROUP BY a.i, b.j
    UNION ALL
    SELECT 'transpose', j, i, v FROM cells WHERE matrix_name = 'A'
)
SELECT operation, i, j, v::BIGINT AS v FROM results WHERE v != 0

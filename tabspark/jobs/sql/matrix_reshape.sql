SELECT ((i::HUGEINT * 3 * width + j) // width)::BIGINT AS i, j % width AS j, v::BIGINT AS v
FROM (SELECT *, max(greatest(i, j)) OVER () // 3 + 1 AS width FROM $matrix_cells)
WHERE matrix_name = 'A' AND v != 0

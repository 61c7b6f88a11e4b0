SELECT matrix_name, i, j, coalesce(sum(v), 0) AS v FROM matrix_entries GROUP BY ALL

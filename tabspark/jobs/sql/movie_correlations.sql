WITH texts AS $film_texts, pairs AS (
    SELECT a.column_name AS column_a, b.column_name AS column_b,
        count(a.loose_number + b.loose_number) AS n_rows, corr(a.loose_number, b.loose_number) AS correlation
    FROM texts a JOIN texts b USING (row_no)
    WHERE NOT list_has_any([a.column_name, b.column_name], ['title', 'genre', 'director'])
    GROUP BY ALL
)
SELECT * REPLACE (if(isfinite(correlation), correlation, NULL) AS correlation) FROM pairs

WITH texts AS (
    SELECT *,
        row_number() OVER (PARTITION BY column_name ORDER BY movie_id) AS place,
        ltrim(regexp_replace(regexp_replace(text, '[^0-9.-]', '', 'g'), '\.', ''), '-') AS remainder
    FROM $film_texts
    WHERE text IS NOT NULL
)
SELECT column_name,
    avg(regexp_full_match(remainder, '[0-9]+')::INTEGER) FILTER (place <= 200) AS numeric_share,
    numeric_share > 0.7 AS is_numeric,
    if(is_numeric, count(loose_number), NULL) AS n_converted,
    if(is_numeric, count(*) - count(loose_number), NULL) AS n_lost,
    if(is_numeric, avg(loose_number), NULL) AS mean_value
FROM texts
GROUP BY column_name

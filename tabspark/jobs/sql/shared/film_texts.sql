-- One row per film row and text column, with the text read as a number in two ways.
WITH texts AS (
    SELECT row_no, movie_id, column_name, nullif(text, '') AS text
    FROM (SELECT row_number() OVER (ORDER BY movie_id) AS row_no, * EXCLUDE (listed_at) FROM movies)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (row_no, movie_id))))
), parsed AS (
    SELECT *,
        '^[\pZ\t-\r\x{85}]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[\pZ\t-\r\x{85}]*$' AS pattern,
        try_cast(regexp_extract(text, pattern, 1) AS DOUBLE) AS plain,
        try_cast(regexp_extract(replace(text, ',', ''), pattern, 1) AS DOUBLE) AS without_commas
    FROM texts
)
SELECT row_no, movie_id, column_name, text,
    if(isfinite(plain), plain, NULL) AS number,
    if(isfinite(without_commas), without_commas, NULL) AS loose_number
FROM parsed

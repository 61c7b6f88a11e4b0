-- The catalogue with empty text as null, numeric years and ratings, and its genres as a list.
SELECT *,
    if(year = floor(year), try_cast(year AS INTEGER), NULL) AS release_year,
    (floor(release_year / 10) * 10)::BIGINT AS decade,
    [
        regexp_replace(piece, '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g')
        FOR piece IN regexp_split_to_array(genre, '[,|;]')
    ] AS genres
FROM (
    SELECT row_no, movie_id,
        max(text) FILTER (column_name = 'title') AS title,
        max(text) FILTER (column_name = 'genre') AS genre,
        max(text) FILTER (column_name = 'director') AS director,
        max(number) FILTER (column_name = 'release_year') AS year,
        max(number) FILTER (column_name = 'rating') AS rating,
        max(loose_number) FILTER (column_name = 'release_year') AS loose_year,
        max(loose_number) FILTER (column_name = 'rating') AS loose_rating
    FROM $film_texts
    GROUP BY row_no, movie_id
)

SELECT row_number() OVER (ORDER BY release_year NULLS LAST, rating DESC NULLS LAST, movie_id) AS place,
    movie_id, release_year, rating
FROM $films

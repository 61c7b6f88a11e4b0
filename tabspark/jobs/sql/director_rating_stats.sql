SELECT director, count(*) AS n_movies, count(rating) AS n_rated, avg(rating) AS mean_rating,
    quantile_cont(rating, 0.25) AS q1, quantile_cont(rating, 0.5) AS q2, quantile_cont(rating, 0.75) AS q3,
    first(movie_id ORDER BY rating DESC, movie_id) FILTER (rating IS NOT NULL) AS best_movie_id
FROM $films
WHERE director IS NOT NULL
GROUP BY director

SELECT decade, count(*) AS n_movies, avg(rating) AS mean_rating
FROM $films
WHERE title IS NOT NULL AND decade IS NOT NULL AND rating IS NOT NULL
GROUP BY decade

WITH observed AS (
    SELECT unnest(genres) AS genre, loose_rating AS rating FROM $films WHERE loose_rating IS NOT NULL
), boxes AS (
    SELECT genre, count(*) AS n_ratings, quantile_cont(rating, [0.25, 0.5, 0.75])::DECIMAL(28, 8)[] AS q
    FROM observed
    GROUP BY genre
    ORDER BY n_ratings DESC, genre
    LIMIT 6
), judged AS (
    SELECT *, rating::DECIMAL(28, 8) BETWEEN q[1] - 1.5 * (q[3] - q[1]) AND q[3] + 1.5 * (q[3] - q[1]) AS inside
    FROM observed JOIN boxes USING (genre)
)
SELECT genre, n_ratings, q[1]::DOUBLE AS q1, q[2]::DOUBLE AS q2, q[3]::DOUBLE AS q3,
    min(rating) FILTER (inside) AS whisker_low,
    max(rating) FILTER (inside) AS whisker_high,
    count(*) FILTER (NOT inside) AS n_outliers
FROM judged
GROUP BY genre, n_ratings, q

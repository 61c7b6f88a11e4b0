WITH complete AS (
    SELECT * FROM $biopsy_values WHERE diagnosis IN (0, 1) QUALIFY count(*) OVER (PARTITION BY biopsy_id) = 30
), centred AS (
    SELECT *, avg(amount) OVER (PARTITION BY feature) AS mean, avg(amount) OVER (PARTITION BY feature, diagnosis) AS class_mean
    FROM complete
), scores AS (
    SELECT feature, var_pop(amount) AS raw_variance,
        sum(pow(class_mean - mean, 2)) / nullif(count(DISTINCT diagnosis) - 1, 0)
            / nullif(sum(pow(amount - class_mean, 2)), 0) * nullif(count(*) - count(DISTINCT diagnosis), 0) AS f_score
    FROM centred
    GROUP BY feature
)
SELECT feature, raw_variance, raw_variance > 0 AS variance_keep, f_score,
    f_score / (max(f_score) OVER () + 1e-12) AS f_norm,
    (row_number() OVER (ORDER BY f_score DESC NULLS LAST, feature))::INTEGER AS place,
    place <= 2 AS kbest_keep
FROM scores

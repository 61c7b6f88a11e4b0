-- Labelled passengers with derived features; the first fifth of each class by digest are test rows.
SELECT passenger_id, sex, travel_class, embarked,
    if(isfinite(age), age, NULL) AS age,
    if(isfinite(fare), fare, NULL) AS fare,
    (coalesce(sibsp, 0)::BIGINT + coalesce(parch, 0) + 1)::DOUBLE AS family_size,
    CASE
        WHEN age <= 0 THEN NULL WHEN age <= 12 THEN 'child' WHEN age <= 20 THEN 'teen'
        WHEN age <= 40 THEN 'adult' WHEN age <= 60 THEN 'mid' WHEN age <= 120 THEN 'senior'
    END AS age_group,
    row_number() OVER (PARTITION BY survived ORDER BY md5('42:' || passenger_id))
        <= (count(*) OVER (PARTITION BY survived) + 4) // 5 AS is_test
FROM passengers
WHERE survived IN (0, 1)

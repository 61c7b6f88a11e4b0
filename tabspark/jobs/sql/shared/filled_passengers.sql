-- Gaps filled with the training rows' medians and modes.
WITH split AS $split_passengers, train AS (SELECT * FROM split WHERE NOT is_test), modes AS (
    SELECT name, first(category ORDER BY n DESC, category) AS category
    FROM (
        SELECT name, category, count(*) AS n
        FROM train UNPIVOT (category FOR name IN (sex, travel_class, embarked, age_group))
        GROUP BY ALL
    )
    GROUP BY name
)
SELECT passenger_id, is_test, family_size,
    coalesce(age, (SELECT median(age) FROM train)) AS age,
    coalesce(fare, (SELECT median(fare) FROM train)) AS fare,
    coalesce(sex, (SELECT category FROM modes WHERE name = 'sex')) AS sex,
    coalesce(travel_class, (SELECT category FROM modes WHERE name = 'travel_class')) AS travel_class,
    coalesce(embarked, (SELECT category FROM modes WHERE name = 'embarked')) AS embarked,
    coalesce(age_group, (SELECT category FROM modes WHERE name = 'age_group')) AS age_group
FROM split

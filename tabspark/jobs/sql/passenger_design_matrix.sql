WITH filled AS $filled_passengers
SELECT passenger_id, feature,
    (amount - avg(amount) FILTER (NOT is_test) OVER same_feature)
        / coalesce(nullif(stddev_pop(amount) FILTER (NOT is_test) OVER same_feature, 0), 1) AS amount
FROM filled UNPIVOT INCLUDE NULLS (amount FOR feature IN (age, fare, family_size))
WINDOW same_feature AS (PARTITION BY feature)
UNION ALL
SELECT passenger_id, name || '_' || category, 1
FROM filled UNPIVOT (category FOR name IN (sex, travel_class, embarked, age_group))
QUALIFY bool_or(NOT is_test) OVER (PARTITION BY name, category)

WITH inputs AS (
    SELECT unnest(['age', 'fare', 'family_size']) AS source_column, NULL AS category
    UNION
    SELECT source_column, category
    FROM $split_passengers UNPIVOT (category FOR source_column IN (sex, travel_class, embarked, age_group))
    WHERE NOT is_test
)
SELECT
    (row_number() OVER (
        ORDER BY
            list_position(['age', 'fare', 'family_size', 'sex', 'travel_class', 'embarked', 'age_group'], source_column),
            category
    ) - 1)::INTEGER AS feature_no,
    concat_ws('_', source_column, category) AS feature, source_column, category
FROM inputs

WITH measures AS (SELECT * EXCLUDE (med_house_val) FROM $split_districts), scaled AS (
    SELECT district_id, is_test, feature,
        (amount - avg(amount) FILTER (NOT is_test) OVER same_feature)
            / coalesce(nullif(stddev_pop(amount) FILTER (NOT is_test) OVER same_feature, 0), 1) AS amount
    FROM measures UNPIVOT (amount FOR feature IN (COLUMNS(* EXCLUDE (district_id, is_test))))
    WINDOW same_feature AS (PARTITION BY feature)
)
SELECT * FROM scaled PIVOT (
    first(amount)
    FOR feature IN ('med_inc', 'house_age', 'ave_rooms', 'ave_bedrms', 'population', 'ave_occup', 'latitude', 'longitude')
)

WITH cells AS (
    SELECT *, list_position(
        ['med_inc', 'house_age', 'ave_rooms', 'ave_bedrms', 'population', 'ave_occup', 'latitude', 'longitude'], name
    ) AS position
    FROM (SELECT * EXCLUDE (med_house_val) FROM districts) UNPIVOT (amount FOR name IN (COLUMNS(* EXCLUDE (district_id))))
    QUALIFY count(*) FILTER (isfinite(amount)) OVER (PARTITION BY district_id) = 8
), terms AS (
    SELECT district_id, [0, position] AS factors, name AS term, amount FROM cells
    UNION ALL
    SELECT district_id, [a.position, b.position], a.name || '*' || b.name, a.amount * b.amount
    FROM cells a JOIN cells b USING (district_id)
    WHERE a.position <= b.position
)
SELECT district_id, (row_number() OVER (PARTITION BY district_id ORDER BY factors) - 1)::INTEGER AS term_no, term, amount
FROM terms

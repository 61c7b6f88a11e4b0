SELECT district_id, row_number() OVER (ORDER BY md5('42:' || district_id)) <= (count(*) OVER () + 4) // 5 AS is_test
FROM districts

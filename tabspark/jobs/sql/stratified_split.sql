SELECT passenger_id, survived,
    row_number() OVER (PARTITION BY survived ORDER BY md5('42:' || passenger_id))
        <= (count(*) OVER (PARTITION BY survived) + 4) // 5 AS is_test
FROM passengers
WHERE survived IS NOT NULL

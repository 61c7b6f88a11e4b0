-- Complete districts; the first fifth by digest are test rows.
SELECT *, row_number() OVER (ORDER BY md5('42:' || district_id)) <= (count(*) OVER () + 4) // 5 AS is_test
FROM districts
WHERE isfinite(COLUMNS(* EXCLUDE (district_id)))

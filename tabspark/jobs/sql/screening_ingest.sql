WITH judged AS (
    SELECT line_id,
        [trim(field, ' ') FOR field IN string_split(raw_line, ',')] AS fields,
        CASE
            WHEN coalesce(trim(raw_line, ' '), '') = '' THEN 'empty'
            WHEN len(fields) != 9 THEN 'field_count'
            WHEN NOT list_bool_and([regexp_full_match(field, '-?[0-9]+(\.[0-9]+)?') FOR field IN fields]) THEN 'not_numeric'
            WHEN try_cast(fields[9] AS DOUBLE) NOT IN (0, 1) THEN 'bad_label'
            ELSE 'ok'
        END AS status
    FROM screening_lines
)
SELECT line_id, status, n[1] AS pregnancies, n[2] AS glucose, n[3] AS blood_pressure, n[4] AS skin_thickness,
    n[5] AS insulin, n[6] AS bmi, n[7] AS pedigree, n[8] AS age, n[9]::INTEGER AS outcome
FROM (SELECT *, if(status = 'ok', fields, NULL)::DOUBLE[] AS n FROM judged)

WITH derived AS (
    SELECT passenger_id,
        coalesce(sibsp, 0)::BIGINT + coalesce(parch, 0) + 1 AS family_size,
        if(age > 0 AND age <= 120, len([edge FOR edge IN [12, 20, 40, 60] IF edge < age]), NULL)::INTEGER AS group_no
    FROM passengers
)
SELECT passenger_id, family_size, (family_size = 1)::INTEGER AS is_alone,
    ['child', 'teen', 'adult', 'mid', 'senior'][group_no + 1] AS age_group, group_no AS age_group_no
FROM derived

-- The saved ensemble's probability for each complete biopsy.
WITH complete AS (
    SELECT * FROM $biopsy_values QUALIFY count(*) OVER (PARTITION BY biopsy_id) = 30
), reached AS (
    SELECT biopsy_id, diagnosis, leaf_id, leaf_value,
        bool_and((above IS NULL OR amount > above) AND (up_to IS NULL OR amount <= up_to)) AS is_reached
    FROM complete JOIN (SELECT leaf_id, leaf_value, unnest(bounds, recursive := true) FROM forest_leaves) USING (feature)
    GROUP BY ALL
)
SELECT biopsy_id, diagnosis,
    sum(if(is_reached, leaf_value, 0)) / (SELECT count(DISTINCT tree_id) FROM forest_leaves) AS probability
FROM reached
GROUP BY biopsy_id, diagnosis

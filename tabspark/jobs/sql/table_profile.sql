SELECT column_name,
    sum(n)::BIGINT AS n_rows,
    coalesce(max(n) FILTER (text IS NULL), 0) AS n_missing,
    count(text) AS n_distinct,
    first(text ORDER BY n DESC, text) FILTER (text IS NOT NULL) AS top_value,
    coalesce(max(n) FILTER (text IS NOT NULL), 0) AS top_count,
    coalesce(bool_or(regexp_matches(text, '[,|;]')), false) AS is_multivalued
FROM (SELECT column_name, text, count(*) AS n FROM $film_texts GROUP BY ALL)
GROUP BY column_name

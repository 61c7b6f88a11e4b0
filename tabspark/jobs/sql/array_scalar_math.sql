SELECT *, v + 5 AS plus_five, v * 2 AS doubled
FROM (SELECT vec_id, (generate_subscripts(embedding, 1) - 1)::INTEGER AS j, unnest(embedding)::DOUBLE AS v FROM embeddings)

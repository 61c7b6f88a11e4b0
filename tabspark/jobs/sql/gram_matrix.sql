WITH cells AS (
    SELECT vec_id, j::INTEGER - 1 AS j, if(isfinite(v), v::DOUBLE, 0) AS v
    FROM (SELECT vec_id, generate_subscripts(embedding, 1) AS j, unnest(embedding) AS v FROM embeddings)
)
SELECT a.j AS i, b.j AS j, sum(a.v * b.v) AS v FROM cells a JOIN cells b USING (vec_id) GROUP BY a.j, b.j

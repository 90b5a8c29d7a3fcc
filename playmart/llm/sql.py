"""Independent DuckDB reference implementations of the corpus queries expressible in SQL, used in tests."""

TOP_NEIGHBOURS = """
    WITH steps AS (
        SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
        WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding))
    SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank,
           vec_id, score
    FROM (SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
          FROM steps q JOIN steps c ON q.vec_id % 50 = 0 AND q.vec_id <> c.vec_id)
    QUALIFY rank <= 5"""

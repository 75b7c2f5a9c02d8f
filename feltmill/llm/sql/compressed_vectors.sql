-- Each vector as 16 indexes into codebooks of 64 entries after two rounds, by measuring every entry.
WITH RECURSIVE vectors AS (
    SELECT vec_id, label, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)::BIGINT) AS steps,
        row_number() OVER (ORDER BY vec_id) - 1 AS place
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), components AS MATERIALIZED (
    SELECT vec_id, place, axis // (len(steps) // 16) AS part, axis, steps[axis + 1] AS step
    FROM (SELECT *, unnest(range(len(steps))) AS axis FROM vectors)
), books AS (
    SELECT 0 AS rounds, part, place AS entry, axis, step FROM components WHERE place < 64
    UNION ALL
    SELECT rounds + 1, part, entry, axis, coalesce(mean, step)
    FROM books LEFT JOIN (
        SELECT part, entry, axis, floor(sum(step) / count(*))::BIGINT AS mean
        FROM components JOIN (
            SELECT vec_id, c.part, entry
            FROM components c JOIN books b USING (axis)
            GROUP BY vec_id, c.part, entry
            QUALIFY row_number() OVER (
                PARTITION BY vec_id, c.part ORDER BY sum((c.step - b.step) * (c.step - b.step)), entry) = 1
        ) USING (vec_id, part)
        GROUP BY part, entry, axis
    ) USING (part, entry, axis)
    WHERE rounds < 2
), nearest AS (
    SELECT vec_id, c.part, entry, sum((c.step - b.step) * (c.step - b.step)) AS distance
    FROM components c JOIN books b USING (axis)
    WHERE rounds = 2
    GROUP BY vec_id, c.part, entry
    QUALIFY row_number() OVER (PARTITION BY vec_id, c.part ORDER BY distance, entry) = 1
), codes AS (
    SELECT vec_id, string_agg(printf('%02x', entry), '' ORDER BY part) AS code, sum(distance)::BIGINT AS error
    FROM nearest
    GROUP BY vec_id
)
SELECT vec_id, code, error, (sum(error) OVER (PARTITION BY label))::BIGINT AS label_error,
    (SELECT sha256(string_agg(step::VARCHAR, ',' ORDER BY part, entry, axis)) FROM books WHERE rounds = 2)
        AS codebooks_sha256
FROM codes JOIN vectors USING (vec_id)

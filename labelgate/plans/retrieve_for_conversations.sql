-- Top five chunks per conversation over the shared documents table (DuckDB SQL).
-- Chunks: 600-word windows with 140 words of overlap; key md5(path || '#' || seq).
-- Score: cosine of lexical bucket counts, rounded to 6 decimals; ties by chunk_id, path.
WITH docs AS (
    SELECT source || '/' || CAST(doc_id AS VARCHAR) || '.txt' AS path,
           source AS departments,
           regexp_extract_all(text, '[^ \t\n\x0B\f\r]+[ \t\n\x0B\f\r]*') AS w
    FROM documents
),
windows AS (
    SELECT path, departments, w, unnest(range(0, greatest(len(w) - 141, 0) + 1, 460)) AS start
    FROM docs
    WHERE len(w) > 0
),
entries AS (
    SELECT md5(path || '#' || CAST(start // 460 AS VARCHAR)) AS chunk_id, path, departments,
           array_to_string(list_slice(w, start + 1, start + 600), '') AS chunked_text
    FROM windows
    WHERE md5(path || '#' || CAST(start // 460 AS VARCHAR)) IS NOT NULL
),
entry_tokens AS (
    SELECT chunk_id, unnest(regexp_extract_all(lower(chunked_text), '[\p{L}\p{N}]+')) AS tok FROM entries
),
entry_buckets AS (
    SELECT chunk_id, CAST(('0x' || substr(md5(tok), 1, 8))::UBIGINT % 256 AS INTEGER) AS bucket, count(*) AS c
    FROM entry_tokens GROUP BY ALL
),
entry_norms AS (
    SELECT e.chunk_id, e.path, e.departments, coalesce(sqrt(sum(b.c * b.c)), 0) AS norm
    FROM entries e LEFT JOIN entry_buckets b USING (chunk_id) GROUP BY ALL
),
last_turn AS (
    SELECT conv_id, text AS question,
           row_number() OVER (PARTITION BY conv_id ORDER BY turn DESC, role DESC, text DESC) AS rn
    FROM conversations
),
requests AS (
    SELECT conv_id AS request_id, question,
           CASE conv_id % 5
               WHEN 0 THEN ['src' || CAST((conv_id // 5) % 20 AS VARCHAR)]
               WHEN 1 THEN ['src' || CAST((conv_id // 5) % 20 AS VARCHAR), 'src' || CAST(((conv_id // 5) % 20 + 1) % 20 AS VARCHAR)]
               WHEN 4 THEN ['nobody']
               ELSE NULL
           END AS departments
    FROM last_turn WHERE rn = 1
),
q_tokens AS (
    SELECT request_id, unnest(regexp_extract_all(lower(question), '[\p{L}\p{N}]+')) AS tok FROM requests
),
q_buckets AS (
    SELECT request_id, CAST(('0x' || substr(md5(tok), 1, 8))::UBIGINT % 256 AS INTEGER) AS bucket, count(*) AS c
    FROM q_tokens GROUP BY ALL
),
q_norms AS (
    SELECT r.request_id, r.departments, coalesce(sqrt(sum(b.c * b.c)), 0) AS qnorm
    FROM requests r LEFT JOIN q_buckets b USING (request_id) GROUP BY ALL
),
dots AS (
    SELECT q.request_id, e.chunk_id, sum(q.c * e.c) AS dot
    FROM q_buckets q JOIN entry_buckets e USING (bucket) GROUP BY ALL
),
allowed AS (
    SELECT q.request_id, q.qnorm, e.chunk_id, e.path, e.norm
    FROM q_norms q JOIN entry_norms e
      ON q.departments IS NULL OR list_contains(q.departments, e.departments)
),
scored AS (
    SELECT a.request_id, a.chunk_id, a.path,
           CASE WHEN a.qnorm > 0 AND a.norm > 0
                THEN round(coalesce(d.dot, 0) / (a.qnorm * a.norm), 6) ELSE 0 END AS score
    FROM allowed a LEFT JOIN dots d USING (request_id, chunk_id)
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY score DESC, chunk_id, path) AS rank FROM scored
)
SELECT request_id, CAST(rank AS INTEGER) AS rank, chunk_id, path, score FROM ranked WHERE rank <= 5

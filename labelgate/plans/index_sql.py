"""DuckDB SQL stating what the chunk-table, corpus and index jobs return, used by the tests.

The statements read the raw tables registered as views under their names and
are written independently of the Spark code.
"""

from labelgate.plans.request_sql import INDEX_ENTRIES_CTE


def dense_vectors_cte(source: str) -> str:
    """CTEs giving ``dense_entries``: rows of ``source`` with a dense 256-element FLOAT vector and its norm."""
    return rf"""
src_tokens AS (
    SELECT chunk_id, path, unnest(regexp_extract_all(lower(chunked_text), '[\p{{L}}\p{{N}}]+')) AS tok FROM {source}
),
src_buckets AS (
    SELECT chunk_id, path, CAST(('0x' || substr(md5(tok), 1, 8))::UBIGINT % 256 AS INTEGER) AS bucket, count(*) AS c
    FROM src_tokens GROUP BY ALL
),
src_maps AS (
    SELECT e.chunk_id, e.path, e.chunked_text, e.departments,
           coalesce(sqrt(sum(b.c * b.c)), 0) AS norm,
           map(list(b.bucket) FILTER (WHERE b.bucket IS NOT NULL), list(b.c) FILTER (WHERE b.bucket IS NOT NULL)) AS m
    FROM {source} e LEFT JOIN src_buckets b ON e.chunk_id = b.chunk_id AND e.path IS NOT DISTINCT FROM b.path
    GROUP BY ALL
),
dense_entries AS (
    SELECT chunk_id, path, chunked_text, departments,
           list_transform(range(256), lambda i: CAST(coalesce(m[CAST(i AS INTEGER)], 0) AS FLOAT)) AS embedding,
           norm
    FROM src_maps
)
"""


BUILD_INDEX_SQL = "WITH " + INDEX_ENTRIES_CTE + "," + dense_vectors_cte("entries") + """
SELECT chunk_id, path, chunked_text, departments, embedding, norm FROM dense_entries
"""

DESCRIBE_INDEX_SQL = "WITH " + INDEX_ENTRIES_CTE + """
SELECT departments, count(*) AS n_chunks, count(DISTINCT path) AS n_docs, 256 AS dim,
       CAST(min(length(chunked_text)) AS INTEGER) AS min_chars, CAST(max(length(chunked_text)) AS INTEGER) AS max_chars,
       count(*) FILTER (WHERE norm = 0) AS zero_vectors
FROM entry_norms GROUP BY departments
"""

EMBED_TEXT_SQL = r"""
WITH texts AS (
    SELECT DISTINCT md5(chunked_text) AS content_hash, chunked_text FROM chunk_rows
    WHERE chunked_text IS NOT NULL AND chunked_text <> ''
),
toks AS (SELECT content_hash, unnest(regexp_extract_all(lower(chunked_text), '[\p{L}\p{N}]+')) AS tok FROM texts)
SELECT content_hash, CAST(('0x' || substr(md5(tok), 1, 8))::UBIGINT % 256 AS INTEGER) AS bucket, CAST(count(*) AS INTEGER) AS count
FROM toks GROUP BY ALL
"""

COMPACT_CHANGE_FEED_SQL = """
WITH e AS (SELECT DISTINCT * FROM chunk_edits WHERE change_type <> 'update_preimage'),
r AS (
    SELECT *, row_number() OVER (
        PARTITION BY chunk_id, path
        ORDER BY commit_version DESC, (change_type <> 'delete') DESC, chunked_text DESC NULLS LAST, departments DESC NULLS LAST
    ) AS rn
    FROM e
)
SELECT chunk_id, path, chunked_text, departments,
       CASE WHEN change_type = 'delete' THEN 'delete' ELSE 'upsert' END AS change_type, commit_version
FROM r WHERE rn = 1
"""

RELABEL_LOG_SQL = """
WITH e AS (SELECT DISTINCT * FROM chunk_edits)
SELECT pre.chunk_id, pre.path, pre.commit_version, post.commit_ts,
       pre.departments AS old_label, post.departments AS new_label
FROM e pre JOIN e post
  ON pre.chunk_id = post.chunk_id AND pre.path IS NOT DISTINCT FROM post.path AND pre.commit_version = post.commit_version
WHERE pre.change_type = 'update_preimage' AND post.change_type = 'update_postimage'
  AND pre.departments IS DISTINCT FROM post.departments
"""

TEXTS_TO_EMBED_SQL = """
WITH known AS (SELECT DISTINCT md5(chunked_text) AS h FROM chunk_rows WHERE chunked_text IS NOT NULL AND chunked_text <> ''),
added AS (
    SELECT md5(chunked_text) AS content_hash, chunked_text, commit_version FROM chunk_edits
    WHERE change_type IN ('insert', 'update_postimage') AND chunked_text IS NOT NULL AND chunked_text <> ''
)
SELECT content_hash, CAST(max(length(chunked_text)) AS INTEGER) AS n_chars, min(commit_version) AS first_version
FROM added WHERE content_hash NOT IN (SELECT h FROM known) GROUP BY content_hash
"""

# Entries of the latest version: version-0 entries with the compacted change feed applied.
_LATEST = """
latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY chunk_id, path
            ORDER BY commit_version DESC, (change_type <> 'delete') DESC, chunked_text DESC NULLS LAST, departments DESC NULLS LAST
        ) AS rn
        FROM (SELECT DISTINCT * FROM chunk_edits WHERE change_type <> 'update_preimage' {version_filter})
    ) WHERE rn = 1
),
v0_entries AS (
    SELECT chunk_id, path, chunked_text, departments FROM (
        SELECT *, row_number() OVER (PARTITION BY chunk_id, path ORDER BY departments DESC NULLS LAST, chunked_text DESC) AS rn
        FROM (SELECT DISTINCT * FROM chunk_rows)
        WHERE chunk_id IS NOT NULL AND chunked_text IS NOT NULL AND chunked_text <> ''
    ) WHERE rn = 1
),
synced AS (
    SELECT chunk_id, path, chunked_text, departments FROM v0_entries v
    WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.chunk_id = v.chunk_id AND l.path IS NOT DISTINCT FROM v.path)
    UNION ALL
    SELECT chunk_id, path, chunked_text, departments FROM latest
    WHERE change_type <> 'delete' AND chunked_text IS NOT NULL AND chunked_text <> ''
)
"""

SYNCED_CTE = _LATEST.format(version_filter="")

CHUNK_CHANGES_SQL = "WITH " + SYNCED_CTE + """
SELECT coalesce(n.chunk_id, o.chunk_id) AS chunk_id, coalesce(n.path, o.path) AS path,
       CASE WHEN n.chunk_id IS NULL THEN o.chunked_text ELSE n.chunked_text END AS chunked_text,
       CASE WHEN n.chunk_id IS NULL THEN o.departments ELSE n.departments END AS departments,
       CASE WHEN o.chunk_id IS NULL THEN 'insert' WHEN n.chunk_id IS NULL THEN 'delete' ELSE 'update' END AS change_type
FROM v0_entries o FULL OUTER JOIN synced n ON o.chunk_id = n.chunk_id AND o.path IS NOT DISTINCT FROM n.path
WHERE o.chunk_id IS NULL OR n.chunk_id IS NULL
   OR o.chunked_text IS DISTINCT FROM n.chunked_text OR o.departments IS DISTINCT FROM n.departments
"""

REVOKED_ACCESS_SQL = "WITH " + SYNCED_CTE + """
SELECT o.departments, o.chunk_id, o.path,
       CASE WHEN n.chunk_id IS NULL THEN 'deleted' ELSE 'relabelled' END AS reason, n.departments AS new_label
FROM v0_entries o LEFT JOIN synced n ON o.chunk_id = n.chunk_id AND o.path IS NOT DISTINCT FROM n.path
WHERE o.departments IS NOT NULL AND (n.chunk_id IS NULL OR o.departments IS DISTINCT FROM n.departments)
"""

SYNC_INDEX_SQL = "WITH " + SYNCED_CTE + "," + dense_vectors_cte("synced") + """
SELECT chunk_id, path, chunked_text, departments, embedding, norm FROM dense_entries
"""

INDEX_AS_OF_VERSION_SQL = (
    "WITH "
    + _LATEST.format(version_filter="AND commit_version <= 160")
    + ","
    + dense_vectors_cte("synced")
    + """
SELECT chunk_id, path, chunked_text, departments, embedding, norm FROM dense_entries
"""
)

VALIDATE_CHUNKS_SQL = r"""
WITH d AS (
    SELECT path, chunked_text, chunk_id, departments, count(*) AS n_rows FROM chunk_rows GROUP BY ALL
),
ids AS (SELECT chunk_id, count(*) AS k FROM d WHERE chunk_id IS NOT NULL GROUP BY chunk_id),
x AS (SELECT d.*, md5(d.chunked_text) AS text_md5, coalesce(ids.k, 0) AS k FROM d LEFT JOIN ids USING (chunk_id)),
p AS (
    SELECT *, unnest([
        CASE WHEN path IS NULL THEN 'null_path' END,
        CASE WHEN chunked_text IS NULL THEN 'null_text' END,
        CASE WHEN chunked_text = '' THEN 'empty_text' END,
        CASE WHEN chunk_id IS NULL THEN 'null_id' END,
        CASE WHEN chunked_text IS NOT NULL AND chunk_id IS NOT NULL AND chunk_id <> text_md5 THEN 'id_mismatch' END,
        CASE WHEN departments IS NULL THEN 'null_label' END,
        CASE WHEN departments = '' OR departments <> regexp_replace(departments, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') THEN 'label_space' END,
        CASE WHEN n_rows > 1 THEN 'repeated_row' END,
        CASE WHEN k > 1 THEN 'shared_id' END
    ]) AS problem
    FROM x
)
SELECT path, chunk_id, departments, text_md5, n_rows, problem FROM p WHERE problem IS NOT NULL
"""

CONTENT_KEY_COLLISIONS_SQL = """
WITH d AS (SELECT DISTINCT chunk_id, path, departments FROM chunk_rows WHERE chunk_id IS NOT NULL),
g AS (
    SELECT chunk_id, count(*) AS pairs, count(DISTINCT path) AS n_paths,
           list_sort(list_distinct(list(departments) FILTER (WHERE departments IS NOT NULL))) AS labels,
           bool_or(departments IS NULL) AS has_null_label
    FROM d GROUP BY chunk_id
)
SELECT chunk_id, n_paths, labels, has_null_label,
       len(labels) >= 2 OR (len(labels) = 1 AND has_null_label) AS cross_label
FROM g WHERE pairs > 1
"""

UNREGISTERED_LABELS_SQL = """
WITH used AS (
    SELECT 'chunks' AS source, departments AS label, count(*) AS n_rows FROM chunk_rows WHERE departments IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT 'documents', departments, count(*) FROM doc_files WHERE departments IS NOT NULL GROUP BY ALL
),
flagged AS (
    SELECT u.source, u.label, u.n_rows, CASE WHEN r.label IS NULL THEN 'unknown' WHEN r.retired THEN 'retired' END AS status
    FROM used u LEFT JOIN acl_labels r ON u.label = r.label
),
sugg AS (
    SELECT f.source, f.label, CASE WHEN count(*) = 1 THEN min(r.label) END AS suggestion
    FROM flagged f JOIN acl_labels r ON NOT r.retired AND lower(trim(r.label)) = lower(trim(f.label))
    GROUP BY ALL
)
SELECT f.source, f.label, f.status, f.n_rows, s.suggestion
FROM flagged f LEFT JOIN sugg s USING (source, label) WHERE f.status IS NOT NULL
"""

UPSERT_DOCUMENTS_SQL = """
WITH d AS (SELECT DISTINCT * FROM doc_files),
r AS (
    SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY modified_at DESC, path DESC, departments DESC, title DESC,
                                 body DESC, lang DESC) AS rn,
           count(DISTINCT modified_at) OVER (PARTITION BY doc_id) AS versions
    FROM d
)
SELECT doc_id, path, departments, title, body, lang, modified_at, CAST(versions AS INTEGER) AS versions FROM r WHERE rn = 1
"""

CHUNK_DOCUMENTS_SQL = r"""
WITH d AS (SELECT DISTINCT * FROM doc_files),
cur AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY modified_at DESC, path DESC, departments DESC,
                                                title DESC, body DESC, lang DESC) AS rn FROM d) WHERE rn = 1
),
w AS (
    SELECT doc_id, path, departments, regexp_extract_all(body, '[^ \t\n\x0B\f\r]+[ \t\n\x0B\f\r]*') AS w
    FROM cur WHERE body IS NOT NULL
),
s AS (SELECT *, unnest(range(0, greatest(len(w) - 141, 0) + 1, 460)) AS start FROM w WHERE len(w) > 0)
SELECT doc_id, path, departments, CAST(start // 460 AS INTEGER) AS chunk_seq,
       array_to_string(list_slice(w, start + 1, start + 600), '') AS chunked_text,
       CAST(len(list_slice(w, start + 1, start + 600)) AS INTEGER) AS n_words
FROM s
"""

PREPARE_CORPUS_SQL = "WITH c AS (" + CHUNK_DOCUMENTS_SQL.replace("WITH d AS", "WITH d0 AS", 1).replace(
    "FROM d)", "FROM d0)", 1
).replace("FROM doc_files),", "FROM doc_files),", 1) + """)
SELECT md5(path || '#' || CAST(chunk_seq AS VARCHAR)) AS chunk_id, path, chunked_text, departments, chunk_seq,
       md5(chunked_text) AS content_hash, doc_id
FROM c
"""

INDEX_DOCUMENTS_SQL = "WITH corpus AS (" + PREPARE_CORPUS_SQL + ")," + dense_vectors_cte("corpus") + """
SELECT chunk_id, path, chunked_text, departments, embedding, norm FROM dense_entries
"""

# The chunk table as loaded: every row unchanged, repeats included.
LOAD_CHUNK_TABLE_SQL = """
SELECT path, chunked_text, chunk_id, departments FROM chunk_rows
"""

REFRESH_DOCUMENT_CHUNKS_SQL = r"""
WITH d AS (SELECT DISTINCT ON (doc_id, modified_at) * FROM doc_files ORDER BY doc_id, modified_at),
ends AS (
    SELECT doc_id, count(*) AS n,
           arg_min(struct_pack(path, departments, body), modified_at) AS first_d,
           arg_max(struct_pack(path, departments, body), modified_at) AS last_d
    FROM d GROUP BY doc_id HAVING count(*) >= 2
),
sides AS (
    SELECT doc_id, 'old' AS side, first_d.path AS path, first_d.departments AS departments, first_d.body AS body FROM ends
    UNION ALL
    SELECT doc_id, 'new', last_d.path, last_d.departments, last_d.body FROM ends
),
w AS (
    SELECT doc_id, side, path, departments, regexp_extract_all(body, '[^ \t\n\x0B\f\r]+[ \t\n\x0B\f\r]*') AS w
    FROM sides WHERE body IS NOT NULL
),
s AS (SELECT *, unnest(range(0, greatest(len(w) - 141, 0) + 1, 460)) AS start FROM w WHERE len(w) > 0),
c AS (
    SELECT doc_id, side, md5(path || '#' || CAST(start // 460 AS VARCHAR)) AS chunk_id, CAST(start // 460 AS INTEGER) AS chunk_seq,
           array_to_string(list_slice(w, start + 1, start + 600), '') AS chunked_text, departments
    FROM s
),
o AS (SELECT * FROM c WHERE side = 'old'),
n AS (SELECT * FROM c WHERE side = 'new')
SELECT coalesce(n.doc_id, o.doc_id) AS doc_id, coalesce(n.chunk_id, o.chunk_id) AS chunk_id,
       coalesce(n.chunk_seq, o.chunk_seq) AS chunk_seq,
       CASE WHEN o.chunk_id IS NULL THEN 'insert' WHEN n.chunk_id IS NULL THEN 'delete' ELSE 'update' END AS change_type,
       CASE WHEN n.chunk_id IS NULL THEN o.chunked_text ELSE n.chunked_text END AS chunked_text,
       CASE WHEN n.chunk_id IS NULL THEN o.departments ELSE n.departments END AS departments
FROM o FULL OUTER JOIN n ON o.chunk_id = n.chunk_id
WHERE o.chunk_id IS NULL OR n.chunk_id IS NULL
   OR o.chunked_text IS DISTINCT FROM n.chunked_text OR o.departments IS DISTINCT FROM n.departments
"""

# Cells from fixed centroids: the unit vectors of the 64 distinct non-zero texts with the smallest content hashes.
ASSIGNED_CELLS_CTE = INDEX_ENTRIES_CTE + "," + dense_vectors_cte("entries") + """,
cands AS (
    SELECT DISTINCT ON (h) md5(chunked_text) AS h, embedding FROM dense_entries WHERE norm > 0 ORDER BY h
),
cents AS (
    SELECT CAST(row_number() OVER (ORDER BY h) - 1 AS INTEGER) AS cell,
           list_transform(embedding, lambda x: x / sqrt(list_sum(list_transform(embedding, lambda y: y * y)))) AS u
    FROM (SELECT * FROM cands ORDER BY h LIMIT 64)
),
scored_cells AS (
    SELECT e.chunk_id, e.path, e.departments, c.cell,
           CASE WHEN e.norm > 0 THEN round(list_dot_product(CAST(e.embedding AS DOUBLE[]), CAST(c.u AS DOUBLE[]))
                / (e.norm * sqrt(list_sum(list_transform(c.u, lambda y: y * y)))), 6) ELSE 0 END AS score
    FROM dense_entries e, cents c
),
assigned AS (
    SELECT chunk_id, path, departments, cell FROM (
        SELECT *, row_number() OVER (PARTITION BY chunk_id, path ORDER BY score DESC, cell) AS rn FROM scored_cells
    ) WHERE rn = 1
)
"""

ASSIGN_CELLS_SQL = "WITH " + ASSIGNED_CELLS_CTE + """
SELECT chunk_id, path, departments, cell FROM assigned
"""

CELL_BALANCE_SQL = "WITH " + ASSIGNED_CELLS_CTE + """
SELECT departments, cell, count(*) AS n_entries,
       count(*) / sum(count(*)) OVER (PARTITION BY departments) AS share
FROM assigned GROUP BY departments, cell
"""

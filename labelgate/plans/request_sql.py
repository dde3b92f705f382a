"""DuckDB SQL that states what the request jobs return, used by the tests as a second opinion.

The statements read the raw ``chat_requests`` and ``chunk_rows`` tables, registered as
views under those names.  They are written independently of the Spark code, in
plain SQL with JSON functions, and share a few common table expressions.
"""

# Parsed requests: one row per request_id, error code, question, normalised filters.
PARSED_REQUESTS_CTE = r"""
once AS (
    SELECT DISTINCT ON (request_id) request_id, received_at, body FROM chat_requests
),
j AS (
    SELECT request_id, received_at,
           CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN CAST(body AS JSON) END AS b
    FROM once
),
parts AS (
    SELECT request_id, received_at, b,
           json_extract(b, '$.messages') AS m,
           json_exists(b, '$.custom_inputs') AS has_ci,
           json_extract(b, '$.custom_inputs') AS ci,
           json_extract(b, '$.custom_inputs.filters') AS f
    FROM j
),
checked AS (
    SELECT *,
        CASE
            WHEN b IS NULL THEN 'bad_json'
            WHEN m IS NULL OR json_type(m) <> 'ARRAY' OR json_array_length(m) = 0 THEN 'no_messages'
            WHEN json_type(json_extract(m, '$[#-1]')) <> 'OBJECT'
                 OR coalesce(json_type(json_extract(m, '$[#-1]'), '$.content'), '') <> 'VARCHAR' THEN 'bad_message'
            WHEN has_ci AND coalesce(json_type(ci), 'NULL') <> 'OBJECT' THEN 'null_custom_inputs'
            WHEN has_ci AND coalesce(json_type(f), 'NULL') <> 'OBJECT' THEN 'no_filters'
            WHEN has_ci AND NOT coalesce(list_bool_and(list_transform(json_keys(f), lambda k:
                     json_type(json_extract(f, '$."' || k || '"')) = 'VARCHAR'
                     OR (json_type(json_extract(f, '$."' || k || '"')) = 'ARRAY'
                         AND coalesce(list_bool_and(list_transform(
                                 json_extract(json_extract(f, '$."' || k || '"'), '$[*]'),
                                 lambda x: json_type(x) = 'VARCHAR')), true)))), true) THEN 'bad_filter_value'
            WHEN has_ci AND NOT coalesce(list_bool_and(list_transform(json_keys(f), lambda k: k IN ('departments', 'path'))), true)
                 THEN 'unknown_filter_key'
        END AS error
    FROM parts
),
requests AS (
    SELECT request_id, received_at, error, has_ci,
           CASE WHEN error IS NULL AND has_ci THEN json_type(f, '$.departments') END AS dept_type,
           CASE WHEN error IS NULL AND has_ci THEN json_exists(f, '$.path') ELSE false END AS has_path_key,
           CASE WHEN error IS NULL THEN json_extract_string(json_extract(m, '$[#-1]'), '$.content') END AS question,
           CASE WHEN error IS NULL THEN json_extract_string(json_extract(m, '$[#-1]'), '$.role') END AS last_role,
           CASE WHEN error IS NULL THEN json_array_length(m) END AS n_messages,
           CASE WHEN error IS NULL AND has_ci THEN
                CASE json_type(f, '$.departments')
                    WHEN 'VARCHAR' THEN [json_extract_string(f, '$.departments')]
                    WHEN 'ARRAY' THEN json_extract_string(f, '$.departments[*]')
                END
           END AS dept_values,
           CASE WHEN error IS NULL AND has_ci THEN
                CASE json_type(f, '$.path')
                    WHEN 'VARCHAR' THEN [json_extract_string(f, '$.path')]
                    WHEN 'ARRAY' THEN json_extract_string(f, '$.path[*]')
                END
           END AS path_values
    FROM checked
),
searches AS (
    SELECT request_id, received_at, question, has_ci, dept_values, dept_type, has_path_key,
           CASE WHEN dept_values IS NULL OR list_contains(dept_values, '*') THEN NULL
                ELSE list_sort(list_distinct(dept_values)) END AS departments,
           CASE WHEN path_values IS NULL OR list_contains(path_values, '*') THEN NULL
                ELSE list_sort(list_distinct(path_values)) END AS paths
    FROM requests WHERE error IS NULL
)
"""

VALIDATE_REQUESTS_SQL = "WITH " + PARSED_REQUESTS_CTE + """
SELECT request_id, error FROM requests WHERE error IS NOT NULL
"""

EXTRACT_QUESTION_SQL = "WITH " + PARSED_REQUESTS_CTE + """
SELECT request_id, question, last_role, CAST(n_messages AS INTEGER) AS n_messages FROM requests WHERE error IS NULL
"""

RESOLVE_SEARCH_PARAMS_SQL = "WITH " + PARSED_REQUESTS_CTE + """
SELECT request_id, 5 AS k, 'ann' AS query_type, departments, paths FROM searches
"""

# Index entries of chunk_rows with lexical vectors kept sparse: (chunk_id, path, bucket, c).
INDEX_ENTRIES_CTE = r"""
entry_rows AS (
    SELECT chunk_id, path, chunked_text, departments,
           row_number() OVER (PARTITION BY chunk_id, path
                              ORDER BY departments DESC NULLS LAST, chunked_text DESC) AS rn
    FROM (SELECT DISTINCT * FROM chunk_rows)
    WHERE chunk_id IS NOT NULL AND chunked_text IS NOT NULL AND chunked_text <> ''
),
entries AS (
    SELECT chunk_id, path, chunked_text, departments FROM entry_rows WHERE rn = 1
),
entry_tokens AS (
    SELECT chunk_id, path, unnest(regexp_extract_all(lower(chunked_text), '[\p{L}\p{N}]+')) AS tok FROM entries
),
entry_buckets AS (
    SELECT chunk_id, path, CAST(('0x' || substr(md5(tok), 1, 8))::UBIGINT % 256 AS INTEGER) AS bucket, count(*) AS c
    FROM entry_tokens GROUP BY ALL
),
entry_norms AS (
    SELECT e.chunk_id, e.path, e.departments, e.chunked_text, coalesce(sqrt(sum(b.c * b.c)), 0) AS norm
    FROM entries e LEFT JOIN entry_buckets b ON e.chunk_id = b.chunk_id AND e.path = b.path
    GROUP BY ALL
)
"""

# Rounded cosine of every allowed (valid request, entry) pair under the request filters.
SCORED_PAIRS_CTE = r"""
q_tokens AS (
    SELECT request_id, unnest(regexp_extract_all(lower(question), '[\p{L}\p{N}]+')) AS tok FROM searches
),
q_buckets AS (
    SELECT request_id, CAST(('0x' || substr(md5(tok), 1, 8))::UBIGINT % 256 AS INTEGER) AS bucket, count(*) AS c
    FROM q_tokens GROUP BY ALL
),
q_norms AS (
    SELECT s.request_id, s.departments, s.paths, coalesce(sqrt(sum(b.c * b.c)), 0) AS qnorm
    FROM searches s LEFT JOIN q_buckets b USING (request_id) GROUP BY ALL
),
dots AS (
    SELECT q.request_id, e.chunk_id, e.path, sum(q.c * e.c) AS dot
    FROM q_buckets q JOIN entry_buckets e USING (bucket) GROUP BY ALL
),
allowed AS (
    SELECT q.request_id, q.qnorm, e.chunk_id, e.path, e.norm, q.departments AS req_departments
    FROM q_norms q JOIN entry_norms e
      ON (q.departments IS NULL OR list_contains(q.departments, e.departments))
     AND (q.paths IS NULL OR list_contains(q.paths, e.path))
),
scored AS (
    SELECT a.request_id, a.chunk_id, a.path, a.req_departments,
           CASE WHEN a.qnorm > 0 AND a.norm > 0
                THEN round(coalesce(d.dot, 0) / (a.qnorm * a.norm), 6) ELSE 0 END AS score
    FROM allowed a LEFT JOIN dots d ON a.request_id = d.request_id AND a.chunk_id = d.chunk_id AND a.path = d.path
),
hits AS (
    SELECT * FROM (
        SELECT *, CAST(row_number() OVER (PARTITION BY request_id ORDER BY score DESC, chunk_id, path) AS INTEGER) AS rank
        FROM scored
    ) WHERE rank <= 5
)
"""

RETRIEVE_SQL = "WITH " + PARSED_REQUESTS_CTE + "," + INDEX_ENTRIES_CTE + "," + SCORED_PAIRS_CTE + """
SELECT request_id, rank, chunk_id, path, score FROM hits
"""

RETRIEVE_STRICT_SQL = "WITH " + PARSED_REQUESTS_CTE + "," + INDEX_ENTRIES_CTE + "," + SCORED_PAIRS_CTE + """
SELECT request_id, rank, chunk_id, path, score FROM hits WHERE req_departments IS NOT NULL
"""

FORMAT_CONTEXT_SQL = "WITH " + PARSED_REQUESTS_CTE + "," + INDEX_ENTRIES_CTE + "," + SCORED_PAIRS_CTE + """
SELECT s.request_id,
       coalesce(string_agg('Passage: ' || e.chunked_text || chr(10), '' ORDER BY h.rank), '') AS context,
       CAST(count(h.rank) AS INTEGER) AS n_hits
FROM searches s
LEFT JOIN hits h ON h.request_id = s.request_id
LEFT JOIN entries e ON e.chunk_id = h.chunk_id AND e.path = h.path
GROUP BY s.request_id
"""

ACL_EQUALS_SQL = "WITH " + PARSED_REQUESTS_CTE + "," + INDEX_ENTRIES_CTE + """
SELECT s.request_id, s.dept_values[1] AS label,
       (SELECT count(*) FROM entries e WHERE e.departments = s.dept_values[1]) AS n_visible
FROM searches s JOIN once o USING (request_id)
WHERE json_type(CAST(o.body AS JSON), '$.custom_inputs.filters.departments') = 'VARCHAR'
  AND s.dept_values[1] <> '*' AND s.paths IS NULL
  AND NOT json_exists(CAST(o.body AS JSON), '$.custom_inputs.filters.path')
"""

ACL_ANY_OF_SQL = "WITH " + PARSED_REQUESTS_CTE + "," + INDEX_ENTRIES_CTE + """
SELECT s.request_id, s.departments AS labels,
       (SELECT count(*) FROM entries e WHERE list_contains(s.departments, e.departments)) AS n_visible
FROM searches s
WHERE s.dept_type = 'ARRAY' AND s.departments IS NOT NULL AND NOT s.has_path_key
"""

ACL_UNRESTRICTED_SQL = "WITH " + PARSED_REQUESTS_CTE + "," + INDEX_ENTRIES_CTE + """
SELECT s.request_id,
       CASE WHEN NOT s.has_ci THEN 'absent' WHEN s.dept_type IS NULL THEN 'no_key' ELSE 'wildcard' END AS reason,
       (SELECT count(*) FROM entries) AS n_visible
FROM searches s
WHERE s.departments IS NULL AND NOT s.has_path_key
"""

METADATA_FILTER_SQL = "WITH " + PARSED_REQUESTS_CTE + "," + INDEX_ENTRIES_CTE + """
SELECT s.request_id,
       (SELECT count(*) FROM entries e
         WHERE (s.departments IS NULL OR list_contains(s.departments, e.departments))
           AND (s.paths IS NULL OR list_contains(s.paths, e.path))) AS n_visible
FROM searches s
WHERE s.has_path_key
"""

UNKNOWN_FILTER_LABELS_SQL = "WITH " + PARSED_REQUESTS_CTE + "," + INDEX_ENTRIES_CTE + """,
asked AS (
    SELECT DISTINCT request_id, unnest(dept_values) AS label FROM searches WHERE dept_values IS NOT NULL
),
stored AS (SELECT DISTINCT departments AS label FROM entries WHERE departments IS NOT NULL),
unknown AS (
    SELECT label, count(DISTINCT request_id) AS n_requests FROM asked
    WHERE label <> '*' AND label NOT IN (SELECT label FROM stored) GROUP BY label
),
sugg AS (
    SELECT u.label, CASE WHEN count(*) = 1 THEN min(s.label) END AS suggestion
    FROM unknown u JOIN stored s ON lower(trim(s.label)) = lower(trim(u.label)) GROUP BY u.label
)
SELECT u.label, u.n_requests, g.suggestion FROM unknown u LEFT JOIN sugg g USING (label)
"""

EMBED_QUESTIONS_SQL = "WITH " + PARSED_REQUESTS_CTE + "," + INDEX_ENTRIES_CTE + "," + SCORED_PAIRS_CTE + """
SELECT request_id, bucket, CAST(c AS INTEGER) AS count FROM q_buckets
"""

REPEATED_QUESTIONS_SQL = "WITH " + PARSED_REQUESTS_CTE + """
SELECT question, departments, paths, count(*) AS n_requests, min(received_at) AS first_at, max(received_at) AS last_at
FROM searches GROUP BY question, departments, paths HAVING count(*) >= 2
"""

REQUEST_RATE_BY_HOUR_SQL = "WITH " + PARSED_REQUESTS_CTE + """
SELECT date_trunc('hour', received_at) AS window_start, count(*) AS n_requests,
       count(*) FILTER (WHERE error IS NOT NULL) AS n_invalid
FROM requests GROUP BY ALL
"""

PARSE_REQUESTS_SQL = "WITH " + PARSED_REQUESTS_CTE + """,
typed AS (
    SELECT c.request_id, c.received_at, c.error,
           CASE WHEN c.b IS NOT NULL THEN c.has_ci END AS has_custom_inputs,
           CASE WHEN c.error IS NULL THEN list_transform(json_extract(c.m, '$[*]'), lambda x: {
               'role': json_extract_string(x, '$.role'), 'content': json_extract_string(x, '$.content')}) END AS messages,
           CASE WHEN c.error IS NULL AND c.has_ci THEN map_from_entries(list_transform(json_keys(c.f), lambda k: {
               'key': k,
               'value': CASE json_type(json_extract(c.f, '$."' || k || '"'))
                            WHEN 'VARCHAR' THEN [json_extract_string(c.f, '$."' || k || '"')]
                            ELSE json_extract_string(json_extract(c.f, '$."' || k || '"'), '$[*]') END})) END AS filters
    FROM checked c
)
SELECT request_id, received_at, messages, filters, has_custom_inputs, error FROM typed
"""

BUILD_REQUESTS_SQL = """
WITH turns AS (
    SELECT conv_id, list({'role': role, 'content': text} ORDER BY turn NULLS FIRST, role NULLS FIRST, text NULLS FIRST) AS messages
    FROM conversations GROUP BY conv_id
)
SELECT conv_id AS request_id, messages,
       CASE conv_id % 5
           WHEN 0 THEN MAP {'departments': ['src' || CAST((conv_id // 5) % 20 AS VARCHAR)]}
           WHEN 1 THEN MAP {'departments': ['src' || CAST((conv_id // 5) % 20 AS VARCHAR),
                                            'src' || CAST(((conv_id // 5) % 20 + 1) % 20 AS VARCHAR)]}
           WHEN 3 THEN MAP {'departments': ['*']}
           WHEN 4 THEN MAP {'departments': ['nobody']}
       END AS filters
FROM turns
"""

FILTER_SELECTIVITY_SQL = "WITH " + PARSED_REQUESTS_CTE + "," + INDEX_ENTRIES_CTE + """,
allowed AS (
    SELECT s.request_id, s.paths,
           CASE WHEN s.departments IS NULL THEN (SELECT count(*) FROM entries)
                ELSE (SELECT count(*) FROM entries e WHERE list_contains(s.departments, e.departments)) END AS n_allowed
    FROM searches s
)
SELECT request_id, n_allowed, (SELECT count(*) FROM entries) AS n_index,
       n_allowed / (SELECT count(*) FROM entries) AS selectivity
FROM allowed
"""

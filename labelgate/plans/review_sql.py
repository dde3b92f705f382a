"""DuckDB SQL stating what the reviews of past requests and answers return, used by the tests."""

from labelgate.plans.answer_sql import PARSED_REPLIES_CTE, SERVED
from labelgate.plans.request_sql import PARSED_REQUESTS_CTE

# Every change of a key, with whether it leaves an entry.
CHANGES_CTE = """
changes AS (
    SELECT DISTINCT chunk_id, path, chunked_text, departments, commit_version, commit_ts,
           change_type <> 'delete' AND coalesce(chunked_text, '') <> '' AS present
    FROM chunk_edits WHERE change_type <> 'update_preimage'
)
"""

ANSWER_SUPPORT_SQL = SERVED + "," + PARSED_REPLIES_CTE + r""",
answered AS (
    SELECT s.request_id, list_distinct(regexp_extract_all(lower(p.answer), '[\p{L}\p{N}]+')) AS words
    FROM searches s JOIN replies p USING (request_id) WHERE p.answer IS NOT NULL
),
word AS (SELECT request_id, unnest(words) AS w FROM answered),
hit_word AS (
    SELECT DISTINCT h.request_id, h.rank, unnest(regexp_extract_all(lower(e.chunked_text), '[\p{L}\p{N}]+')) AS w
    FROM hits h JOIN entries e ON e.chunk_id = h.chunk_id AND e.path = h.path
),
covered AS (SELECT request_id, count(DISTINCT w) AS n FROM word JOIN hit_word USING (request_id, w) GROUP BY request_id),
per_hit AS (
    SELECT h.request_id, h.rank, h.path, count(x.w) AS n
    FROM hits h LEFT JOIN (SELECT * FROM word JOIN hit_word USING (request_id, w)) x USING (request_id, rank)
    GROUP BY ALL
),
best AS (SELECT DISTINCT ON (request_id) * FROM per_hit ORDER BY request_id, n DESC, rank)
SELECT a.request_id, CAST(len(a.words) AS INTEGER) AS n_words,
       CASE WHEN len(a.words) > 0 THEN coalesce(c.n, 0) / len(a.words) END AS support,
       CASE WHEN len(a.words) > 0 THEN coalesce(b.n, 0) / len(a.words) END AS best_support,
       CASE WHEN len(a.words) > 0 THEN b.rank END AS best_rank,
       CASE WHEN len(a.words) > 0 THEN b.path END AS best_path
FROM answered a LEFT JOIN covered c USING (request_id) LEFT JOIN best b USING (request_id)
"""

STALE_ANSWERS_SQL = SERVED + "," + PARSED_REPLIES_CTE + "," + CHANGES_CTE + """,
states AS (
    SELECT h.request_id, h.rank, h.chunk_id, p.answer, c.commit_version, c.commit_ts, c.present,
           c.present AND (s.departments IS NULL OR coalesce(list_contains(s.departments, c.departments), false)) AS fine
    FROM hits h
    JOIN searches s USING (request_id)
    JOIN replies p ON p.request_id = h.request_id AND p.answer IS NOT NULL
    JOIN changes c ON c.chunk_id = h.chunk_id AND c.path IS NOT DISTINCT FROM h.path
),
broken AS (
    SELECT * FROM states a WHERE NOT EXISTS (
        SELECT 1 FROM states b
        WHERE b.request_id = a.request_id AND b.rank = a.rank AND b.fine AND b.commit_version >= a.commit_version)
),
stale AS (
    SELECT request_id, answer, rank, chunk_id, min(commit_ts) AS since, arg_max(present, commit_version) AS present
    FROM broken GROUP BY ALL
)
SELECT request_id, answer, list(chunk_id ORDER BY rank) AS stale_ids,
       CAST(count(*) FILTER (WHERE NOT present) AS INTEGER) AS n_deleted,
       CAST(count(*) FILTER (WHERE present) AS INTEGER) AS n_relabelled, min(since) AS stale_since
FROM stale GROUP BY request_id, answer
"""

# The same with the entries of the first load as version 0.
STATES_CTE = CHANGES_CTE + """,
states AS (
    SELECT * FROM changes
    UNION ALL
    SELECT chunk_id, path, max(chunked_text), max(departments), 0, NULL, true FROM chunk_rows
    WHERE chunk_id IS NOT NULL AND chunked_text <> '' GROUP BY chunk_id, path
)
"""

RETRIEVE_AS_OF_REQUEST_SQL = "WITH " + PARSED_REQUESTS_CTE + "," + STATES_CTE + r""",
seen AS (
    SELECT s.request_id, arg_max(t, t.commit_version) AS e
    FROM searches s JOIN states t ON t.commit_version = 0 OR t.commit_ts <= s.received_at
    GROUP BY s.request_id, t.chunk_id, t.path
),
allowed AS (
    SELECT request_id, question, e.chunk_id AS chunk_id, e.path AS path, e.chunked_text AS body
    FROM seen JOIN searches s USING (request_id)
    WHERE e.present AND (s.departments IS NULL OR list_contains(s.departments, e.departments))
      AND (s.paths IS NULL OR list_contains(s.paths, e.path))
),
texts AS (SELECT DISTINCT body AS t FROM allowed UNION SELECT DISTINCT question FROM searches),
tokens AS (SELECT t, unnest(regexp_extract_all(lower(t), '[\p{L}\p{N}]+')) AS tok FROM texts),
buckets AS (SELECT t, ('0x' || substr(md5(tok), 1, 8))::UBIGINT % 256 AS bucket, count(*) AS c FROM tokens GROUP BY ALL),
norms AS (SELECT t, sqrt(sum(c * c)) AS norm FROM buckets GROUP BY t),
text_pairs AS (SELECT DISTINCT question, body FROM allowed),
dots AS (
    SELECT question, body, sum(q.c * b.c) AS dot
    FROM text_pairs p JOIN buckets q ON q.t = p.question JOIN buckets b ON b.t = p.body AND b.bucket = q.bucket
    GROUP BY question, body
),
scored AS (
    SELECT a.request_id, a.chunk_id, a.path, coalesce(round(d.dot / (q.norm * b.norm), 6), 0) AS score
    FROM allowed a LEFT JOIN dots d USING (question, body)
    LEFT JOIN norms q ON q.t = a.question LEFT JOIN norms b ON b.t = a.body
),
ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY request_id ORDER BY score DESC, chunk_id, path) AS INTEGER) AS rank FROM scored
)
SELECT request_id, rank, chunk_id, path, score,
       coalesce((SELECT max(commit_version) FROM chunk_edits c WHERE c.commit_ts <= s.received_at), 0) AS commit_version
FROM ranked JOIN searches s USING (request_id) WHERE rank <= 5
"""

LABEL_REGISTRY_DRIFT_SQL = "WITH " + PARSED_REQUESTS_CTE + "," + STATES_CTE + """,
named AS (
    SELECT event_id, changed_at, label,
           CASE action WHEN 'retire' THEN 'retired' WHEN 'rename' THEN 'renamed' ELSE 'active' END AS status,
           CASE WHEN action = 'rename' THEN new_label END AS renamed_to
    FROM acl_label_events
    UNION
    SELECT event_id, changed_at, new_label, 'active', NULL FROM acl_label_events WHERE new_label IS NOT NULL
),
cuts AS (
    SELECT DISTINCT ON (label, changed_at) label, changed_at AS valid_from, status, renamed_to
    FROM named ORDER BY label, changed_at, event_id DESC
),
asked AS (SELECT received_at, unnest(departments) AS label FROM searches),
labels AS (SELECT label FROM cuts UNION SELECT label FROM asked UNION SELECT departments FROM states WHERE departments IS NOT NULL),
marks AS (SELECT * FROM cuts UNION ALL SELECT label, NULL, 'unknown', NULL FROM labels),
periods AS (SELECT *, lead(valid_from) OVER (PARTITION BY label ORDER BY valid_from NULLS FIRST) AS valid_to FROM marks),
ends AS (SELECT DISTINCT valid_to FROM periods),
held AS (
    SELECT valid_to, arg_max(t, t.commit_version) AS e
    FROM ends JOIN states t ON valid_to IS NULL OR t.commit_version = 0 OR t.commit_ts < valid_to
    GROUP BY valid_to, t.chunk_id, t.path
),
carried AS (SELECT valid_to, e.departments AS label, count(*) AS n FROM held WHERE e.present GROUP BY ALL),
counted AS (
    SELECT p.*, coalesce(c.n, 0) AS n,
           (SELECT count(*) FROM asked a WHERE a.label = p.label AND (p.valid_from IS NULL OR a.received_at >= p.valid_from)
                AND (p.valid_to IS NULL OR a.received_at < p.valid_to)) AS n_requests
    FROM periods p LEFT JOIN carried c ON c.label = p.label AND c.valid_to IS NOT DISTINCT FROM p.valid_to
)
SELECT label, valid_from, valid_to, status, renamed_to, n_requests,
       CASE WHEN valid_to IS NULL OR valid_to > (SELECT min(commit_ts) FROM chunk_edits) THEN n END AS n_entries
FROM counted WHERE n > 0 OR n_requests > 0 OR label IN (SELECT label FROM cuts)
"""

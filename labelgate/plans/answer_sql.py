"""DuckDB SQL stating what the answering, evaluation and reply jobs return, used by the tests."""

from labelgate.plans.index_sql import SYNCED_CTE
from labelgate.plans.request_sql import INDEX_ENTRIES_CTE, PARSED_REQUESTS_CTE, SCORED_PAIRS_CTE

SERVED = "WITH " + PARSED_REQUESTS_CTE + "," + INDEX_ENTRIES_CTE + "," + SCORED_PAIRS_CTE

PROJECT_HITS_SQL = SERVED + """
SELECT h.request_id, h.rank, h.chunk_id, e.chunked_text, h.path
FROM hits h JOIN entries e ON e.chunk_id = h.chunk_id AND e.path = h.path
"""

RENDER_PASSAGES_SQL = SERVED + """
SELECT h.request_id, h.rank,
       'Source: ' || coalesce(h.path, '') || chr(10) || 'Passage: ' || e.chunked_text || chr(10) AS passage
FROM hits h JOIN entries e ON e.chunk_id = h.chunk_id AND e.path = h.path
"""

BUILD_PROMPTS_SQL = SERVED + """,
ctx AS (
    SELECT s.request_id, s.question,
           coalesce(string_agg('Passage: ' || e.chunked_text || chr(10), '' ORDER BY h.rank), '') AS context
    FROM searches s
    LEFT JOIN hits h ON h.request_id = s.request_id
    LEFT JOIN entries e ON e.chunk_id = h.chunk_id AND e.path = h.path
    GROUP BY s.request_id, s.question
)
SELECT request_id,
       [{'role': 'system', 'content': 'Answer the question using the passages below. Some passages may be irrelevant; ignore those.'
                                      || chr(10) || chr(10) || 'Context: ' || context},
        {'role': 'user', 'content': question}] AS prompt
FROM ctx
"""

GROUP_HITS_BY_DOCUMENT_SQL = SERVED + """
SELECT request_id, path, CAST(min(rank) AS INTEGER) AS best_rank, list(chunk_id ORDER BY rank) AS chunk_ids,
       CAST(count(*) AS INTEGER) AS n_hits
FROM hits GROUP BY request_id, path
"""

EMPTY_CONTEXT_REQUESTS_SQL = SERVED + """
SELECT r.request_id,
       CASE WHEN r.error IS NOT NULL THEN r.error
            WHEN len(s.departments) = 0 OR len(s.paths) = 0 THEN 'empty_list'
            ELSE 'no_match' END AS reason
FROM requests r LEFT JOIN searches s USING (request_id)
WHERE r.request_id NOT IN (SELECT request_id FROM hits)
"""

HIT_SHARE_BY_LABEL_SQL = SERVED + """,
per_label AS (SELECT departments, count(*) AS n_entries FROM entries GROUP BY departments),
reach AS (
    SELECT e.departments, count(*) AS n_hits, count(DISTINCT h.request_id) AS n_requests
    FROM hits h JOIN entries e ON e.chunk_id = h.chunk_id AND e.path = h.path GROUP BY e.departments
)
SELECT p.departments, p.n_entries, coalesce(r.n_hits, 0) AS n_hits, coalesce(r.n_requests, 0) AS n_requests,
       coalesce(r.n_hits, 0) / p.n_entries AS hit_rate
FROM per_label p LEFT JOIN reach r ON p.departments IS NOT DISTINCT FROM r.departments
"""

LABEL_REACH_BY_DOCUMENT_SQL = SERVED + """,
per_doc AS (
    SELECT path, list_sort(list_distinct(list(departments))) AS labels, count(*) AS n_entries FROM entries GROUP BY path
),
reached AS (SELECT path, count(DISTINCT chunk_id) AS n_reached, count(DISTINCT request_id) AS n_requests FROM hits GROUP BY path)
SELECT d.path, d.labels, d.n_entries, coalesce(r.n_reached, 0) AS n_reached, coalesce(r.n_requests, 0) AS n_requests,
       coalesce(r.n_reached, 0) / d.n_entries AS reach
FROM per_doc d LEFT JOIN reached r USING (path)
"""

# Relevance: a chunk id is relevant to a request when a non-null grade of 1 or more was given.
JUDGED_CTE = """
judged AS (SELECT DISTINCT s.request_id FROM searches s JOIN relevance_marks m USING (request_id)),
relevant AS (SELECT DISTINCT request_id, chunk_id FROM relevance_marks WHERE grade >= 1),
grades AS (SELECT request_id, chunk_id, max(grade) AS grade FROM relevance_marks WHERE grade IS NOT NULL GROUP BY ALL),
prec AS (
    SELECT j.request_id,
           CAST((SELECT count(*) FROM relevant r WHERE r.request_id = j.request_id) AS INTEGER) AS n_relevant,
           CAST((SELECT count(*) FROM hits h JOIN relevant r ON r.request_id = h.request_id AND r.chunk_id = h.chunk_id
                 WHERE h.request_id = j.request_id) AS INTEGER) AS hits_relevant
    FROM judged j
),
prec_out AS (
    SELECT request_id, n_relevant, hits_relevant, hits_relevant / 5.0 AS precision_at_5,
           CASE WHEN n_relevant > 0 THEN hits_relevant / n_relevant END AS recall_at_5
    FROM prec
),
dcg AS (
    SELECT h.request_id, sum((pow(2.0, coalesce(g.grade, 0)) - 1) / log2(h.rank + 1)) AS dcg,
           min(CASE WHEN coalesce(g.grade, 0) >= 1 THEN h.rank END) AS first_rel
    FROM hits h LEFT JOIN grades g ON g.request_id = h.request_id AND g.chunk_id = h.chunk_id
    GROUP BY h.request_id
),
ideal AS (
    SELECT request_id, sum((pow(2.0, grade) - 1) / log2(rn + 1)) AS idcg FROM (
        SELECT request_id, grade, row_number() OVER (PARTITION BY request_id ORDER BY grade DESC, chunk_id) AS rn FROM grades
    ) WHERE rn <= 5 GROUP BY request_id
),
ndcg_out AS (
    SELECT j.request_id,
           CASE WHEN coalesce(i.idcg, 0) > 0 THEN coalesce(d.dcg, 0) / i.idcg END AS ndcg,
           coalesce(1.0 / d.first_rel, 0.0) AS mrr
    FROM judged j LEFT JOIN dcg d USING (request_id) LEFT JOIN ideal i USING (request_id)
)
"""

EVALUATE_RETRIEVAL_SQL = SERVED + "," + JUDGED_CTE + """
SELECT request_id, n_relevant, hits_relevant, precision_at_5, recall_at_5 FROM prec_out
"""

NDCG_AT_5_SQL = SERVED + "," + JUDGED_CTE + """
SELECT request_id, ndcg, mrr FROM ndcg_out
"""

RETRIEVAL_QUALITY_SUMMARY_SQL = SERVED + "," + JUDGED_CTE + """,
per AS (
    SELECT p.*, n.ndcg, n.mrr, CASE WHEN len(s.departments) = 1 THEN s.departments[1] END AS single
    FROM prec_out p JOIN ndcg_out n USING (request_id) JOIN searches s USING (request_id)
)
SELECT NULL AS group_label, count(*) AS n_requests, avg(precision_at_5) AS mean_precision, avg(recall_at_5) AS mean_recall,
       avg(ndcg) AS mean_ndcg, avg(mrr) AS mean_mrr FROM per
UNION ALL
SELECT single, count(*), avg(precision_at_5), avg(recall_at_5), avg(ndcg), avg(mrr) FROM per WHERE single IS NOT NULL GROUP BY single
"""

# One answer or error per request from the endpoint's replies.
PARSED_REPLIES_CTE = """
reply_rows AS (SELECT DISTINCT * FROM model_replies),
reply_last AS (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY attempt DESC) AS rn,
           count(DISTINCT attempt) OVER (PARTITION BY request_id) AS attempts
    FROM reply_rows
),
reply_content AS (
    SELECT request_id, status, attempts,
           CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.content') = 'VARCHAR'
                THEN json_extract_string(body, '$.content') END AS content
    FROM reply_last WHERE rn = 1
),
replies AS (
    SELECT request_id,
           CASE WHEN status = 200 THEN content END AS answer,
           CASE WHEN status <> 200 THEN 'http_' || CAST(status AS VARCHAR) WHEN content IS NULL THEN 'bad_body' END AS error,
           CAST(attempts AS INTEGER) AS attempts
    FROM reply_content
)
"""

PARSE_RESPONSES_SQL = "WITH " + PARSED_REPLIES_CTE + """
SELECT request_id, answer, error, attempts FROM replies
"""

REPLY_RETRY_OUTCOMES_SQL = """
WITH r AS (SELECT DISTINCT * FROM model_replies),
per AS (
    SELECT request_id, arg_max(status, attempt) AS final_status, CAST(count(DISTINCT attempt) AS INTEGER) AS attempts,
           sum(latency_ms) AS total_latency_ms
    FROM r GROUP BY request_id
)
SELECT final_status, attempts, count(*) AS n_requests, avg(total_latency_ms) AS mean_latency_ms FROM per GROUP BY ALL
"""

SIMILARITY_SEARCH_SQL = "WITH " + INDEX_ENTRIES_CTE + r""",
q AS (SELECT unnest(regexp_extract_all(lower('expense approval threshold for a team offsite'), '[\p{L}\p{N}]+')) AS tok),
qb AS (SELECT CAST(('0x' || substr(md5(tok), 1, 8))::UBIGINT % 256 AS INTEGER) AS bucket, count(*) AS c FROM q GROUP BY ALL),
qn AS (SELECT coalesce(sqrt(sum(c * c)), 0) AS qnorm FROM qb),
dots AS (SELECT e.chunk_id, e.path, sum(q.c * e.c) AS dot FROM qb q JOIN entry_buckets e USING (bucket) GROUP BY ALL),
scored AS (
    SELECT n.chunk_id, n.path, n.chunked_text,
           CASE WHEN qn.qnorm > 0 AND n.norm > 0 THEN round(coalesce(d.dot, 0) / (qn.qnorm * n.norm), 6) ELSE 0 END AS score
    FROM entry_norms n CROSS JOIN qn LEFT JOIN dots d ON d.chunk_id = n.chunk_id AND d.path = n.path
)
SELECT CAST(row_number() OVER (ORDER BY score DESC, chunk_id, path) AS INTEGER) AS rank, chunk_id, path, chunked_text, score
FROM scored ORDER BY rank LIMIT 5
"""

RETRIEVAL_TRACE_SQL = SERVED + "," + PARSED_REPLIES_CTE + """,
lists AS (
    SELECT request_id, list(chunk_id ORDER BY rank) AS hit_ids, list(score ORDER BY rank) AS scores FROM hits GROUP BY request_id
)
SELECT r.request_id, r.received_at, s.question, s.departments, s.paths,
       coalesce(l.hit_ids, CAST([] AS VARCHAR[])) AS hit_ids, coalesce(l.scores, CAST([] AS DOUBLE[])) AS scores,
       p.answer, p.error AS reply_error, r.error AS request_error
FROM requests r
LEFT JOIN searches s USING (request_id)
LEFT JOIN lists l USING (request_id)
LEFT JOIN replies p USING (request_id)
"""

AUDIT_ACL_SQL = SERVED + "," + SYNCED_CTE + """
SELECT h.request_id, CAST(count(*) AS INTEGER) AS n_hits,
       CAST(count(*) FILTER (WHERE n.chunk_id IS NOT NULL AND s.departments IS NOT NULL
                             AND NOT coalesce(list_contains(s.departments, n.departments), false)) AS INTEGER) AS n_forbidden,
       CAST(count(*) FILTER (WHERE n.chunk_id IS NULL) AS INTEGER) AS n_deleted
FROM hits h
JOIN searches s USING (request_id)
LEFT JOIN synced n ON n.chunk_id = h.chunk_id AND n.path IS NOT DISTINCT FROM h.path
GROUP BY h.request_id
"""

"""Reviews of past answers, the backlog of unanswered requests, and answers from a caller's table."""

import datetime as dt

from labelgate.operators import history, reviews
from labelgate.operators.index import build_index
from labelgate.operators.table_search import search

EDIT_SCHEMA = (
    "chunk_id string, path string, chunked_text string, departments string, "
    "change_type string, commit_version long, commit_ts timestamp_ntz"
)
SEARCH_SCHEMA = "request_id long, question string, departments array<string>, paths array<string>, received_at timestamp_ntz"


def day(n):
    return dt.datetime(2024, 1, n)


def edit(chunk_id, text, label, kind, version):
    return (chunk_id, "a.txt", text, label, kind, version, day(version))


def test_requests_see_the_index_of_their_time(spark, scratch):
    chunks = spark.createDataFrame(
        [("c1", "a.txt", "travel rules", "HR"), ("c2", "a.txt", "travel costs", "HR")],
        "chunk_id string, path string, chunked_text string, departments string",
    )
    edits = spark.createDataFrame(
        [
            edit("c1", "travel rules", "HR", "delete", 2),
            edit("c2", "travel costs", "Legal", "update_postimage", 4),
            edit("c1", "travel rules", "HR", "insert", 6),
            edit("c1", "travel rules", "HR", "insert", 6),
        ],
        EDIT_SCHEMA,
    )
    times = {1: None, 2: day(1), 3: day(2), 4: day(5), 5: day(7)}
    searches = spark.createDataFrame([(i, "travel rules", ["HR"], None, t) for i, t in times.items()], SEARCH_SCHEMA)
    rows = history.retrieve_as_of_request(searches, build_index(chunks, scratch), edits).collect()
    seen = {}
    for r in sorted(rows, key=lambda r: r["rank"]):
        seen.setdefault((r["request_id"], r["commit_version"]), []).append(r["chunk_id"])
    assert seen == {(1, 0): ["c1", "c2"], (2, 0): ["c1", "c2"], (3, 2): ["c2"], (5, 6): ["c1"]}


def test_stale_since_starts_with_the_last_unbroken_spell(spark):
    trace = spark.createDataFrame([(1, "yes", ["HR"]), (2, "no", None), (3, None, ["HR"])], "request_id long, answer string, departments array<string>")
    hits = spark.createDataFrame([(i, 1, "c1", "a.txt") for i in (1, 2, 3)], "request_id long, rank int, chunk_id string, path string")
    edits = spark.createDataFrame(
        [
            edit("c1", "t", "Legal", "update_postimage", 1),
            edit("c1", "t", "HR", "update_postimage", 2),
            edit("c1", "t", None, "update_postimage", 3),
            edit("c1", "t", "Legal", "update_postimage", 4),
        ],
        EDIT_SCHEMA,
    )
    (row,) = reviews.stale_answers(trace, hits, edits).collect()
    assert tuple(row) == (1, "yes", ["c1"], 0, 1, day(3))


def test_answer_support_without_words_or_hits(spark):
    trace = spark.createDataFrame(
        [(1, "Red red car", None), (2, "...", None), (3, "red", None), (4, "red", "bad_json")],
        "request_id long, answer string, request_error string",
    )
    passages = spark.createDataFrame(
        [(1, 1, "a", "a RED bus"), (1, 2, "b", "the car"), (2, 1, "a", "red")],
        "request_id long, rank int, path string, chunked_text string",
    )
    got = {r[0]: tuple(r)[1:] for r in reviews.answer_support(trace, passages).collect()}
    assert got == {1: (2, 1.0, 0.5, 1, "a"), 2: (0, None, None, None, None), 3: (1, 0.0, 0.0, None, None)}

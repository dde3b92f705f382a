"""Comparison of two indexes' hits, on small made-up hits."""

from __future__ import annotations

from labelgate.operators.preview import compare_hits

HITS = "request_id long, rank int, chunk_id string, path string, score double"


def hits(spark, rows):
    return spark.createDataFrame([(request, rank, chunk, "p", 1.0) for request, chunks in rows.items() for rank, chunk in enumerate(chunks, 1)], HITS)


def test_every_old_hit_is_counted_once(spark):
    searches = spark.createDataFrame([(1, ["HR"]), (2, None), (3, ["HR"]), (4, ["HR"]), (5, ["HR"])], "request_id long, departments array<string>")
    old = hits(spark, {1: ["a", "gone", "moved", "d"], 2: ["a", "d"], 3: ["a", "d"], 4: ["gone"]})
    new = hits(spark, {1: ["f", "a", "e"], 2: ["a", "d"], 3: ["d", "a"], 5: ["e"]})
    labels = {"a": "HR", "moved": None, "d": "HR", "e": "HR", "f": "HR"}
    updated = spark.createDataFrame([(c, "p", label) for c, label in labels.items()], "chunk_id string, path string, departments string")
    found = {r[0]: tuple(r)[1:] for r in compare_hits(searches, old, new, updated).collect()}
    assert found == {
        1: (1, 1, 1, 1, ["f", "e"], True),
        3: (2, 0, 0, 0, [], True),
        4: (0, 1, 0, 0, [], True),
        5: (0, 0, 0, 0, ["e"], True),
    }

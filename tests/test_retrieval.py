"""Label-filtered retrieval on a small hand-made corpus, checked against a brute-force scorer."""

import hashlib
import math
from decimal import ROUND_HALF_UP, Decimal

import pytest
import regex
from pyspark.sql import functions as F

from labelgate.operators import retrieval
from labelgate.operators.index import build_index, embed_entries, index_entries
from labelgate.sources import index_store

TOKEN = regex.compile(r"[\p{L}\p{N}]+")


def vec(text):
    v = [0.0] * 256
    for t in TOKEN.findall(text.lower()):
        v[int(hashlib.md5(t.encode()).hexdigest()[:8], 16) % 256] += 1
    return v


def cos(a, b):
    na = math.sqrt(sum(x * x for x in a))
    nb = math.sqrt(sum(x * x for x in b))
    if na == 0 or nb == 0:
        return 0.0
    d = sum(x * y for x, y in zip(a, b))
    return float(Decimal(repr(d / (na * nb))).quantize(Decimal("0.000001"), ROUND_HALF_UP))


def brute_force(chunks, searches, k=5, deny=False):
    out = []
    for rid, question, depts, paths in searches:
        if depts is None and deny:
            continue
        q = vec(question)
        allowed = [
            c for c in chunks
            if (depts is None or (c[3] is not None and c[3] in depts)) and (paths is None or c[1] in paths)
        ]
        scored = sorted(((-cos(q, vec(c[2])), c[0], c[1]) for c in allowed))
        for rank, (neg, cid, path) in enumerate(scored[:k], start=1):
            out.append((rid, rank, cid, path, -neg if neg else 0.0))
    return sorted(out)


# Made-up corpus: several labels, a hot label, repeated texts, tricky labels.
CHUNKS = [
    ("f1", "fin/a.txt", "expense approval threshold for a team offsite is 1200", "Finance"),
    ("f2", "fin/a.txt", "quarterly budget review and expense policy", "Finance"),
    ("h1", "hr/b.txt", "vacation approval by the team lead", "HR"),
    ("h2", "hr/b.txt", "expense approval threshold offsite team team team", "HR"),
    ("l1", "legal/c.txt", "contract review threshold", "Legal"),
    ("s1", "x/same.txt", "shared text under two labels", "HR"),
    ("s1", "y/same.txt", "shared text under two labels", "Legal"),
    ("n1", "n/d.txt", "expense approval threshold team offsite null label", None),
    ("z1", "z/007.txt", "label zero zero seven", "007"),
    ("z2", "z/7.txt", "label seven", "7"),
    ("e1", "e/e.txt", "!!! ...", "Finance"),
] + [(f"o{i:02d}", f"ops/{i}.txt", f"operations shift {i} expense approval threshold", "Operations") for i in range(30)]

SEARCHES = [
    (1, "expense approval threshold for a team offsite", ["HR"], None),
    (2, "expense approval threshold for a team offsite", ["Finance", "HR"], None),
    (3, "expense approval threshold for a team offsite", None, None),
    (4, "expense approval threshold", [], None),
    (5, "expense approval threshold", ["hr"], None),
    (6, "shared text", ["HR"], None),
    (7, "label", ["007"], None),
    (8, "label", ["7"], None),
    (9, "???", ["Finance"], None),
    (10, "expense approval", ["Operations"], None),
    (11, "expense approval", ["Operations", "Operations"], ["ops/3.txt", "ops/4.txt", "nowhere"]),
    (12, "expense approval", None, ["n/d.txt"]),
]


@pytest.fixture(scope="module")
def corpus(spark):
    return spark.createDataFrame(CHUNKS, "chunk_id string, path string, chunked_text string, departments string")


@pytest.fixture(scope="module")
def searches(spark):
    return spark.createDataFrame(
        SEARCHES, "request_id long, question string, departments array<string>, paths array<string>"
    )


def rows(df):
    return sorted((r.request_id, r.rank, r.chunk_id, r.path, r.score) for r in df.collect())


@pytest.mark.parametrize("block_rows,max_queries", [(None, 8192), (1, 8192), (3, 2), (4096, 1)])
def test_retrieve_matches_brute_force(spark, corpus, searches, block_rows, max_queries):
    entries = embed_entries(index_entries(corpus))
    got = rows(retrieval.retrieve(searches, entries, 5, block_rows=block_rows, max_queries=max_queries))
    assert got == brute_force(CHUNKS, SEARCHES)


def test_deny_mode_drops_unconstrained(spark, corpus, searches):
    entries = embed_entries(index_entries(corpus))
    got = rows(retrieval.retrieve(searches, entries, 5, on_missing="deny", block_rows=2))
    assert got == brute_force(CHUNKS, SEARCHES, deny=True)
    assert not any(r[0] in (3, 12) for r in got)


def test_filter_before_top_k(spark, corpus, searches):
    entries = embed_entries(index_entries(corpus))
    got = retrieval.retrieve(searches, entries, 5).collect()
    by_req = {}
    for r in got:
        by_req.setdefault(r.request_id, []).append(r)
    labels = {(c[0], c[1]): c[3] for c in CHUNKS}
    assert {labels[(r.chunk_id, r.path)] for r in by_req[1]} == {"HR"}
    assert len(by_req[1]) == 3
    assert 4 not in by_req and 5 not in by_req
    seen6 = {(r.chunk_id, r.path) for r in by_req[6]}
    assert ("s1", "x/same.txt") in seen6 and ("s1", "y/same.txt") not in seen6
    assert [r.chunk_id for r in by_req[7]] == ["z1"]
    assert [r.chunk_id for r in by_req[8]] == ["z2"]
    assert {r.score for r in by_req[9]} == {0.0}
    assert [r.chunk_id for r in by_req[9]] == ["e1", "f1", "f2"]
    assert {r.path for r in by_req[11]} == {"ops/3.txt", "ops/4.txt"}
    assert [r.chunk_id for r in by_req[12]] == ["n1"]


def test_index_keeps_labels_exact_after_write(spark, corpus, scratch):
    idx = build_index(corpus, scratch)
    labels = sorted((r.departments or "<null>") for r in idx.select("departments").distinct().collect())
    assert "007" in labels and "7" in labels and "<null>" in labels
    assert idx.schema["departments"].dataType.simpleString() == "string"
    again = build_index(corpus.limit(1), scratch)
    assert again.count() == idx.count()
    assert index_store.read_commit(spark, scratch)["dim"] == 256


def test_nearest_vectors_brute_force(spark):
    import random

    rnd = random.Random(3)
    vecs = [(i, [rnd.uniform(-1, 1) for _ in range(8)], (None if i % 13 == 0 else i % 3)) for i in range(60)]
    df = spark.createDataFrame(vecs, "vec_id long, embedding array<float>, label int")
    got = sorted((r.vec_id, r.rank, r.neighbour_id, r.score) for r in retrieval.nearest_vectors(df, 5, block_rows=7).collect())
    import numpy as np

    f32 = {i: np.asarray(v, dtype=np.float32).astype(np.float64) for i, v, _ in vecs}
    expected = []
    for i, _, lab in vecs:
        if lab is None:
            continue
        cands = []
        for j, _, lab2 in vecs:
            if j != i and lab2 == lab:
                s = float(Decimal(repr(float(f32[i] @ f32[j]))).quantize(Decimal("0.000001"), ROUND_HALF_UP))
                cands.append((-s, j))
        for rank, (neg, j) in enumerate(sorted(cands)[:5], start=1):
            expected.append((i, rank, j, -neg if neg else 0.0))
    assert got == sorted(expected)


@pytest.mark.parametrize("block_rows,step", [(None, "MapInPandas"), (2, "FlatMapCoGroupsInPandas")])
def test_plan_has_no_cross_join(spark, corpus, searches, block_rows, step):
    entries = embed_entries(index_entries(corpus))
    plan = retrieval.retrieve(searches, entries, 5, block_rows=block_rows)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert step in plan


def test_few_requests_travel_to_the_label_folders_they_ask_for(spark, corpus, searches, scratch, monkeypatch):
    index = build_index(corpus, scratch)
    hits = retrieval.retrieve(searches, index, 5, on_missing="deny")
    plan = hits._jdf.queryExecution().executedPlan().toString()
    scan = next(line for line in plan.splitlines() if "FileScan" in line)
    assert "label_key" in scan.split("PartitionFilters:")[1].split("]")[0]
    exchanges = [line for line in plan.splitlines() if "Exchange" in line]
    assert len(exchanges) == 1 and "request_id" in exchanges[0]
    monkeypatch.setattr(retrieval, "MAX_CARRIED_QUERIES", 0)
    assert rows(retrieval.retrieve(searches, index, 5, on_missing="deny")) == rows(hits)


def test_routing_never_sends_the_requests_through_the_driver(spark):
    entries = spark.range(100000).selectExpr("concat('l', id % 50) AS label")
    asked = spark.range(1).selectExpr("id AS request_id", "array('l1') AS allowed")
    routed = retrieval.route_by_keys(asked, F.col("allowed"), retrieval.key_ranges(entries, F.col("label"), 100))
    plan = routed._jdf.queryExecution().executedPlan().toString()
    assert "BuildRight" in plan and "BuildLeft" not in plan


def test_a_large_index_has_few_blocks_to_send_each_request_to(spark):
    n = 4_000_000
    assert n / retrieval.choose_block_rows(spark.range(n)) < 200
    assert retrieval.choose_block_rows(spark.range(1000)) == retrieval.MIN_BLOCK_ROWS

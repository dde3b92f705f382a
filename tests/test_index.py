"""Index maintenance: change-feed compaction, sync equals rebuild, vector reuse and embedder checks."""

import datetime

import pytest
from pyspark.sql import functions as F

from labelgate.operators import index as ix
from labelgate.sources import index_store
from labelgate.sources.tables import CHUNK_EDIT_SCHEMA, CHUNK_SCHEMA

TS = datetime.datetime(2026, 1, 1)

# Made-up chunk table and change feed for the test.
BASE = [
    ("p/a", "alpha text one", "a1", "HR"),
    ("p/a", "alpha text two", "a2", "HR"),
    ("p/b", "beta text", "b1", "Finance"),
    ("p/b", "beta text", "b1", "Finance"),
    ("p/c", "gamma", "c1", None),
    ("p/d", "", "d1", "HR"),
    ("p/e", None, None, "HR"),
]

EDITS = [
    ("p/a", "alpha text one", "a1", "HR", "update_preimage", 2, TS),
    ("p/a", "alpha text one", "a1", "Legal", "update_postimage", 2, TS),
    ("p/b", "beta text", "b1", "Finance", "delete", 3, TS),
    ("p/b", "beta text v2", "b2", "Finance", "insert", 3, TS),
    ("p/b", "beta text v2", "b2", "Finance", "insert", 3, TS),
    ("p/f", "new doc", "f1", "Legal", "insert", 1, TS),
    ("p/f", "new doc", "f1", "Legal", "delete", 5, TS),
    ("p/f", "new doc", "f1", "Legal", "insert", 4, TS),
    (None, None, "zz", None, "delete", 2, TS),
    ("p/a", "alpha text two", "a2", "HR", "update_preimage", 6, TS),
    ("p/a", "alpha text two", "a2", None, "update_postimage", 6, TS),
]


@pytest.fixture(scope="module")
def base(spark):
    return spark.createDataFrame(BASE, CHUNK_SCHEMA)


@pytest.fixture(scope="module")
def edits(spark):
    return spark.createDataFrame(EDITS, CHUNK_EDIT_SCHEMA)


def snapshot(df):
    return sorted((r.chunk_id, r.path, r.chunked_text, r.departments) for r in df.select(*ix.ENTRY_COLUMNS).collect())


def test_entries_drop_unusable_rows(base):
    assert snapshot(ix.index_entries(base)) == [
        ("a1", "p/a", "alpha text one", "HR"),
        ("a2", "p/a", "alpha text two", "HR"),
        ("b1", "p/b", "beta text", "Finance"),
        ("c1", "p/c", "gamma", None),
    ]


def test_compaction_keeps_latest_version_per_key(edits):
    rows = {(r.chunk_id, r.path): r for r in ix.compact_change_feed(edits).collect()}
    assert rows[("f1", "p/f")].change_type == "delete" and rows[("f1", "p/f")].commit_version == 5
    assert rows[("a1", "p/a")].departments == "Legal"
    assert rows[("zz", None)].change_type == "delete"
    assert rows[("b2", "p/b")].change_type == "upsert"


def test_sync_equals_rebuild_and_reuses_vectors(spark, base, edits, scratch):
    ix.build_index(base, scratch)
    synced = ix.sync_index(scratch, edits)
    # The snapshot the made-up change feed should produce.
    final_snapshot = spark.createDataFrame(
        [
            ("p/a", "alpha text one", "a1", "Legal"),
            ("p/a", "alpha text two", "a2", None),
            ("p/b", "beta text v2", "b2", "Finance"),
            ("p/c", "gamma", "c1", None),
        ],
        CHUNK_SCHEMA,
    )
    assert snapshot(synced) == snapshot(ix.index_entries(final_snapshot))
    rebuilt = {r.chunk_id: list(r.embedding) for r in ix.embed_entries(ix.index_entries(final_snapshot)).collect()}
    assert {r.chunk_id: list(r.embedding) for r in synced.collect()} == rebuilt
    hr = synced.where(F.col("departments") == "HR").count()
    assert hr == 0
    assert index_store.current_version(spark, scratch) == 1
    assert snapshot(index_store.read_index(spark, scratch, 0)) == snapshot(ix.index_entries(base))


def test_arrival_order_does_not_matter(spark, edits):
    shuffled = spark.createDataFrame(list(reversed(EDITS)) + EDITS[:3], CHUNK_EDIT_SCHEMA)
    a = sorted(map(tuple, ix.compact_change_feed(edits).collect()))
    b = sorted(map(tuple, ix.compact_change_feed(shuffled).collect()))
    assert a == b


def test_as_of_version(spark, base, edits):
    at2 = ix.entries_at_version(ix.index_entries(base), edits, 2)
    assert ("a1", "p/a", "alpha text one", "Legal") in snapshot(at2)
    assert ("b1", "p/b", "beta text", "Finance") in snapshot(at2)
    assert ("f1", "p/f", "new doc", "Legal") in snapshot(at2)


def test_sync_refuses_other_embedder(spark, base, edits, scratch):
    ix.build_index(base, scratch)

    class Other(ix.LexicalEmbedder):
        name = "other"

    with pytest.raises(ValueError):
        ix.sync_index(scratch, edits, embedder=Other())


def test_relabel_log_and_revocations(spark, base, edits):
    log = sorted((r.chunk_id, r.old_label, r.new_label) for r in ix.relabel_log(edits).collect())
    assert log == [("a1", "HR", "Legal"), ("a2", "HR", None)]
    v0 = ix.index_entries(base)
    latest = ix.entries_at_version(v0, edits)
    revoked = sorted((r.departments, r.chunk_id, r.reason, r.new_label) for r in ix.revoked_access(v0, latest).collect())
    assert revoked == [("Finance", "b1", "deleted", None), ("HR", "a1", "relabelled", "Legal"), ("HR", "a2", "relabelled", None)]
    changes = sorted((r.chunk_id, r.change_type) for r in ix.chunk_changes(v0, latest).collect())
    assert changes == [("a1", "update"), ("a2", "update"), ("b1", "delete"), ("b2", "insert")]


def test_texts_to_embed(spark, base, edits):
    rows = {r.content_hash: r for r in ix.texts_to_embed(base, edits).collect()}
    import hashlib

    assert set(rows) == {hashlib.md5(b"beta text v2").hexdigest(), hashlib.md5(b"new doc").hexdigest()}
    assert rows[hashlib.md5(b"new doc").hexdigest()].first_version == 1


def test_embed_text_counts(spark, base):
    rows = ix.embed_text(base).collect()
    import hashlib

    by_hash = {}
    for r in rows:
        by_hash.setdefault(r.content_hash, {})[r.bucket] = r["count"]
    h = hashlib.md5(b"beta text").hexdigest()
    assert sum(by_hash[h].values()) == 2
    assert hashlib.md5(b"").hexdigest() not in by_hash

"""Corpus preparation, chunk-table checks and the CSV exchange format."""

import datetime

import pytest
from pyspark.sql import functions as F

from labelgate.operators import corpus
from labelgate.sources import chunk_files
from labelgate.sources.document_table import merge_documents
from labelgate.sources.tables import CHUNK_SCHEMA, DOC_FILE_SCHEMA, read_table

T0 = datetime.datetime(2026, 1, 1)
T1 = datetime.datetime(2026, 2, 1)


def words(n, sep=" "):
    return sep.join(f"w{i}" for i in range(n))


# Made-up document deliveries for the test.
DOCS = [
    (1, "d/1", "HR", "t", None, "en", T0),
    (2, "d/2", "HR", "t", "", "en", T0),
    (3, "d/3", "HR", "t", words(600), "en", T0),
    (4, "d/4", "Legal", "t", words(601), "en", T0),
    (5, "d/5", "Legal", "t", "  lead\tspace  w1\n\nw2  ", "en", T0),
    (6, "d/6", "Ops", "t", words(1500), "en", T0),
    (6, "d/6", "Ops2", "t", words(1500) + " extra", "en", T1),
    (6, "d/6", "Ops2", "t", words(1500) + " extra", "en", T1),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(DOCS, DOC_FILE_SCHEMA)


def test_upsert_keeps_latest_delivery(docs):
    rows = {r.doc_id: r for r in corpus.upsert_documents(docs).collect()}
    assert rows[6].departments == "Ops2" and rows[6].versions == 2
    assert rows[1].body is None and rows[2].body == ""


def test_window_counts_and_text(docs):
    chunks = corpus.chunk_documents(corpus.upsert_documents(docs)).collect()
    per_doc = {}
    for c in chunks:
        per_doc.setdefault(c.doc_id, []).append(c)
    assert 1 not in per_doc and 2 not in per_doc
    assert len(per_doc[3]) == 1 and per_doc[3][0].n_words == 600
    assert len(per_doc[4]) == 2
    assert sorted(c.n_words for c in per_doc[4]) == [141, 600]
    assert per_doc[5][0].chunked_text == "lead\tspace  w1\n\nw2  "
    d6 = sorted(per_doc[6], key=lambda c: c.chunk_seq)
    assert [c.chunk_seq for c in d6] == [0, 1, 2]
    assert [c.n_words for c in d6] == [600, 600, 581]
    first, second = d6[0].chunked_text.split(), d6[1].chunked_text.split()
    assert first[460:] == second[:140]


def test_prepare_corpus_position_keys(docs):
    import hashlib

    rows = corpus.prepare_corpus(docs).collect()
    for r in rows:
        assert r.chunk_id == hashlib.md5(f"{r.path}#{r.chunk_seq}".encode()).hexdigest()
        assert r.content_hash == hashlib.md5(r.chunked_text.encode()).hexdigest()


def test_refresh_document_chunks(docs):
    rows = sorted((r.doc_id, r.chunk_seq, r.change_type) for r in corpus.refresh_document_chunks(docs).collect())
    assert rows == [(6, 0, "update"), (6, 1, "update"), (6, 2, "update")]


# Made-up chunk rows with awkward text for the exchange format.
TRICKY = [
    ("p/1", 'semi;colon "quoted" back\\slash\ttab\nnew line  doubled  ', "id1", " HR"),
    ("p/2", "", "id2", "007"),
    ("p/3", None, None, "7"),
    ("p/4", "  edge spaces  ", "id4", None),
    ("p/5", "non-ASCII é é ﬁ Ｆ {context} %s", "id5", ""),
    ("p/5", "non-ASCII é é ﬁ Ｆ {context} %s", "id5", ""),
    ("p/6", "carriage\r\nreturn", "id6", "HR"),
]


def test_csv_round_trip(spark, scratch):
    df = spark.createDataFrame(TRICKY, CHUNK_SCHEMA)
    chunk_files.write_chunks_csv(df, scratch)
    back = chunk_files.read_chunks_csv(spark, scratch)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(TRICKY, key=str)
    header = spark.read.text(scratch).first().value
    assert header == "path;chunked_text;chunk_id;departments"


def test_versioned_chunk_table_records_changes(spark, scratch):
    df = spark.createDataFrame(TRICKY, CHUNK_SCHEMA)
    assert chunk_files.replace_chunk_table(df, scratch) == 0
    assert chunk_files.replace_chunk_table(df, scratch) == 1
    assert sorted(map(tuple, chunk_files.read_versioned_chunk_table(spark, scratch).collect()), key=str) == sorted(TRICKY, key=str)
    changes = spark.read.parquet(f"{scratch}/_changes/v000001")
    assert changes.count() == 0
    smaller = df.where(F.col("path") != "p/6")
    assert chunk_files.replace_chunk_table(smaller, scratch) == 2
    ch = spark.read.parquet(f"{scratch}/_changes/v000002").collect()
    assert [(r.path, r.change_type, r.n_rows) for r in ch] == [("p/6", "delete", 1)]


def test_validate_chunks(spark):
    import hashlib

    # Made-up chunk rows for the test.
    rows = TRICKY + [("p/7", "abc", hashlib.md5(b"abc").hexdigest(), "HR"), (None, "abc", "id1", "HR")]
    df = spark.createDataFrame(rows, CHUNK_SCHEMA)
    problems = {(r.path, r.problem) for r in corpus.validate_chunks(df).collect()}
    assert ("p/1", "label_space") in problems and ("p/1", "id_mismatch") in problems and ("p/1", "shared_id") in problems
    assert ("p/2", "empty_text") in problems
    assert ("p/3", "null_text") in problems and ("p/3", "null_id") in problems
    assert ("p/4", "null_label") in problems
    assert ("p/5", "repeated_row") in problems and ("p/5", "label_space") in problems
    assert (None, "null_path") in problems
    assert not any(p == "p/7" for p, _ in problems)


def test_content_key_collisions(spark):
    # Made-up chunk rows for the test.
    rows = [("a", "t", "k1", "HR"), ("b", "t", "k1", "Legal"), ("c", "u", "k2", "HR"), ("c", "u", "k2", "HR"), ("d", "v", "k3", None), ("e", "v", "k3", "HR")]
    got = {r.chunk_id: r for r in corpus.content_key_collisions(spark.createDataFrame(rows, CHUNK_SCHEMA)).collect()}
    assert set(got) == {"k1", "k3"}
    assert got["k1"].labels == ["HR", "Legal"] and got["k1"].cross_label
    assert got["k3"].has_null_label and got["k3"].cross_label and got["k3"].n_paths == 2


def test_attach_acl(spark):
    # Made-up chunks and document labels for the test.
    chunks = spark.createDataFrame([("d/1", 0, "a"), ("d/1", 1, "b"), ("d/2", 0, "c")], "path string, chunk_seq int, chunked_text string")
    labels = spark.createDataFrame([("d/1", "HR"), ("d/1", "HR")], "path string, departments string")
    got = sorted((r.path, r.chunk_seq, r.departments) for r in corpus.attach_acl(chunks, labels).collect())
    assert got == [("d/1", 0, "HR"), ("d/1", 1, "HR"), ("d/2", 0, None)]


def test_documents_table_is_merged_in_any_order_and_again(spark, data_root, scratch):
    deliveries = read_table(spark, f"{data_root}/sf0.01", "doc_files")
    newer = F.col("modified_at") > F.lit("2024-06-01").cast("timestamp_ntz")
    late = F.pmod(F.xxhash64("doc_id", "modified_at"), F.lit(2)) == 0
    for batch in (deliveries.where(newer | late), deliveries.where(~late), deliveries, deliveries.where(late)):
        table = merge_documents(batch, f"{scratch}/documents")
    whole = corpus.upsert_documents(deliveries)
    assert table.columns == whole.columns
    assert table.exceptAll(whole).isEmpty() and whole.exceptAll(table).isEmpty()

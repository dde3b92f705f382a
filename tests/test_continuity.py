"""Work that comes in parts, stops and starts again, or meets values that look like marks. All input is made up."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from labelgate.functions.text import label_form
from labelgate.operators import corpus, retrieval
from labelgate.operators import index as ix
from labelgate.operators.model_embedders import counting_embedder
from labelgate.sources import chunk_files, index_store, trace_store
from labelgate.sources.tables import CHUNK_EDIT_SCHEMA, CHUNK_SCHEMA

AT = datetime.datetime(2024, 1, 1)
CHUNKS = [("p/a", "travel rules apply", "a", "HR"), ("p/b", "budget of the team", "b", "Legal"), (None, "no path here", "c", "HR")]


def edit(path, text, key, label, kind, version):
    return (path, text, key, label, kind, version, AT)


FEED = [
    edit("p/a", None, "a", None, "delete", 2),
    edit("p/b", "budget of the team", "b", "HR", "update_postimage", 3),
    edit("p/b", "budget of the team", "b", "Sales", "update_postimage", 1),
    edit("p/n", "a new text", "n", "HR", "insert", 4),
]


@pytest.mark.parametrize("order", [(0, 1), (1, 0)])
def test_syncs_in_parts_equal_one_sync(spark, scratch, order):
    chunks = spark.createDataFrame(CHUNKS, CHUNK_SCHEMA)
    parts = [FEED[:2], FEED[2:]]
    ix.build_index(chunks, f"{scratch}/parts")
    for i in order:
        found = ix.sync_index(f"{scratch}/parts", spark.createDataFrame(parts[i], CHUNK_EDIT_SCHEMA))
    assert {(r.chunk_id, r.departments) for r in found.collect()} == {("b", "HR"), ("c", "HR"), ("n", "HR")}


def test_an_audit_publishes_nothing(spark, scratch):
    edits = spark.createDataFrame(FEED, CHUNK_EDIT_SCHEMA)
    ix.build_index(spark.createDataFrame(CHUNKS, CHUNK_SCHEMA), scratch)
    ix.sync_index(scratch, edits)
    assert {r.chunk_id for r in ix.index_as_of(scratch, edits, 1).collect()} == {"a", "b", "c"}
    assert index_store.current_version(spark, scratch) == 1


def test_a_second_sync_embeds_no_known_text(spark, scratch):
    class Refusing(ix.LexicalEmbedder):
        def vector(self, text):
            failed = F.raise_error(F.concat(F.lit("embedded again: "), text))
            return F.when(text.isNotNull(), failed.cast("void").cast("struct<embedding:array<float>,norm:double>"))

    edits = spark.createDataFrame(FEED, CHUNK_EDIT_SCHEMA)
    ix.build_index(spark.createDataFrame(CHUNKS, CHUNK_SCHEMA), scratch)
    ix.sync_index(scratch, edits)
    assert ix.sync_index(scratch, edits, Refusing()).count() == 3


@pytest.mark.parametrize("dim", [64, 512])
def test_questions_use_the_model_that_built_the_index(spark, scratch, dim):
    model = counting_embedder(dim)
    ix.build_index(spark.createDataFrame(CHUNKS, CHUNK_SCHEMA), scratch, model)
    rows = [(i, c[1], None, None) for i, c in enumerate(CHUNKS)]
    asked = spark.createDataFrame(rows, "request_id long, question string, departments array<string>, paths array<string>")
    best = retrieval.search_index(asked, scratch, 1, model).collect()
    assert {(r.request_id, r.chunk_id, r.score) for r in best} == {(0, "a", 1.0), (1, "b", 1.0), (2, "c", 1.0)}
    for other in (None, counting_embedder(32)):
        with pytest.raises(ValueError):
            retrieval.search_index(asked, scratch, 1, other)
    texts = retrieval.project_hits(retrieval.search_index(asked, scratch, 1, model), index_store.read_index(spark, scratch))
    assert {r.chunked_text for r in texts.collect()} == {c[1] for c in CHUNKS}


def test_csv_keeps_texts_that_look_like_null(spark, scratch):
    rows = [("p", text, "k", None) for text in ("\\N", "\\\\N", "\\", "", None, 'a "b"; c\nd')]
    chunk_files.write_chunks_csv(spark.createDataFrame(rows, CHUNK_SCHEMA), scratch)
    assert {tuple(r) for r in chunk_files.read_chunks_csv(spark, scratch).collect()} == set(rows)


def test_labels_compare_without_any_white_space_at_their_ends(spark):
    rows = spark.createDataFrame([("HR\t",), (" hr \n",), ("H R",)], "label string")
    assert [r[0] for r in rows.select(label_form(F.col("label"))).collect()] == ["hr", "hr", "h r"]


def test_documents_merged_in_batches_count_every_delivery(spark):
    day = lambda n: AT + datetime.timedelta(days=n)
    schema = "doc_id long, path string, departments string, title string, body string, lang string, modified_at timestamp_ntz"
    rows = [(1, "p", "HR", None, f"text {n}", "en", day(n)) for n in (2, 1, 3)]
    whole = corpus.upsert_documents(spark.createDataFrame(rows, schema)).collect()
    table = None
    for row in [*rows, rows[0]]:
        table = corpus.merge_documents(table, spark.createDataFrame([row], schema))
    assert table.drop("delivered").collect() == whole and whole[0].versions == 3 and whole[0].body == "text 3"


def test_the_latest_trace_batch_wins_beyond_nine(spark, scratch):
    schema = T.StructType(trace_store.TRACE_SCHEMA.fields[:-1])
    for batch in ("9", "10"):
        row = dict.fromkeys(schema.fieldNames()) | {"request_id": 1, "question": batch}
        trace_store.append_batch(spark.createDataFrame([row], schema), scratch, batch)
    assert trace_store.read_trace(spark, scratch).first().question == "10"

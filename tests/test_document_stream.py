"""The document stream reaches the same index whatever the order, number and fate of its batches."""

import uuid

import numpy as np
import pytest
from pyspark.sql import functions as F

from labelgate.operators.corpus import prepare_corpus
from labelgate.operators.index import BatchModelEmbedder
from labelgate.sources.tables import DOC_FILE_SCHEMA
from labelgate.streaming.documents import index_document_stream, load_documents, read_document_index

# Made-up deliveries: document 1 shrinks and changes its label, 2 loses its text, 3 comes once.
LONG = " ".join(f"word{i}" for i in range(1100))
ROWS = [
    (1, "a", "HR", "t", LONG, "en", "2026-01-01"),
    (1, "a", None, "t", "word0 short", "en", "2026-01-03"),
    (2, "b", "HR", "t", "some text", "en", "2026-01-01"),
    (2, "b", "HR", "t", None, "en", "2026-01-02"),
    (3, "c", "Legal", "t", "some text", "en", "2026-01-02"),
]
COLUMNS = ["chunk_id", "path", "chunked_text", "departments"]


def deliveries(spark, rows):
    names = [f.name for f in DOC_FILE_SCHEMA]
    df = spark.createDataFrame(rows, "doc_id long, path string, departments string, title string, body string, lang string, modified_at string")
    return df.withColumn("modified_at", F.col("modified_at").cast("timestamp_ntz")).select(names)


def stream(spark, folder):
    return spark.readStream.schema(DOC_FILE_SCHEMA).option("maxFilesPerTrigger", 1).parquet(folder)


def entries(df):
    return sorted(df.select(COLUMNS).collect(), key=str)


class OneTimeVectors(BatchModelEmbedder):
    """Gives every embedded text a vector of its own, so that vectors made anew are seen."""

    def __init__(self):
        super().__init__("one-time", 2, lambda: lambda texts: np.array([[uuid.uuid4().int % 10**6 + 1, i] for i in range(len(texts))]))


@pytest.mark.parametrize("order", [[0, 1, 2, 3, 4], [4, 3, 2, 1, 0], [1, 0, 1, 3, 2, 4, 0]])
def test_any_order_and_repeats_reach_the_prepared_corpus(spark, scratch, order):
    for i in order:
        deliveries(spark, [ROWS[i]]).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
    half = index_document_stream(stream(spark, f"{scratch}/in"), f"{scratch}/index", f"{scratch}/checkpoint")
    assert entries(half) == entries(prepare_corpus(deliveries(spark, ROWS)))
    later = (3, "c", "Legal", "t", LONG, "en", "2026-02-01")
    deliveries(spark, [later]).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
    again = index_document_stream(stream(spark, f"{scratch}/in"), f"{scratch}/index", f"{scratch}/checkpoint")
    assert entries(again) == entries(prepare_corpus(deliveries(spark, [*ROWS, later])))


def test_known_texts_keep_their_vectors(spark, scratch):
    load_documents(deliveries(spark, ROWS[2:3]), scratch, OneTimeVectors())
    first = read_document_index(spark, scratch).first()
    load_documents(deliveries(spark, ROWS[3:]), scratch, OneTimeVectors())
    second = read_document_index(spark, scratch).first()
    assert (first.path, second.path) == ("b", "c")
    assert first.embedding == second.embedding


def test_stopped_batch_is_not_seen_and_is_done_again(spark, scratch):
    load_documents(deliveries(spark, ROWS[:1]), scratch)
    before = entries(read_document_index(spark, scratch))
    # What a batch leaves when it stops after its chunks: rows of a load that no document names.
    left = spark.read.parquet(f"{scratch}/chunks").withColumn("load", F.lit("stopped")).withColumn("chunked_text", F.lit("half"))
    left.write.mode("append").parquet(f"{scratch}/chunks")
    assert entries(read_document_index(spark, scratch)) == before
    load_documents(deliveries(spark, ROWS[:2]), scratch)
    assert entries(read_document_index(spark, scratch)) == entries(prepare_corpus(deliveries(spark, ROWS[:2])))


def test_other_embedder_is_refused(spark, scratch):
    deliveries(spark, ROWS).write.parquet(f"{scratch}/in")
    index_document_stream(stream(spark, f"{scratch}/in"), f"{scratch}/index", f"{scratch}/checkpoint")
    with pytest.raises(ValueError, match="was built with"):
        index_document_stream(stream(spark, f"{scratch}/in"), f"{scratch}/index", f"{scratch}/checkpoint", OneTimeVectors())

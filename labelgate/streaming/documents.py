"""Keep a vector index in step with whole documents delivered as a stream.

The index is two growing tables: chunks with their vectors, and one row for each
accepted delivery of a document.  A batch first adds all its chunks under a new load id
and then the rows of its documents, which name that load.  Readers take the chunks that a
document's latest row names, so a document changes from one version to the next with
a single row.  A batch embeds only what it delivers; it also reads the keys of the whole store.

Deliveries not newer than what the index has of a document are left out before any
work is done on them.  That makes late, repeated and replayed deliveries harmless, and a
batch that was stopped half-way continues where it was.  Chunks of replaced versions
stay in storage, unread, where their vectors serve texts that come again.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelgate.operators.corpus import assign_chunk_ids, chunk_documents, upsert_documents
from labelgate.operators.index import ENTRY_COLUMNS, LexicalEmbedder, reuse_vectors
from labelgate.session import materialize, path_exists, read_text_file, write_text_file
from labelgate.sources.index_store import INDEX_SCHEMA, label_key

LOADED_DOCUMENTS = "doc_id long, modified_at timestamp_ntz, load string"


def _read(spark: SparkSession, path: str, schema) -> DataFrame:
    """A table of the index, empty before the first batch."""
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def _chunks(spark: SparkSession, root: str) -> DataFrame:
    return _read(spark, f"{root}/chunks", "doc_id long, load string, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in INDEX_SCHEMA))


def indexed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The current version of every delivered document and the load that holds its chunks."""
    rows = _read(spark, f"{root}/documents", LOADED_DOCUMENTS)
    return rows.groupBy("doc_id").agg(F.max(F.struct("modified_at", "load")).alias("m")).select("doc_id", "m.*")


def read_document_index(spark: SparkSession, root: str) -> DataFrame:
    """The index entries of all current documents, with the columns of any index."""
    current = indexed_documents(spark, root)  # listed before the chunks, which are written first
    return _chunks(spark, root).join(current, ["doc_id", "load"]).select(INDEX_SCHEMA.names)


def check_embedder(spark: SparkSession, root: str, embedder) -> None:
    """Record the embedder of a new index, and refuse another one later."""
    path, given = f"{root}/embedder.json", {"embedder": embedder.name, "dim": int(embedder.dim)}
    if not path_exists(spark, path):
        write_text_file(spark, path, json.dumps(given))
    elif (built := json.loads(read_text_file(spark, path))) != given:
        raise ValueError(f"index at {root} was built with {built}, not {given}")


def load_documents(deliveries: DataFrame, root: str, embedder=None) -> None:
    """Bring the index at ``root`` up to a batch of deliveries, embedding only texts that are new to it."""
    spark, load = deliveries.sparkSession, F.lit(uuid.uuid4().hex).alias("load")
    known = indexed_documents(spark, root).select("doc_id", F.col("modified_at").alias("known_at"))
    newer = F.col("known_at").isNull() | (F.col("modified_at") > F.col("known_at"))
    documents = materialize(upsert_documents(deliveries).join(known, "doc_id", "left").where(newer), "deliveries")
    chunks = materialize(assign_chunk_ids(chunk_documents(documents)), "chunks")
    texts = chunks.dropDuplicates(["content_hash"]).select(ENTRY_COLUMNS)
    stored = _chunks(spark, root).join(chunks, "content_hash", "left_semi")
    vectors = reuse_vectors(texts, stored, embedder).select("content_hash", "embedding", "norm")
    entries = chunks.join(vectors, "content_hash").withColumn("label_key", label_key(F.col("departments")))
    entries.select("doc_id", load, *INDEX_SCHEMA.names).write.mode("append").parquet(f"{root}/chunks")
    documents.select("doc_id", "modified_at", load).write.mode("append").parquet(f"{root}/documents")


def index_document_stream(source: DataFrame, root: str, checkpoint: str, embedder=None) -> DataFrame:
    """Run the stream of deliveries to the end of the available input and return the index."""
    spark, embedder = source.sparkSession, embedder or LexicalEmbedder()
    check_embedder(spark, root, embedder)
    query = (
        source.writeStream.foreachBatch(lambda batch, _: load_documents(batch, root, embedder))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_document_index(spark, root)

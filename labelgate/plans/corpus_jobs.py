"""Corpus jobs over a folder of tables: current documents, chunking and the prepared chunk table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from labelgate.operators import content_chunks, corpus
from labelgate.session import fresh_dir
from labelgate.sources import chunk_files, document_table
from labelgate.sources.tables import read_table

PREPARED_SCHEMA = T.StructType(
    [
        T.StructField("chunk_id", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("chunked_text", T.StringType()),
        T.StructField("departments", T.StringType()),
        T.StructField("chunk_seq", T.IntegerType()),
        T.StructField("content_hash", T.StringType()),
        T.StructField("doc_id", T.LongType()),
    ]
)


def upsert_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents table after merging the deliveries: the latest of each doc_id, and how many it had."""
    return document_table.merge_documents(read_table(spark, data_dir, "doc_files"), fresh_dir(spark, "documents"))


def chunk_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overlapping 600-word windows (140 words shared) of every current document."""
    return corpus.chunk_documents(corpus.upsert_documents(read_table(spark, data_dir, "doc_files")))


def prepare_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled chunk table from the document deliveries, written as a new chunk-table version.

    Documents that give no chunks or carry no label are written to a report
    beside the table.
    """
    deliveries = read_table(spark, data_dir, "doc_files")
    root = fresh_dir(spark, "corpus")
    corpus.document_problems(corpus.upsert_documents(deliveries)).write.mode("errorifexists").parquet(f"{root}/_problems")
    chunk_files.replace_chunk_table(corpus.prepare_corpus(deliveries), root, PREPARED_SCHEMA)
    return chunk_files.read_versioned_chunk_table(spark, root, schema=PREPARED_SCHEMA)


def refresh_document_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chunk changes between the first and the latest delivery of documents delivered again."""
    return corpus.refresh_document_chunks(read_table(spark, data_dir, "doc_files"))


def chunk_by_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chunks of every current document, cut where its content says, and which of them are new and must be embedded."""
    return content_chunks.chunk_by_content(read_table(spark, data_dir, "doc_files"))

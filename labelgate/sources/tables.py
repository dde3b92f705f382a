"""Explicit schemas and readers for the input tables.

Every table is read with a stated schema: nothing is inferred, so labels such
as ``007`` and ``7`` stay distinct strings and a file with an unexpected type
fails loudly instead of silently changing the meaning of a column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CHUNK_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("chunked_text", T.StringType()),
        T.StructField("chunk_id", T.StringType()),
        T.StructField("departments", T.StringType()),
    ]
)

CHUNK_EDIT_SCHEMA = T.StructType(
    CHUNK_SCHEMA.fields
    + [
        T.StructField("change_type", T.StringType()),
        T.StructField("commit_version", T.LongType()),
        T.StructField("commit_ts", T.TimestampNTZType()),
    ]
)

DOC_FILE_SCHEMA = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("departments", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("modified_at", T.TimestampNTZType()),
    ]
)

CHAT_REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("body", T.StringType()),
    ]
)

MODEL_REPLY_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("replied_at", T.TimestampNTZType()),
        T.StructField("latency_ms", T.IntegerType()),
    ]
)

RELEVANCE_MARK_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("chunk_id", T.StringType()),
        T.StructField("grade", T.IntegerType()),
        T.StructField("rater", T.StringType()),
        T.StructField("marked_at", T.TimestampNTZType()),
    ]
)

ACL_LABEL_SCHEMA = T.StructType(
    [
        T.StructField("label", T.StringType()),
        T.StructField("group_name", T.StringType()),
        T.StructField("retired", T.BooleanType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)

ACL_LABEL_EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("label", T.StringType()),
        T.StructField("action", T.StringType()),
        T.StructField("new_label", T.StringType()),
        T.StructField("changed_at", T.TimestampNTZType()),
    ]
)

DOCUMENT_SCHEMA = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("n_chars", T.LongType()),
    ]
)

CONVERSATION_SCHEMA = T.StructType(
    [
        T.StructField("conv_id", T.LongType()),
        T.StructField("turn", T.LongType()),
        T.StructField("role", T.StringType()),
        T.StructField("text", T.StringType()),
    ]
)

EMBEDDING_SCHEMA = T.StructType(
    [
        T.StructField("vec_id", T.LongType()),
        T.StructField("embedding", T.ArrayType(T.FloatType())),
        T.StructField("label", T.IntegerType()),
    ]
)

BENCHMARK_SCHEMA = T.StructType(
    [
        T.StructField("item_id", T.LongType()),
        T.StructField("text", T.StringType()),
    ]
)

SCHEMAS = {
    "chunk_rows": CHUNK_SCHEMA,
    "chunk_edits": CHUNK_EDIT_SCHEMA,
    "doc_files": DOC_FILE_SCHEMA,
    "chat_requests": CHAT_REQUEST_SCHEMA,
    "model_replies": MODEL_REPLY_SCHEMA,
    "relevance_marks": RELEVANCE_MARK_SCHEMA,
    "acl_labels": ACL_LABEL_SCHEMA,
    "acl_label_events": ACL_LABEL_EVENT_SCHEMA,
    "documents": DOCUMENT_SCHEMA,
    "conversations": CONVERSATION_SCHEMA,
    "embeddings": EMBEDDING_SCHEMA,
    "benchmark": BENCHMARK_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with the table's explicit schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int = 1000) -> DataFrame:
    """Read a table as a file stream with the table's schema, at most 1,000 files per micro-batch by default.

    A table stored as a folder of files is streamed from that folder; a table
    stored as a single file is streamed from its folder with a file-name filter.
    """
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)

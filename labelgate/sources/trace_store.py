"""Append-only trace table with idempotent batch appends.

Each batch lands in its own folder ``<root>/batch=<id>``.  Appending a batch
whose folder is already complete writes nothing, so a retried or repeated
append never duplicates rows; readers keep one row per request_id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from labelgate.session import path_exists

TRACE_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("question", T.StringType()),
        T.StructField("departments", T.ArrayType(T.StringType())),
        T.StructField("paths", T.ArrayType(T.StringType())),
        T.StructField("hit_ids", T.ArrayType(T.StringType())),
        T.StructField("scores", T.ArrayType(T.DoubleType())),
        T.StructField("answer", T.StringType()),
        T.StructField("reply_error", T.StringType()),
        T.StructField("request_error", T.StringType()),
        T.StructField("batch", T.StringType()),
    ]
)


def append_batch(trace: DataFrame, root: str, batch_id: str) -> bool:
    """Append one batch of trace rows; returns False when that batch was already appended."""
    target = f"{root}/batch={batch_id}"
    if path_exists(trace.sparkSession, f"{target}/_SUCCESS"):
        return False
    trace.write.mode("append").parquet(target)
    return True


def read_trace(spark: SparkSession, root: str) -> DataFrame:
    """The trace table, one row per request_id (the latest batch wins)."""
    rows = spark.read.schema(TRACE_SCHEMA).parquet(root)
    w = Window.partitionBy("request_id").orderBy(F.length("batch").desc(), F.desc("batch"))  # 9 comes before 10
    return rows.withColumn("_n", F.row_number().over(w)).where(F.col("_n") == 1).drop("_n", "batch")

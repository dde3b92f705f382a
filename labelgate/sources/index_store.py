"""Storage of the vector index: versioned Parquet folders partitioned by label.

Layout below an index root::

    <root>/v000000/label_key=<md5 of label>/part-*.parquet   entries of version 0
    <root>/v000003/...                                       a later sync
    <root>/_commits/v000003.json                             version, embedder, dim

A version becomes visible only when its commit record has been written after
its data, so readers never see a partial sync.  The label itself is stored as a
regular column; the partition value is the MD5 of the label, which keeps labels
such as ``''``, ``' HR'``, ``007`` and ``7`` exact and still lets a label filter
skip whole folders (null labels go to the default partition).
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from labelgate.session import list_dir_names, path_exists, read_text_file, write_text_file

INDEX_COLUMNS = ["chunk_id", "path", "chunked_text", "departments", "content_hash", "embedding", "norm"]

INDEX_SCHEMA = T.StructType(
    [
        T.StructField("chunk_id", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("chunked_text", T.StringType()),
        T.StructField("departments", T.StringType()),
        T.StructField("content_hash", T.StringType()),
        T.StructField("embedding", T.ArrayType(T.FloatType())),
        T.StructField("norm", T.DoubleType()),
        T.StructField("label_key", T.StringType()),
    ]
)

def label_key(label) -> F.Column:
    """Partition value of a label: its MD5, null for a null label."""
    return F.md5(label)


def _version_dir(root: str, version: int) -> str:
    return f"{root}/v{version:06d}"


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    names = list_dir_names(spark, f"{root}/_commits")
    return sorted(int(n[1:-5]) for n in names if n.startswith("v") and n.endswith(".json"))


def current_version(spark: SparkSession, root: str) -> int | None:
    versions = committed_versions(spark, root)
    return versions[-1] if versions else None


def index_exists(spark: SparkSession, root: str) -> bool:
    return current_version(spark, root) is not None


def read_commit(spark: SparkSession, root: str, version: int | None = None) -> dict:
    version = current_version(spark, root) if version is None else version
    return json.loads(read_text_file(spark, f"{root}/_commits/v{version:06d}.json"))


ROWS_PER_FILE = 20000


def write_version(
    entries: DataFrame,
    root: str,
    version: int,
    embedder: str,
    dim: int,
    source_version: int = 0,
    partitions: int | None = None,
    rows_per_file: int = ROWS_PER_FILE,
) -> None:
    """Write one index version, then its commit record.

    Each label is cut into ceil(entries / rows_per_file) hash buckets and rows
    are shuffled by (label, bucket), so a hot label is written by many tasks
    while every task writes few label folders.  The per-label counts come from
    a pass over the label column only; the embedded rows are computed once.
    """
    spark = entries.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    data = entries.select(*INDEX_COLUMNS).withColumn("label_key", label_key(F.col("departments")))
    counts = data.groupBy("label_key").agg(F.count(F.lit(1)).alias("_n")).select(
        F.col("label_key").alias("_lk"), F.ceil(F.col("_n") / F.lit(rows_per_file)).cast("int").alias("_nb")
    )
    bucketed = data.join(counts, data["label_key"].eqNullSafe(counts["_lk"])).withColumn(
        "_bucket", F.pmod(F.xxhash64("chunk_id", "path"), F.col("_nb"))
    )
    (
        bucketed.repartition(n, "label_key", "_bucket")
        .drop("_lk", "_nb", "_bucket")
        .write.mode("errorifexists")
        .partitionBy("label_key")
        .parquet(_version_dir(root, version))
    )
    record = {"version": version, "embedder": embedder, "dim": dim, "source_version": source_version}
    write_text_file(spark, f"{root}/_commits/v{version:06d}.json", json.dumps(record))


CHANGE_SCHEMA = "chunk_id string, path string, chunked_text string, departments string, change_type string, commit_version long"


def write_changes(changes: DataFrame, root: str, version: int) -> DataFrame:
    """Store the last change of every key applied up to an index version, and read it back.

    Each attempt writes a folder of its own, which counts once the version is committed.
    """
    spark = changes.sparkSession
    path = f"{root}/_changes/v{version:06d}-{uuid.uuid4().hex[:8]}"
    changes.write.mode("errorifexists").parquet(path)
    return spark.read.schema(CHANGE_SCHEMA).parquet(path)


def read_changes(spark: SparkSession, root: str, version: int) -> DataFrame:
    """The last change of every key applied up to a committed version."""
    names = [n for n in list_dir_names(spark, f"{root}/_changes") if n.startswith(f"v{version:06d}-")]
    done = [n for n in names if path_exists(spark, f"{root}/_changes/{n}/_SUCCESS")]
    return spark.read.schema(CHANGE_SCHEMA).parquet(*(f"{root}/_changes/{n}" for n in done))


def read_index(spark: SparkSession, root: str, version: int | None = None) -> DataFrame:
    """Entries of the current (or a given) committed version, with the explicit index schema."""
    version = current_version(spark, root) if version is None else version
    if version is None:
        raise FileNotFoundError(f"no committed index at {root}")
    return spark.read.schema(INDEX_SCHEMA).parquet(_version_dir(root, version))

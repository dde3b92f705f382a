"""Snapshots of the chunk table that can be compared without reading them whole.

A snapshot is stored in folders by label and key range, beside a small table with a digest of
every folder's rows.  Digests of a label, and of the whole snapshot, follow from those below
them.  Two snapshots are compared from the top: equal labels are left out, then equal
ranges, and only folders whose rows differ are read.  A full comparison reads and joins both
tables; here the cost follows the changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RANGES = 8
COLUMNS = ["chunk_id", "path", "chunked_text", "departments"]
SCHEMA = "chunk_id string, path string, chunked_text string, departments string, label_key string, span int"
LEVELS = (["label_key"], ["label_key", "span"])


def write_snapshot(entries: DataFrame, path: str, ranges: int = RANGES) -> None:
    """Store entries (unique by chunk_id and path) with the digests of their folders.

    Snapshots to compare must have the same number of ``ranges`` for each label.  More of them
    cut a large label finer; their number does not depend on the number of rows.
    """
    spark = entries.sparkSession
    label = F.coalesce(F.md5("departments"), F.lit("none"))
    placed = entries.select(*COLUMNS, label.alias("label_key"), F.pmod(F.xxhash64("chunk_id", "path"), F.lit(ranges)).cast("int").alias("span"))
    folders = placed.repartition("label_key", "span").write.partitionBy("label_key", "span")
    folders.mode("errorifexists").parquet(f"{path}/rows")
    rows = spark.read.schema(SCHEMA).parquet(f"{path}/rows")
    nulls = [F.col(c).isNull() for c in COLUMNS]  # a hash alone skips nulls, whatever column they are in
    marks = [F.bit_xor(F.xxhash64(F.lit(seed), *COLUMNS, *nulls)).alias(f"mark{seed}") for seed in (0, 1)]
    rows.groupBy("label_key", "span").agg(F.count("*").alias("n"), *marks).write.mode("errorifexists").parquet(f"{path}/digests")


def differing_ranges(old: DataFrame, new: DataFrame) -> DataFrame:
    """The label and key ranges whose digests differ, of two tables of digests."""
    for level in LEVELS:
        sums = [F.sum("n").alias("n"), F.bit_xor("mark0").alias("mark0"), F.bit_xor("mark1").alias("mark1")]
        a, b = (side.groupBy(*level).agg(*sums) for side in (old, new))
        differing = a.exceptAll(b).unionByName(b.exceptAll(a)).select(*level).distinct()
        old, new = (side.join(differing, level, "left_semi") for side in (old, new))
    return differing


def read_ranges(spark: SparkSession, path: str, digests: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows of some ranges of a snapshot; no other folder is opened."""
    found = digests.join(wanted, LEVELS[-1], "left_semi").select("label_key", "span").collect()  # folders, not rows
    folders = [f"{path}/rows/label_key={r['label_key']}/span={r['span']}" for r in found]
    if not folders:
        return spark.createDataFrame([], SCHEMA).select(*COLUMNS)
    return spark.read.schema(SCHEMA).option("basePath", f"{path}/rows").parquet(*folders).select(*COLUMNS)


def differing_rows(spark: SparkSession, old: str, new: str) -> tuple[DataFrame, DataFrame]:
    """Two snapshots' rows without the ranges that are equal in both."""
    digests = [spark.read.parquet(f"{path}/digests") for path in (old, new)]
    ranges = differing_ranges(*digests)
    return tuple(read_ranges(spark, path, d, ranges) for path, d in zip((old, new), digests, strict=True))

"""Cut a corpus into shards that all have the corpus's mixture of sources.

Rows are shuffled within their source by a seeded hash and ranked there; a row's
fractional rank, (rank - 1/2) / rows of the source, places it evenly among the other
sources.  In that order the corpus is cut into shards whose row counts differ by one
at most, and each shard holds its share of every source.

Ranks come from counts per bucket and a rank inside the bucket, so no source, however
large, is sorted by one task.  A null source is a source of its own; a null text has
size 1 and the CRC-32 of an empty text.  Equal rows are told apart only by their place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labelgate.session import materialize


def ranked(rows: DataFrame, group: list[str], position: Column, order: list[str], buckets: int, name: str) -> DataFrame:
    """Number the rows of each group from 0 by ``position`` (from 0 up to 1) and then ``order``.

    The rows of a group are spread over ``buckets`` by their position, each ranked on
    its own behind the rows of the earlier ones.
    """
    keys = [*group, "_bucket"]
    rows = rows.withColumn("_bucket", F.least(F.floor(position * buckets), F.lit(buckets - 1)).cast("int"))
    counts = rows.groupBy(*keys).agg(F.count("*").alias("_rows"))
    before = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(*keys, F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    inside = F.row_number().over(Window.partitionBy(*keys).orderBy(*order)) - 1
    at = rows.withColumn("_inside", inside).alias("r").join(
        starts.alias("s"), [F.col(f"r.{k}").eqNullSafe(F.col(f"s.{k}")) for k in keys]
    )
    return at.select("r.*", (F.col("_start") + F.col("_inside")).alias(name)).drop("_bucket", "_inside")


def interleave(docs: DataFrame, shards: int = 16, seed: int = 17, bucket_rows: int = 5_000) -> DataFrame:
    """Assign every row a shard and a slot, both from 0.

    Returns doc_id, source, size (UTF-8 bytes of the text plus 1), text_crc32, shard and slot.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    facts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        "source",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
    )
    draw = F.xxhash64(F.lit(seed), "doc_id", "text_crc32")
    rows = materialize(facts.withColumn("draw", draw), "shard-rows")
    total = rows.count()
    buckets = total // bucket_rows + 1
    ties = ["draw", "doc_id", "text_crc32", "size"]
    sizes = rows.groupBy("source").agg(F.count("*").alias("source_rows"))
    by_source = ranked(rows, ["source"], F.col("draw") / 2.0**64 + 0.5, ties, buckets, "rank").alias("r")
    mixed = by_source.join(sizes.alias("s"), F.col("r.source").eqNullSafe(F.col("s.source"))).select(
        "r.*", ((F.col("rank") + 0.5) / F.col("source_rows")).alias("fraction")
    )
    placed = ranked(mixed.withColumn("all", F.lit(0)), ["all"], F.col("fraction"), ["fraction", "source", *ties], buckets, "place")
    shard = F.expr(f"cast(place * {shards} div {max(total, 1)} as int)")
    first = F.expr(f"(shard * {total}L + {shards - 1}) div {shards}")
    return placed.withColumn("shard", shard).select(
        "doc_id", "source", "size", "text_crc32", "shard", (F.col("place") - first).alias("slot")
    )

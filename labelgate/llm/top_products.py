"""Exact search for the largest inner products, over vectors grouped by length.

Vectors are grouped into buckets of similar length.  A query first meets the bucket of
the longest vectors, which gives it a score to beat.  That score, divided by the
query's length and the bucket's greatest length, is the cosine a vector of the bucket
needs at least: above 1 the bucket is skipped, when high the vectors are narrowed by
the query's largest coordinates, and otherwise by their length.  What is left is
verified by its exact integer product, so nothing is lost.

Vectors that are null, or hold a null or a component that is not finite, take no part,
nor do rows without an id.  Vectors that lack components count as zero there.  Each
repeated row is a candidate of its own, except for queries with its id.  Of query rows
that repeat an id only the one with the smallest vector asks, compared component by
component.  Equal scores go by smaller id.  Products must fit a signed 64-bit integer.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labelgate.session import materialize

FOCUS = 3  # coordinates that narrow a bucket
HIGH_COSINE = 0.6  # from here on coordinates narrow better than length
FOUND_SCHEMA = "query_id long, vec_id long, score long"


def integer_vectors(rows: DataFrame, scale: int = 1024) -> DataFrame:
    """vec_id, floor(scale * x) for each component x, and the resulting vector's length."""
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    square = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    kept = rows.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()).where(sound)
    return kept.select(F.col("vec_id").cast("long").alias("vec_id"), whole.alias("vector")).withColumn("length", F.sqrt(square))


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width), "int64")
    for row, v in zip(out, vectors, strict=True):
        row[: len(v)] = v
    return out


def search_bucket(queries: pd.DataFrame, vectors: pd.DataFrame, k: int) -> pd.DataFrame:
    """Each query's k best vectors of one bucket among those that reach its score to beat (``least``)."""
    width = max(map(len, [*queries["vector"], *vectors["vector"]]), default=0)
    vectors = vectors.sort_values("length", ascending=False)
    ids, lengths, all_v = vectors["vec_id"].to_numpy(), vectors["length"].to_numpy(), _matrix(vectors["vector"], width)
    unit = all_v / np.maximum(lengths, 1e-300)[:, None]
    all_q = _matrix(queries["vector"], width)
    found = []
    for query_id, length, least, q in zip(queries["vec_id"], queries["length"], queries["least"], all_q, strict=True):
        some = slice(None)
        if least > 0 and length > 0:
            cosine = least / length / lengths[0] if lengths[0] else 2.0
            if cosine > 1 + 1e-9:
                continue
            if cosine < HIGH_COSINE:
                some = slice(0, np.searchsorted(-lengths, -least / length * (1 - 1e-9), "right"))
            else:
                near, cosine = np.ones(len(ids), bool), min(cosine, 1.0)
                for f in np.argsort(-np.abs(q))[:FOCUS]:
                    x = q[f] / length
                    reach = np.sqrt(max(0.0, (1 - cosine**2) * (1 - x * x)))
                    low = x * cosine - reach if x > -cosine else -1.0
                    high = x * cosine + reach if x < cosine else 1.0
                    near &= (unit[:, f] >= low - 1e-6) & (unit[:, f] <= high + 1e-6)
                some = np.flatnonzero(near)
        scores, at = all_v[some] @ q, ids[some]
        keep = (scores >= least) & (at != query_id)
        scores, at = scores[keep], at[keep]
        if len(at) > k:
            keep = scores >= np.partition(scores, -k)[-k]
            scores, at = scores[keep], at[keep]
        best = np.lexsort((at, -scores))[:k]
        found.append(pd.DataFrame({"query_id": query_id, "vec_id": at[best], "score": scores[best]}))
    return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")


def top_products(rows: DataFrame, is_query: Column, k: int = 10, bucket_rows: int = 8192, block_queries: int = 8192) -> DataFrame:
    """query_id, rank from 1, vec_id and score of every query's ``k`` best other vectors."""
    spark = rows.sparkSession
    step = F.floor(F.log2(F.greatest("length", F.lit(1.0))) * 16).cast("int")  # lengths differ by 4 % at most
    vectors = materialize(integer_vectors(rows).withColumn("step", step), "integer-vectors")

    # At most some thousand steps exist between the smallest and largest double.
    steps = vectors.groupBy("step").agg(F.count("*").alias("n"), F.max("length").alias("longest")).orderBy(F.desc("step")).collect()
    layout, longest, ends, first, open_rows = [], [], [], 0, 0
    for s in steps:  # longest first: short steps share a bucket, large ones are split
        if not longest or open_rows + s["n"] > bucket_rows:
            first = ends[-1] if ends else 0
            longest.append(s["longest"])
            ends.append(first)
            open_rows = 0
        open_rows += s["n"]
        ends[-1] = first + -(-open_rows // bucket_rows)
        layout.append((s["step"], first, ends[-1] - first))
    if not layout:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    where = F.broadcast(spark.createDataFrame(layout, "step int, first int, parts int"))
    placed = vectors.join(where, "step").withColumn("bucket", F.col("first") + F.pmod(F.xxhash64("vec_id"), "parts").cast("int"))

    asking = vectors.where(is_query).groupBy("vec_id").agg(F.min(F.struct("vector", "length")).alias("row"))
    queries = materialize(asking.select("vec_id", "row.vector", "row.length"), "query-vectors")
    blocks = queries.count() // block_queries + 1
    queries = queries.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
    every_block = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block")

    def search(asked: DataFrame, buckets: DataFrame) -> DataFrame:
        to_blocks = buckets.select(*(F.col(c).alias(c) for c in ("bucket", "vec_id", "vector", "length")), every_block)
        return (
            asked.groupBy("bucket", "block")
            .cogroup(to_blocks.groupBy("bucket", "block"))
            .applyInPandas(lambda q, v: search_bucket(q, v, k), FOUND_SCHEMA)
        )

    lowest = F.lit(-(2.0**63))
    head = materialize(search(queries.select("*", F.lit(0).alias("bucket"), lowest.alias("least")), placed.where("bucket = 0")), "longest-products")
    to_beat = head.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score").cast("double")).alias("least"))
    reached = F.array(*(F.struct(F.lit(m).alias("longest"), F.lit(e).alias("end")) for m, e in zip(longest, ends, strict=True)))
    bound = F.aggregate(
        reached, F.lit(0), lambda last, b: F.when(b["longest"] * F.col("length") * (1 + 1e-9) >= F.col("least"), b["end"]).otherwise(last)
    )
    asked = (
        queries.join(to_beat, queries["vec_id"] == to_beat["query_id"], "left")
        .withColumn("least", F.coalesce("least", lowest))
        .withColumn("last", bound - 1)
        .where("last >= 1")
        .select("vec_id", "vector", "length", "block", "least", F.explode(F.sequence(F.lit(1), "last")).alias("bucket"))
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = head.unionByName(search(asked, placed.where("bucket > 0")))
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

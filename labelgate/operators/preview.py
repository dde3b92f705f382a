"""What an updated index would change for requests, before it goes live."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def compare_hits(searches: DataFrame, old: DataFrame, new: DataFrame, updated: DataFrame) -> DataFrame:
    """Requests whose hits or their order differ between two indexes, and what became of the old hits.

    old, new: hits as from ``retrieval.retrieve``; updated: the entries that gave ``new``.  An
    old hit is kept, deleted (its entry is gone), barred (the request may no longer see it)
    or outranked.  ``new_ids`` lists the hits that come in, best first.
    """
    none = F.lit(None).cast("int")
    key = ["request_id", "chunk_id", "path"]
    both = old.select(*key, F.col("rank").alias("was"), none.alias("now")).unionByName(new.select(*key, none.alias("was"), F.col("rank").alias("now")))
    hits = both.groupBy(*key).agg(F.max("was").alias("was"), F.max("now").alias("now")).alias("h")
    entries = updated.select("chunk_id", "path", F.col("departments").alias("label"), F.lit(True).alias("exists")).alias("e")
    same = (F.col("h.chunk_id") == F.col("e.chunk_id")) & F.col("h.path").eqNullSafe(F.col("e.path"))
    known = hits.join(entries, same, "left").select("h.*", "label", "exists").join(searches.select("request_id", "departments"), "request_id")
    allowed = F.col("departments").isNull() | F.coalesce(F.array_contains("departments", F.col("label")), F.lit(False))
    fate = F.when(F.col("now").isNotNull(), "kept").when(F.col("exists").isNull(), "deleted").when(~allowed, "barred").otherwise("outranked")

    def ranked(rank: str):
        """The hits that have this rank, in its order."""
        return F.array_sort(F.collect_list(F.when(F.col(rank).isNotNull(), F.struct(F.col(rank).alias("rank"), "chunk_id", "path", F.col("was").isNull().alias("new")))))

    counts = [F.count_if(F.col("was").isNotNull() & (fate == name)).cast("int").alias(f"n_{name}") for name in ("kept", "deleted", "barred", "outranked")]
    found = known.groupBy("request_id").agg(*counts, ranked("was").alias("before"), ranked("now").alias("after"))
    place = lambda hit: F.struct(hit["chunk_id"], hit["path"])
    before, after = F.transform("before", place), F.transform("after", place)
    return found.where(before != after).select(
        "request_id", "n_kept", "n_deleted", "n_barred", "n_outranked",
        F.transform(F.filter("after", lambda hit: hit["new"]), lambda hit: hit["chunk_id"]).alias("new_ids"),
        (~F.get(before, F.lit(0)).eqNullSafe(F.get(after, F.lit(0)))).alias("top_changed"),
    )

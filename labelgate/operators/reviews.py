"""Reviews of answers already given: how well passages back them, and which rest on withdrawn chunks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labelgate.functions.text import tokens
from labelgate.operators.history import key_states


def distinct_words(text: str):
    return F.array_distinct(F.coalesce(tokens(F.col(text)), F.array().cast("array<string>")))


def answer_support(trace: DataFrame, passages: DataFrame) -> DataFrame:
    """Share of each answer's distinct words found in its hits, and the hit that holds most of them.

    trace: request_id, answer, request_error.  passages: request_id, rank, path, chunked_text.
    An answer without hits has support 0; one without words has n_words 0 and nulls.
    """
    answers = trace.where(F.col("answer").isNotNull() & F.col("request_error").isNull()).select(
        "request_id", distinct_words("answer").alias("words")
    )
    hits = passages.select("request_id", "rank", "path", distinct_words("chunked_text").alias("hit_words"))
    found = answers.join(hits, "request_id", "left").withColumn("found", F.array_intersect("words", "hit_words"))
    best = F.struct(F.size("found").alias("n"), (-F.col("rank")).alias("order"), "rank", "path")
    g = found.groupBy("request_id").agg(
        F.max(F.size("words")).alias("n_words"),
        F.size(F.array_distinct(F.flatten(F.collect_list("found")))).alias("n_found"),
        F.max(F.when(F.col("rank").isNotNull(), best)).alias("best"),
    )
    worded = F.col("n_words") > 0
    return g.select(
        "request_id",
        "n_words",
        F.when(worded, F.col("n_found") / F.col("n_words")).alias("support"),
        F.when(worded, F.coalesce("best.n", F.lit(0)) / F.col("n_words")).alias("best_support"),
        F.when(worded, F.col("best.rank")).alias("best_rank"),
        F.when(worded, F.col("best.path")).alias("best_path"),
    )


def stale_answers(trace: DataFrame, hits: DataFrame, edits: DataFrame) -> DataFrame:
    """Answers with a hit that has since been deleted, or relabelled to a label their request may not see.

    trace: request_id, answer, departments.  A hit counts by its state after the last
    change; ``stale_since`` is when the earliest of an answer's stale hits became so for good.
    """
    served = hits.join(trace.where(F.col("answer").isNotNull()).select("request_id", "answer", "departments"), "request_id")
    s = key_states(edits).withColumnRenamed("departments", "label").alias("s")
    same = (F.col("h.chunk_id") == F.col("s.chunk_id")) & F.col("h.path").eqNullSafe(F.col("s.path"))
    allowed = F.col("departments").isNull() | F.coalesce(F.array_contains("departments", F.col("label")), F.lit(False))
    states = served.alias("h").join(s, same).select(
        "request_id", "answer", "rank", "h.chunk_id", "commit_version", "commit_ts", "present", (F.col("present") & allowed).alias("fine")
    )
    last_fine = F.max(F.when(F.col("fine"), F.col("commit_version"))).over(Window.partitionBy("request_id", "rank"))
    stale = (
        states.withColumn("last_fine", last_fine)
        .where(F.col("last_fine").isNull() | (F.col("commit_version") > F.col("last_fine")))
        .groupBy("request_id", "rank", "chunk_id")
        .agg(
            F.any_value("answer").alias("answer"),
            F.min_by("commit_ts", "commit_version").alias("since"),
            F.max_by("present", "commit_version").alias("present"),
        )
    )
    return stale.groupBy("request_id").agg(
        F.any_value("answer").alias("answer"),
        F.transform(F.array_sort(F.collect_list(F.struct("rank", "chunk_id"))), lambda x: x["chunk_id"]).alias("stale_ids"),
        F.count_if(~F.col("present")).cast("int").alias("n_deleted"),
        F.count_if("present").cast("int").alias("n_relabelled"),
        F.min("since").alias("stale_since"),
    )

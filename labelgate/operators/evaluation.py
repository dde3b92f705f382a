"""Evaluation and audits of served retrieval: relevance metrics, leaks, traces and label reach.

All metrics are joins and aggregations over hits (at most k rows per request),
relevance marks and index entries.  Per-request lists are bounded by k, and the
ideal ranking of a request's grades takes its five best with a limited window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

K = 5


def relevant_pairs(marks: DataFrame) -> DataFrame:
    """(request_id, chunk_id) pairs with at least one non-null grade of 1 or more."""
    return marks.where(F.col("grade") >= 1).select("request_id", "chunk_id").distinct()


def judged_requests(searches: DataFrame, marks: DataFrame) -> DataFrame:
    """Valid requests with at least one relevance mark."""
    return searches.select("request_id").join(marks.select("request_id").distinct(), "request_id", "left_semi")


def evaluate_retrieval(searches: DataFrame, hits: DataFrame, marks: DataFrame, k: int = K) -> DataFrame:
    """Precision and recall at k per judged request."""
    judged = judged_requests(searches, marks)
    rel = relevant_pairs(marks)
    n_rel = rel.groupBy("request_id").agg(F.count(F.lit(1)).cast("int").alias("n_relevant"))
    hit_rel = (
        hits.join(rel.withColumn("is_rel", F.lit(1)), ["request_id", "chunk_id"])
        .groupBy("request_id")
        .agg(F.count(F.lit(1)).cast("int").alias("hits_relevant"))
    )
    j = judged.join(n_rel, "request_id", "left").join(hit_rel, "request_id", "left")
    n = F.coalesce(F.col("n_relevant"), F.lit(0))
    h = F.coalesce(F.col("hits_relevant"), F.lit(0))
    return j.select(
        "request_id",
        n.cast("int").alias("n_relevant"),
        h.cast("int").alias("hits_relevant"),
        (h / F.lit(float(k))).alias("precision_at_5"),
        F.when(n > 0, h / n).alias("recall_at_5"),
    )


def pair_grades(marks: DataFrame) -> DataFrame:
    """Greatest non-null grade per (request_id, chunk_id)."""
    return marks.where(F.col("grade").isNotNull()).groupBy("request_id", "chunk_id").agg(F.max("grade").alias("grade"))


def ndcg_at_5(searches: DataFrame, hits: DataFrame, marks: DataFrame, k: int = K) -> DataFrame:
    """Graded ranking quality (nDCG at k) and reciprocal rank of the first relevant hit per judged request."""
    judged = judged_requests(searches, marks)
    grades = pair_grades(marks)
    gain = (F.pow(F.lit(2.0), F.col("grade")) - 1) / F.log2(F.col("rank") + 1)
    graded_hits = hits.join(grades, ["request_id", "chunk_id"], "left").withColumn(
        "grade", F.coalesce(F.col("grade"), F.lit(0))
    )
    dcg = graded_hits.groupBy("request_id").agg(
        F.sum(gain).alias("dcg"),
        F.min(F.when(F.col("grade") >= 1, F.col("rank"))).alias("first_rel"),
    )
    w = Window.partitionBy("request_id").orderBy(F.desc("grade"), F.asc("chunk_id"))
    ideal = (
        grades.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .groupBy("request_id")
        .agg(F.sum(gain).alias("idcg"))
    )
    j = judged.join(dcg, "request_id", "left").join(ideal, "request_id", "left")
    idcg = F.coalesce(F.col("idcg"), F.lit(0.0))
    return j.select(
        "request_id",
        F.when(idcg > 0, F.coalesce(F.col("dcg"), F.lit(0.0)) / idcg).alias("ndcg"),
        F.coalesce(1.0 / F.col("first_rel"), F.lit(0.0)).alias("mrr"),
    )


def retrieval_quality_summary(searches: DataFrame, per_request: DataFrame) -> DataFrame:
    """Mean precision, recall, nDCG and MRR overall (group_label null) and per single requested label."""
    labelled = per_request.join(searches.select("request_id", "departments"), "request_id", "left")
    single = F.when(F.size("departments") == 1, F.col("departments")[0])
    metrics = [
        F.count(F.lit(1)).alias("n_requests"),
        F.avg("precision_at_5").alias("mean_precision"),
        F.avg("recall_at_5").alias("mean_recall"),
        F.avg("ndcg").alias("mean_ndcg"),
        F.avg("mrr").alias("mean_mrr"),
    ]
    overall = labelled.agg(*metrics).select(F.lit(None).cast("string").alias("group_label"), "*")
    per_label = labelled.where(single.isNotNull()).groupBy(single.alias("group_label")).agg(*metrics)
    return overall.unionByName(per_label)


def audit_acl(searches: DataFrame, served_hits: DataFrame, current: DataFrame) -> DataFrame:
    """Per request with hits: hits, hits the current labels forbid, and hits whose entry is gone."""
    cur = current.select(
        F.col("chunk_id").alias("c_chunk_id"), F.col("path").alias("c_path"), F.col("departments").alias("c_label")
    )
    h = served_hits.join(searches.select("request_id", "departments"), "request_id", "left")
    j = h.join(cur, (F.col("chunk_id") == F.col("c_chunk_id")) & F.col("path").eqNullSafe(F.col("c_path")), "left")
    exists = F.col("c_chunk_id").isNotNull()
    allowed = F.col("departments").isNull() | F.coalesce(F.array_contains("departments", F.col("c_label")), F.lit(False))
    return j.groupBy("request_id").agg(
        F.count(F.lit(1)).cast("int").alias("n_hits"),
        F.count_if(exists & ~allowed).cast("int").alias("n_forbidden"),
        F.count_if(~exists).cast("int").alias("n_deleted"),
    )


def hit_share_by_label(index: DataFrame, hits: DataFrame) -> DataFrame:
    """Per entry label: entries, hits, requests reaching it, and hits per entry."""
    labelled = hits.join(index.select("chunk_id", "path", "departments"), ["chunk_id", "path"])
    reach = labelled.groupBy("departments").agg(
        F.count(F.lit(1)).alias("n_hits"), F.countDistinct("request_id").alias("n_requests")
    )
    entries = index.groupBy("departments").agg(F.count(F.lit(1)).alias("n_entries"))
    j = entries.join(reach, entries["departments"].eqNullSafe(reach["departments"]), "left").select(
        entries["departments"], "n_entries", "n_hits", "n_requests"
    )
    return j.select(
        "departments",
        "n_entries",
        F.coalesce(F.col("n_hits"), F.lit(0)).alias("n_hits"),
        F.coalesce(F.col("n_requests"), F.lit(0)).alias("n_requests"),
        (F.coalesce(F.col("n_hits"), F.lit(0)) / F.col("n_entries")).alias("hit_rate"),
    )


def score_quantiles(searches: DataFrame, hits: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of top-ranked scores per single requested label."""
    top = hits.where(F.col("rank") == 1).join(searches.select("request_id", "departments"), "request_id", "left")
    group = F.when(F.size("departments") == 1, F.col("departments")[0])
    q = F.percentile_approx("score", [0.1, 0.5, 0.9], accuracy)
    g = top.groupBy(group.alias("group_label")).agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return g.select("group_label", "n", F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p90"))


def ranked_lists(hits: DataFrame) -> DataFrame:
    """request_id, hit_ids, scores in rank order (at most k per request)."""
    return hits.groupBy("request_id").agg(
        F.array_sort(F.collect_list(F.struct("rank", "chunk_id", "score"))).alias("h")
    ).select(
        "request_id",
        F.transform("h", lambda x: x["chunk_id"]).alias("hit_ids"),
        F.transform("h", lambda x: x["score"]).alias("scores"),
    )


def retrieval_trace(requests: DataFrame, searches: DataFrame, hits: DataFrame, replies: DataFrame) -> DataFrame:
    """One trace row per request: question, normalised filter, ranked hits and the parsed reply."""
    lists = ranked_lists(hits)
    r = (
        requests.select("request_id", "received_at", F.col("error").alias("request_error"))
        .join(searches.select("request_id", "question", "departments", "paths"), "request_id", "left")
        .join(lists, "request_id", "left")
        .join(replies.select("request_id", "answer", F.col("error").alias("reply_error")), "request_id", "left")
    )
    return r.select(
        "request_id",
        "received_at",
        "question",
        "departments",
        "paths",
        F.coalesce("hit_ids", F.array().cast("array<string>")).alias("hit_ids"),
        F.coalesce("scores", F.array().cast("array<double>")).alias("scores"),
        "answer",
        "reply_error",
        "request_error",
    )


def label_reach_by_document(index: DataFrame, hits: DataFrame) -> DataFrame:
    """Per source document: its entries, how many of them any request retrieved, and by how many requests.

    Documents whose content no request reaches show up with n_reached 0.
    """
    per_doc = index.groupBy("path").agg(
        F.count(F.lit(1)).alias("n_entries"),
        F.array_sort(F.collect_set("departments")).alias("labels"),
    )
    reached = hits.groupBy("path").agg(
        F.countDistinct("chunk_id").alias("n_reached"),
        F.countDistinct("request_id").alias("n_requests"),
    )
    j = per_doc.join(reached, "path", "left")
    return j.select(
        "path",
        "labels",
        "n_entries",
        F.coalesce(F.col("n_reached"), F.lit(0)).alias("n_reached"),
        F.coalesce(F.col("n_requests"), F.lit(0)).alias("n_requests"),
        (F.coalesce(F.col("n_reached"), F.lit(0)) / F.col("n_entries")).alias("reach"),
    )

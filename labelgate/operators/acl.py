"""Access-control filters: who may see how many index entries, and filters that match nothing.

A request constrains a column when its filter holds a list of values for it;
``'*'`` alone or in a list, a missing key or missing custom inputs leave the
column unconstrained.  Labels compare exactly (case, spaces and Unicode as
stored; ``007`` is not ``7``) and a null entry label is in no list.  Counts are
computed from per-label entry counts and equi-joins, never by pairing requests
with entries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelgate.functions.text import label_form
from labelgate.operators.requests import unconstrained_reason, with_search_params


def label_counts(index: DataFrame) -> DataFrame:
    """Entries per non-null label: label, n."""
    return index.where(F.col("departments").isNotNull()).groupBy(F.col("departments").alias("label")).agg(
        F.count(F.lit(1)).alias("n")
    )


def _no_path_key(s: DataFrame) -> DataFrame:
    return s.where(F.col("filters").isNull() | ~F.map_contains_key(F.col("filters"), F.lit("path")))


def acl_equals(requests: DataFrame, index: DataFrame) -> DataFrame:
    """Requests whose departments filter is one label given as a string: request_id, label, n_visible."""
    s = _no_path_key(with_search_params(requests)).where(
        (F.col("departments_form") == "string") & F.col("departments").isNotNull()
    )
    r = s.select("request_id", F.col("departments")[0].alias("label"))
    return r.join(label_counts(index), "label", "left").select(
        "request_id", "label", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n_visible")
    )


def _visible_by_labels(r: DataFrame, index: DataFrame) -> DataFrame:
    """request_id -> entries whose label is in the request's ``labels`` array."""
    per_label = r.select("request_id", F.explode("labels").alias("label")).join(label_counts(index), "label")
    return per_label.groupBy("request_id").agg(F.sum("n").alias("n_visible"))


def acl_any_of(requests: DataFrame, index: DataFrame) -> DataFrame:
    """Requests whose departments filter is a list without '*': request_id, labels, n_visible."""
    s = _no_path_key(with_search_params(requests)).where(
        (F.col("departments_form") == "list") & F.col("departments").isNotNull()
    )
    r = s.select("request_id", F.col("departments").alias("labels"))
    visible = _visible_by_labels(r, index)
    return r.join(visible, "request_id", "left").select(
        "request_id", "labels", F.coalesce(F.col("n_visible"), F.lit(0)).cast("bigint").alias("n_visible")
    )


def acl_unrestricted(requests: DataFrame, index: DataFrame) -> DataFrame:
    """Requests without a departments constraint: request_id, reason, n_visible (every entry)."""
    s = _no_path_key(with_search_params(requests)).where(F.col("departments").isNull())
    total = index.select(F.count(F.lit(1))).scalar()
    return s.select("request_id", unconstrained_reason(s).alias("reason"), total.cast("bigint").alias("n_visible"))


def metadata_filter(requests: DataFrame, index: DataFrame) -> DataFrame:
    """Requests with a path filter key: entries passing the departments AND path filters."""
    s = with_search_params(requests).where(
        F.col("filters").isNotNull() & F.map_contains_key(F.col("filters"), F.lit("path"))
    )
    by_path = (
        s.where(F.col("paths").isNotNull())
        .select("request_id", "departments", F.explode("paths").alias("path"))
        .join(index.groupBy("path", F.col("departments").alias("label")).agg(F.count("*").alias("n")), "path")
        .where(F.col("departments").isNull() | F.array_contains(F.col("departments"), F.col("label")))
        .groupBy("request_id")
        .agg(F.sum("n").alias("n_visible"))
    )
    by_label = _visible_by_labels(
        s.where(F.col("paths").isNull() & F.col("departments").isNotNull()).select(
            "request_id", F.col("departments").alias("labels")
        ),
        index,
    )
    total = index.select(F.count(F.lit(1))).scalar()
    everything = s.where(F.col("paths").isNull() & F.col("departments").isNull()).select(
        "request_id", total.alias("n_visible")
    )
    counted = by_path.unionByName(by_label).unionByName(everything)
    return s.select("request_id").join(counted, "request_id", "left").select(
        "request_id", F.coalesce(F.col("n_visible"), F.lit(0)).cast("bigint").alias("n_visible")
    )


def unknown_filter_labels(requests: DataFrame, index: DataFrame) -> DataFrame:
    """Requested departments values that no entry carries: label, n_requests, suggestion."""
    s = with_search_params(requests).where(F.col("filters").isNotNull())
    asked = (
        s.select("request_id", F.explode(F.array_distinct(F.col("filters")["departments"])).alias("label"))
        .where(F.col("label") != "*")
    )
    stored = index.where(F.col("departments").isNotNull()).select(F.col("departments").alias("stored")).distinct()
    unknown = asked.join(stored, F.col("label") == F.col("stored"), "left_anti")
    counted = unknown.groupBy("label").agg(F.countDistinct("request_id").alias("n_requests"))
    candidates = (
        counted.select("label", label_form(F.col("label")).alias("key"))
        .join(stored.select("stored", label_form(F.col("stored")).alias("key")), "key")
        .groupBy("label")
        .agg(F.count(F.lit(1)).alias("n_match"), F.min("stored").alias("stored"))
        .select("label", F.when(F.col("n_match") == 1, F.col("stored")).alias("suggestion"))
    )
    return counted.join(candidates, "label", "left").select("label", "n_requests", "suggestion")

"""The history of the label registry, set against the labels that entries carry and requests ask for.

Labels are registered, retired, restored and renamed while requests and chunk changes go
on.  Each event that names a label starts a new period of that label, and uses are
counted per period, which shows entries left under a retired name and requests that ask
for labels nobody registered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labelgate.operators.history import entry_spans


def label_periods(events: DataFrame) -> DataFrame:
    """Each label's periods, numbered from 0: label, period, valid_from, valid_to, status, renamed_to.

    An event counts for the label it is about and for the name a rename gives.  Copies of an
    event count once; of several events at one time the one with the greatest id counts.
    """
    action = F.col("action")
    status = F.when(action == "retire", "retired").when(action == "rename", "renamed").otherwise("active")
    about = F.struct("label", status.alias("status"), F.when(action == "rename", F.col("new_label")).alias("renamed_to"))
    given = F.struct(F.col("new_label").alias("label"), F.lit("active").alias("status"), F.lit(None).cast("string").alias("renamed_to"))
    named = events.select("event_id", "changed_at", F.inline(F.array(about, given))).where(F.col("label").isNotNull())
    cuts = named.groupBy("label", F.col("changed_at").alias("valid_from")).agg(
        F.max(F.struct("event_id", "status", "renamed_to")).alias("m")
    ).select("label", "valid_from", "m.status", "m.renamed_to")
    first = cuts.select("label").distinct().withColumn("status", F.lit("unknown"))
    order = Window.partitionBy("label").orderBy(F.asc_nulls_first("valid_from"))
    return cuts.unionByName(first, allowMissingColumns=True).select(
        "label",
        (F.row_number().over(order) - 1).alias("period"),
        "valid_from",
        F.lead("valid_from").over(order).alias("valid_to"),
        "status",
        "renamed_to",
    )


def label_uses(searches: DataFrame, entries: DataFrame, edits: DataFrame) -> DataFrame:
    """When each label was asked for, and when entries gained or lost it: label, at, requests, entries.

    ``at`` is null for entries that were there from the start.
    """
    asked = searches.select(F.explode("departments").alias("label"), F.col("received_at").alias("at"), F.lit(1).alias("requests"))
    came = F.struct(F.col("since").alias("at"), F.lit(1).alias("entries"))
    went = F.when(F.col("until").isNotNull(), F.struct(F.col("until").alias("at"), F.lit(-1).alias("entries")))
    carried = entry_spans(entries, edits).select(F.col("departments").alias("label"), F.explode(F.array(came, went)).alias("u"))
    moves = carried.where(F.col("u").isNotNull()).select("label", "u.*")
    return asked.unionByName(moves, allowMissingColumns=True).where(F.col("label").isNotNull())


def label_registry_drift(events: DataFrame, searches: DataFrame, entries: DataFrame, edits: DataFrame) -> DataFrame:
    """Per label and period: its status, the requests received for it, and the entries carrying it at the end.

    ``entries`` is the index before any change of ``edits``.  Its own time is unknown, so
    periods that end by the first commit have no entry count.  Labels in use that no
    event names have one period of status 'unknown'.
    """
    periods = label_periods(events)
    cuts = periods.groupBy("label").agg(F.collect_list("valid_from").alias("cuts"))
    reached = F.size(F.filter("cuts", lambda c: c <= F.col("at")))
    counts = (
        label_uses(searches, entries, edits)
        .join(cuts, "label", "left")
        .groupBy("label", F.greatest(reached, F.lit(0)).alias("period"))
        .agg(F.sum("requests").alias("requests"), F.sum("entries").alias("moved"))
    )
    so_far = Window.partitionBy("label").orderBy("period")
    rows = periods.withColumn("listed", F.lit(True)).join(counts, ["label", "period"], "full_outer").select(
        "*",
        F.coalesce("requests", F.lit(0)).cast("bigint").alias("n_requests"),
        F.coalesce(F.sum("moved").over(so_far), F.lit(0)).cast("bigint").alias("held"),
    )
    dated = F.col("valid_to").isNull() | (F.col("valid_to") > edits.agg(F.min("commit_ts")).scalar())
    return rows.where(F.col("listed") | (F.col("n_requests") > 0) | (F.col("held") > 0)).select(
        "label",
        "valid_from",
        "valid_to",
        F.coalesce("status", F.lit("unknown")).alias("status"),
        "renamed_to",
        "n_requests",
        F.when(dated, F.col("held")).alias("n_entries"),
    )

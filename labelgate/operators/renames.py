"""Filters that follow renamed labels.

A label's entries may still carry a former name, and so may a request's filter.  What a name
stands for changes with time: the last event that names it decides, and if that one renamed
it, the new name decides in turn.  Names are resolved for all times at once, as spans of time
with the name current in them, by pointer jumping: each round follows twice as many renames
as the one before.  A name given back stands for itself again, so chains never run in circles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labelgate.session import materialize


def overlaps(a: str, b: str) -> F.Column:
    """Whether two spans of time share a moment; null ends are open."""
    before = F.coalesce(F.col(f"{a}.since") < F.col(f"{b}.until"), F.lit(True))
    return before & F.coalesce(F.col(f"{b}.since") < F.col(f"{a}.until"), F.lit(True))


def first_steps(events: DataFrame) -> DataFrame:
    """What each name in the registry's history became by its own last event: name, since, until, current.

    The spans of a name cover all time.  Copies of an event count once; renames to null or to
    the same name are ignored, as are events that neither register nor rename.
    """
    renames = F.coalesce((F.col("action") == "rename") & (F.col("new_label") != F.col("label")), F.lit(False))
    told = events.where((F.col("action") == "register") | renames).dropDuplicates(["event_id"])
    about = F.struct(F.col("label").alias("name"), F.when(renames, F.col("new_label")).otherwise(F.col("label")).alias("current"))
    given = F.when(renames, F.struct(F.col("new_label").alias("name"), F.col("new_label").alias("current")))
    named = told.select("event_id", F.col("changed_at").alias("since"), F.explode(F.array(about, given)).alias("n"))
    named = named.select("event_id", "since", "n.*").where("name is not null")
    start = named.select("name", F.col("name").alias("current")).distinct()
    order = Window.partitionBy("name").orderBy(F.asc_nulls_first("since"), "event_id")
    spans = start.unionByName(named, allowMissingColumns=True).withColumn("until", F.lead("since").over(order))
    lasting = F.col("since").isNull() | F.col("until").isNull() | (F.col("since") < F.col("until"))
    return spans.where(lasting).select("name", "since", "until", "current")


def current_names(events: DataFrame) -> DataFrame:
    """The name that each name of the registry's history stands for, for all times: name, since, until, current."""
    spans = materialize(first_steps(events), "label-names")
    while True:
        a, b = spans.alias("a"), spans.alias("b")
        on = (F.col("a.current") == F.col("b.name")) & overlaps("a", "b")
        since, until = (f(F.col(f"a.{c}"), F.col(f"b.{c}")) for f, c in ((F.greatest, "since"), (F.least, "until")))
        further = (F.col("a.current") != F.col("b.current")).alias("moved")
        followed = materialize(a.join(b, on).select("a.name", since.alias("since"), until.alias("until"), "b.current", further), "label-names")
        spans = followed.drop("moved")
        if followed.where("moved").isEmpty():
            return spans


def follow_renames(searches: DataFrame, events: DataFrame) -> DataFrame:
    """Searches whose ``departments`` hold every name that stood for a requested label when the request was received.

    That is the current name and all former names whose entries it took over, and no others.
    Requests without a time are taken to come before all events.
    """
    names = current_names(events)
    holds = lambda s: F.coalesce(F.col("at") >= F.col(f"{s}.since"), F.col(f"{s}.since").isNull()) & F.coalesce(F.col("at") < F.col(f"{s}.until"), F.lit(True))
    asked = searches.select("request_id", F.col("received_at").alias("at"), F.explode("departments").alias("asked"))
    resolved = asked.join(names.alias("n"), (F.col("asked") == F.col("n.name")) & holds("n"), "left")
    resolved = resolved.select("request_id", "at", F.coalesce("n.current", "asked").alias("label"))
    former = resolved.join(names.alias("f"), (F.col("label") == F.col("f.current")) & holds("f"), "left")
    every = former.select("request_id", F.explode(F.array("label", F.coalesce("f.name", "label"))).alias("label"))
    allowed = every.groupBy("request_id").agg(F.array_sort(F.collect_set("label")).alias("allowed"))
    departments = F.when(F.col("departments").isNotNull(), F.coalesce("allowed", F.array().cast("array<string>")))
    return searches.join(allowed, "request_id", "left").withColumn("departments", departments).drop("allowed")

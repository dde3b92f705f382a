"""The index through time: what each key held after each commit, and what a past request could see.

Searching every request against its own version of the index would need one index per
commit.  Instead each state of a key becomes an entry with the time span in which it was
current, all spans are searched in one similarity join, and a request scores only spans
that hold its time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labelgate.functions.text import content_hash
from labelgate.operators.index import ENTRY_COLUMNS, reuse_vectors
from labelgate.operators.retrieval import embed_queries, similarity_join


def key_states(edits: DataFrame) -> DataFrame:
    """The state of a key after each commit that touches it; ``present`` is false once it is gone.

    Repeated changes count once.  An upsert without text leaves no entry, as in a sync.
    """
    upsert = (F.col("change_type") != "delete").alias("is_upsert")
    states = (
        edits.where(F.col("change_type") != "update_preimage")
        .groupBy("chunk_id", "path", "commit_version")
        .agg(F.min("commit_ts").alias("commit_ts"), F.max(F.struct(upsert, "chunked_text", "departments")).alias("m"))
    )
    present = F.col("m.is_upsert") & (F.coalesce("m.chunked_text", F.lit("")) != "")
    return states.select(
        "chunk_id", "path", "m.chunked_text", "m.departments", "commit_version", "commit_ts", present.alias("present")
    )


def entry_spans(base: DataFrame, edits: DataFrame) -> DataFrame:
    """Every state an entry ever had, with the time it came (null: from the start) and went (null: still there)."""
    start = base.select(
        *ENTRY_COLUMNS,
        F.lit(0).cast("bigint").alias("commit_version"),
        F.lit(None).cast("timestamp_ntz").alias("commit_ts"),
        F.lit(True).alias("present"),
    )
    later = Window.partitionBy("chunk_id", "path").orderBy(F.desc("commit_version")).rowsBetween(Window.unboundedPreceding, -1)
    spans = start.unionByName(key_states(edits)).withColumn("until", F.min("commit_ts").over(later))
    shown = F.col("commit_ts").isNull() | F.col("until").isNull() | (F.col("commit_ts") < F.col("until"))
    return spans.where(F.col("present") & shown).select(*ENTRY_COLUMNS, F.col("commit_ts").alias("since"), "until")


def versions_at(requests: DataFrame, edits: DataFrame) -> DataFrame:
    """The greatest commit version up to each request's time ``at`` (0 before the first): request_id, commit_version.

    Requests and commits are ordered within each hour; one row per hour carries the
    version over from earlier hours.
    """
    commits = edits.groupBy("commit_version").agg(F.min("commit_ts").alias("at"))
    events = requests.select("request_id", "at").unionByName(commits, allowMissingColumns=True)
    events = events.withColumn("hour", F.substring(F.col("at").cast("string"), 1, 13))
    before = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = events.groupBy("hour").agg(F.max("commit_version").alias("v")).select("hour", F.max("v").over(before).alias("carried"))
    within = F.max("commit_version").over(Window.partitionBy("hour").orderBy("at"))
    latest = F.coalesce(F.greatest(within, "carried"), F.lit(0).cast("bigint"))
    return events.join(hours, "hour").select("request_id", latest.alias("commit_version")).where(F.col("request_id").isNotNull())


def retrieve_as_of_request(searches: DataFrame, index: DataFrame, edits: DataFrame, k: int = 5) -> DataFrame:
    """The k best entries each request could see when it was received, and the index version of that time.

    ``index`` is the index before any change of ``edits``.  A request without a time
    searches that first version.
    """
    spans = entry_spans(index, edits).withColumn("content_hash", content_hash(F.col("chunked_text")))
    texts = spans.select(*ENTRY_COLUMNS).dropDuplicates(["chunked_text"])
    vectors = reuse_vectors(texts, index).select("content_hash", "embedding", "norm")
    at = F.coalesce("received_at", F.lit("1970-01-01").cast("timestamp_ntz"))
    requests = (searches if "qtokens" in searches.columns else embed_queries(searches)).withColumn("at", at)
    hits = similarity_join(requests, spans.join(vectors, "content_hash"), k)
    return hits.join(versions_at(requests, edits), "request_id")

"""Report requests that got no reply in time, from streams of the request and reply logs.

Each request has state of its own: when it was received, and its earliest reply.  A row is
written when a request turns out to be open or answered too late, and again when the row of
a timely reply turns up after all, which withdraws it.  A second, tiny query keeps the latest
time seen in either log: a request counts as overdue once that time has passed its due time.

Rows may come in any order and again.  A request's state expires when there was no news of
it for ``keep``; only then would a replay count as a new request.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from labelgate.streaming.landing import write_once

LIMIT_MINUTES = 5
KEEP_DAYS = 7
UNKNOWN = 1 << 62  # later than any time
EPOCH = "TIMESTAMP_NTZ'1970-01-01'"
ROW = "request_id long, received long, replied long, open boolean"


def _micros(column: str) -> Column:
    return F.coalesce(F.expr(f"timestampdiff(MICROSECOND, {EPOCH}, {column})"), F.lit(UNKNOWN))


def _time(column: str) -> Column:
    return F.when(F.col(column) < UNKNOWN, F.expr(f"timestampadd(MICROSECOND, {column}, {EPOCH})"))


def watch_replies(requests: DataFrame, replies: DataFrame, table: str, checkpoint: str, minutes: int = LIMIT_MINUTES, keep_days: int = KEEP_DAYS) -> None:
    """Process what both logs hold since the last run, then stop."""
    limit, keep = minutes * 60_000_000, keep_days * 86_400_000

    def follow(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        received, replied, told = before = state.get if state.exists else (UNKNOWN, UNKNOWN, False)
        for batch in batches:
            received, replied = min(received, int(batch["received"].min())), min(replied, int(batch["replied"].min()))
            read_at = int(batch["read_at"].max().timestamp() * 1000)
        late = received < UNKNOWN and replied > received + limit
        if (received, replied) != tuple(before[:2]) and (late or told):
            yield pd.DataFrame({"request_id": [key[0]], "received": [received], "replied": [replied], "open": [late]})
        state.update((received, replied, bool(told or late)))
        state.setTimeoutTimestamp(read_at + keep)

    asked = requests.select("request_id", _micros("received_at").alias("received"), F.lit(UNKNOWN).alias("replied"))
    events = asked.unionByName(replies.select("request_id", F.lit(UNKNOWN).alias("received"), _micros("replied_at").alias("replied")))
    # State expires by the time at which rows are read, so that no row is ever too late to count.
    read = events.withColumn("read_at", F.current_timestamp()).withWatermark("read_at", "1 day")
    news = read.groupBy("request_id").applyInPandasWithState(
        follow, ROW, "received long, replied long, told boolean", "update", GroupStateTimeout.EventTimeTimeout
    )
    seen = F.least("received", "replied")
    clock = events.agg(F.max(F.when(seen < UNKNOWN, seen)).alias("latest"))
    for name, rows, mode in (("news", news, "update"), ("clock", clock, "complete")):

        def write(batch: DataFrame, batch_id: int, folder: str = f"{table}/{name}") -> None:
            write_once(batch, f"{folder}/batch_id={batch_id}")

        query = rows.writeStream.outputMode(mode).foreachBatch(write).option("checkpointLocation", f"{checkpoint}/{name}")
        query.trigger(availableNow=True).start().awaitTermination()


def read_overdue(spark: SparkSession, table: str, minutes: int = LIMIT_MINUTES) -> DataFrame:
    """One row per overdue request: request_id, received_at, due_at, and replied_at of its earliest reply, if any."""
    latest = spark.read.schema("latest long, batch_id long").parquet(f"{table}/clock").agg(F.max("latest")).scalar()
    rows = spark.read.schema(ROW + ", batch_id long").parquet(f"{table}/news")
    current = rows.groupBy("request_id").agg(F.max_by(F.struct("received", "replied", "open"), "batch_id").alias("r")).select("request_id", "r.*")
    due = F.col("received") + minutes * 60_000_000
    return current.withColumn("due", due).where(F.col("open") & (F.col("due") <= latest)).select(
        "request_id", _time("received").alias("received_at"), _time("due").alias("due_at"), _time("replied").alias("replied_at")
    )

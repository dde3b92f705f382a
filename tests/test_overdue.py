"""Overdue requests from streams in any order, against a plain reading of both logs (made up for the test)."""

from __future__ import annotations

import datetime
import random
from labelgate.streaming import overdue

REQUESTS = "request_id long, received_at timestamp_ntz"
REPLIES = "request_id long, replied_at timestamp_ntz"
LIMIT = datetime.timedelta(minutes=5)


def plain(requests, replies):
    latest = max(at for _, at in requests + replies)
    found = []
    for request, at in set(requests):
        first = min((t for r, t in replies if r == request), default=None)
        if (first is None or first > at + LIMIT) and at + LIMIT <= latest:
            found.append((request, at, at + LIMIT, first))
    return sorted(found)


def test_reports_follow_late_rows_replays_and_restarts(spark, scratch):
    rng = random.Random(1)
    minute = lambda n: datetime.datetime(2024, 5, 1) + datetime.timedelta(minutes=n)
    requests = [(i, minute(rng.randrange(100))) for i in range(40)]
    replies = [(rng.randrange(45), minute(rng.randrange(112))) for _ in range(50)] + [(0, requests[0][1] + LIMIT), (1, minute(200))]
    rows = [("requests", r) for r in requests] + [("replies", r) for r in replies]
    rng.shuffle(rows)
    rows += rows[:15]
    seen = {"requests": [], "replies": []}
    for name, schema in (("requests", REQUESTS), ("replies", REPLIES)):
        spark.createDataFrame([], schema).write.parquet(f"{scratch}/{name}")
    withdrawn, before = 0, set()
    for lo in range(0, len(rows), 40):
        for name, schema in (("requests", REQUESTS), ("replies", REPLIES)):
            some = [r for n, r in rows[lo : lo + 40] if n == name]
            seen[name] += some
            spark.createDataFrame(some, schema).coalesce(1).write.mode("append").parquet(f"{scratch}/{name}")
        logs = [spark.readStream.schema(schema).parquet(f"{scratch}/{name}") for name, schema in (("requests", REQUESTS), ("replies", REPLIES))]
        overdue.watch_replies(*logs, f"{scratch}/table", f"{scratch}/checkpoint")
        found = sorted(map(tuple, overdue.read_overdue(spark, f"{scratch}/table").collect()))
        assert found == plain(seen["requests"], seen["replies"])
        withdrawn += len(before - {r[0] for r in found})
        before = {r[0] for r in found}
    assert withdrawn and before

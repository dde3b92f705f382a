"""Streams equal their batch counterparts, survive replays, late rows and restarts."""

import datetime
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from labelgate.operators.requests import REQUEST_COLUMNS, parse_requests
from labelgate.sources.tables import CHAT_REQUEST_SCHEMA, stream_table
from labelgate.streaming import landing

T0 = datetime.datetime(2026, 3, 1, 10, 0, 0)


def body(q, dept=None):
    b = {"messages": [{"role": "user", "content": q}]}
    if dept is not None:
        b["custom_inputs"] = {"filters": {"departments": dept}}
    return json.dumps(b)


# Made-up request log: replays, a late row and a bad body, split over files.
REQUEST_FILES = [
    [(1, T0, body("expense approval", "HR")), (2, T0 + datetime.timedelta(minutes=5), body("travel", ["Finance"]))],
    [(3, T0 + datetime.timedelta(hours=2), body("contract review")), (1, T0, body("expense approval", "HR"))],
    [(4, T0 - datetime.timedelta(days=2), "{bad json"), (5, T0 + datetime.timedelta(hours=2, minutes=1), body("offsite", "*"))],
]


def local(path):
    return path[len("file:"):] if path.startswith("file:") else path


def write_files(folder, name, batches, schema, start=0):
    folder = local(folder)
    os.makedirs(f"{folder}/{name}.parquet", exist_ok=True)
    arrow_schema = pa.schema([(f.name, {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string(), "timestamp_ntz": pa.timestamp("us")}[f.dataType.simpleString()]) for f in schema.fields])
    for i, rows in enumerate(batches, start=start):
        cols = list(zip(*rows)) if rows else [[] for _ in schema.fields]
        table = pa.table({f.name: pa.array(list(c), type=arrow_schema.field(f.name).type) for f, c in zip(schema.fields, cols)})
        pq.write_table(table, f"{folder}/{name}.parquet/part-{i:04d}.parquet")


def all_rows(batches):
    return [r for b in batches for r in b]


def test_request_landing_equals_batch_and_restarts(spark, scratch):
    src = f"{scratch}/src"
    write_files(src, "chat_requests", REQUEST_FILES[:2], CHAT_REQUEST_SCHEMA)
    table, ckpt = f"{scratch}/table", f"{scratch}/ckpt"
    landing.land_requests(stream_table(spark, src, "chat_requests"), table, ckpt)
    write_files(src, "chat_requests", REQUEST_FILES[2:], CHAT_REQUEST_SCHEMA, start=2)
    landing.land_requests(stream_table(spark, src, "chat_requests"), table, ckpt)
    landing.land_requests(stream_table(spark, src, "chat_requests"), table, ckpt)
    got = landing.read_landed_requests(spark, table)
    batch = parse_requests(spark.createDataFrame(all_rows(REQUEST_FILES), CHAT_REQUEST_SCHEMA)).select(*REQUEST_COLUMNS)
    assert got.count() == 5
    assert sorted(map(str, got.collect())) == sorted(map(str, batch.collect()))


def test_request_rates_count_late_rows_once(spark, scratch):
    src = f"{scratch}/src"
    write_files(src, "chat_requests", REQUEST_FILES, CHAT_REQUEST_SCHEMA)
    landing.request_rates(stream_table(spark, src, "chat_requests"), f"{scratch}/t", f"{scratch}/c")
    got = {r.window_start: (r.n_requests, r.n_invalid) for r in landing.read_request_rates(spark, f"{scratch}/t").collect()}
    assert got == {
        T0: (2, 0),
        T0 + datetime.timedelta(hours=2): (2, 0),
        T0 - datetime.timedelta(days=2): (1, 1),
    }


# Made-up chunks for the test.
CHUNKS = [
    ("p/a", "expense approval threshold", "a1", "HR"),
    ("p/b", "travel policy", "b1", "Finance"),
    ("p/c", "contract review", "c1", "Legal"),
]

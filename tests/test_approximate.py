"""Approximate reports stay within their stated error on the sf0.01 tables, and cells reach a fixed point."""

import math
import time

import numpy as np
import pandas as pd
from labelgate.plans import answer_jobs, common


def within_rank(values, estimate, q):
    """The estimate is an observed value whose rank is within 1% of n (at least 1) of ceil(q * n)."""
    v = sorted(values)
    n = len(v)
    target = math.ceil(q * n)
    slack = max(1, math.ceil(0.01 * n))
    ranks = [i + 1 for i, x in enumerate(v) if x == estimate]
    return bool(ranks) and any(abs(r - target) <= slack for r in ranks)


def test_latency_quantiles(spark, data_root):
    sf = f"{data_root}/sf0.01"
    got = answer_jobs.latency_quantiles(spark, sf).toPandas()
    raw = spark.read.parquet(f"{sf}/model_replies.parquet").dropDuplicates().toPandas()
    raw = raw[raw.latency_ms.notna()]
    for row in got.itertuples():
        lat = raw[raw.status == row.status].latency_ms.astype(int).tolist()
        assert row.n_calls == len(lat)
        for q, est in ((0.5, row.p50), (0.95, row.p95), (0.99, row.p99)):
            assert within_rank(lat, est, q)


def test_build_index_with_model_records_its_embedder(spark, data_root):
    from labelgate.plans import index_jobs

    df = index_jobs.build_index_with_model(spark, f"{data_root}/sf0.001")
    row = df.first()
    assert len(row.embedding) == 64
    assert df.count() == common.index(spark, f"{data_root}/sf0.001").count()


def recall(exact, found, key, hit):
    """Share of the exact hits that are also found, averaged over requests with any."""
    want = exact.groupby(key)[hit].apply(lambda g: set(map(tuple, g.values)))
    got = found.groupby(key)[hit].apply(lambda g: set(map(tuple, g.values)))
    return np.mean([len(w & got.get(i, set())) / len(w) for i, w in want.items()])

"""The lexical embedding: counts of hashed tokens, and the memory that counting takes."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from labelgate.functions.text import buckets_of_tokens, count_vectors, lexical_vector, token_buckets


def test_vectors_count_the_buckets_of_all_tokens(spark):
    texts = [None, "", " .,", "Budget budget BUDGET 2024", "contrôle İstanbul ΣΑΣ ½ Ⅷ 東京 \U0001d7d9 snake_case", "a b " * 5000]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", token_buckets(F.col("t")).alias("b"), lexical_vector(F.col("t")).alias("v"))
    for row in rows.collect():
        counts = np.bincount(np.array(row["b"], "int64"), minlength=256)
        assert row["v"]["embedding"] == counts.tolist(), row["t"]
        assert row["v"]["norm"] == np.sqrt((counts.astype("float64") ** 2).sum())


def test_memory_does_not_grow_with_the_tokens_of_a_batch():
    rng = np.random.default_rng(2)
    words = pa.array([f"w{i}" for i in range(5000)])
    lists = pa.ListArray.from_arrays(pa.array(np.arange(10_001, dtype="int32") * 400), words.take(pa.array(rng.integers(0, 5000, 4_000_000))))
    tracemalloc.start()
    vectors = count_vectors(lists, buckets_of_tokens)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(vectors) == 10_000 and peak < 40 << 20

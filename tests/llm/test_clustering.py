"""Exact k-means against a plain version, on small made-up vectors."""

from __future__ import annotations

import hashlib

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from labelgate.llm import clustering, queries


def plain_nearest(vectors, centroids):
    far = ((vectors[:, None, :] - centroids[None]) ** 2).sum(2)
    return far.argmin(1), far.min(1)


@given(st.integers(0, 1000), st.integers(1, 30), st.integers(1, 5), st.sampled_from([1, 3, 300, 100_000]))
def test_the_search_finds_what_comparing_all_finds(seed, k, width, size):
    rng = np.random.default_rng(seed)
    centroids = rng.integers(-size, size + 1, (k, width))  # small sizes give many ties
    vectors = np.vstack([rng.integers(-size, size + 1, (50, width)), centroids])
    for found, wanted in zip(clustering.nearest(vectors, centroids), plain_nearest(vectors, centroids), strict=True):
        assert (found == wanted).all()


def test_clusters_equal_those_of_a_plain_k_means(spark, scratch):
    rng = np.random.default_rng(3)
    centres = rng.normal(0, 1, (12, 64))
    kept = [(i, (centres[i % 12] + rng.normal(0, 0.2, 64)).astype("float32").tolist()) for i in range(300)]
    kept += [kept[7], (500, kept[8][1])]
    odd = [(600, None), (601, [0.5] * 63), (602, [0.5] * 65), (603, [0.5] * 63 + [None]), (604, [0.5] * 63 + [float("nan")]), (605, [float("inf")] * 64), (606, [])]
    rows = spark.createDataFrame([(*r, "x", 1) for r in kept + odd], "vec_id long, embedding array<float>, cluster string, distance int")
    rows.write.parquet(f"{scratch}/embeddings.parquet")

    ids = np.array([i for i, _ in kept])
    vectors = np.floor(256 * np.array([v for _, v in kept], "float64")).astype("int64")
    order = sorted(range(len(ids)), key=lambda r: (hashlib.sha256(f"2:{ids[r]}".encode()).hexdigest(), vectors[r].tolist()))
    centroids = vectors[order[:40]]
    for _ in range(5):
        cluster, _ = plain_nearest(vectors, centroids)
        centroids = np.array([vectors[cluster == c].sum(0) // (cluster == c).sum() if (cluster == c).any() else old for c, old in enumerate(centroids)])
    cluster, distance = plain_nearest(vectors, centroids)
    digest = [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centroids]
    wanted = [(int(i), int(c), int(d), int(distance[cluster == c].sum()), int(distance.sum()), digest[c]) for i, c, d in zip(ids, cluster, distance, strict=True)]
    assert sorted(map(tuple, queries.vector_clusters(spark, scratch).collect())) == sorted(wanted)


def test_few_and_no_vectors(spark):
    few = spark.createDataFrame([(1, [1, 2]), (2, [5, 5]), (2, [5, 5])], "vec_id long, vector array<long>")
    placed, centroids = clustering.k_means(few, 40, 2, F.col("vec_id"))
    assert len(centroids) == 3 and placed.where("distance = 0").count() == 3
    placed, centroids = clustering.k_means(few.limit(0), 40, 2, F.col("vec_id"))
    assert len(centroids) == 0 and placed.count() == 0

"""Label-filtered nearest-neighbour retrieval.

The core operator answers a whole table of requests at once.  Each request may
see the entries whose label is in its ``departments`` list (all entries when
the list is null, none when it is empty) and, when ``paths`` is given, whose
path is in that list.  Filtering happens before ranking, so forbidden entries
never take one of the ``k`` slots.

Plan shape (no cross join, no pair explosion):

1. Count entries per routing key (the label, or label and cell) and lay the
   keys end to end in key order.  Cutting that sequence every ``block_rows``
   rows gives blocks of even size: a hot label spans many blocks, so its work
   is spread over many tasks, while small labels share a block.
2. Route each entry to its block, and each request to the blocks that hold the
   keys it may see (an equi-join on the key and a range explode; unconstrained
   requests are replicated over all blocks, bounded by a scalar subquery).
3. Co-group entries and requests by block and score each group with one
   matrix product in an Arrow-batched task.  Inside the block, each request is
   masked to its allowed labels, paths and cells and keeps its best ``k``.
4. Rank the few candidates per request with a window limited to ``k``.

Up to 2048 requests (one question, a micro-batch) travel to the index instead: every task
scores the entries it reads from the label folders asked for, and the index is not shuffled.
Both ways give the same hits.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from labelgate.functions.scoring import top_chunks_in_block, top_vectors_in_block
from labelgate.functions.text import EMBEDDER_NAME, bucket_histogram, token_buckets
from labelgate.operators.index import LexicalEmbedder, check_embedder
from labelgate.sources import index_store

MAX_BLOCK_ROWS = 32768  # a request is sent to each block and gets k candidates back: large blocks keep both few
MIN_BLOCK_ROWS = 256

HIT_COLUMNS = ["request_id", "rank", "chunk_id", "path", "score"]

_CANDIDATE_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("chunk_id", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("score", T.DoubleType()),
    ]
)

_NEIGHBOUR_SCHEMA = T.StructType(
    [
        T.StructField("query_id", T.LongType()),
        T.StructField("neighbour_id", T.LongType()),
        T.StructField("score", T.DoubleType()),
    ]
)


def choose_block_rows(entries: DataFrame, block_rows: int | None = None, most: int = MAX_BLOCK_ROWS) -> int:
    """Rows per block: the given value, or enough blocks to keep every task slot busy (256 to ``most`` rows)."""
    if block_rows:
        return int(block_rows)
    slots = entries.sparkSession.sparkContext.defaultParallelism
    total = entries.count()
    return int(min(most, max(MIN_BLOCK_ROWS, math.ceil(total / (4 * slots)))))


def key_ranges(entries: DataFrame, key: Column, block_rows: int) -> DataFrame:
    """One row per routing key (null included): n, start row, first and last block.

    The table has one row per distinct key, so the running sum that lays the
    keys end to end runs over a small table.
    """
    counts = entries.groupBy(key.alias("key")).agg(F.count(F.lit(1)).alias("n"))
    order = Window.orderBy(F.col("key").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    start = F.sum("n").over(order) - F.col("n")
    return counts.withColumn("start", start).select(
        "key",
        "n",
        "start",
        F.floor(F.col("start") / block_rows).cast("int").alias("first_block"),
        F.floor((F.col("start") + F.col("n") - 1) / block_rows).cast("int").alias("last_block"),
    )


def route_entries(entries: DataFrame, key: Column, ranges: DataFrame, ids: list[str], block_rows: int) -> DataFrame:
    """Entries with ``gb``: the block of a pseudo-random position inside their key's row range."""
    r = ranges.select(F.col("key").alias("_key"), F.col("n").alias("_n"), F.col("start").alias("_start"))
    joined = entries.withColumn("_k", key).join(F.broadcast(r), F.col("_k").eqNullSafe(F.col("_key")))
    pos = F.col("_start") + F.pmod(F.xxhash64(*ids), F.col("_n"))
    return joined.withColumn("gb", F.floor(pos / block_rows).cast("int")).drop("_k", "_key", "_n", "_start")


def route_by_keys(queries: DataFrame, wanted: Column, ranges: DataFrame) -> DataFrame:
    """Queries with one row per block holding a key they want (``wanted`` is an array of keys).

    The ranges are broadcast by request: the size of exploded queries is easily underestimated,
    and Spark would send them through the driver instead.
    """
    r = ranges.select(F.col("key").alias("_key"), "first_block", "last_block")
    return (
        queries.select("*", F.explode(F.array_distinct(wanted)).alias("_want"))
        .join(F.broadcast(r), F.col("_want") == F.col("_key"))
        .select("*", F.explode(F.sequence("first_block", "last_block")).alias("gb"))
        .drop("_want", "_key", "first_block", "last_block")
    )


def route_everywhere(queries: DataFrame, ranges: DataFrame) -> DataFrame:
    """Queries with one row per block of the whole index."""
    last = ranges.select(F.max("last_block")).scalar()
    return queries.select("*", F.explode(F.sequence(F.lit(0), last)).alias("gb"))


def embed_queries(queries: DataFrame, text: str = "question") -> DataFrame:
    """Queries with ``qtokens``: the bucket of every token of the question.

    This sparse form is what travels to the blocks (a question has a few
    tokens, its dense vector 256 numbers); the scoring task densifies it.
    """
    return queries.withColumn("qtokens", token_buckets(F.col(text)))


def embed_with(queries: DataFrame, embedder) -> DataFrame:
    """Queries with ``qvec`` and ``qnorm`` from a caller's model, which sees each distinct question once."""
    texts = queries.select("question").distinct().select("question", embedder.vector(F.col("question")).alias("v"))
    return queries.join(texts, "question").select(queries["*"], F.col("v.embedding").alias("qvec"), F.col("v.norm").alias("qnorm"))


def search_index(requests: DataFrame, root: str, k: int = 5, embedder=None, on_missing: str = "allow") -> DataFrame:
    """Retrieve from a stored index with the model that built it; another model or dimension is refused."""
    spark = requests.sparkSession
    embedder = embedder or LexicalEmbedder()
    check_embedder(spark, root, embedder)
    return retrieve(requests, index_store.read_index(spark, root), k, on_missing, embedder=embedder)


def dense_queries(queries: DataFrame) -> DataFrame:
    """Queries with the dense vector ``qvec`` and its norm ``qnorm`` computed from ``qtokens``."""
    v = bucket_histogram(F.col("qtokens"))
    return queries.withColumn("_v", v).withColumn("qvec", F.col("_v.embedding")).withColumn(
        "qnorm", F.col("_v.norm")
    ).drop("_v")


def rank_candidates(candidates: DataFrame, k: int, by: str, order: list[Column]) -> DataFrame:
    """Top k candidates per ``by`` key, ranked 1..k.

    Each block reports a request at most once (the scoring task drops repeated
    routings of one request to one block), so candidates are distinct and a
    row number limited to k ranks them; Spark keeps a partial top k per task
    before the shuffle.
    """
    w = Window.partitionBy(by).orderBy(*order)
    return candidates.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


MAX_QUERIES_PER_GROUP = 32768  # each part of a block gets a copy of its entries


def _by_block(
    entries: DataFrame, queries: DataFrame, query_id: str, max_queries: int = MAX_QUERIES_PER_GROUP
) -> tuple[DataFrame, DataFrame]:
    """Co-partition entries and queries by scoring group (block, part).

    A block that many queries reach (a hot label, a popular question) is cut
    into parts of at most ``max_queries`` queries, and its entries are copied
    to each part, so no single task scores all of them.  Blocks that no query
    reaches are dropped before the shuffle.  Scoring is CPU-bound, so the
    partition count is fixed explicitly rather than left to adaptive
    coalescing, which would pack many groups into a few tasks.
    """
    n = int(entries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = queries.groupBy("gb").agg(
        F.ceil(F.count(F.lit(1)) / F.lit(max_queries)).cast("int").alias("_parts")
    )
    q = queries.join(parts, "gb").withColumn("part", F.pmod(F.xxhash64(query_id), F.col("_parts")).cast("int"))
    e = entries.join(parts, "gb").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)))
    return e.drop("_parts").repartition(n, "gb", "part"), q.drop("_parts").repartition(n, "gb", "part")


def score_blocks(
    routed_entries: DataFrame, routed_queries: DataFrame, k: int, max_queries: int = MAX_QUERIES_PER_GROUP
) -> DataFrame:
    """Top-k hits per request from entries and requests that share a block number ``gb``.

    routed_entries: gb, chunk_id, path, label, cell, embedding, norm.
    routed_queries: gb, request_id, qtokens, allowed, paths, cells.
    """

    def score(left, right):
        return top_chunks_in_block(left, right, k)

    e, q = _by_block(routed_entries, routed_queries, "request_id", max_queries)
    candidates = e.groupBy("gb", "part").cogroup(q.groupBy("gb", "part")).applyInPandas(score, _CANDIDATE_SCHEMA)
    ranked = rank_candidates(candidates, k, "request_id", [F.desc("score"), F.asc("chunk_id"), F.asc("path")])
    return ranked.select(*HIT_COLUMNS)


MAX_CARRIED_QUERIES = 2048
MAX_CARRIED_FILTER_BYTES = 16 << 20


def carried_queries(queries: DataFrame) -> pd.DataFrame | None:
    """The queries with dense vectors, if they are few and small enough to travel to every task; else None."""
    filters = F.octet_length(F.concat_ws(",", "allowed", "paths"))
    n, size = queries.agg(F.count(F.lit(1)), F.coalesce(F.sum(filters), F.lit(0))).first()
    if n > MAX_CARRIED_QUERIES or size > MAX_CARRIED_FILTER_BYTES:
        return None
    return (queries if "qvec" in queries.columns else dense_queries(queries).drop("qtokens")).toPandas()


def only_labels(entries: DataFrame, queries: pd.DataFrame) -> DataFrame:
    """Entries that some query may see by label; of a stored index, only those labels' folders are read."""
    if queries["allowed"].isna().any():
        return entries
    labels = sorted({label for allowed in queries["allowed"] for label in allowed if label is not None})
    if "label_key" in entries.columns:
        entries = entries.where(F.col("label_key").isin([index_store.label_key(F.lit(label)) for label in labels]))
    return entries.where(F.col("departments").isin(labels))


def score_in_place(entries: DataFrame, queries: pd.DataFrame, k: int, rows: int = 2048) -> DataFrame:
    """Top-k hits of a bounded table of queries, scored where the entries are read."""

    def best(hits: pd.DataFrame) -> pd.DataFrame:
        ordered = hits.sort_values(["score", "chunk_id", "path"], ascending=[False, True, True], na_position="first")
        return ordered.groupby("request_id").head(k)

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept = None
        for batch in batches:
            for at in range(0, len(batch), rows):
                some = batch[at : at + rows]
                labels = set(some["label"])
                asked = queries[[allowed is None or not labels.isdisjoint(allowed) for allowed in queries["allowed"]]]
                found = top_chunks_in_block(some, asked, k)
                if len(found):
                    kept = found if kept is None else best(pd.concat([kept, found]))
        if kept is not None:
            yield kept

    candidates = entries.mapInPandas(scan, _CANDIDATE_SCHEMA)
    return rank_candidates(candidates, k, "request_id", [F.desc("score"), F.asc("chunk_id"), F.asc("path")]).select(*HIT_COLUMNS)


def similarity_join(
    queries: DataFrame,
    entries: DataFrame,
    k: int = 5,
    allow_unconstrained: bool = True,
    block_rows: int | None = None,
    max_queries: int = MAX_QUERIES_PER_GROUP,
) -> DataFrame:
    """Top-k entries per query under label and path filters.

    queries: request_id, qtokens (or qvec and qnorm), departments (array or null), paths (array or null).
    entries: chunk_id, path, departments, embedding, norm.
    Entries may have a time span (since, until); queries then have a time ``at``.
    A given ``block_rows`` always lays the entries out in blocks.
    Returns request_id, rank, chunk_id, path, score.
    """
    span = [c for c in ("since", "until") if c in entries.columns]
    columns = ["chunk_id", "path", F.col("departments").alias("label"), "embedding", "norm", *span]
    q = queries.select(
        "request_id",
        *(c for c in ("qtokens", "qvec", "qnorm", "at") if c in queries.columns),
        F.col("departments").alias("allowed"),
        "paths",
    )
    if block_rows is None:
        carried = carried_queries(q if allow_unconstrained else q.where(F.col("allowed").isNotNull()))
        if carried is not None:
            return score_in_place(only_labels(entries, carried).select(*columns), carried, k)
    e = entries.select(*columns)
    q = q.withColumn("cells", F.lit(None).cast("array<int>"))
    rows = choose_block_rows(e, block_rows)
    ranges = key_ranges(e, F.col("label"), rows)
    routed_e = route_entries(e, F.col("label"), ranges, ["chunk_id", "path"], rows).select(
        "gb", "chunk_id", "path", "label", F.lit(None).cast("int").alias("cell"), "embedding", "norm", *span
    )
    routed_q = route_by_keys(q.where(F.col("allowed").isNotNull()), F.col("allowed"), ranges)
    if allow_unconstrained:
        routed_q = routed_q.unionByName(route_everywhere(q.where(F.col("allowed").isNull()), ranges))
    return score_blocks(routed_e, routed_q, k, max_queries)


def retrieve(
    requests: DataFrame,
    index: DataFrame,
    k: int = 5,
    on_missing: str = "allow",
    block_rows: int | None = None,
    max_queries: int = MAX_QUERIES_PER_GROUP,
    embedder=None,
) -> DataFrame:
    """The k best entries each request's filter allows.

    requests: request_id, question, departments, paths (as from
    ``with_search_params``), and optionally ``qtokens`` when the questions are
    already tokenised.  With ``on_missing='deny'`` a request that leaves
    departments unconstrained sees nothing instead of everything.  ``embedder`` is
    the model that embedded the entries, if not the default one.
    """
    if on_missing not in ("allow", "deny"):
        raise ValueError("on_missing must be 'allow' or 'deny'")
    if embedder is not None and embedder.name != EMBEDDER_NAME:
        q = embed_with(requests.select("request_id", "question", "departments", "paths"), embedder)
    elif "qtokens" in requests.columns:
        q = requests.select("request_id", "question", "departments", "paths", "qtokens")
    else:
        q = embed_queries(requests.select("request_id", "question", "departments", "paths"))
    return similarity_join(
        q, index, k, allow_unconstrained=(on_missing == "allow"), block_rows=block_rows, max_queries=max_queries
    )


def project_hits(hits: DataFrame, index: DataFrame) -> DataFrame:
    """Hits with only the key, text and document URI roles: request_id, rank, chunk_id, chunked_text, path."""
    text = index.select("chunk_id", "path", "chunked_text")
    same = (F.col("h.chunk_id") == F.col("t.chunk_id")) & F.col("h.path").eqNullSafe(F.col("t.path"))
    joined = hits.alias("h").join(text.alias("t"), same, "left")
    return joined.select("h.request_id", "h.rank", "h.chunk_id", "t.chunked_text", "h.path")


def score_vector_blocks(routed_entries: DataFrame, routed_queries: DataFrame, k: int) -> DataFrame:
    """Top-k neighbours per query vector from entries and queries sharing a block number ``gb``.

    routed_entries: gb, vec_id, label, cell, embedding.  routed_queries: gb, query_id, qvec, qlabel, cells.
    """

    def score(left, right):
        return top_vectors_in_block(left, right, k)

    e, q = _by_block(routed_entries, routed_queries, "query_id")
    candidates = e.groupBy("gb", "part").cogroup(q.groupBy("gb", "part")).applyInPandas(score, _NEIGHBOUR_SCHEMA)
    ranked = rank_candidates(candidates, k, "query_id", [F.desc("score"), F.asc("neighbour_id")])
    return ranked.select(F.col("query_id").alias("vec_id"), "rank", "neighbour_id", "score")


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """Vectors that can be compared: a non-null label and an embedding without nulls."""
    emb = F.col("embedding")
    return vectors.where(F.col("label").isNotNull() & emb.isNotNull() & ~F.exists(emb, lambda x: x.isNull()))


def nearest_vectors(
    vectors: DataFrame, k: int = 5, block_rows: int | None = None, queries: DataFrame | None = None
) -> DataFrame:
    """Exact label-filtered neighbours of every vector (or of ``queries``) among the others with its label.

    vectors: vec_id, embedding, label.  A vector with a null label, or without a
    complete embedding (null, or holding nulls), has no neighbours and is
    nobody's neighbour.  Returns vec_id, rank, neighbour_id, score (dot product, rounded).
    """
    v = usable_vectors(vectors).select(
        "vec_id", "embedding", F.col("label").cast("string").alias("label")
    )
    rows = choose_block_rows(v, block_rows)
    ranges = key_ranges(v, F.col("label"), rows)
    routed_e = route_entries(v, F.col("label"), ranges, ["vec_id"], rows).select(
        "gb", "vec_id", "label", F.lit(None).cast("int").alias("cell"), "embedding"
    )
    qsrc = v if queries is None else v.join(queries.select("vec_id"), "vec_id", "left_semi")
    q = qsrc.select(
        F.col("vec_id").alias("query_id"),
        F.col("embedding").alias("qvec"),
        F.col("label").alias("qlabel"),
        F.lit(None).cast("array<int>").alias("cells"),
    )
    routed_q = route_by_keys(q, F.array("qlabel"), ranges)
    return score_vector_blocks(routed_e, routed_q, k)

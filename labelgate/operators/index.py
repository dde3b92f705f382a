"""The vector index: entries, embeddings, builds, change feeds and syncs.

An index entry is one chunk identified by (chunk_id, path) with its text, its
one access label, the content hash of its text, its embedding and the
embedding's norm.  The index is built once (an existing index is left alone)
and kept current by replaying the chunk table's change feed; a sync embeds only
texts that have no stored vector yet and publishes a complete new version.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from labelgate.functions.text import DIMENSION, EMBEDDER_NAME, VECTOR_TYPE, content_hash, lexical_vector, token_buckets
from labelgate.session import spread
from labelgate.sources import index_store

ENTRY_COLUMNS = ["chunk_id", "path", "chunked_text", "departments"]
OUTPUT_COLUMNS = ["chunk_id", "path", "chunked_text", "departments", "embedding", "norm"]


class LexicalEmbedder:
    """The default embedder: hashed token counts in 256 buckets, computed with built-ins."""

    name = EMBEDDER_NAME
    dim = DIMENSION

    def vector(self, text: Column) -> Column:
        return lexical_vector(text)


class BatchModelEmbedder:
    """An embedder backed by a caller-supplied batch model.

    ``load`` is called once per Python worker and returns a function mapping a
    list of texts to an (n, dim) array.  Texts travel to the model in Arrow
    batches, so a neural model sees whole batches rather than single rows.
    """

    def __init__(self, name: str, dim: int, load: Callable[[], Callable[[list[str]], np.ndarray]]):
        self.name = name
        self.dim = dim
        self._load = load

    def vector(self, text: Column) -> Column:
        load = self._load
        dim = self.dim
        state: dict = {}

        @pandas_udf(VECTOR_TYPE)
        def embed(texts: pd.Series) -> pd.DataFrame:
            if "model" not in state:
                state["model"] = load()
            arr = np.asarray(state["model"](texts.fillna("").tolist()), dtype=np.float64).reshape(len(texts), dim)
            norms = np.sqrt((arr * arr).sum(axis=1))
            vectors = np.empty(len(texts), dtype=object)
            for i, row in enumerate(arr.astype(np.float32)):
                vectors[i] = row
            return pd.DataFrame({"embedding": vectors, "norm": norms})

        return embed(text)


def index_entries(chunks: DataFrame) -> DataFrame:
    """Distinct chunk rows with a key and text, one per (chunk_id, path).

    Rows without chunk_id or with null or empty text are left out.  Should two
    rows share a key, the greater label (null lowest), then the greater text, wins.
    """
    usable = chunks.where(
        F.col("chunk_id").isNotNull() & F.col("chunked_text").isNotNull() & (F.col("chunked_text") != "")
    )
    best = usable.groupBy("chunk_id", "path").agg(F.max(F.struct("departments", "chunked_text")).alias("m"))
    return best.select("chunk_id", "path", F.col("m.chunked_text").alias("chunked_text"), F.col("m.departments").alias("departments"))


def embed_entries(entries: DataFrame, embedder=None) -> DataFrame:
    """Entries with content_hash, embedding and norm added."""
    embedder = embedder or LexicalEmbedder()
    v = embedder.vector(F.col("chunked_text"))
    return (
        spread(entries)
        .withColumn("content_hash", content_hash(F.col("chunked_text")))
        .withColumn("_v", v)
        .select(*ENTRY_COLUMNS, "content_hash", F.col("_v.embedding").alias("embedding"), F.col("_v.norm").alias("norm"))
    )


def embed_text(chunks: DataFrame) -> DataFrame:
    """Sparse lexical embedding of every distinct non-empty chunk text: content_hash, bucket, count."""
    texts = (
        chunks.where(F.col("chunked_text").isNotNull() & (F.col("chunked_text") != ""))
        .select(content_hash(F.col("chunked_text")).alias("content_hash"), "chunked_text")
        .dropDuplicates(["content_hash"])
    )
    return sparse_counts(texts, "content_hash", "chunked_text")


def sparse_counts(df: DataFrame, key: str, text: str) -> DataFrame:
    """(key, bucket, count) for every bucket with a non-zero count of a text column."""
    exploded = spread(df).select(key, F.explode(token_buckets(F.col(text))).alias("bucket"))
    return exploded.groupBy(key, "bucket").agg(F.count(F.lit(1)).cast("int").alias("count"))


def build_index(chunks: DataFrame, root: str, embedder=None, partitions: int | None = None) -> DataFrame:
    """Create the label-partitioned index of a chunk table at ``root`` unless it exists; return its entries."""
    spark = chunks.sparkSession
    embedder = embedder or LexicalEmbedder()
    if not index_store.index_exists(spark, root):
        entries = embed_entries(index_entries(chunks), embedder)
        index_store.write_version(entries, root, 0, embedder.name, embedder.dim, 0, partitions)
    return index_store.read_index(spark, root)


def check_embedder(spark, root: str, embedder) -> None:
    meta = index_store.read_commit(spark, root)
    if meta["embedder"] != embedder.name or int(meta["dim"]) != int(embedder.dim):
        raise ValueError(
            f"index at {root} was built with {meta['embedder']}/{meta['dim']}, not {embedder.name}/{embedder.dim}"
        )


def describe_index(index: DataFrame, dim: int = DIMENSION) -> DataFrame:
    """Per label (null its own row): chunks, documents, vector size, text lengths and zero vectors."""
    return index.groupBy("departments").agg(
        F.count(F.lit(1)).alias("n_chunks"),
        F.countDistinct("path").alias("n_docs"),
        F.lit(dim).cast("int").alias("dim"),
        F.min(F.char_length("chunked_text")).cast("int").alias("min_chars"),
        F.max(F.char_length("chunked_text")).cast("int").alias("max_chars"),
        F.count_if(F.col("norm") == 0).alias("zero_vectors"),
    )


# --- change feed -------------------------------------------------------------

UPSERT_TYPES = ("insert", "update_postimage")


def compact_change_feed(edits: DataFrame, max_version: int | None = None) -> DataFrame:
    """Last effective change per key (chunk_id, path): change_type 'upsert' or 'delete'.

    Exact repeats count once and update pre-images are ignored; arrival order
    does not matter because the greatest commit_version wins per key.
    """
    e = edits.where(F.col("change_type") != "update_preimage")
    if max_version is not None:
        e = e.where(F.col("commit_version") <= max_version)
    kind = F.when(F.col("change_type") == "delete", F.lit("delete")).otherwise(F.lit("upsert"))
    return latest_change(
        e.select("chunk_id", "path", "chunked_text", "departments", kind.alias("change_type"), "commit_version")
    )


def latest_change(changes: DataFrame) -> DataFrame:
    """The change with the greatest commit_version per key, of changes that are upserts or deletes."""
    upsert = (F.col("change_type") == "upsert").alias("is_upsert")
    last = F.max(F.struct("commit_version", upsert, "chunked_text", "departments", "change_type")).alias("m")
    return changes.groupBy("chunk_id", "path").agg(last).select(
        "chunk_id", "path", "m.chunked_text", "m.departments", "m.change_type", "m.commit_version"
    )


def apply_changes(entries: DataFrame, compacted: DataFrame) -> DataFrame:
    """Entries after the compacted changes: untouched keys stay, upserts with text replace, deletes remove."""
    keys = compacted.select("chunk_id", "path")
    kept = entries.join(
        keys,
        (entries["chunk_id"] == keys["chunk_id"]) & entries["path"].eqNullSafe(keys["path"]),
        "left_anti",
    )
    upserts = compacted.where(
        (F.col("change_type") == "upsert") & F.col("chunked_text").isNotNull() & (F.col("chunked_text") != "")
    ).select(*ENTRY_COLUMNS)
    return kept.select(*ENTRY_COLUMNS).unionByName(upserts)


def reuse_vectors(entries: DataFrame, known: DataFrame, embedder=None) -> DataFrame:
    """Entries with vectors: taken from ``known`` (content_hash, embedding, norm) where present, else embedded."""
    embedder = embedder or LexicalEmbedder()
    stored = known.select("content_hash", "embedding", "norm").dropDuplicates(["content_hash"])
    hashed = entries.withColumn("content_hash", content_hash(F.col("chunked_text")))
    matched = hashed.join(stored, "content_hash", "left")
    have = matched.where(F.col("norm").isNotNull()).select(*ENTRY_COLUMNS, "content_hash", "embedding", "norm")
    missing = matched.where(F.col("norm").isNull()).select(*ENTRY_COLUMNS)
    return have.unionByName(embed_entries(missing, embedder))


def sync_index(root: str, edits: DataFrame, embedder=None) -> DataFrame:
    """Apply a change feed, or a part of one, and publish the result as a new index version.

    The index keeps the last change of every key it has seen, deletes included, so
    feeds may arrive in parts and in any order: an older change never undoes a newer one.
    Only texts without a stored vector are embedded; a different embedder or
    dimension is refused; readers see the old version until the new one commits.
    """
    return publish_changes(root, compact_change_feed(edits), embedder)


def publish_changes(root: str, changes: DataFrame, embedder=None) -> DataFrame:
    """Publish a new index version with these changes (one per key) beside those applied before."""
    spark = changes.sparkSession
    embedder = embedder or LexicalEmbedder()
    check_embedder(spark, root, embedder)
    current = index_store.current_version(spark, root)
    if current:
        changes = latest_change(index_store.read_changes(spark, root, current).unionByName(changes))
    applied = index_store.write_changes(changes, root, current + 1)
    base = index_store.read_index(spark, root, 0)
    known = index_store.read_index(spark, root, current).unionByName(base) if current else base
    entries = reuse_vectors(apply_changes(base, applied), known, embedder)
    top = applied.agg(F.max("commit_version")).first()[0]
    index_store.write_version(entries, root, current + 1, embedder.name, embedder.dim, int(top or 0))
    return index_store.read_index(spark, root, current + 1)


def index_as_of(root: str, edits: DataFrame, max_version: int | None, embedder=None) -> DataFrame:
    """The entries as they stood at one commit version (None: the last); nothing is published."""
    spark = edits.sparkSession
    embedder = embedder or LexicalEmbedder()
    check_embedder(spark, root, embedder)
    base = index_store.read_index(spark, root, 0)
    return reuse_vectors(entries_at_version(base, edits, max_version), base, embedder)


def entries_at_version(base: DataFrame, edits: DataFrame, max_version: int | None = None) -> DataFrame:
    """Entry columns of the index after applying changes up to ``max_version`` to version 0."""
    return apply_changes(base.select(*ENTRY_COLUMNS), compact_change_feed(edits, max_version))


def chunk_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Inserts, updates and deletes between two snapshots keyed by (chunk_id, path)."""
    o = old.select(*[F.col(c).alias("o_" + c) for c in ENTRY_COLUMNS])
    n = new.select(*[F.col(c).alias("n_" + c) for c in ENTRY_COLUMNS])
    cond = F.col("o_chunk_id").eqNullSafe(F.col("n_chunk_id")) & F.col("o_path").eqNullSafe(F.col("n_path"))
    j = o.join(n, cond, "full_outer")
    in_old = F.col("o_chunk_id").isNotNull()
    in_new = F.col("n_chunk_id").isNotNull()
    changed = ~F.col("o_chunked_text").eqNullSafe(F.col("n_chunked_text")) | ~F.col("o_departments").eqNullSafe(
        F.col("n_departments")
    )
    kind = F.when(in_new & ~in_old, "insert").when(in_old & ~in_new, "delete").when(changed, "update")
    out = j.withColumn("change_type", kind).where(F.col("change_type").isNotNull())

    def pick(c: str) -> Column:
        return F.when(F.col("change_type") == "delete", F.col("o_" + c)).otherwise(F.col("n_" + c)).alias(c)

    return out.select(*[pick(c) for c in ENTRY_COLUMNS], "change_type")


def relabel_log(edits: DataFrame) -> DataFrame:
    """Every label change: pre/post image pairs of one key and version whose labels differ."""
    e = edits.dropDuplicates()
    pre = e.where(F.col("change_type") == "update_preimage").select(
        "chunk_id", "path", "commit_version", F.col("departments").alias("old_label")
    )
    post = e.where(F.col("change_type") == "update_postimage").select(
        F.col("chunk_id").alias("p_chunk_id"),
        F.col("path").alias("p_path"),
        F.col("commit_version").alias("p_version"),
        "commit_ts",
        F.col("departments").alias("new_label"),
    )
    cond = (
        (F.col("chunk_id") == F.col("p_chunk_id"))
        & F.col("path").eqNullSafe(F.col("p_path"))
        & (F.col("commit_version") == F.col("p_version"))
    )
    pairs = pre.join(post, cond)
    return pairs.where(~F.col("old_label").eqNullSafe(F.col("new_label"))).select(
        "chunk_id", "path", "commit_version", "commit_ts", "old_label", "new_label"
    )


def revoked_access(v0: DataFrame, latest: DataFrame) -> DataFrame:
    """Version-0 entries with a label that the latest version deleted or relabelled."""
    old = v0.where(F.col("departments").isNotNull()).select("chunk_id", "path", "departments")
    new = latest.select(
        F.col("chunk_id").alias("n_chunk_id"), F.col("path").alias("n_path"), F.col("departments").alias("new_label")
    )
    cond = (F.col("chunk_id") == F.col("n_chunk_id")) & F.col("path").eqNullSafe(F.col("n_path"))
    j = old.join(new, cond, "left")
    reason = F.when(F.col("n_chunk_id").isNull(), "deleted").when(
        ~F.col("departments").eqNullSafe(F.col("new_label")), "relabelled"
    )
    return (
        j.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select("departments", "chunk_id", "path", "reason", "new_label")
    )


def texts_to_embed(chunks: DataFrame, edits: DataFrame) -> DataFrame:
    """Texts the change feed adds that have no vector yet: content_hash, n_chars, first_version."""
    known = (
        chunks.where(F.col("chunked_text").isNotNull() & (F.col("chunked_text") != ""))
        .select(content_hash(F.col("chunked_text")).alias("content_hash"))
    )
    added = edits.where(
        F.col("change_type").isin(*UPSERT_TYPES) & F.col("chunked_text").isNotNull() & (F.col("chunked_text") != "")
    ).select(content_hash(F.col("chunked_text")).alias("content_hash"), "chunked_text", "commit_version")
    fresh = added.join(known, "content_hash", "left_anti")
    return fresh.groupBy("content_hash").agg(
        F.max(F.char_length("chunked_text")).cast("int").alias("n_chars"),
        F.min("commit_version").alias("first_version"),
    )

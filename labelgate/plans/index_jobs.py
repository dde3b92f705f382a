"""Index and chunk-table jobs over a folder of tables: load, check, embed, build, sync and audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelgate.operators import corpus
from labelgate.operators import index as ix
from labelgate.plans import common
from labelgate.session import fresh_dir, materialize
from labelgate.sources import chunk_files, index_store, snapshots
from labelgate.sources.tables import read_table

INDEX_COLUMNS = ["chunk_id", "path", "chunked_text", "departments", "embedding", "norm"]
AS_OF_VERSION = 160


def load_chunk_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered chunk rows with the fixed schema, quarantine bad rows and replace the chunk table.

    The table is versioned: each load is a new version and records its row-level
    changes against the previous one.  Returns the table as read back.
    """
    rows = read_table(spark, data_dir, "chunk_rows")
    root = fresh_dir(spark, "chunk-table")
    corpus.validate_chunks(rows).write.mode("errorifexists").parquet(f"{root}/_quarantine")
    chunk_files.replace_chunk_table(rows, root)
    return chunk_files.read_versioned_chunk_table(spark, root)


def chunks_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the chunk rows as semicolon-separated CSV and read them back without loss."""
    folder = fresh_dir(spark, "chunks-csv")
    chunk_files.write_chunks_csv(read_table(spark, data_dir, "chunk_rows"), folder)
    return chunk_files.read_chunks_csv(spark, folder)


def validate_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine table: every distinct chunk row with each problem that would keep it out of the index."""
    return materialize(corpus.validate_chunks(read_table(spark, data_dir, "chunk_rows")), "quarantine")


def content_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Content-derived chunk ids shared by several documents or labels."""
    return corpus.content_key_collisions(read_table(spark, data_dir, "chunk_rows"))


def unregistered_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels on chunks or documents that the registry lacks or has retired."""
    return corpus.unregistered_labels(
        read_table(spark, data_dir, "chunk_rows"),
        read_table(spark, data_dir, "doc_files"),
        read_table(spark, data_dir, "acl_labels"),
    )


def embed_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sparse lexical embedding of every distinct chunk text."""
    return ix.embed_text(read_table(spark, data_dir, "chunk_rows"))


def build_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the label-partitioned vector index of the chunk table and return its entries."""
    return common.index(spark, data_dir).select(*INDEX_COLUMNS)


def build_index_with_model(spark: SparkSession, data_dir: str, embedder=None) -> DataFrame:
    """Build the index with a batch embedding model supplied by the caller.

    Without one, a small deterministic stand-in model is used: it projects the
    lexical counts of each text onto 64 fixed pseudo-random directions, which
    exercises the batched model path without a network or model files.
    """
    from labelgate.operators.model_embedders import projection_embedder

    embedder = embedder or projection_embedder()
    root = fresh_dir(spark, "index-model")
    return ix.build_index(read_table(spark, data_dir, "chunk_rows"), root, embedder).select(*INDEX_COLUMNS)


def describe_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per label: chunks, documents, vector size, text lengths and zero vectors."""
    return ix.describe_index(common.index(spark, data_dir))


def compact_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last effective change per key of the chunk table's change feed."""
    return ix.compact_change_feed(read_table(spark, data_dir, "chunk_edits"))


def relabel_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every label change in the change feed with old and new label."""
    return ix.relabel_log(read_table(spark, data_dir, "chunk_edits"))


def texts_to_embed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Texts the change feed adds that have no vector yet."""
    return ix.texts_to_embed(read_table(spark, data_dir, "chunk_rows"), read_table(spark, data_dir, "chunk_edits"))


def synced_index(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Build version 0 from the chunk rows, sync it with the change feed; return (version 0, synced)."""
    root = fresh_dir(spark, "index")
    v0 = ix.build_index(read_table(spark, data_dir, "chunk_rows"), root)
    synced = ix.sync_index(root, read_table(spark, data_dir, "chunk_edits"))
    return v0, synced


def sync_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """The index brought up to the last version of the change feed."""
    return synced_index(spark, data_dir)[1].select(*INDEX_COLUMNS)


def index_as_of_version(spark: SparkSession, data_dir: str, version: int = AS_OF_VERSION) -> DataFrame:
    """The index as it stood at one commit version of the change feed."""
    root = fresh_dir(spark, "index")
    ix.build_index(read_table(spark, data_dir, "chunk_rows"), root)
    return ix.index_as_of(root, read_table(spark, data_dir, "chunk_edits"), version).select(*INDEX_COLUMNS)


def chunk_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inserts, updates and deletes between the initial index and the fully synced one."""
    v0 = ix.index_entries(read_table(spark, data_dir, "chunk_rows"))
    latest = ix.entries_at_version(v0, read_table(spark, data_dir, "chunk_edits"))
    return ix.chunk_changes(v0, latest)


def chunk_changes_by_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows of ``chunk_changes``, from stored snapshots of which only the differing ranges are read."""
    v0 = ix.index_entries(read_table(spark, data_dir, "chunk_rows"))
    latest = ix.entries_at_version(v0, read_table(spark, data_dir, "chunk_edits"))
    old, new = fresh_dir(spark, "snapshot"), fresh_dir(spark, "snapshot")
    snapshots.write_snapshot(v0, old)
    snapshots.write_snapshot(latest, new)
    return ix.chunk_changes(*snapshots.differing_rows(spark, old, new))


def revoked_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per label, the chunks taken away from it between the initial load and the latest version."""
    v0 = ix.index_entries(read_table(spark, data_dir, "chunk_rows"))
    latest = ix.entries_at_version(v0, read_table(spark, data_dir, "chunk_edits"))
    return ix.revoked_access(v0, latest)


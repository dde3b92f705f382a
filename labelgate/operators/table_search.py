"""Search of a caller's own table, whose columns and search mode are named in settings."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from labelgate.operators import cells, retrieval
from labelgate.operators.index import embed_entries
from labelgate.session import fresh_dir, materialize


@dataclass(frozen=True)
class SearchSettings:
    """Roles of a table's columns, hits per request, and ``ann`` or ``exact`` search."""

    key: str
    text: str
    uri: str
    departments: str
    path: str
    k: int = 5
    query_type: str = "ann"

    def __post_init__(self):
        if self.query_type not in ("ann", "exact"):
            raise ValueError("query_type must be 'ann' or 'exact'")


def sortable_key(table: DataFrame, key: str) -> Column:
    """A key as text that sorts like the key: whole numbers become hex digits above the smallest long."""
    if isinstance(table.schema[key].dataType, T.IntegralType):
        return F.lpad(F.hex(F.col(key).cast("bigint").bitwiseXOR(F.lit(-(1 << 63)))), 16, "0")
    return F.col(key).cast("string")


def table_entries(table: DataFrame, settings: SearchSettings) -> tuple[DataFrame, DataFrame]:
    """Index entries of the table's rows that have a key and text, and each entry's key and URI."""
    rows = table.where(F.col(settings.key).isNotNull() & (F.col(settings.text) != "")).select(
        sortable_key(table, settings.key).alias("chunk_id"),
        F.col(settings.path).alias("path"),
        F.col(settings.text).alias("chunked_text"),
        F.col(settings.departments).alias("departments"),
        F.col(settings.key).alias("key"),
        F.col(settings.uri).alias("uri"),
    )
    return materialize(embed_entries(rows), "table-entries"), rows.select("chunk_id", "key", "uri")


def search(searches: DataFrame, entries: DataFrame, settings: SearchSettings) -> DataFrame:
    """Hits of every request in the settings' search mode: request_id, rank, chunk_id, path, score."""
    if settings.query_type == "exact":
        return retrieval.retrieve(searches, entries, settings.k)
    vectors = entries.where(F.col("norm") > 0).select("embedding")
    if vectors.isEmpty():
        return retrieval.retrieve(searches, entries, settings.k)  # nothing to tell cells apart by
    centroids = cells.train_centroids(vectors)
    layout = cells.write_cell_layout(entries, centroids, fresh_dir(entries.sparkSession, "cells"))
    return cells.retrieve_ann(searches, entries, centroids, settings.k, assigned=layout)

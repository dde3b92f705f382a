"""Shared inputs of the jobs: parsed requests and the built index of a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from labelgate.operators.index import build_index
from labelgate.operators.requests import parse_requests, with_search_params
from labelgate.operators.retrieval import embed_queries
from labelgate.session import fresh_dir, materialize, spread
from labelgate.sources.tables import read_table


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed requests (one per request_id, with error codes) of the folder's request log."""
    return parse_requests(read_table(spark, data_dir, "chat_requests"))


def searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid requests with question, normalised filters and question vector, stored once per job.

    Retrieval jobs use the parsed requests in several branches; storing them
    parses every JSON body and embeds every question exactly once.
    """
    parsed = with_search_params(requests(spark, data_dir))
    return materialize(embed_queries(spread(parsed)), "searches")


def index(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Build the index of the folder's chunk table into a new folder and read it back."""
    root = root or fresh_dir(spark, "index")
    return build_index(read_table(spark, data_dir, "chunk_rows"), root)

"""The table of current documents, kept by merging batches of deliveries into it."""

from __future__ import annotations

from pyspark.sql import DataFrame

from labelgate.operators import corpus
from labelgate.session import list_dir_names, path_exists


def merge_documents(batch: DataFrame, root: str) -> DataFrame:
    """Merge deliveries into the documents table at ``root`` and return the table.

    Per doc_id the newer delivery wins, whatever order batches come in; merging one again
    changes nothing.  Each merge writes a new version of the table, which counts once it is complete.
    """
    spark = batch.sparkSession
    versions = sorted(n for n in list_dir_names(spark, root) if n.startswith("v"))
    done = [n for n in versions if path_exists(spark, f"{root}/{n}/_SUCCESS")]
    current = spark.read.parquet(f"{root}/{done[-1]}") if done else None
    number = int(versions[-1][1:]) + 1 if versions else 0
    path = f"{root}/v{number:06d}"
    corpus.merge_documents(current, batch).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path).drop("delivered")

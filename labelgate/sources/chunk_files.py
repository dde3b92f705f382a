"""The chunk table as files: semicolon-separated CSV exchange and the Parquet chunk table.

CSV format: UTF-8, LF line ends, a header ``path;chunked_text;chunk_id;departments``,
``;`` between fields, ``"`` around fields that need it with quotes doubled inside.
White space is never trimmed.  Null is written as ``\\N`` and the empty string as
``""``; a value that begins with a backslash gets another one before it, so that all
three stay distinct.  Records may span lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labelgate.sources.tables import CHUNK_SCHEMA

# CSV dialect of the chunk exchange files.
CSV_OPTIONS = {
    "header": "true",
    "sep": ";",
    "quote": '"',
    "escape": '"',
    "nullValue": "\\N",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


RECORDS_PER_FILE = 100_000  # one task reads a file, as records span lines


def _escaped(name: str) -> Column:
    value = F.col(name)
    return F.when(value.startswith("\\"), F.concat(F.lit("\\"), value)).otherwise(value).alias(name)


def _unescaped(name: str) -> Column:
    value = F.col(name)
    return F.when(value.startswith("\\"), F.expr(f"substring({name}, 2)")).otherwise(value).alias(name)


def write_chunks_csv(chunks: DataFrame, path: str) -> None:
    """Write a chunk table as a folder of CSV files (fails if the folder exists)."""
    (
        chunks.select(*(_escaped(c) for c in CHUNK_SCHEMA.fieldNames()))
        .write.options(**CSV_OPTIONS)
        .option("maxRecordsPerFile", RECORDS_PER_FILE)
        .option("lineSep", "\n")
        .mode("errorifexists")
        .csv(path)
    )


def read_chunks_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read chunk CSV files with the fixed four-string schema; records may span lines."""
    rows = spark.read.schema(CHUNK_SCHEMA).options(**CSV_OPTIONS).option("multiLine", "true").csv(path)
    return rows.select(*(_unescaped(c) for c in CHUNK_SCHEMA.fieldNames()))


# --- versioned chunk table with change capture ----------------------------------------

def _versions(spark: SparkSession, root: str) -> list[int]:
    from labelgate.session import list_dir_names

    names = list_dir_names(spark, f"{root}/_commits")
    return sorted(int(n[1:-5]) for n in names if n.startswith("v") and n.endswith(".json"))


def row_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Row-level changes between two versions of a table with repeats: the row, change_type, n_rows."""
    from pyspark.sql import functions as F

    cols = new.columns
    o = old.groupBy(*cols).agg(F.count(F.lit(1)).alias("n_old"))
    n = new.groupBy(*cols).agg(F.count(F.lit(1)).alias("n_new"))
    cond = None
    for c in cols:
        term = o[c].eqNullSafe(n[c])
        cond = term if cond is None else cond & term
    j = o.join(n, cond, "full_outer")
    delta = F.coalesce(n["n_new"], F.lit(0)) - F.coalesce(o["n_old"], F.lit(0))
    picked = [F.coalesce(n[c], o[c]).alias(c) for c in cols]
    out = j.select(*picked, delta.alias("delta")).where(F.col("delta") != 0)
    return out.select(
        *cols,
        F.when(F.col("delta") > 0, "insert").otherwise("delete").alias("change_type"),
        F.abs("delta").alias("n_rows"),
    )


def replace_chunk_table(chunks: DataFrame, root: str, schema=None) -> int:
    """Replace the chunk table at ``root`` with these rows as a new version and record its row changes.

    The first version records no changes.  Each later version writes the rows
    that were inserted or deleted relative to the version before it, so the
    table carries its own change feed.  A version is visible once committed.
    """
    from pyspark.sql import functions as F

    from labelgate.session import write_text_file

    spark = chunks.sparkSession
    schema = schema or CHUNK_SCHEMA
    versions = _versions(spark, root)
    version = (versions[-1] + 1) if versions else 0
    rows = chunks.select(*schema.fieldNames())
    rows.write.mode("errorifexists").parquet(f"{root}/v{version:06d}")
    if versions:
        old = spark.read.schema(schema).parquet(f"{root}/v{versions[-1]:06d}")
        new = spark.read.schema(schema).parquet(f"{root}/v{version:06d}")
        row_changes(old, new).withColumn("commit_version", F.lit(version).cast("bigint")).write.mode(
            "errorifexists"
        ).parquet(f"{root}/_changes/v{version:06d}")
    write_text_file(spark, f"{root}/_commits/v{version:06d}.json", f'{{"version": {version}}}')
    return version


def read_versioned_chunk_table(spark: SparkSession, root: str, version: int | None = None, schema=None) -> DataFrame:
    versions = _versions(spark, root)
    if not versions:
        raise FileNotFoundError(f"no committed chunk table at {root}")
    v = versions[-1] if version is None else version
    return spark.read.schema(schema or CHUNK_SCHEMA).parquet(f"{root}/v{v:06d}")

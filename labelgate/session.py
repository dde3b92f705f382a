"""Session helpers: where jobs may write their intermediate and output tables.

Jobs write to a folder below the shared checkpoint directory the cluster names
in ``spark.checkpoint.dir`` (or the one set with ``setCheckpointDir``).  When a
session has none, the SQL warehouse directory is used, which is also a shared,
cluster-wide setting.  Every run takes a new, uniquely named subfolder, so jobs
never delete or overwrite anything they did not create in the same run.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job tables of this session."""
    root = None
    try:
        root = spark.sparkContext.getCheckpointDir()
    except Exception:
        root = None
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir") + "/_labelgate"
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path below the shared root for one job run."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system holds it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def list_dir_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly below a folder (empty if it is absent)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(hpath)]


SLOT_BYTES = 32 << 20


def spread(df: DataFrame) -> DataFrame:
    """Spread a small DataFrame over all task slots before CPU-heavy per-row work.

    Large inputs already arrive in many partitions and pass through unchanged.  The
    optimizer's size estimate decides, so no job runs for it.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    size = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    return df.repartition(slots) if size < slots * SLOT_BYTES else df


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file atomically: to a temporary name, then renamed into place."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    final = jvm.org.apache.hadoop.fs.Path(path)
    tmp = jvm.org.apache.hadoop.fs.Path(path + f".tmp-{uuid.uuid4().hex[:8]}")
    fs = final.getFileSystem(conf)
    out = fs.create(tmp, False)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    if not fs.rename(tmp, final):
        raise OSError(f"could not publish {path}")


def read_text_file(spark: SparkSession, path: str) -> str:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(conf)
    stream = fs.open(hpath)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write a DataFrame to a new table folder below the shared root and read it back.

    Used where several branches of a job reuse one expensive intermediate:
    the lineage is cut, every branch reads the stored rows, and a lost
    executor does not force the intermediate to be recomputed.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

"""Landing streams: the request log and the model endpoint's replies as current tables.

Both jobs read their source as a file stream, keep their progress and state in
a checkpoint, and run with an ``availableNow`` trigger: they process what has
arrived, stop, and continue from the checkpoint on the next run.

* Requests are deduplicated by request_id in the stream's state store, so a
  replayed row is dropped whatever batch it arrives in, and late rows are never
  dropped (there is no watermark).  Parsed rows go to a Parquet file sink,
  whose commit log makes every batch land exactly once.
* Replies are folded per request_id into (greatest attempt, its status and
  body, set of attempts) by a stateful aggregation.  Each batch writes the
  updated rows once; the current table keeps each request's latest update.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labelgate.operators.generation import outcome_columns
from labelgate.operators.requests import REQUEST_COLUMNS, parse_requests
from labelgate.session import path_exists


def land_requests(source: DataFrame, table: str, checkpoint: str) -> None:
    """Run the request landing stream until the available input is processed."""
    parsed = parse_requests(source).select(*REQUEST_COLUMNS)
    query = (
        parsed.writeStream.format("parquet")
        .option("path", table)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_landed_requests(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(table).select(*REQUEST_COLUMNS)


def write_once(df: DataFrame, folder: str) -> None:
    """Write a batch's rows unless that batch already landed (a replayed batch writes nothing)."""
    if path_exists(df.sparkSession, f"{folder}/_SUCCESS"):
        return
    df.write.mode("append").parquet(folder)


def land_replies(source: DataFrame, table: str, checkpoint: str) -> None:
    """Run the reply landing stream: keep each request's highest attempt across batches."""
    folded = source.groupBy("request_id").agg(
        F.max(F.struct("attempt", "status", "body")).alias("last"),
        F.collect_set("attempt").alias("attempt_set"),
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        answer, error = outcome_columns(F.col("last.status"), F.col("last.body"))
        rows = batch.select(
            "request_id",
            answer,
            error,
            F.size("attempt_set").cast("int").alias("attempts"),
            F.col("last.attempt").alias("attempt"),
        )
        write_once(rows, f"{table}/batch_id={batch_id}")

    query = (
        folded.writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_current_replies(spark: SparkSession, table: str) -> DataFrame:
    """Current answer-or-error per request: the row of the latest batch that updated it."""
    rows = spark.read.parquet(table)
    w = Window.partitionBy("request_id").orderBy(F.desc("batch_id"))
    return (
        rows.withColumn("_n", F.row_number().over(w))
        .where(F.col("_n") == 1)
        .select("request_id", "answer", "error", F.col("attempts").cast("int").alias("attempts"))
    )


def request_rates(source: DataFrame, table: str, checkpoint: str) -> None:
    """Run the hourly request-rate stream: requests and invalid requests per hour of sending time.

    Replays are dropped by the request_id state; late rows update their own
    hour's count, because without a watermark no window is ever closed.
    """
    parsed = parse_requests(source)
    counts = parsed.groupBy(F.window("received_at", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("n_requests"), F.count_if(F.col("error").isNotNull()).alias("n_invalid")
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(F.col("w.start").alias("window_start"), "n_requests", "n_invalid")
        write_once(rows, f"{table}/batch_id={batch_id}")

    query = (
        counts.writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_request_rates(spark: SparkSession, table: str) -> DataFrame:
    rows = spark.read.parquet(table)
    w = Window.partitionBy("window_start").orderBy(F.desc("batch_id"))
    return rows.withColumn("_n", F.row_number().over(w)).where(F.col("_n") == 1).select(
        "window_start", "n_requests", "n_invalid"
    )

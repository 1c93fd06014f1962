"""Per-station daily summary of the sensor feed, kept current as a stream.

Readings arrive in load order and may be late by any amount or re-sent with
corrections, so no watermark can close a day. Each micro-batch is applied
with ``foreachBatch`` as two idempotent upserts:

1. the batch's readings merge into a table of latest readings keyed by
   (station, hour), partitioned by day (latest ``loaded_at`` wins);
2. every day the batch touched is re-summarised from that table and
   upserted into the output table.

Both writes add a new version of the touched day partitions (nothing is
overwritten), so replaying a batch after a failure gives the same tables; the stream's own
checkpoint records which files have been consumed, so a restart neither
loses nor double counts rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.ingest import merge_by_key, read_versioned
from tessera.sources.tables import SCHEMAS

KEYS = ["station_id", "date_time"]


def daily_summary(readings: DataFrame) -> DataFrame:
    """One row per station and day from latest readings."""
    return readings.groupBy("station_id", "day").agg(
        F.count_distinct("date_time").alias("n_hours"), F.avg("target_carbon_monoxide").alias("co_mean"),
        F.max("sensor_1").alias("sensor_1_max"), F.max("loaded_at").alias("last_loaded"))


def apply_batch(spark: SparkSession, batch: DataFrame, latest_path: str, output_path: str) -> None:
    """Fold one micro-batch into the latest-readings and output tables."""
    incoming = batch.withColumn("day", F.to_date("date_time"))
    touched = incoming.select("day").distinct()
    if touched.limit(1).count() == 0:
        return
    merge_by_key(spark, incoming, latest_path, KEYS, "day", order="loaded_at")
    latest = read_versioned(spark, latest_path, "day").join(touched, "day", "left_semi")
    summary = daily_summary(latest)
    merge_by_key(spark, summary, output_path, ["station_id", "day"], "day")


def last_loaded_per_day(readings: DataFrame) -> DataFrame:
    return readings.groupBy("station_id", F.to_date("date_time").alias("day")).agg(F.max("loaded_at").alias("x"))


def consume(spark: SparkSession, source: str, checkpoint: str, apply: Callable[[DataFrame], None],
            files_per_batch: int | None = None) -> None:
    """Hand every file now under ``source`` (a Parquet file, folder or glob
    with the sensor schema) to ``apply`` and stop; rerunning picks up only new
    files. All waiting files form one micro-batch unless ``files_per_batch``
    splits them: each batch rewrites the days it touches, so a backlog taken
    file by file would rewrite the same days over and over."""
    reader = spark.readStream.schema(SCHEMAS["sensor_readings"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if source.endswith(".parquet") and not any(ch in source for ch in "*?["):
        # A file source watches folders; a one-file glob lets it watch one file.
        source = f"{source[:-1]}[{source[-1]}]"
    query = (reader.parquet(source).writeStream.foreachBatch(lambda batch, _epoch: apply(batch))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def run_stream(spark: SparkSession, source: str, latest_path: str, output_path: str, checkpoint: str,
               files_per_batch: int | None = None) -> None:
    """Bring the daily summary up to date with the files under ``source``."""
    consume(spark, source, checkpoint, lambda batch: apply_batch(spark, batch, latest_path, output_path),
            files_per_batch)


def read_output(spark: SparkSession, output_path: str) -> DataFrame:
    schema = ("station_id bigint, day date, n_hours bigint, co_mean double, sensor_1_max double, "
              "last_loaded timestamp_ntz")
    return read_versioned(spark, output_path, "day", schema).select(
        "station_id", "day", "n_hours", "co_mean", "sensor_1_max", "last_loaded")

"""Episodes in which a station's fourth sensor failed, kept current as a stream.

A late or re-sent reading can start, extend, shorten, split, join or remove an
episode, however old it is. So each micro-batch updates three tables:

1. the latest reading of every station and hour, partitioned by day;
2. the stretches of failed and of sound readings within each day, made anew
   for the days that the batch touched;
3. the episodes, partitioned by groups of stations and made anew from the
   stretches for the groups that the batch touched.

Readings are read again only for touched days; older days count through their
few stretches. Every write replaces whole partitions and depends only on the
readings seen so far, so a replayed batch changes nothing, and the order of
arrival doesn't matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.ingest import merge_by_key, read_versioned, replace_partitions
from tessera.streaming.sensor_daily import KEYS, consume

STATION_GROUPS = 64
STRETCHES = "station_id bigint, failed boolean, first_hour timestamp_ntz, last_hour timestamp_ntz, n_readings bigint"


def station_group() -> F.Column:
    return F.pmod(F.xxhash64("station_id"), F.lit(STATION_GROUPS)).cast("int")


def join_stretches(stretches: DataFrame, keys: list[str]) -> DataFrame:
    """Join neighbouring stretches of one state, in order of time within ``keys``."""
    in_time = Window.partitionBy(*keys).orderBy("first_hour")
    turns = F.coalesce(F.lag("failed").over(in_time) != F.col("failed"), F.lit(True))
    return (stretches.withColumn("_turns", turns.cast("int")).withColumn("_stretch", F.sum("_turns").over(in_time))
            .groupBy(*keys, "_stretch", "failed")
            .agg(F.min("first_hour").alias("first_hour"), F.max("last_hour").alias("last_hour"),
                 F.sum("n_readings").alias("n_readings")).drop("_stretch"))


def day_stretches(readings: DataFrame) -> DataFrame:
    """Stretches of failed and of sound readings per station and day. A
    reading that lacks either sensor is neither."""
    single = readings.select(
        "station_id", "day", (F.col("sensor_4") <= 200 + F.col("sensor_1") / 2).alias("failed"),
        F.col("date_time").alias("first_hour"), F.col("date_time").alias("last_hour"),
        F.lit(1).cast("long").alias("n_readings")).filter(F.col("failed").isNotNull())
    return join_stretches(single, ["station_id", "day"])


def apply_batch(spark: SparkSession, batch: DataFrame, base: str) -> None:
    """Fold one micro-batch into the three tables under ``base``. Readings
    without a station or an hour belong to no episode."""
    incoming = batch.select(*KEYS, "sensor_1", "sensor_4", "loaded_at", F.to_date("date_time").alias("day")).dropna(
        subset=KEYS)
    touched = incoming.agg(F.collect_set("day").alias("days"), F.collect_set(station_group()).alias("groups")).first()
    if not touched["days"]:
        return
    merge_by_key(spark, incoming, f"{base}/latest", KEYS, "day", order="loaded_at")
    latest = read_versioned(spark, f"{base}/latest", "day").filter(F.col("day").isin(touched["days"]))
    replace_partitions(spark, day_stretches(latest), f"{base}/stretches", "day", touched["days"])
    stretches = read_versioned(spark, f"{base}/stretches", "day", f"{STRETCHES}, day date")
    affected = stretches.filter(station_group().isin(touched["groups"]))
    episodes = join_stretches(affected, ["station_id"]).filter("failed").withColumn("station_group", station_group())
    replace_partitions(spark, episodes, f"{base}/episodes", "station_group", touched["groups"])


def run_stream(spark: SparkSession, source: str, base: str, files_per_batch: int | None = None) -> None:
    """Bring the episodes under ``base`` up to date with the files under
    ``source``; after a stop, the next run goes on where the last one ended."""
    consume(spark, source, f"{base}/_checkpoint", lambda batch: apply_batch(spark, batch, base), files_per_batch)


def read_episodes(spark: SparkSession, base: str) -> DataFrame:
    return read_versioned(spark, f"{base}/episodes", "station_group", STRETCHES).select(
        "station_id", "first_hour", "last_hour", "n_readings")

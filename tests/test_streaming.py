import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from tessera.plans import sensors as Se
from tessera.operators import ingest as I
from tessera.streaming import sensor_daily as SD
from tessera.streaming import sensor_failures as SF
from tests.compare import assert_same


def test_stream_matches_sql(spark, root):
    assert_same(Se.sensor_stream_daily(spark, root), root, Se.SENSOR_STREAM_DAILY_SQL)


def test_restart_with_late_files_loses_and_double_counts_nothing(spark, root):
    work = tempfile.mkdtemp(prefix="stream-test-")
    raw = Se.raw_readings(spark, root)
    # Split the feed by load time into three arrival files; the last one holds
    # late and re-sent readings for days already summarised.
    ordered = raw.withColumn("_r", F.percent_rank().over(Window.orderBy("loaded_at")))
    parts = [ordered.filter(F.col("_r") < 0.4), ordered.filter((F.col("_r") >= 0.4) & (F.col("_r") < 0.8)),
             ordered.filter(F.col("_r") >= 0.8)]
    src, latest, out, ckpt = f"{work}/src", f"{work}/latest", f"{work}/out", f"{work}/ckpt"
    for i, p in enumerate(parts[:2]):
        p.drop("_r").coalesce(1).write.parquet(f"{src}/part{i}")
    SD.run_stream(spark, f"{src}/*", latest, out, ckpt)
    # Restart after a stop: the same two files again plus a new one.
    parts[2].drop("_r").coalesce(1).write.parquet(f"{src}/part2")
    SD.run_stream(spark, f"{src}/*", latest, out, ckpt)
    SD.run_stream(spark, f"{src}/*", latest, out, ckpt)
    assert_same(SD.read_output(spark, out), root, Se.SENSOR_STREAM_DAILY_SQL)


def test_waiting_files_are_taken_together(spark, root):
    work = tempfile.mkdtemp(prefix="backlog-test-")
    raw = Se.raw_readings(spark, root)
    raw.repartition(5).write.parquet(f"{work}/in")
    batches = []
    SD.consume(spark, f"{work}/in", f"{work}/ckpt", lambda batch: batches.append(batch.count()))
    assert batches == [raw.count()]


def test_failure_episodes_match_sql(spark, root, odd_root):
    for folder in (root, odd_root):
        assert_same(Se.sensor_failure_episodes(spark, folder), folder, Se.SENSOR_FAILURE_EPISODES_SQL)


def test_episodes_follow_late_and_resent_readings(spark):
    work = tempfile.mkdtemp(prefix="episodes-test-")

    def arrive(name, hours):
        """Readings made up for the test: hour of the feed, load number, fourth sensor."""
        rows = spark.createDataFrame(hours, "h int, load int, sensor_4 double").selectExpr(
            "7L AS station_id", "timestamp_ntz'2021-03-01 00:00:00' + make_dt_interval(0, h) AS date_time",
            "100D AS sensor_1", "sensor_4", "timestamp_ntz'2021-04-01 00:00:00' + make_dt_interval(0, load) AS loaded_at")
        rows.coalesce(1).write.parquet(f"{work}/in/{name}")
        SF.run_stream(spark, f"{work}/in/*", f"{work}/out")
        first = "timestampdiff(HOUR, timestamp_ntz'2021-03-01 00:00:00', {})"
        return sorted(map(tuple, SF.read_episodes(spark, f"{work}/out").selectExpr(
            first.format("first_hour"), first.format("last_hour"), "n_readings").collect()))

    low, high = 250.0, 900.0
    assert arrive("a", [(22, 1, low), (23, 1, low), (26, 1, low), (50, 1, high), (60, 1, low)]) == [(22, 26, 3), (60, 60, 1)]
    assert arrive("b", [(24, 2, high)]) == [(22, 23, 2), (26, 26, 1), (60, 60, 1)]  # splits one
    assert arrive("c", [(24, 3, None), (50, 3, low)]) == [(22, 60, 5)]  # joins all
    assert arrive("d", [(24, 2, high), (60, 0, high)]) == [(22, 60, 5)]  # older loads change nothing
    assert arrive("e", [(h, 4, high) for h in (22, 23, 26, 50, 60)]) == []  # removes all


def test_a_read_is_one_scan_after_many_merges(spark):
    target = f"{tempfile.mkdtemp(prefix='merge-test-')}/t"
    for i in range(6):
        rows = spark.createDataFrame([(i, i % 3, i), (100, 7, 10 - i)], "k int, part int, x int")
        I.merge_by_key(spark, rows, target, ["k"], "part", order="x")
    table = I.read_versioned(spark, target, "part")
    assert sorted(map(tuple, table.select("k", "part", "x").collect())) == [(i, i % 3, i) for i in range(6)] + [(100, 7, 10)]
    assert "Union" not in table._jdf.queryExecution().toString()
    I.replace_partitions(spark, table.filter("false"), target, "part", [0, 7])
    assert {r.part for r in I.read_versioned(spark, target, "part").collect()} == {1, 2}

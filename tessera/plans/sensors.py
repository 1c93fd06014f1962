"""Hourly air-quality feed: cleaning and ingest, gap filling, daily cycles,
decomposition, correlations and components.

The raw feed repeats rows and re-sends readings; the valid reading of a
station and hour is the one with the latest ``loaded_at``.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window as W
from pyspark.sql import functions as F

from tessera.functions.dates import is_weekend
from tessera.functions.numeric import cyclic_shift
from tessera.operators import ingest as I
from tessera.operators import ordered as O
from tessera.operators import stats as S
from tessera.operators import timeseries as TS
from tessera.operators.reshape import unpivot
from tessera.sources.tables import SCHEMAS, read_table

WEATHER = ["deg_C", "relative_humidity", "absolute_humidity"]
SENSORS = ["sensor_1", "sensor_2", "sensor_3", "sensor_4", "sensor_5"]
TARGETS = ["target_carbon_monoxide", "target_benzene", "target_nitrogen_oxides"]
MEASURES = WEATHER + SENSORS + TARGETS
KEYS = ["station_id", "date_time"]


def raw_readings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "sensor_readings")


def latest_readings(spark: SparkSession, root: str, cols: list[str] | None = None,
                    by_station: bool = False) -> DataFrame:
    """One row per station and hour: the latest load wins, copies collapse.

    ``cols`` limits the carried columns (so the scan reads only those);
    ``by_station`` hash-partitions by station first, so a later per-station
    window reuses this one shuffle instead of adding a second."""
    raw = raw_readings(spark, root)
    if cols is not None:
        raw = raw.select(*KEYS, *[c for c in cols if c not in KEYS and c != "loaded_at"], "loaded_at")
    if by_station:
        raw = raw.repartition("station_id")
    return I.latest_per_key(raw, KEYS, "loaded_at")


LATEST_SQL = """(SELECT * FROM sensor_readings QUALIFY row_number() OVER (PARTITION BY station_id, date_time
   ORDER BY loaded_at DESC) = 1)"""


def ingest_readings(spark: SparkSession, root: str, target: str) -> None:
    """Upsert the feed into ``target``, partitioned by day of ``date_time``:
    per station and hour the latest load wins, so reruns and restarts give
    the same table."""
    incoming = raw_readings(spark, root).withColumn("day", F.to_date("date_time"))
    I.merge_by_key(spark, incoming, target, KEYS, "day", order="loaded_at")


def sensor_ingest_latest(spark: SparkSession, root: str) -> DataFrame:
    """Run the ingest into a table under the shared folder and return it."""
    target = I.table_location(spark, "sensor_readings_clean", root)
    ingest_readings(spark, root, target)
    return I.read_versioned(spark, target, "day", SCHEMAS["sensor_readings"]).select(*raw_readings(spark, root).columns)


SENSOR_INGEST_LATEST_SQL = f"SELECT * FROM {LATEST_SQL}"


def sensor_fill_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Each station's complete hourly series with flagged inserted hours and
    measures carried forward."""
    clean = latest_readings(spark, root, MEASURES, by_station=True).select(*KEYS, *MEASURES)
    return TS.fill_gaps(clean, ["station_id"], "date_time", MEASURES).select(*KEYS, "is_gap", *MEASURES)


SENSOR_FILL_GAPS_SQL = f"""
WITH c AS {LATEST_SQL},
s AS (SELECT station_id, min(date_time) AS t0, max(date_time) AS t1 FROM c GROUP BY 1),
h AS (SELECT station_id, unnest(generate_series(t0, t1, INTERVAL 1 HOUR)) AS date_time FROM s),
j AS (SELECT h.station_id, h.date_time, c.station_id IS NULL AS is_gap, {', '.join('c.' + m for m in MEASURES)}
      FROM h LEFT JOIN c ON h.station_id = c.station_id AND h.date_time = c.date_time)
SELECT station_id, date_time, is_gap, {', '.join(
    f"last_value({m} IGNORE NULLS) OVER (PARTITION BY station_id ORDER BY date_time ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS {m}"
    for m in MEASURES)} FROM j
"""


def sensor_cyclic_profile(spark: SparkSession, root: str) -> DataFrame:
    """Mean of every measure by shifted hour of day and weekend flag."""
    clean = latest_readings(spark, root)
    long = unpivot(clean.select("date_time", *MEASURES), ["date_time"], MEASURES, "measure", "value")
    return long.groupBy("measure", is_weekend("date_time").alias("weekend"),
                        cyclic_shift(F.hour("date_time"), 20, 24).cast("int").alias("shifted_hour")).agg(
        F.count("value").alias("n"), F.avg("value").alias("mean_value")).filter(F.col("n") > 0)


SENSOR_CYCLIC_PROFILE_SQL = f"""
WITH c AS {LATEST_SQL},
l AS (UNPIVOT (SELECT date_time, {', '.join(MEASURES)} FROM c) ON {', '.join(MEASURES)} INTO NAME measure VALUE value)
SELECT measure, dayofweek(date_time) IN (0, 6) AS weekend, ((hour(date_time) + 20) % 24)::INTEGER AS shifted_hour,
       count(value) AS n, avg(value) AS mean_value FROM l GROUP BY 1, 2, 3 HAVING count(value) > 0
"""


def sensor_moving_average(spark: SparkSession, root: str) -> DataFrame:
    """Trailing 25-reading mean of each target per station, NULL until the
    window holds 25 non-null values."""
    d = latest_readings(spark, root, TARGETS, by_station=True).select(*KEYS, *TARGETS)
    names = {"target_carbon_monoxide": "co_ma25", "target_benzene": "benzene_ma25",
             "target_nitrogen_oxides": "nox_ma25"}
    for t, out in names.items():
        d = O.trailing_mean_complete(d, ["station_id"], "date_time", t, 25, out)
    return d.select(*KEYS, *names.values())


SENSOR_MOVING_AVERAGE_SQL = f"""
WITH c AS {LATEST_SQL}
SELECT station_id, date_time, {', '.join(
    f"CASE WHEN count({t}) OVER w = 25 THEN avg({t}) OVER w END AS {o}"
    for t, o in [("target_carbon_monoxide", "co_ma25"), ("target_benzene", "benzene_ma25"),
                 ("target_nitrogen_oxides", "nox_ma25")])}
FROM c WINDOW w AS (PARTITION BY station_id ORDER BY date_time ROWS BETWEEN 24 PRECEDING AND CURRENT ROW)
"""


def decomposed_measures(spark: SparkSession, root: str) -> DataFrame:
    """The gap-filled series with trend and seasonal part (period 24) of every
    measure beside it, one row per station and hour."""
    return TS.decompose_each(sensor_fill_gaps(spark, root), ["station_id"], "date_time", MEASURES)


def sensor_decompose_many(spark: SparkSession, root: str) -> DataFrame:
    """Additive decomposition (period 24) of every measure of every station."""
    each = decomposed_measures(spark, root)
    parts = F.explode(F.array(*[F.struct(
        F.lit(m).alias("measure"), F.col(m).alias("value"), F.col(f"{m}_trend").alias("trend"),
        F.col(f"{m}_seasonal").alias("seasonal")) for m in MEASURES])).alias("p")
    adjusted = F.col("value") - F.col("seasonal")
    return each.select(*KEYS, parts).select("station_id", "p.measure", "date_time", "p.value", "p.trend", "p.seasonal").select(
        "*", (F.col("value") - F.col("trend") - F.col("seasonal")).alias("remainder"), adjusted.alias("season_adjust"))


SENSOR_DECOMPOSE_MANY_SQL = f"""
WITH f AS ({SENSOR_FILL_GAPS_SQL}),
l AS (UNPIVOT (SELECT station_id, date_time, {', '.join(MEASURES)} FROM f) ON {', '.join(MEASURES)}
      INTO NAME measure VALUE value),
t AS (SELECT *, CASE WHEN count(value) OVER w1 = 24 AND count(value) OVER w2 = 24
                     THEN (avg(value) OVER w1 + avg(value) OVER w2) / 2 END AS trend FROM l
      WINDOW w1 AS (PARTITION BY station_id, measure ORDER BY date_time ROWS BETWEEN 12 PRECEDING AND 11 FOLLOWING),
             w2 AS (PARTITION BY station_id, measure ORDER BY date_time ROWS BETWEEN 11 PRECEDING AND 12 FOLLOWING)),
h AS (SELECT station_id, measure, hour(date_time) AS hr, avg(value - trend) AS hm FROM t GROUP BY 1, 2, 3),
s AS (SELECT station_id, measure, hr, hm - avg(hm) OVER (PARTITION BY station_id, measure) AS seasonal FROM h)
SELECT t.station_id, t.measure, t.date_time, value, trend, seasonal, value - trend - seasonal AS remainder,
       value - seasonal AS season_adjust
FROM t LEFT JOIN s ON t.station_id = s.station_id AND t.measure = s.measure AND hour(t.date_time) = s.hr
"""


def benzene_offsets(training: DataFrame) -> DataFrame:
    """Fitted state: 24 hourly seasonal offsets of log1p benzene per station,
    from each station's gap-filled series between its first and last
    non-null benzene hour among ``training`` rows."""
    y = training.select(*KEYS, F.log1p("target_benzene").alias("y"))
    known = F.when(F.col("y").isNotNull(), F.col("date_time"))
    of_station = W.partitionBy("station_id")
    spanned = y.select("*", F.min(known).over(of_station).alias("_a"), F.max(known).over(of_station).alias("_b")).filter(
        F.col("date_time").between(F.col("_a"), F.col("_b"))).drop("_a", "_b")
    filled = TS.fill_gaps(spanned, ["station_id"], "date_time", ["y"])
    return TS.seasonal_offsets(filled.select(*KEYS, "y"), ["station_id"], "date_time", "y")


def sensor_seasonal_offsets(spark: SparkSession, root: str) -> DataFrame:
    """Hourly seasonal offsets of log1p benzene learned per station from
    training hours, attached to every clean row by hour of day."""
    clean = latest_readings(spark, root, ["target_benzene"], by_station=True)
    offs = benzene_offsets(clean)
    return clean.select(*KEYS, F.hour("date_time").alias("hour")).join(offs, ["station_id", "hour"], "left").select(
        *KEYS, F.col("offset").alias("benzene_seasonal"))


SENSOR_SEASONAL_OFFSETS_SQL = f"""
WITH c AS {LATEST_SQL},
b AS (SELECT station_id, min(date_time) AS a, max(date_time) AS z FROM c WHERE target_benzene IS NOT NULL GROUP BY 1),
h AS (SELECT station_id, unnest(generate_series(a, z, INTERVAL 1 HOUR)) AS date_time FROM b),
j AS (SELECT h.station_id, h.date_time, last_value(ln(1 + c.target_benzene) IGNORE NULLS) OVER
        (PARTITION BY h.station_id ORDER BY h.date_time ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS y
      FROM h LEFT JOIN c ON h.station_id = c.station_id AND h.date_time = c.date_time),
t AS (SELECT *, CASE WHEN count(y) OVER w1 = 24 AND count(y) OVER w2 = 24
                     THEN (avg(y) OVER w1 + avg(y) OVER w2) / 2 END AS trend FROM j
      WINDOW w1 AS (PARTITION BY station_id ORDER BY date_time ROWS BETWEEN 12 PRECEDING AND 11 FOLLOWING),
             w2 AS (PARTITION BY station_id ORDER BY date_time ROWS BETWEEN 11 PRECEDING AND 12 FOLLOWING)),
hm AS (SELECT station_id, hour(date_time) AS hr, avg(y - trend) AS m FROM t GROUP BY 1, 2),
s AS (SELECT station_id, hr, m - avg(m) OVER (PARTITION BY station_id) AS seasonal FROM hm)
SELECT c.station_id, c.date_time, s.seasonal AS benzene_seasonal
FROM c LEFT JOIN s ON c.station_id = s.station_id AND hour(c.date_time) = s.hr
"""


def sensor_corr_deseasonalized(spark: SparkSession, root: str) -> DataFrame:
    """Correlation of each weather and sensor column with each target, raw
    and after removing each series' daily cycle (pooled over stations)."""
    each = decomposed_measures(spark, root)
    wide = each.select(*[F.col(m).alias(f"v_{m}") for m in MEASURES],
                       *[(F.col(m) - F.col(f"{m}_seasonal")).alias(f"a_{m}") for m in MEASURES]).persist()  # read twice
    feats = WEATHER + SENSORS
    both = S.pearson_pairs(wide, [(f"{side}_{f}", f"{side}_{t}") for side in "va" for t in TARGETS for f in feats])
    wide.unpersist()
    raw, adj = both.filter("x LIKE 'v%'"), both.filter("x LIKE 'a%'")
    raw = raw.select(F.substring("y", 3, 100).alias("target"), F.substring("x", 3, 100).alias("feature"),
                     F.col("r").alias("corr_raw"))
    adj = adj.select(F.substring("y", 3, 100).alias("target"), F.substring("x", 3, 100).alias("feature"),
                     F.col("r").alias("corr_adjusted"))
    return raw.join(adj, ["target", "feature"])


def sensor_corr_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of every ordered pair of the eleven measures."""
    return S.pearson_pairs(latest_readings(spark, root, MEASURES), [(x, y) for x in MEASURES for y in MEASURES])


SENSOR_CORR_MATRIX_SQL = f"WITH c AS {LATEST_SQL} " + " UNION ALL ".join(
    f"SELECT '{x}' AS x, '{y}' AS y, regr_count({y}, {x}) AS n, CASE WHEN regr_count({y}, {x}) >= 2 AND "
    f"regr_sxx({y}, {x}) > 0 AND regr_syy({y}, {x}) > 0 THEN regr_sxy({y}, {x}) / sqrt(regr_sxx({y}, {x}) * "
    f"regr_syy({y}, {x})) END AS r FROM c" for x in MEASURES for y in MEASURES)


def _moments(df: DataFrame, cols: list[str], y: str | None = None) -> tuple[int, np.ndarray, np.ndarray, np.ndarray, float]:
    """(n, means, cross-product matrix about the means, X'y about the means,
    y'y about the mean) from one aggregate; only a cols-by-cols matrix
    reaches the Spark driver."""
    aggs = [F.count(F.lit(1)).alias("n")] + [F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)]
    if y:
        aggs.append(F.avg(y).alias("my"))
    first = df.agg(*aggs).first()
    n = first["n"]
    means = np.array([first[f"m{i}"] for i in range(len(cols))])
    cent = [(F.col(c) - F.lit(float(means[i]))) for i, c in enumerate(cols)]
    prods = []
    for i in range(len(cols)):
        for j in range(i, len(cols)):
            prods.append(F.sum(cent[i] * cent[j]).alias(f"p{i}_{j}"))
    if y:
        cy = F.col(y) - F.lit(float(first["my"]))
        prods += [F.sum(cent[i] * cy).alias(f"q{i}") for i in range(len(cols))] + [F.sum(cy * cy).alias("yy")]
    row = df.agg(*prods).first()
    k = len(cols)
    mat = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            mat[i, j] = mat[j, i] = row[f"p{i}_{j}"]
    xy = np.array([row[f"q{i}"] for i in range(k)]) if y else None
    return n, means, mat, xy, (row["yy"] if y else 0.0)


def sensor_pca(spark: SparkSession, root: str) -> DataFrame:
    """Principal components of the standardised weather and sensor columns:
    standard deviation and variance share of each."""
    cols = WEATHER + SENSORS
    d = latest_readings(spark, root).dropna(subset=cols)
    n, _, mat, _, _ = _moments(d, cols)
    sd = np.sqrt(np.diag(mat) / (n - 1))
    corr = mat / (n - 1) / np.outer(sd, sd)
    eig = np.sort(np.linalg.eigvalsh(corr))[::-1]
    eig = np.clip(eig, 0.0, None)
    share = eig / len(cols)
    rows = [(i + 1, float(np.sqrt(e)), float(s), float(c)) for i, (e, s, c) in enumerate(zip(eig, share, np.cumsum(share)))]
    return spark.createDataFrame(rows, "component int, std_dev double, variance_share double, cumulative_share double")


def sensor_pls(spark: SparkSession, root: str, components: int = 5) -> DataFrame:
    """Single-response partial least squares of log1p carbon monoxide on the
    standardised sensor columns, run on the aggregated X'X and X'y (kernel
    PLS): the share of X and of y variance explained per component."""
    cols = WEATHER + SENSORS
    d = latest_readings(spark, root).dropna(subset=cols + ["target_carbon_monoxide"]).withColumn(
        "_y", F.log1p("target_carbon_monoxide"))
    n, _, mat, xy, yy = _moments(d, cols, "_y")
    sd = np.sqrt(np.diag(mat) / (n - 1))
    s_mat = mat / np.outer(sd, sd)
    s_vec = xy / sd
    total_x = np.trace(s_mat)
    rows = []
    for c in range(components):
        norm = np.linalg.norm(s_vec)
        if norm == 0:
            rows.append((c + 1, 0.0, 0.0))
            continue
        w = s_vec / norm
        sw = s_mat @ w
        tt = float(w @ sw)
        x_share = float(sw @ sw) / tt / total_x
        y_share = float(w @ s_vec) ** 2 / tt / yy
        rows.append((c + 1, float(max(x_share, 0.0)), float(max(y_share, 0.0))))
        s_vec = s_vec - sw * float(w @ s_vec) / tt
        s_mat = s_mat - np.outer(sw, sw) / tt
    return spark.createDataFrame(rows, "component int, x_share double, y_share double")


def station_active_count(spark: SparkSession, root: str) -> DataFrame:
    """Stations reporting on each day that some station starts or stops."""
    span = latest_readings(spark, root, []).groupBy("station_id").agg(
        F.to_date(F.min("date_time")).alias("start"), F.to_date(F.max("date_time")).alias("stop"))
    return O.active_count(span, "start", "stop", "day").orderBy("day")


STATION_ACTIVE_COUNT_SQL = """
WITH s AS (SELECT station_id, min(date_time)::DATE AS a, max(date_time)::DATE AS b FROM sensor_readings GROUP BY 1),
d AS (SELECT a AS day FROM s UNION SELECT b FROM s)
SELECT day, ((SELECT count(*) FROM s WHERE a <= day) - (SELECT count(*) FROM s WHERE b <= day))::BIGINT AS active FROM d
"""


def sensor_null_model_rmse(spark: SparkSession, root: str,
                           split: dt.datetime = dt.datetime(2021, 10, 1)) -> DataFrame:
    """RMSE on the log1p scale of the naive forecast (training mean of
    log1p target) for each pollutant, training before ``split``."""
    c = latest_readings(spark, root, TARGETS)
    long = unpivot(c.select("date_time", *TARGETS), ["date_time"], TARGETS, "target", "v").filter(
        F.col("v").isNotNull()).withColumn("ly", F.log1p("v")).withColumn(
        "is_train", F.col("date_time") < F.lit(split.isoformat(" ")).cast("timestamp_ntz"))
    means = long.groupBy("target").agg(F.count_if("is_train").alias("n_train"), F.count_if(~F.col("is_train")).alias(
        "n_test"), F.avg(F.when(F.col("is_train"), F.col("ly"))).alias("null_value"))
    err = long.filter(~F.col("is_train")).join(means.select("target", "null_value"), "target").groupBy("target").agg(
        F.sqrt(F.avg(F.pow(F.col("ly") - F.col("null_value"), 2))).alias("rmse"))
    out = means.join(err, "target", "left")
    frame = spark.createDataFrame([(t,) for t in TARGETS], "target string")
    return frame.join(out, "target", "left").select(
        "target", F.coalesce("n_train", F.lit(0)).alias("n_train"), F.coalesce("n_test", F.lit(0)).alias("n_test"),
        "null_value", F.when((F.col("n_train") > 0) & (F.col("n_test") > 0), F.col("rmse")).alias("rmse"))


SENSOR_NULL_MODEL_RMSE_SQL = f"""
WITH c AS {LATEST_SQL},
l AS (UNPIVOT (SELECT date_time, {', '.join(TARGETS)} FROM c) ON {', '.join(TARGETS)} INTO NAME target VALUE v),
m AS (SELECT target, count(*) FILTER (WHERE date_time < TIMESTAMP '2021-10-01') AS n_train,
             count(*) FILTER (WHERE date_time >= TIMESTAMP '2021-10-01') AS n_test,
             avg(ln(1 + v)) FILTER (WHERE date_time < TIMESTAMP '2021-10-01') AS null_value FROM l GROUP BY 1)
SELECT m.target, n_train, n_test, null_value,
  CASE WHEN n_train > 0 AND n_test > 0 THEN
   (SELECT sqrt(avg((ln(1 + v) - m.null_value) ^ 2)) FROM l WHERE l.target = m.target AND date_time >= TIMESTAMP '2021-10-01') END AS rmse
FROM m
"""


def sensor_stream_daily(spark: SparkSession, root: str) -> DataFrame:
    """Stream the feed into a per-station daily summary that late and
    re-sent readings correct; returns the output table."""
    from tessera.streaming import sensor_daily as SD
    base = I.table_location(spark, "sensor_stream_daily", root)
    SD.run_stream(spark, f"{root.rstrip('/')}/sensor_readings.parquet", f"{base}/latest", f"{base}/daily",
                  f"{base}/_checkpoint")
    return SD.read_output(spark, f"{base}/daily")


SENSOR_STREAM_DAILY_SQL = f"""
WITH c AS {LATEST_SQL}
SELECT station_id, date_time::DATE AS day, count(DISTINCT date_time) AS n_hours, avg(target_carbon_monoxide) AS co_mean,
       max(sensor_1) AS sensor_1_max, max(loaded_at) AS last_loaded
FROM c GROUP BY 1, 2
"""


def sensor_failure_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Stream the feed into a table of the episodes in which a station's
    fourth sensor failed, with its first and last failed hour and the number
    of failed readings; late and re-sent readings correct it."""
    from tessera.streaming import sensor_failures as SF
    base = I.table_location(spark, "sensor_failure_episodes", root)
    SF.run_stream(spark, f"{root.rstrip('/')}/sensor_readings.parquet", base)
    return SF.read_episodes(spark, base)


SENSOR_FAILURE_EPISODES_SQL = f"""
WITH c AS {LATEST_SQL},
states AS (SELECT station_id, date_time, sensor_4 <= 200 + sensor_1 / 2 AS failed FROM c),
numbered AS (SELECT *, count(*) FILTER (NOT failed) OVER (PARTITION BY station_id ORDER BY date_time) AS n_sound
             FROM states WHERE failed IS NOT NULL)
SELECT station_id, min(date_time) AS first_hour, max(date_time) AS last_hour, count(*) AS n_readings
FROM numbered WHERE failed GROUP BY station_id, n_sound
"""


def finite(c: str) -> Column:
    """The value as a double; NULL where it is missing, NaN or infinite."""
    v = F.col(c).cast("double")
    return F.when(F.abs(v) < float("inf"), v)


def sensor_holdout_drift(spark: SparkSession, root: str) -> DataFrame:
    """How far the readings to be scored differ from the labelled ones.

    Per measure: the share of missing values and the mean on either side, and
    the largest distance between the two distribution functions. A model has
    to extrapolate where that distance is large.
    """
    failed = (F.col("sensor_4") <= 200 + F.col("sensor_1") / 2).cast("double")
    rows = latest_readings(spark, root, WEATHER + SENSORS + TARGETS).select(
        F.coalesce(*[F.when(F.col(t).isNull(), "scoring") for t in TARGETS], F.lit("labelled")).alias("side"),
        *[finite(c).alias(c) for c in WEATHER + SENSORS]).withColumn("sensor_4_failed", failed)
    measures = [*WEATHER, *SENSORS, "sensor_4_failed"]
    return S.distribution_shift(rows, measures, "side", "labelled", "scoring").withColumnRenamed("column", "measure")


SENSOR_HOLDOUT_DRIFT_SQL = f"""
WITH c AS {LATEST_SQL},
f AS (SELECT {' AND '.join(f'{t} IS NOT NULL' for t in TARGETS)} AS labelled,
             {', '.join(f'CASE WHEN isfinite({m}) THEN {m}::DOUBLE END AS {m}' for m in WEATHER + SENSORS)} FROM c),
l AS (SELECT labelled, unnest([{', '.join(f"{{'measure': '{m}', 'v': {m}}}" for m in WEATHER + SENSORS)},
             {{'measure': 'sensor_4_failed', 'v': (sensor_4 <= 200 + sensor_1 / 2)::INTEGER::DOUBLE}}], recursive := true) FROM f),
t AS (SELECT measure, 1 - count(v) FILTER (labelled) / nullif(count(*) FILTER (labelled), 0) AS missing_labelled,
             1 - count(v) FILTER (NOT labelled) / nullif(count(*) FILTER (NOT labelled), 0) AS missing_scoring,
             avg(v) FILTER (labelled) AS mean_labelled, avg(v) FILTER (NOT labelled) AS mean_scoring,
             nullif(count(v) FILTER (labelled), 0) AS n_labelled, nullif(count(v) FILTER (NOT labelled), 0) AS n_scoring
      FROM l GROUP BY 1),
s AS (SELECT measure, count(*) FILTER (labelled) OVER w AS below_labelled, count(*) FILTER (NOT labelled) OVER w AS below_scoring
      FROM l WHERE v IS NOT NULL WINDOW w AS (PARTITION BY measure ORDER BY v))
SELECT measure, missing_labelled, missing_scoring, mean_labelled, mean_scoring,
       max(abs(below_labelled / n_labelled - below_scoring / n_scoring)) AS distance
FROM t LEFT JOIN s USING (measure) GROUP BY ALL
"""


def co_residual_correlations(spark: SparkSession, root: str) -> DataFrame:
    """Correlation of the residuals of a linear log1p carbon monoxide model
    on the five sensors with weather and hour of day."""
    from tessera.operators.regression import ols_coefficients
    d = latest_readings(spark, root).dropna(subset=["target_carbon_monoxide"] + SENSORS).withColumn(
        "_y", F.log1p("target_carbon_monoxide"))
    b0, b = ols_coefficients(d, SENSORS, "_y")
    fitted = F.lit(b0)
    for c, coef in zip(SENSORS, b):
        fitted = fitted + F.lit(float(coef)) * F.col(c)
    r = d.withColumn("residual", F.col("_y") - fitted).withColumn("hour", F.hour("date_time").cast("double"))
    out = S.pearson_pairs(r, [(f, "residual") for f in WEATHER + ["hour"]])
    return out.select(F.col("x").alias("feature"), "n", F.col("r").alias("corr"))

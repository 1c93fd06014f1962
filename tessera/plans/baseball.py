"""Balls in play: home-run rates, tests, regressions, profiles and ingest.

Every ball appears once per ``bip_id`` after de-duplication (the raw feed
repeats some rows). Parks join on the composite key (park, bearing) after
their packed headers are reshaped to one row per bearing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.distributions import beta_quantile, normal_two_sided_p
from tessera.functions.numeric import floor_bin, safe_div
from tessera.operators import aggregates as A
from tessera.operators import ingest as I
from tessera.operators import stats as S
from tessera.operators.frames import text_feed_types, with_types
from tessera.operators.reshape import split_headers
from tessera.sources.tables import SCHEMAS, read_table

BEARINGS = {"LF": "left", "CF": "center", "RF": "right"}
BB_TYPES = ["ground_ball", "fly_ball", "line_drive", "popup"]


def balls(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "batted_balls")


def unique_balls(spark: SparkSession, root: str) -> DataFrame:
    """One row per ball: the raw feed's repeated rows are copies."""
    return balls(spark, root).dropDuplicates(["bip_id"])


def labelled_balls(spark: SparkSession, root: str) -> DataFrame:
    return unique_balls(spark, root).filter(F.col("is_home_run").isNotNull())


def park_dims_long(spark: SparkSession, root: str) -> DataFrame:
    """One row per park and bearing with fence distance (Dim) and wall height (W)."""
    parks = read_table(spark, root, "parks")
    return split_headers(parks, ["park", "Cover"], r"(LF|CF|RF)_(Dim|W)", BEARINGS, key="bearing").select(
        "park", "bearing", "Cover", "Dim", "W")


PARK_DIMS_LONG_SQL = """
SELECT park, 'left' AS bearing, Cover, LF_Dim AS Dim, LF_W AS W FROM parks
UNION ALL SELECT park, 'center', Cover, CF_Dim, CF_W FROM parks
UNION ALL SELECT park, 'right', Cover, RF_Dim, RF_W FROM parks
"""


def home_run_rate_by_park_bearing(spark: SparkSession, root: str) -> DataFrame:
    """Home-run rate per park and bearing beside that bearing's fence geometry.

    The aggregate runs before the join, so only one row per (park, bearing)
    meets the dimension table."""
    rates = A.rate_summary(labelled_balls(spark, root), ["park", "bearing"], "is_home_run", events="home_runs")
    dims = park_dims_long(spark, root).select("park", "bearing", "Dim", "W")
    return rates.join(dims, ["park", "bearing"], "left").select(
        "park", "bearing", "Dim", "W", "n", "home_runs", "rate")


HOME_RUN_RATE_BY_PARK_BEARING_SQL = f"""
WITH b AS (SELECT DISTINCT ON (bip_id) * FROM batted_balls),
d AS ({PARK_DIMS_LONG_SQL})
SELECT b.park, b.bearing, d.Dim, d.W, count(*) AS n, sum(is_home_run)::BIGINT AS home_runs,
       sum(is_home_run) / count(*) AS rate
FROM b LEFT JOIN d ON b.park = d.park AND b.bearing = d.bearing
WHERE is_home_run IS NOT NULL
GROUP BY b.park, b.bearing, d.Dim, d.W
"""


def pitch_home_run_interval(spark: SparkSession, root: str) -> DataFrame:
    """Home-run rate per pitch type with a Jeffreys 95% interval (quantiles of
    Beta(hr + 1/2, n - hr + 1/2), computed on the executors)."""
    r = A.rate_summary(labelled_balls(spark, root), ["pitch_name"], "is_home_run", events="hr")
    a = F.col("hr") + 0.5
    b = F.col("n") - F.col("hr") + 0.5
    return r.select("pitch_name", "n", "hr", "rate", beta_quantile(F.lit(0.025), a, b).alias("lo"),
                    beta_quantile(F.lit(0.975), a, b).alias("hi"))


def launch_missing_chi_square(spark: SparkSession, root: str) -> DataFrame:
    """Is missing launch speed independent of a home run? Yates-corrected chi-square."""
    df = labelled_balls(spark, root)
    return S.chi_square_2x2(df, F.col("launch_speed").isNull(), F.col("is_home_run") == 1)


def plate_z_welch_t(spark: SparkSession, root: str) -> DataFrame:
    """Welch t test of pitch height, home runs against other balls."""
    df = labelled_balls(spark, root).filter(F.col("plate_z").isNotNull())
    return S.welch_t(df, "plate_z", F.col("is_home_run") == 1)


def cover_anova(spark: SparkSession, root: str) -> DataFrame:
    """One-way ANOVA of the home-run indicator by park roof cover."""
    parks = read_table(spark, root, "parks").select("park", "Cover")
    df = labelled_balls(spark, root).join(parks, "park", "left").withColumn(
        "hr", F.col("is_home_run").cast("double"))
    return S.anova_one_way(df, "hr", "Cover", term="Cover")


def home_run_logit_summary(spark: SparkSession, root: str) -> DataFrame:
    """Unpenalised binomial regression of home runs on launch speed, launch
    angle and batter side, with Wald standard errors, z and p-values."""
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import GeneralizedLinearRegression
    feats = ["launch_speed", "launch_angle", "is_batter_lefty"]
    df = labelled_balls(spark, root).dropna(subset=feats).select(
        *[F.col(c).cast("double") for c in feats], F.col("is_home_run").cast("double").alias("label"))
    data = VectorAssembler(inputCols=feats, outputCol="features").transform(df)
    model = GeneralizedLinearRegression(family="binomial", link="logit", regParam=0.0, maxIter=50,
                                        tol=1e-10).fit(data)
    s = model.summary
    coefs = [model.intercept] + list(model.coefficients)
    ses = [s.coefficientStandardErrors[-1]] + list(s.coefficientStandardErrors[:-1])
    rows = [(t, float(c), float(se)) for t, c, se in zip(["(Intercept)"] + feats, coefs, ses)]
    out = spark.createDataFrame(rows, "term string, estimate double, std_error double")
    out = out.withColumn("z_value", F.col("estimate") / F.col("std_error"))
    return out.withColumn("p_value", normal_two_sided_p(F.col("z_value")))


def _slope_rows(spark: SparkSession, root: str) -> DataFrame:
    return unique_balls(spark, root).dropna(subset=["pitch_name", "launch_speed", "pitch_mph"])


def pitch_speed_slopes(spark: SparkSession, root: str) -> DataFrame:
    """Per pitch type, the slope of launch speed on pitch speed, kept when
    significant at 10%."""
    out = S.simple_ols_by_group(_slope_rows(spark, root), ["pitch_name"], "launch_speed", "pitch_mph", min_n=3)
    return out.filter(F.col("p_value") <= 0.1).select(
        "pitch_name", "n", "estimate", "std_error", "p_value", "conf_low", "conf_high")


def lefty_slope_contrast(spark: SparkSession, root: str) -> DataFrame:
    """Difference of the launch-speed slope on pitch speed between left- and
    right-handed batters, per pitch type, in one aggregate."""
    df = _slope_rows(spark, root)
    aggs = []
    for side, flag in (("left", 1), ("right", 0)):
        slope, n, sxx = S.slope_when("launch_speed", "pitch_mph", F.col("is_batter_lefty") == flag)
        aggs += [slope.alias(f"s_{side}"), n.alias(f"n_{side}"), sxx.alias(f"x_{side}")]
    g = df.groupBy("pitch_name").agg(*aggs)
    sl = {s: F.when((F.col(f"n_{s}") >= 2) & (F.col(f"x_{s}") > 0), F.col(f"s_{s}")) for s in ("left", "right")}
    return g.select("pitch_name", sl["left"].alias("slope_left"), sl["right"].alias("slope_right"),
                    (sl["left"] - sl["right"]).alias("difference"))


LEFTY_SLOPE_CONTRAST_SQL = """
WITH b AS (SELECT DISTINCT ON (bip_id) * FROM batted_balls
           WHERE pitch_name IS NOT NULL AND launch_speed IS NOT NULL AND pitch_mph IS NOT NULL),
g AS (SELECT pitch_name,
  CASE WHEN regr_count(launch_speed, pitch_mph) FILTER (WHERE is_batter_lefty = 1) >= 2
        AND regr_sxx(launch_speed, pitch_mph) FILTER (WHERE is_batter_lefty = 1) > 0
       THEN regr_slope(launch_speed, pitch_mph) FILTER (WHERE is_batter_lefty = 1) END AS slope_left,
  CASE WHEN regr_count(launch_speed, pitch_mph) FILTER (WHERE is_batter_lefty = 0) >= 2
        AND regr_sxx(launch_speed, pitch_mph) FILTER (WHERE is_batter_lefty = 0) > 0
       THEN regr_slope(launch_speed, pitch_mph) FILTER (WHERE is_batter_lefty = 0) END AS slope_right
  FROM b GROUP BY pitch_name)
SELECT pitch_name, slope_left, slope_right, slope_left - slope_right AS difference FROM g
"""


def launch_grid_home_run_rate(spark: SparkSession, root: str) -> DataFrame:
    """Count and home-run rate on a 5 by 5 grid of launch speed and angle."""
    df = labelled_balls(spark, root).dropna(subset=["launch_speed", "launch_angle"])
    return df.groupBy(floor_bin("launch_speed", 5).alias("speed_bin"), floor_bin("launch_angle", 5).alias(
        "angle_bin")).agg(F.count(F.lit(1)).alias("n"), F.avg(F.col("is_home_run").cast("double")).alias("rate"))


LAUNCH_GRID_HOME_RUN_RATE_SQL = """
WITH b AS (SELECT DISTINCT ON (bip_id) * FROM batted_balls)
SELECT 5 * floor(launch_speed / 5) AS speed_bin, 5 * floor(launch_angle / 5) AS angle_bin,
       count(*) AS n, avg(is_home_run::DOUBLE) AS rate
FROM b WHERE is_home_run IS NOT NULL AND launch_speed IS NOT NULL AND launch_angle IS NOT NULL
GROUP BY 1, 2
"""

MISSING_PATTERN_COLUMNS = ["bb_type", "pitch_name", "pitch_mph", "launch_speed", "launch_angle", "is_home_run"]


def batted_ball_missing_patterns(spark: SparkSession, root: str) -> DataFrame:
    """Which combinations of missing values occur in the raw rows, and how often."""
    return A.missing_patterns(balls(spark, root), MISSING_PATTERN_COLUMNS)


BATTED_BALL_MISSING_PATTERNS_SQL = """
SELECT bb_type IS NULL AS bb_type_missing, pitch_name IS NULL AS pitch_name_missing,
       pitch_mph IS NULL AS pitch_mph_missing, launch_speed IS NULL AS launch_speed_missing,
       launch_angle IS NULL AS launch_angle_missing, is_home_run IS NULL AS is_home_run_missing,
       count(*) AS n, count(*) / sum(count(*)) OVER () AS share
FROM batted_balls GROUP BY ALL
"""


def pitcher_name_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Pitcher ids that do not determine a single name (names compared as stored)."""
    return A.key_conflicts(balls(spark, root), "pitcher_id", "pitcher_name").select(
        "pitcher_id", F.col("n_values").alias("n_names"), F.col("values").alias("names"))


PITCHER_NAME_CONFLICTS_SQL = """
SELECT pitcher_id, count(DISTINCT pitcher_name) AS n_names, list_sort(list(DISTINCT pitcher_name)) AS names
FROM batted_balls GROUP BY pitcher_id HAVING count(DISTINCT pitcher_name) > 1
"""


def pitch_bb_type_crosstab(spark: SparkSession, root: str) -> DataFrame:
    """Pitch type by batted-ball type counts, with zeros for empty cells."""
    return A.crosstab_counts(unique_balls(spark, root), "pitch_name", "bb_type", BB_TYPES, other="missing_type")


PITCH_BB_TYPE_CROSSTAB_SQL = """
WITH b AS (SELECT DISTINCT ON (bip_id) * FROM batted_balls)
SELECT pitch_name, count(*) FILTER (WHERE bb_type = 'ground_ball') AS ground_ball,
       count(*) FILTER (WHERE bb_type = 'fly_ball') AS fly_ball,
       count(*) FILTER (WHERE bb_type = 'line_drive') AS line_drive,
       count(*) FILTER (WHERE bb_type = 'popup') AS popup,
       count(*) FILTER (WHERE bb_type IS NULL OR bb_type NOT IN ('ground_ball', 'fly_ball', 'line_drive', 'popup'))
         AS missing_type
FROM b GROUP BY pitch_name
"""


def batted_ball_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Balls that occur more than once in the raw feed, with their copy count."""
    return A.value_counts(balls(spark, root), ["bip_id"]).filter(F.col("n") > 1).select(
        "bip_id", F.col("n").alias("copies"))


BATTED_BALL_REPEATS_SQL = """
SELECT bip_id, count(*) AS copies FROM batted_balls GROUP BY bip_id HAVING count(*) > 1
"""


def batted_ball_cardinality_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct count of every column (HyperLogLog++, 1% relative
    error), exact for columns with few values: a second exact pass runs only
    over the columns whose estimate is small, where it is cheap."""
    from tessera.operators.profiling import approx_cardinality
    return approx_cardinality(balls(spark, root), exact_below=200)


def launch_speed_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate deciles of launch speed per batted-ball type (rank error
    at most 1/10000 of the group size)."""
    qs = [round(0.1 * i, 1) for i in range(1, 10)]
    df = unique_balls(spark, root).filter(F.col("launch_speed").isNotNull())
    g = df.groupBy("bb_type").agg(F.percentile_approx("launch_speed", qs, 10000).alias("v"))
    return g.select("bb_type", F.inline(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"),
                                                       F.col("v").alias("value"))))


def launch_missing_vs_home_run(spark: SparkSession, root: str) -> DataFrame:
    """Correlation of each column's missing flag with the home-run outcome;
    constant flags are left out."""
    cols = ["bb_type", "pitch_name", "pitch_mph", "launch_speed", "launch_angle"]
    df = labelled_balls(spark, root).select(F.col("is_home_run").cast("double").alias("y"),
                                            *[F.col(c).isNull().cast("double").alias(c) for c in cols])
    return S.corr_with_target(df, cols, "y").filter(F.col("corr").isNotNull()).select(
        F.col("feature").alias("column"), "corr")


LAUNCH_MISSING_VS_HOME_RUN_SQL = """
WITH b AS (SELECT DISTINCT ON (bip_id) * FROM batted_balls WHERE is_home_run IS NOT NULL),
l AS (SELECT 'bb_type' AS c, (bb_type IS NULL)::DOUBLE AS f, is_home_run::DOUBLE AS y FROM b
      UNION ALL SELECT 'pitch_name', (pitch_name IS NULL)::DOUBLE, is_home_run FROM b
      UNION ALL SELECT 'pitch_mph', (pitch_mph IS NULL)::DOUBLE, is_home_run FROM b
      UNION ALL SELECT 'launch_speed', (launch_speed IS NULL)::DOUBLE, is_home_run FROM b
      UNION ALL SELECT 'launch_angle', (launch_angle IS NULL)::DOUBLE, is_home_run FROM b)
SELECT c AS "column", corr(f, y) AS corr FROM l GROUP BY c
HAVING var_pop(f) > 0 AND var_pop(y) > 0
"""

def ingest_rules():
    """Validity rules of the raw feed: each names a reason and tests for a breach."""
    return [
        ("bad bearing", ~F.col("bearing").isin("left", "center", "right")),
        ("balls outside 0..3", ~F.col("balls").between(0, 3)),
        ("strikes outside 0..2", ~F.col("strikes").between(0, 2)),
        ("outs outside 0..2", ~F.col("outs_when_up").between(0, 2)),
        ("inning below 1", F.col("inning") < 1),
        ("launch angle outside [-90, 90]", ~F.col("launch_angle").between(-90, 90)),
        ("launch speed outside (0, 130]", (F.col("launch_speed") <= 0) | (F.col("launch_speed") > 130)),
        ("home-run flag not 0 or 1", ~F.col("is_home_run").isin(0, 1)),
    ]


def ingest_batted_balls(spark: SparkSession, root: str, target: str, quarantine: str) -> None:
    """Validate the raw feed, write invalid rows with their reasons to a new
    run folder under ``quarantine`` and merge the valid ones into ``target`` by bip_id,
    partitioned by game_date."""
    raw = balls(spark, root)
    parks = read_table(spark, root, "parks").select("park", F.lit(True).alias("_known"))
    raw = raw.join(parks, "park", "left")
    rules = [("unknown park", F.col("_known").isNull())] + ingest_rules()
    valid, invalid = quarantine_split_cols(raw, rules)
    cols = balls(spark, root).columns
    # The merge keeps one row per ball, so only invalid rows are compared with each other here.
    invalid.select(*cols, "reason").distinct().write.mode("errorifexists").parquet(f"{quarantine}/run-{I.new_version()}")
    unsigned = {c: F.when(F.col(c) == 0, 0.0).otherwise(F.col(c)) for c, kind in raw.dtypes if kind == "double"}
    I.merge_by_key(spark, valid.withColumns(unsigned).select(*cols), target, ["bip_id"], "game_date")  # -0.0 is stored as 0.0


def quarantine_split_cols(df: DataFrame, rules):
    valid, invalid = I.quarantine_split(df, rules)
    return valid.drop("_known"), invalid.drop("_known")


def batted_ball_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Run the ingest into a table under the shared folder and return it."""
    target = I.table_location(spark, "batted_balls_clean", root)
    quarantine = I.table_location(spark, "batted_balls_quarantine", root)
    ingest_batted_balls(spark, root, target, quarantine)
    cols = balls(spark, root).columns
    return I.read_versioned(spark, target, "game_date", SCHEMAS["batted_balls"]).select(*cols)


BATTED_BALL_INGEST_SQL = f"""
SELECT DISTINCT ON (bip_id) b.* FROM batted_balls b
WHERE park IN (SELECT park FROM parks)
  AND bearing IN ('left', 'center', 'right') AND balls BETWEEN 0 AND 3 AND strikes BETWEEN 0 AND 2
  AND outs_when_up BETWEEN 0 AND 2 AND inning >= 1
  AND coalesce(launch_angle BETWEEN -90 AND 90, true)
  AND coalesce(launch_speed > 0 AND launch_speed <= 130, true)
  AND coalesce(is_home_run IN (0, 1), true)
"""


def typed_ball_feed(feed: DataFrame, name: str = "ball_feed") -> DataFrame:
    """Types and missing values of a feed whose columns all arrive as text; writes the typed table too."""
    spark = feed.sparkSession
    found = text_feed_types(feed)
    typed = with_types(feed, {column: kind for column, (kind, _) in found.items()})
    typed.write.parquet(f"{I.run_location(spark, 'typed_ball_feed', name)}/table")
    return spark.createDataFrame([(column, *about) for column, about in found.items()],
                                 "column_name string, type string, n_missing bigint")

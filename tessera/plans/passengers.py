"""Passenger manifests: fills, title parsing, screening and sampling.

Labelled passengers (non-null ``Survived``) are the only rows that fitted
state is learned from; unlabelled rows only receive it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import aggregates as A
from tessera.operators import distributions as Dist
from tessera.operators import frames as Fr
from tessera.operators import ordered as O
from tessera.operators import resampling as R
from tessera.operators import stats as S
from tessera.sources.tables import read_table

COMMON_TITLES = ["Mr", "Miss", "Mrs", "Master"]


def passengers(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "passengers")


def labelled(spark: SparkSession, root: str) -> DataFrame:
    return passengers(spark, root).filter(F.col("Survived").isNotNull())


def cabin_fill_by_ticket(spark: SparkSession, root: str) -> DataFrame:
    """Fill missing cabins from fellow passengers on the same ticket: the last
    earlier cabin, else the first later one."""
    p = passengers(spark, root).select("PassengerId", "Ticket", "Cabin")
    return O.fill_both_ways(p, ["Ticket"], "PassengerId", "Cabin", "cabin_filled")


CABIN_FILL_BY_TICKET_SQL = """
SELECT PassengerId, Ticket, Cabin,
  coalesce(Cabin,
    last_value(Cabin IGNORE NULLS) OVER (PARTITION BY Ticket ORDER BY PassengerId ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
    first_value(Cabin IGNORE NULLS) OVER (PARTITION BY Ticket ORDER BY PassengerId ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS cabin_filled
FROM passengers
"""


def class_age_means(fit_rows: DataFrame) -> DataFrame:
    """Fitted state of the age fill: mean age per class over fit rows."""
    return fit_rows.groupBy("Pclass").agg(F.avg("Age").alias("class_mean_age"))


def fill_age(df: DataFrame, means: DataFrame) -> DataFrame:
    """Age, or its class's fitted mean; the class table is one row per class."""
    return df.join(F.broadcast(means), "Pclass", "left").withColumn(
        "age_filled", F.coalesce(F.col("Age"), F.col("class_mean_age"))).withColumn(
        "was_missing", F.col("Age").isNull()).drop("class_mean_age")


def age_class_impute(spark: SparkSession, root: str) -> DataFrame:
    """Missing ages filled with the labelled passengers' mean age of their class."""
    means = class_age_means(labelled(spark, root))
    return fill_age(passengers(spark, root), means).select("PassengerId", "age_filled", "was_missing")


AGE_CLASS_IMPUTE_SQL = """
WITH m AS (SELECT Pclass, avg(Age) AS a FROM passengers WHERE Survived IS NOT NULL GROUP BY Pclass)
SELECT PassengerId, coalesce(Age, m.a) AS age_filled, Age IS NULL AS was_missing
FROM passengers p LEFT JOIN m ON p.Pclass = m.Pclass
"""


def title_of(name) -> F.Column:
    """Honorific: the last word between the first comma and the next full
    stop of the name; NULL without a comma or when that text is empty."""
    col = F.col(name) if isinstance(name, str) else name
    seg = F.when(col.contains(","), F.regexp_extract(col, r"^[^,]*,([^.]*)", 1))
    words = F.filter(F.split(F.trim(seg), r"\s+"), lambda w: w != "")
    return F.when(F.size(words) > 0, F.element_at(words, -1))


def title_group_of(title) -> F.Column:
    return F.when(title.isin(COMMON_TITLES), title).otherwise(F.lit("Exotic"))


def passenger_title_extract(spark: SparkSession, root: str) -> DataFrame:
    t = title_of("Name")
    return passengers(spark, root).select("PassengerId", t.alias("title"), title_group_of(t).alias("title_group"))


PASSENGER_TITLE_EXTRACT_SQL = """
WITH s AS (SELECT PassengerId, CASE WHEN contains(Name, ',') THEN regexp_extract(Name, '^[^,]*,([^.]*)', 1) END AS seg
           FROM passengers),
w AS (SELECT PassengerId, list_filter(regexp_split_to_array(trim(seg), '\\s+'), lambda x: x <> '') AS ws FROM s)
SELECT PassengerId, CASE WHEN len(ws) > 0 THEN ws[-1] END AS title,
       CASE WHEN len(ws) > 0 AND ws[-1] IN ('Mr', 'Miss', 'Mrs', 'Master') THEN ws[-1] ELSE 'Exotic' END AS title_group
FROM w
"""


def survival_rate_by_feature(spark: SparkSession, root: str) -> DataFrame:
    """Survival rate for each level of several columns at once."""
    r = A.rate_by_feature(labelled(spark, root), ["Pclass", "Sex", "SibSp", "Parch", "Embarked"], "Survived")
    return r.select("feature", "level", "n", F.col("events").alias("survivors"), "rate")


SURVIVAL_RATE_BY_FEATURE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS feature, {c}::VARCHAR AS level, count(*) AS n, sum(Survived)::BIGINT AS survivors, "
    f"sum(Survived) / count(*) AS rate FROM passengers WHERE Survived IS NOT NULL GROUP BY {c}"
    for c in ["Pclass", "Sex", "SibSp", "Parch", "Embarked"])


def passenger_auc_screen(spark: SparkSession, root: str, margin: float = 0.1) -> DataFrame:
    """ROC AUC of each numeric column alone for survival; keep informative ones."""
    a = S.auc_by_feature(labelled(spark, root), ["Pclass", "Age", "SibSp", "Parch", "Fare"], "Survived", positive=1)
    return a.filter((F.col("n_pos") > 0) & (F.col("n_neg") > 0) & (F.abs(F.col("auc") - 0.5) > margin)).select(
        "feature", "n", "auc")


PASSENGER_AUC_SCREEN_SQL = "WITH l AS (" + " UNION ALL ".join(
    f"SELECT '{c}' AS feature, {c}::DOUBLE AS v, Survived AS y FROM passengers WHERE Survived IS NOT NULL AND {c} IS NOT NULL"
    for c in ["Pclass", "Age", "SibSp", "Parch", "Fare"]) + """),
r AS (SELECT feature, y, (rank() OVER w + rank() OVER w + count(*) OVER (PARTITION BY feature, v) - 1) / 2.0 AS rk
      FROM l WINDOW w AS (PARTITION BY feature ORDER BY v)),
s AS (SELECT feature, count(*) AS n, count(*) FILTER (WHERE y = 1) AS n1, count(*) FILTER (WHERE y <> 1) AS n0,
             sum(rk) FILTER (WHERE y = 1) AS r1 FROM r GROUP BY feature)
SELECT feature, n, (r1 - n1 * (n1 + 1) / 2.0) / (n1 * n0) AS auc FROM s
WHERE n1 > 0 AND n0 > 0 AND abs((r1 - n1 * (n1 + 1) / 2.0) / (n1 * n0) - 0.5) > 0.1
"""


def passenger_sample(spark: SparkSession, root: str, n: int = 1000, seed: int = 42) -> DataFrame:
    """Exactly min(n, rows) passengers, reproducible from the seed."""
    return Fr.sample_n(passengers(spark, root), n, seed, "PassengerId")


def survival_split_stratified(spark: SparkSession, root: str, seed: int = 42, p: float = 0.75) -> DataFrame:
    """Seeded train/test split of labelled passengers, exact per outcome."""
    return R.split_stratified(labelled(spark, root), "PassengerId", "Survived", seed, p).select(
        "PassengerId", "is_train")


def fare_density(spark: SparkSession, root: str) -> DataFrame:
    """Gaussian kernel density of fare per class on a 512-point grid."""
    return Dist.kernel_density(passengers(spark, root), "Pclass", "Fare")


def age_sex_class_anova(spark: SparkSession, root: str) -> DataFrame:
    """Sequential two-way ANOVA of age on sex, class and their interaction."""
    return S.anova_two_way(passengers(spark, root), "Age", "Sex", "Pclass")

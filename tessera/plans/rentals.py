"""Short-stay rental listings: profiles, distributions, level handling,
location features and neighbours.

Labelled listings (non-null ``price``) are the only rows fitted state is
learned from.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window as W
from pyspark.sql import functions as F

from tessera.operators import aggregates as A
from tessera.operators import categorical as Cat
from tessera.operators import distributions as Dist
from tessera.operators import ingest as I
from tessera.operators import ordered as O
from tessera.operators import profiling as P
from tessera.operators import resampling as R
from tessera.operators.neighbours import knn
from tessera.session import shared_dir
from tessera.sources.tables import read_table

ROOM_TYPES = [("Entire home/apt", "share_entire"), ("Private room", "share_private"),
              ("Shared room", "share_shared"), ("Hotel room", "share_hotel")]


def listings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "listings")


def labelled(spark: SparkSession, root: str) -> DataFrame:
    return listings(spark, root).filter(F.col("price").isNotNull())


def listing_profile(spark: SparkSession, root: str) -> DataFrame:
    """One-pass profile of every listings column."""
    return P.profile(listings(spark, root))


def price_histogram(spark: SparkSession, root: str) -> DataFrame:
    """30-bin histogram of price per room type on shared edges."""
    return Dist.histogram_shared_edges(labelled(spark, root), "price", "room_type", 30)


PRICE_HISTOGRAM_SQL = """
WITH l AS (SELECT * FROM listings WHERE price IS NOT NULL),
r AS (SELECT min(price) AS mn, max(price) AS mx FROM l),
b AS (SELECT room_type, CASE WHEN mx = mn THEN 1 ELSE least(floor((price - mn) / ((mx - mn) / 30)) + 1, 30) END::INTEGER AS bin,
             mn, mx FROM l, r)
SELECT room_type, bin, CASE WHEN mx = mn THEN mn ELSE mn + (bin - 1) * (mx - mn) / 30 END AS lower,
       CASE WHEN mx = mn THEN mx ELSE mn + bin * (mx - mn) / 30 END AS upper, count(*) AS n
FROM b GROUP BY room_type, bin, mn, mx
"""


def price_boxplot_by_group(spark: SparkSession, root: str) -> DataFrame:
    """Box-plot numbers of price per neighbourhood group."""
    return Dist.boxplot_stats(labelled(spark, root), "neighbourhood_group", "price")


PRICE_BOXPLOT_BY_GROUP_SQL = """
WITH l AS (SELECT * FROM listings WHERE price IS NOT NULL),
q AS (SELECT neighbourhood_group, quantile_cont(price, 0.25) AS q1, quantile_cont(price, 0.5) AS median,
             quantile_cont(price, 0.75) AS q3 FROM l GROUP BY 1)
SELECT l.neighbourhood_group, count(*) AS n, q1, median, q3,
       min(price) FILTER (WHERE price >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
       max(price) FILTER (WHERE price <= q3 + 1.5 * (q3 - q1)) AS whisker_high,
       count(*) FILTER (WHERE price < q1 - 1.5 * (q3 - q1) OR price > q3 + 1.5 * (q3 - q1)) AS n_outliers
FROM l JOIN q ON l.neighbourhood_group = q.neighbourhood_group GROUP BY l.neighbourhood_group, q1, median, q3
"""


def neighbourhood_lump_weighted(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """Keep the k neighbourhoods with most reviews (ties kept); others are 'Other'."""
    m = Cat.lump_map(listings(spark, root), "neighbourhood", k, weight="number_of_reviews", out="lumped")
    return m.select("neighbourhood", F.col("n").cast("bigint").alias("weight"), "lumped")


NEIGHBOURHOOD_LUMP_WEIGHTED_SQL = """
WITH w AS (SELECT neighbourhood, sum(number_of_reviews)::BIGINT AS weight FROM listings GROUP BY 1),
r AS (SELECT *, rank() OVER (ORDER BY weight DESC) AS rk FROM w)
SELECT neighbourhood, weight, CASE WHEN rk <= 20 THEN neighbourhood ELSE 'Other' END AS lumped FROM r
"""


def neighbourhood_price_order(spark: SparkSession, root: str) -> DataFrame:
    """Neighbourhood levels ordered by median price, ties by name."""
    l = labelled(spark, root)
    n = l.groupBy("neighbourhood").agg(F.count(F.lit(1)).alias("n"))
    med = O.exact_quantiles(l, ["neighbourhood"], "price", [0.5], ["median_price"])
    t = n.join(med, "neighbourhood")
    w = W.orderBy(F.col("median_price").asc(), F.col("neighbourhood").asc())
    return t.withColumn("position", F.row_number().over(w).cast("int")).select(
        "neighbourhood", "n", "median_price", "position")


NEIGHBOURHOOD_PRICE_ORDER_SQL = """
WITH m AS (SELECT neighbourhood, count(*) AS n, median(price) AS median_price FROM listings
           WHERE price IS NOT NULL GROUP BY 1)
SELECT *, (row_number() OVER (ORDER BY median_price, neighbourhood))::INTEGER AS position FROM m
"""


def host_mode_neighbourhood(spark: SparkSession, root: str) -> DataFrame:
    """Each host's most frequent neighbourhood; ties go to the one holding
    the host's smallest listing id among the tied."""
    return A.group_mode(listings(spark, root), ["host_id"], "neighbourhood", "id", total="n_listings").select(
        "host_id", "neighbourhood", "n", "n_listings")


HOST_MODE_NEIGHBOURHOOD_SQL = """
WITH c AS (SELECT host_id, neighbourhood, count(*) AS n, min(id) AS first FROM listings GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY host_id ORDER BY n DESC, first) AS k,
             sum(n) OVER (PARTITION BY host_id) AS n_listings FROM c)
SELECT host_id, neighbourhood, n, n_listings::BIGINT AS n_listings FROM r WHERE k = 1
"""


def listing_review_recency(spark: SparkSession, root: str, as_of: dt.date = dt.date(2021, 8, 1)) -> DataFrame:
    """Days since the last review at a fixed date; review rate 0 when never reviewed."""
    return listings(spark, root).select(
        "id", F.datediff(F.lit(as_of), F.col("last_review")).alias("days_since_review"),
        F.coalesce(F.col("reviews_per_month"), F.lit(0.0)).alias("reviews_per_month_filled"))


LISTING_REVIEW_RECENCY_SQL = """
SELECT id, datediff('day', last_review, DATE '2021-08-01')::INTEGER AS days_since_review,
       coalesce(reviews_per_month, 0.0) AS reviews_per_month_filled FROM listings
"""


def top_class_centroid(fit_rows: DataFrame, q: float = 0.9) -> DataFrame:
    """Fitted state: mean location of fit rows priced at or above the q quantile."""
    cut = O.exact_quantiles(fit_rows, [], "price", [q], ["cut"])
    top = fit_rows.crossJoin(F.broadcast(cut)).filter(F.col("price") >= F.col("cut"))
    return top.agg(F.avg("latitude").alias("cy"), F.avg("longitude").alias("cx"))


def listing_centroid_distance(spark: SparkSession, root: str) -> DataFrame:
    """Squared distance of every listing to the centroid of the priciest
    labelled listings."""
    c = top_class_centroid(labelled(spark, root))
    return listings(spark, root).crossJoin(F.broadcast(c)).select(
        "id", (F.pow(F.col("latitude") - F.col("cy"), 2) + F.pow(F.col("longitude") - F.col("cx"), 2)).alias("dist2"))


LISTING_CENTROID_DISTANCE_SQL = """
WITH f AS (SELECT * FROM listings WHERE price IS NOT NULL),
c AS (SELECT avg(latitude) AS cy, avg(longitude) AS cx FROM f WHERE price >= (SELECT quantile_cont(price, 0.9) FROM f))
SELECT id, (latitude - cy) ^ 2 + (longitude - cx) ^ 2 AS dist2 FROM listings, c
"""


def listing_kfold(spark: SparkSession, root: str, seed: int = 42, v: int = 10) -> DataFrame:
    """Ten near-equal cross-validation folds of the labelled listings."""
    return R.kfold(labelled(spark, root), "id", seed, v).select("id", "fold")


def listing_knn_room_share(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Room-type shares among each unlabelled listing's k nearest labelled
    listings by location (exact neighbours by a grid join); NULL shares where
    no neighbour can be found."""
    shared_dir(spark)
    l = listings(spark, root)
    asked = l.filter(F.col("price").isNull())
    nn = knn(l.filter(F.col("price").isNotNull()), asked, "id", "latitude", "longitude", k, carry=["room_type"])
    shares = nn.groupBy("q_key").agg(
        *[(F.count_if(F.col("room_type") == F.lit(rt)) / F.count(F.lit(1))).alias(name) for rt, name in ROOM_TYPES])
    return asked.select("id").distinct().join(shares.withColumnRenamed("q_key", "id"), "id", "left")


LISTING_KNN_ROOM_SHARE_SQL = """
WITH t AS (SELECT id, latitude, longitude, room_type FROM listings WHERE price IS NOT NULL),
q AS (SELECT id, latitude, longitude FROM listings WHERE price IS NULL),
d AS (SELECT q.id, t.room_type, row_number() OVER (PARTITION BY q.id
        ORDER BY sqrt((t.latitude - q.latitude) ^ 2 + (t.longitude - q.longitude) ^ 2), t.id) AS r FROM q, t)
SELECT id, avg(CASE WHEN room_type = 'Entire home/apt' THEN 1.0 ELSE 0.0 END) AS share_entire,
       avg(CASE WHEN room_type = 'Private room' THEN 1.0 ELSE 0.0 END) AS share_private,
       avg(CASE WHEN room_type = 'Shared room' THEN 1.0 ELSE 0.0 END) AS share_shared,
       avg(CASE WHEN room_type = 'Hotel room' THEN 1.0 ELSE 0.0 END) AS share_hotel
FROM d WHERE r <= 10 GROUP BY id
"""


def name_tokens():
    from tessera.functions.text import word_runs
    return word_runs("name")


def listing_word_room_share(spark: SparkSession, root: str, min_n: int = 100) -> DataFrame:
    """Smoothed share of each listing-name word across room types, over cells
    with at least ``min_n`` occurrences."""
    from tessera.operators import textops as T
    d = listings(spark, root).select("room_type", name_tokens().alias("tokens"))
    counts = T.word_counts(d, "tokens", ["room_type"])
    return T.smoothed_class_share(counts, "word", "room_type", "n", min_n).select("word", "room_type", "n", "share")


LISTING_WORD_ROOM_SHARE_SQL = """
WITH w AS (SELECT room_type, unnest(regexp_extract_all(lower(name), '[\\p{L}\\p{N}]+')) AS word FROM listings
           WHERE name IS NOT NULL),
c AS (SELECT word, room_type, count(*) AS n FROM w GROUP BY 1, 2 HAVING count(*) >= 100)
SELECT word, room_type, n, (n + 1.0) / (sum(n) OVER (PARTITION BY word) + 1.0) AS share FROM c
"""


def name_word_price_effects(spark: SparkSession, root: str, vocab_size: int = 50) -> DataFrame:
    """Least squares of log1p price on counts of the most frequent
    listing-name words; one coefficient row per word.

    The vocabulary is a small aggregate (bounded by ``vocab_size``) that is
    broadcast; per-listing counts are conditional sums by listing id."""
    from tessera.operators.regression import ols_table
    d = listings(spark, root).filter(F.col("price").isNotNull() & F.col("name").isNotNull()).select(
        "id", "price", F.explode(name_tokens()).alias("word"))
    vocab_rows = (d.groupBy("word").agg(F.count(F.lit(1)).alias("n")).orderBy(F.col("n").desc(), F.col("word"))
                  .limit(vocab_size).collect())
    vocab = [r["word"] for r in vocab_rows]
    kept = d.join(F.broadcast(spark.createDataFrame([(w,) for w in vocab], "word string")), "word", "left_semi")
    wide = kept.groupBy("id").agg(F.first("price").alias("price"),
                                  *[F.count_if(F.col("word") == F.lit(w)).alias(f"w{i}") for i, w in enumerate(vocab)])
    wide = wide.withColumn("y", F.log1p("price"))
    return ols_table(wide, [f"w{i}" for i in range(len(vocab))], "y", names=vocab,
                     df_resid=None)


def listing_host_concentration(spark: SparkSession, root: str) -> DataFrame:
    """Share of all listings held by each host and by all hosts at least as large.

    Hosts of one size are numbered among themselves; sizes are few and carry
    the hosts and listings of all larger sizes, so no task orders every host."""
    hosts = listings(spark, root).groupBy("host_id").agg(F.count(F.lit(1)).alias("n")).withColumn("one", F.lit(1))
    sizes = hosts.groupBy("n").agg(F.count(F.lit(1)).alias("hosts"), F.sum("n").alias("held")).withColumn("down", -F.col("n"))
    sizes = O.prefix_counts(O.prefix_counts(sizes, [], "down", "hosts", "hosts_before"), [], "down", "held", "held_before")
    total = hosts.agg(F.sum("n").alias("total"))
    placed = O.prefix_counts(hosts, ["n"], "host_id", "one", "before").join(sizes.drop("hosts", "held", "down"), "n")
    held = F.col("held_before") + (F.col("before") + 1) * F.col("n")
    return placed.crossJoin(total).select(
        "host_id", "n", (F.col("n") / F.col("total")).alias("share"),
        (F.col("hosts_before") + F.col("before") + 1).cast("long").alias("rank"), (held / F.col("total")).alias("cumulative_share"))


LISTING_HOST_CONCENTRATION_SQL = """
WITH h AS (SELECT host_id, count(*) AS n FROM listings GROUP BY 1)
SELECT host_id, n, n / sum(n) OVER () AS share, row_number() OVER (ORDER BY n DESC, host_id) AS rank,
       sum(n) OVER (ORDER BY n DESC, host_id) / sum(n) OVER () AS cumulative_share FROM h
"""


LEVEL_COLUMNS = ["room_type", "neighbourhood_group", "neighbourhood", "host_name", "host_id"]


def listing_level_codes(spark: SparkSession, root: str) -> DataFrame:
    """Integer codes of the category columns, learned on labelled listings and applied to all.

    Text levels are numbered in order of first appearance by ascending id, hosts
    by their id. The code book is written, so that later scoring rows get the
    same codes.
    """
    orders = {c: "host_id" if c == "host_id" else "id" for c in LEVEL_COLUMNS}
    path = f"{I.run_location(spark, 'listing_level_codes', root)}/code_book"
    Cat.level_codes(labelled(spark, root), orders).write.parquet(path)
    coded = Cat.apply_codes(listings(spark, root).select("id", *LEVEL_COLUMNS), spark.read.parquet(path), LEVEL_COLUMNS)
    return coded.select("id", *(f"{c}_code" for c in LEVEL_COLUMNS))


LISTING_LEVEL_CODES_SQL = "WITH " + ", ".join(
    f"b{i} AS (SELECT {c} AS v, row_number() OVER (ORDER BY min({'host_id' if c == 'host_id' else 'id'}))::INT AS code "
    f"FROM listings WHERE price IS NOT NULL AND {c} IS NOT NULL GROUP BY {c})" for i, c in enumerate(LEVEL_COLUMNS)
) + " SELECT id, " + ", ".join(f"b{i}.code AS {c}_code" for i, c in enumerate(LEVEL_COLUMNS)) + " FROM listings l " + " ".join(
    f"LEFT JOIN b{i} ON l.{c} = b{i}.v" for i, c in enumerate(LEVEL_COLUMNS))

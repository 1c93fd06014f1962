"""Tracks and artists: list-of-keys enrichment, ranks, summaries,
correlations and smooth trends of popularity."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window as W
from pyspark.sql import functions as F

from tessera.functions.dates import month_date
from tessera.functions.text import text_list
from tessera.operators import aggregates as A
from tessera.operators import ingest as I
from tessera.operators import ordered as O
from tessera.operators import stats as S
from tessera.operators import distributions as Dist
from tessera.operators.joins import except_keys
from tessera.operators.neighbours import nearest_rows
from tessera.sources.files import csv_scan
from tessera.sources.tables import SCHEMAS, read_table

NUMERIC = ["popularity", "duration_ms", "explicit", "release_year", "danceability", "energy", "key", "loudness",
           "mode", "speechiness", "acousticness", "instrumentalness", "liveness", "valence", "tempo",
           "time_signature"]


def tracks(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "tracks")


def artists(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "artists")


def listed_artist_ids(spark: SparkSession, root: str) -> DataFrame:
    """One row per (track, position, artist id) of each track's id list."""
    return tracks(spark, root).select("id", F.posexplode(text_list("id_artists")).alias("pos", "artist_id"))


def track_artist_enrich(spark: SparkSession, root: str) -> DataFrame:
    """Mean followers and popularity and the sorted distinct genres of each
    track's known artists. The exploded artist slots join the artist table
    (adaptive execution splits the few very frequent artists), then
    aggregate back to one row per track."""
    slots = listed_artist_ids(spark, root)
    a = artists(spark, root).select(F.col("id").alias("artist_id"), "followers", "popularity",
                                    text_list("genres").alias("g"))
    j = slots.join(a, "artist_id", "left").withColumn("known", F.col("g").isNotNull() | F.col("followers").isNotNull()
                                                      | F.col("popularity").isNotNull())
    known = slots.join(a.select("artist_id"), "artist_id", "left_semi").groupBy("id").agg(
        F.count(F.lit(1)).alias("n_known"))
    agg = j.groupBy("id").agg(F.avg("followers").alias("followers_mean"), F.avg("popularity").alias("popularity_mean"),
                              F.array_join(F.array_sort(F.array_distinct(F.flatten(F.collect_list("g")))), ", ")
                              .alias("genres"))
    base = tracks(spark, root).select("id", F.size(text_list("id_artists")).alias("n_artists"))
    return (base.join(agg, "id", "left").join(known, "id", "left")
            .select("id", F.col("n_artists").cast("int"), F.coalesce("n_known", F.lit(0)).cast("int").alias("n_known"),
                    "followers_mean", "popularity_mean", F.coalesce("genres", F.lit("")).alias("genres")))


def _sql_list(col: str) -> str:
    """DuckDB: items of a text list, single- or double-quoted."""
    return (f"list_transform(regexp_extract_all({col}, '''[^'']*''|\"[^\"]*\"'), lambda x: x[2:-2])")


TRACK_ARTIST_ENRICH_SQL = f"""
WITH s AS (SELECT id, unnest({_sql_list('id_artists')}) AS artist_id FROM tracks),
j AS (SELECT s.id, a.id AS aid, a.followers, a.popularity, a.genres FROM s JOIN artists a ON s.artist_id = a.id),
g AS (SELECT DISTINCT id, unnest({_sql_list('genres')}) AS genre FROM j),
gs AS (SELECT id, string_agg(genre, ', ' ORDER BY genre) AS genres FROM g GROUP BY id),
m AS (SELECT id, count(*) AS n_known, avg(followers) AS fm, avg(popularity) AS pm FROM j GROUP BY id)
SELECT t.id, len({_sql_list('t.id_artists')})::INTEGER AS n_artists, coalesce(m.n_known, 0)::INTEGER AS n_known,
       m.fm AS followers_mean, m.pm AS popularity_mean, coalesce(gs.genres, '') AS genres
FROM tracks t LEFT JOIN m ON t.id = m.id LEFT JOIN gs ON t.id = gs.id
"""


def unknown_artist_ids(spark: SparkSession, root: str) -> DataFrame:
    """Listed artist ids with no row in the artist table."""
    slots = listed_artist_ids(spark, root)
    a = artists(spark, root).select(F.col("id").alias("artist_id"))
    return slots.join(a, "artist_id", "left_anti").groupBy("artist_id").agg(F.count_distinct("id").alias("n_tracks"))


UNKNOWN_ARTIST_IDS_SQL = f"""
WITH s AS (SELECT id, unnest({_sql_list('id_artists')}) AS artist_id FROM tracks)
SELECT artist_id, count(DISTINCT id) AS n_tracks FROM s WHERE artist_id NOT IN (SELECT id FROM artists)
GROUP BY artist_id
"""


def artist_count_of_counts(spark: SparkSession, root: str) -> DataFrame:
    """How many artists appear on one track, two tracks, and so on."""
    per = listed_artist_ids(spark, root).groupBy("artist_id").agg(F.count_distinct("id").alias("n_tracks"))
    return per.groupBy("n_tracks").agg(F.count(F.lit(1)).alias("n_artists"))


ARTIST_COUNT_OF_COUNTS_SQL = f"""
WITH s AS (SELECT id, unnest({_sql_list('id_artists')}) AS artist_id FROM tracks),
p AS (SELECT artist_id, count(DISTINCT id) AS n_tracks FROM s GROUP BY 1)
SELECT n_tracks, count(*) AS n_artists FROM p GROUP BY 1
"""


def artist_genre_counts(spark: SparkSession, root: str) -> DataFrame:
    """Artists per genre and the sum of their followers."""
    g = artists(spark, root).select("id", "followers", F.explode(F.array_distinct(text_list("genres"))).alias("genre"))
    return g.groupBy("genre").agg(F.count_distinct("id").alias("n_artists"), F.sum("followers").alias("followers_sum"))


ARTIST_GENRE_COUNTS_SQL = f"""
WITH g AS (SELECT DISTINCT id, followers, unnest({_sql_list('genres')}) AS genre FROM artists)
SELECT genre, count(DISTINCT id) AS n_artists, sum(followers) AS followers_sum FROM g GROUP BY genre
"""


def labelled_tracks(spark: SparkSession, root: str) -> DataFrame:
    return tracks(spark, root).filter(F.col("popularity").isNotNull())


def track_decade_popularity(spark: SparkSession, root: str) -> DataFrame:
    """Popularity per release decade: n, mean, sd and the 2.5% and 97.5% quantiles."""
    t = labelled_tracks(spark, root).withColumn("decade", (F.floor(F.col("release_year") / 10) * 10).cast("bigint"))
    m = t.groupBy("decade").agg(F.count(F.lit(1)).alias("n"), F.avg("popularity").alias("mean"),
                                F.stddev_samp("popularity").alias("sd"))
    q = O.exact_quantiles(t, ["decade"], "popularity", [0.025, 0.975], ["q025", "q975"])
    return m.join(q, "decade").select("decade", "n", "mean", "sd", "q025", "q975")


TRACK_DECADE_POPULARITY_SQL = """
SELECT (10 * floor(release_year / 10))::BIGINT AS decade, count(*) AS n, avg(popularity) AS mean,
       stddev_samp(popularity) AS sd, quantile_cont(popularity, 0.025) AS q025, quantile_cont(popularity, 0.975) AS q975
FROM tracks WHERE popularity IS NOT NULL GROUP BY 1
"""


def track_popularity_rank(spark: SparkSession, root: str) -> DataFrame:
    """Rank within release year, most popular first, ties sharing their mean rank."""
    t = labelled_tracks(spark, root).select("id", "release_year", "popularity")
    return O.average_rank(t, ["release_year"], "popularity", out="rank", descending=True).select(
        "id", "release_year", "popularity", "rank")


TRACK_POPULARITY_RANK_SQL = """
SELECT id, release_year, popularity,
       (rank() OVER w + count(*) OVER (PARTITION BY release_year, popularity) - 1 + rank() OVER w) / 2.0 AS rank
FROM tracks WHERE popularity IS NOT NULL
WINDOW w AS (PARTITION BY release_year ORDER BY popularity DESC)
"""


def top_tracks_per_year(spark: SparkSession, root: str) -> DataFrame:
    """The five most popular tracks of each year, keeping ties with the fifth."""
    t = labelled_tracks(spark, root).select("release_year", "id", "name", "popularity")
    return O.top_with_ties(t, ["release_year"], "popularity", 5).withColumn("rank", F.col("rank").cast("int"))


TOP_TRACKS_PER_YEAR_SQL = """
SELECT * FROM (SELECT release_year, id, name, popularity,
  (rank() OVER (PARTITION BY release_year ORDER BY popularity DESC))::INTEGER AS rank
  FROM tracks WHERE popularity IS NOT NULL) WHERE rank <= 5
"""


def _pairs():
    cols = sorted(NUMERIC)
    return [(x, y) for i, x in enumerate(cols) for y in cols[i + 1:]]


def track_feature_top_pairs(spark: SparkSession, root: str, k: int = 30) -> DataFrame:
    """The k most strongly correlated pairs among the numeric columns, one
    triangle, from one aggregate pass."""
    r = S.pearson_pairs(tracks(spark, root), _pairs()).filter(F.col("r").isNotNull())
    return r.orderBy(F.abs("r").desc(), "x", "y").limit(k).select("x", "y", "r")


TRACK_FEATURE_TOP_PAIRS_SQL = "WITH p AS (" + " UNION ALL ".join(
    f"SELECT '{x}' AS x, '{y}' AS y, CASE WHEN regr_sxx({y}, {x}) > 0 AND regr_syy({y}, {x}) > 0 "
    f"THEN regr_sxy({y}, {x}) / sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})) END AS r FROM tracks"
    for x, y in [(a, b) for i, a in enumerate(sorted(NUMERIC)) for b in sorted(NUMERIC)[i + 1:]]
) + ") SELECT x, y, r FROM p WHERE r IS NOT NULL ORDER BY abs(r) DESC, x, y LIMIT 30"


def track_spearman_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Rank correlation of every pair over its pairwise-complete rows."""
    return S.spearman_pairs(tracks(spark, root), _pairs()).select("x", "y", F.col("r").alias("rho"))


TRACK_SPEARMAN_MATRIX_SQL = "WITH base AS (SELECT * FROM tracks) " + " UNION ALL ".join(
    f"(SELECT '{x}' AS x, '{y}' AS y, CASE WHEN var_pop(rx) > 0 AND var_pop(ry) > 0 THEN corr(rx, ry) END AS rho FROM "
    f"(SELECT (rank() OVER (ORDER BY {x}) + rank() OVER (ORDER BY {x}) + count(*) OVER (PARTITION BY {x}) - 1) / 2.0 AS rx, "
    f"(rank() OVER (ORDER BY {y}) + rank() OVER (ORDER BY {y}) + count(*) OVER (PARTITION BY {y}) - 1) / 2.0 AS ry "
    f"FROM base WHERE {x} IS NOT NULL AND {y} IS NOT NULL))"
    for x, y in [(a, b) for i, a in enumerate(sorted(NUMERIC)) for b in sorted(NUMERIC)[i + 1:]])


def popularity_year_smooth(spark: SparkSession, root: str, points: int = 80) -> DataFrame:
    """Least-squares line of popularity on release year with the standard
    error of the fitted mean along an evenly spaced grid."""
    return Dist.smooth_linear(labelled_tracks(spark, root), "release_year", "popularity", points)


POPULARITY_YEAR_SMOOTH_SQL = """
WITH t AS (SELECT release_year::DOUBLE AS x, popularity::DOUBLE AS y FROM tracks WHERE popularity IS NOT NULL),
s AS (SELECT regr_slope(y, x) AS b, regr_intercept(y, x) AS a, regr_count(y, x) AS n, avg(x) AS mx,
             regr_sxx(y, x) AS sxx, regr_syy(y, x) - regr_sxy(y, x) ^ 2 / regr_sxx(y, x) AS sse,
             min(x) AS lo, max(x) AS hi FROM t),
g AS (SELECT range::INTEGER + 1 AS point FROM range(80))
SELECT point, lo + (hi - lo) * (point - 1) / 79.0 AS x, a + b * (lo + (hi - lo) * (point - 1) / 79.0) AS fit,
       sqrt(sse / (n - 2)) * sqrt(1.0 / n + ((lo + (hi - lo) * (point - 1) / 79.0) - mx) ^ 2 / sxx) AS se
FROM g, s
"""


def popularity_loess(spark: SparkSession, root: str, points: int = 80, span: float = 0.75) -> DataFrame:
    """Local quadratic regression of popularity on release year with tricube
    weights over the nearest ``span`` share of rows, on an evenly spaced grid."""
    return Dist.smooth_loess(labelled_tracks(spark, root), "release_year", "popularity", points, span)


def artist_release_history(spark: SparkSession, root: str) -> DataFrame:
    """Each listed artist's track count, first and last release month, longest
    pause in months and mean popularity.

    Tracks are summed by artist and month first, so the window over an
    artist's months stays small however many tracks it has."""
    t = tracks(spark, root).select(F.explode(F.array_distinct(text_list("id_artists"))).alias("artist_id"),
                                   month_date("release_year", "release_month").alias("month"), "popularity")
    months = t.groupBy("artist_id", "month").agg(F.count(F.lit(1)).alias("n"), F.count("popularity").alias("rated"),
                                                 F.sum("popularity").alias("points"))
    earlier = F.lag("month").over(W.partitionBy("artist_id").orderBy("month"))
    number = lambda d: F.year(d) * 12 + F.month(d)
    history = months.withColumn("gap", number(F.col("month")) - number(earlier)).groupBy("artist_id").agg(
        F.sum("n").alias("n_tracks"), F.min("month").alias("first_release"), F.max("month").alias("last_release"),
        F.coalesce(F.max("gap"), F.lit(0)).alias("longest_gap_months"),
        F.try_divide(F.sum("points"), F.sum("rated")).alias("mean_popularity"))
    names = artists(spark, root).select(F.col("id").alias("artist_id"), "name")
    return history.join(names, "artist_id", "left").select(
        "artist_id", F.coalesce("name", F.lit("Unknown")).alias("name"), "n_tracks", "first_release", "last_release",
        "longest_gap_months", "mean_popularity")


ARTIST_RELEASE_HISTORY_SQL = f"""
WITH s AS (SELECT DISTINCT id, unnest({_sql_list('id_artists')}) AS artist_id, popularity,
             make_date(release_year, CASE WHEN release_month BETWEEN 1 AND 12 THEN release_month ELSE 1 END, 1) AS m
           FROM tracks),
d AS (SELECT DISTINCT artist_id, m FROM s),
g AS (SELECT artist_id, datediff('month', lag(m) OVER (PARTITION BY artist_id ORDER BY m), m) AS gap FROM d),
l AS (SELECT artist_id, coalesce(max(gap), 0)::INTEGER AS gap FROM g GROUP BY 1),
h AS (SELECT artist_id, count(*) AS n, min(m) AS a, max(m) AS b, avg(popularity) AS p FROM s GROUP BY 1)
SELECT h.artist_id, coalesce(artists.name, 'Unknown') AS name, n AS n_tracks, a AS first_release, b AS last_release,
       gap AS longest_gap_months, p AS mean_popularity
FROM h JOIN l ON h.artist_id = l.artist_id LEFT JOIN artists ON artists.id = h.artist_id
"""


def tracks_from_csv(spark: SparkSession, labelled: str, unlabelled: str) -> DataFrame:
    """One typed table from two CSV sets of tracks, those with a popularity and those to be scored.

    Types are declared, text stays as it is, and ``is_train`` tells the sets
    apart. The combined table is written and read back.
    """
    sets = [csv_scan(spark, path, SCHEMAS["tracks"]).withColumn("is_train", F.lit(known))
            for path, known in ((labelled, True), (unlabelled, False))]
    base = I.run_location(spark, "tracks_from_csv", labelled)
    sets[0].unionByName(sets[1]).write.parquet(f"{base}/tracks")
    return spark.read.parquet(f"{base}/tracks")


REISSUE = r"\s*(- remastered [0-9]{4}|\(live\))$"


def track_training_set(spark: SparkSession, root: str) -> DataFrame:
    """Tracks to learn popularity from: the first recording of each song, by known artists only.

    Recordings of one song list the same artists and share a name up to a
    closing note on a remaster or a live take. Left-out ids are written with
    all their reasons, so that a model's training rows can be explained.
    """
    plain = lambda c: F.regexp_replace(F.lower(c), r"^\s+|\s+$", "")
    ids = F.array_sort(F.array_distinct(text_list("id_artists")))
    recordings = tracks(spark, root).filter("popularity IS NOT NULL").select(
        "id", "popularity", "release_year", "release_month", ids.alias("artist_ids"),
        plain(F.regexp_replace(plain(F.col("name")), REISSUE, "")).alias("song"))
    song = W.partitionBy("song", "artist_ids")
    first = song.orderBy("release_year", F.col("release_month").asc_nulls_last(), "id")
    numbered = recordings.select("id", "popularity", "artist_ids", F.count(F.lit(1)).over(song).alias("n_recordings"),
                                 F.row_number().over(first).alias("turn"))
    slots = numbered.select("id", F.explode("artist_ids").alias("artist_id"))
    known = artists(spark, root).select(F.col("id").alias("artist_id"))
    kept, excluded = except_keys(numbered, "id", {
        "re-release": numbered.filter("turn > 1").select("id"),
        "unknown artist": slots.join(known, "artist_id", "left_anti").select("id"),
    })
    excluded.write.parquet(f"{I.run_location(spark, 'track_training_set', root)}/excluded")
    return kept.select("id", "popularity", "n_recordings")


TRACK_TRAINING_SET_SQL = f"""
WITH r AS (
  SELECT id, popularity, release_year, release_month,
         list_sort(list_distinct({_sql_list("id_artists")})) AS artist_ids,
         trim(regexp_replace(trim(lower(name)), '\\s*(- remastered [0-9]{{4}}|\\(live\\))$', '')) AS song
  FROM tracks WHERE popularity IS NOT NULL),
n AS (
  SELECT *, count(*) OVER (PARTITION BY song, artist_ids) AS n_recordings,
         row_number() OVER (PARTITION BY song, artist_ids ORDER BY release_year, release_month NULLS LAST, id) AS turn
  FROM r),
u AS (SELECT DISTINCT s.id FROM (SELECT id, unnest(artist_ids) AS a FROM r) s ANTI JOIN artists t ON s.a = t.id)
SELECT id, popularity, n_recordings FROM n WHERE turn = 1 AND id NOT IN (SELECT id FROM u)
"""


SOUND = ["danceability", "energy", "loudness", "speechiness", "acousticness", "instrumentalness", "liveness", "valence", "tempo"]


def track_similar_tracks(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` tracks that sound most like each track, as a recommendation list.

    Sound features count in units of their standard deviation. A feature that
    is the same everywhere is left out, as are tracks with a broken feature.
    """
    sound = tracks(spark, root).select("id", *[F.col(c).cast("double").alias(c) for c in SOUND]).filter(
        " AND ".join(f"abs({c}) < double('infinity')" for c in SOUND))
    spread = sound.agg(*[F.when(F.min(c) < F.max(c), F.stddev_pop(c)).alias(c) for c in SOUND]).first()
    scaled = [F.col(c) / F.lit(spread[c]) + F.lit(0.0) for c in SOUND if spread[c]]
    vectors = sound.select("id", F.array(*scaled).cast("array<double>").alias("sound"))
    return nearest_rows(vectors, "id", "sound", k).withColumnRenamed("other", "similar_id")

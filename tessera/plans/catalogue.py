"""Streaming-catalogue titles: growth by genre, text contrasts, field parsing
and column cardinality. Exact repeated rows count once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window as W
from pyspark.sql import functions as F

from tessera.functions.dates import parse_long_date
from tessera.functions.text import WORD_RUN_APOSTROPHE, split_trimmed, stripped_words, word_runs
from tessera.operators import ordered as O
from tessera.operators import profiling as P
from tessera.operators import textops as T
from tessera.operators.joins import lookup_enrich
from tessera.sources.tables import read_table


def titles(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "titles")


def unique_titles(spark: SparkSession, root: str) -> DataFrame:
    return titles(spark, root).distinct()


def title_growth_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Cumulative titles per genre by year added; years with no additions
    count zero. The genre-by-year frame crosses two small distinct lists."""
    t = unique_titles(spark, root).select("show_id", parse_long_date("date_added").alias("d"), "listed_in")
    t = t.filter(F.col("d").isNotNull()).select("show_id", F.year("d").alias("year"),
                                                F.explode(split_trimmed("listed_in")).alias("genre"))
    counts = t.groupBy("genre", "year").agg(F.count_distinct("show_id").alias("n"))
    frame = t.select("genre").distinct().crossJoin(t.select("year").distinct())
    full = frame.join(counts, ["genre", "year"], "left").withColumn("n", F.coalesce("n", F.lit(0)))
    return O.running_total(full, ["genre"], "year", "n", "cumulative").select(
        "genre", F.col("year").cast("int"), "n", "cumulative")


TITLE_GROWTH_BY_YEAR_SQL = """
WITH t AS (SELECT DISTINCT * FROM titles),
p AS (SELECT show_id, year(try_strptime(trim(date_added), '%B %-d, %Y')) AS year, listed_in FROM t),
g AS (SELECT show_id, year, trim(unnest(string_split(listed_in, ','))) AS genre FROM p WHERE year IS NOT NULL),
g2 AS (SELECT * FROM g WHERE genre <> ''),
c AS (SELECT genre, year, count(DISTINCT show_id) AS n FROM g2 GROUP BY 1, 2),
f AS (SELECT * FROM (SELECT DISTINCT genre FROM g2), (SELECT DISTINCT year FROM g2))
SELECT f.genre, f.year::INTEGER AS year, coalesce(c.n, 0) AS n,
       sum(coalesce(c.n, 0)) OVER (PARTITION BY f.genre ORDER BY f.year)::BIGINT AS cumulative
FROM f LEFT JOIN c ON f.genre = c.genre AND f.year = c.year
"""


def title_word_contrast(spark: SparkSession, root: str) -> DataFrame:
    """Words most and least typical of the most frequent country's
    descriptions against all other titles, by log ratio of word shares."""
    t = unique_titles(spark, root).withColumn("countries", split_trimmed("country"))
    top = (t.select(F.explode("countries").alias("c")).groupBy("c").agg(F.count(F.lit(1)).alias("n"))
           .orderBy(F.col("n").desc(), F.col("c").asc()).limit(1))
    t = t.crossJoin(F.broadcast(top.select(F.col("c").alias("_top"))))
    tokens = T.drop_words(word_runs("description", WORD_RUN_APOSTROPHE), drop_digit_start=True)
    d = t.select(F.array_contains("countries", F.col("_top")).alias("in_a"), tokens.alias("tokens"))
    counts = T.class_counts(d, "tokens", F.col("in_a"), [True, False]).withColumnsRenamed(
        {"n_True": "n_a", "n_False": "n_b"})
    scored = T.log_share_ratio(counts, "n_a", "n_b", 5).select("word", "n_a", "n_b", "log_ratio")
    return O.both_extremes(scored, "log_ratio", "word", 5)


def description_word_counts(spark: SparkSession, root: str) -> DataFrame:
    """Corpus word frequencies of descriptions, flagging the 62..1000 band."""
    d = unique_titles(spark, root).select(stripped_words("description").alias("tokens"))
    return T.word_counts(d, "tokens").withColumn("in_band", F.col("n").between(62, 1000))


DESCRIPTION_WORD_COUNTS_SQL = """
WITH t AS (SELECT DISTINCT * FROM titles),
w AS (SELECT unnest(regexp_split_to_array(trim(regexp_replace(lower(description), '[^\\p{L}\\p{N}\\s]', '', 'g')),
                                          '\\s+')) AS word FROM t)
SELECT word, count(*) AS n, count(*) BETWEEN 62 AND 1000 AS in_band FROM w WHERE word <> '' GROUP BY word
"""


def title_country_genre_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Titles per (country, genre) pair from the two comma-separated fields;
    pairs are formed within a title only."""
    t = unique_titles(spark, root).select(
        "show_id", F.array_distinct(split_trimmed("country", lower=True)).alias("cs"),
        F.array_distinct(split_trimmed("listed_in", lower=True)).alias("gs"))
    pairs = t.select("show_id", F.explode("cs").alias("country"), "gs").select(
        "show_id", "country", F.explode("gs").alias("genre"))
    return pairs.groupBy("country", "genre").agg(F.count_distinct("show_id").alias("n"))


TITLE_COUNTRY_GENRE_PAIRS_SQL = """
WITH t AS (SELECT DISTINCT * FROM titles),
c AS (SELECT DISTINCT show_id, trim(unnest(string_split(lower(country), ','))) AS country FROM t),
g AS (SELECT DISTINCT show_id, trim(unnest(string_split(lower(listed_in), ','))) AS genre FROM t)
SELECT country, genre, count(DISTINCT c.show_id) AS n FROM c JOIN g ON c.show_id = g.show_id
WHERE country <> '' AND genre <> '' GROUP BY 1, 2
"""


def title_duration_minutes(spark: SparkSession, root: str) -> DataFrame:
    """Minutes for '<n> min', seasons for '<n> Season(s)'."""
    d = F.trim(F.col("duration"))
    mins = F.when(d.rlike(r"^[0-9]+ min$"), F.regexp_extract(d, r"^([0-9]+)", 1).cast("int"))
    seas = F.when(d.rlike(r"^[0-9]+ Seasons?$"), F.regexp_extract(d, r"^([0-9]+)", 1).cast("int"))
    return unique_titles(spark, root).select("show_id", "type", mins.alias("minutes"), seas.alias("seasons"))


TITLE_DURATION_MINUTES_SQL = """
SELECT DISTINCT show_id, type,
  CASE WHEN regexp_full_match(trim(duration), '[0-9]+ min') THEN regexp_extract(trim(duration), '^([0-9]+)', 1)::INTEGER END AS minutes,
  CASE WHEN regexp_full_match(trim(duration), '[0-9]+ Seasons?') THEN regexp_extract(trim(duration), '^([0-9]+)', 1)::INTEGER END AS seasons
FROM (SELECT DISTINCT * FROM titles)
"""


def title_cardinality(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct non-null values and NULL count of every column."""
    return P.exact_cardinality(titles(spark, root))


TITLE_CARDINALITY_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", count(DISTINCT \"{c}\") AS n_distinct, count(*) FILTER (WHERE \"{c}\" IS NULL) AS n_missing FROM titles"
    for c in ["show_id", "type", "title", "director", "cast", "country", "date_added", "release_year", "rating",
              "duration", "listed_in", "description"])


def country_top_cast(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The people who appear in most titles of each country; a title counts
    once per person and country, ties go to the name that sorts first."""
    pieces = lambda c: F.array_distinct(F.filter(F.transform(
        F.split(F.col(c), ","), lambda p: F.regexp_replace(p, r"^\s+|\s+$", "")), lambda p: p != ""))
    t = titles(spark, root).select("show_id", "cast", "country").dropDuplicates(["show_id"])
    t = t.select(pieces("cast").alias("people"), F.explode(pieces("country")).alias("country"))
    counts = t.select("country", F.explode("people").alias("person")).groupBy("country", "person").agg(
        F.count(F.lit(1)).alias("n_titles"))
    return O.top_k_per_group(counts, ["country"], [F.col("n_titles").desc(), F.col("person").asc()], k).select(
        "country", "rank", "person", "n_titles")


COUNTRY_TOP_CAST_SQL = """
WITH t AS (SELECT DISTINCT ON (show_id) show_id, "cast" AS people, country FROM titles),
p AS (SELECT DISTINCT show_id, regexp_replace(unnest(string_split(people, ',')), '^\\s+|\\s+$', '', 'g') AS person FROM t),
c AS (SELECT DISTINCT show_id, regexp_replace(unnest(string_split(country, ',')), '^\\s+|\\s+$', '', 'g') AS country FROM t),
n AS (SELECT country, person, count(*) AS n_titles FROM p JOIN c ON p.show_id = c.show_id
      WHERE country <> '' AND person <> '' GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY country ORDER BY n_titles DESC, person) AS rank FROM n)
SELECT country, rank::INTEGER AS rank, person, n_titles FROM r WHERE rank <= 10
"""


def title_country_codes(spark: SparkSession, root: str) -> DataFrame:
    """Titles per country with its code from the assembly's member list, for a map.

    Names match in spite of differences in case, accents and white space; a
    country that finds no match is still listed, so that gaps in the map can be
    explained.
    """
    trimmed = F.regexp_replace("piece", r"(?U)^\s+|\s+$", "")
    listed = (unique_titles(spark, root).select("show_id", F.explode(F.split("country", ",")).alias("piece"))
              .select("show_id", trimmed.alias("country")).filter("country <> ''"))
    members = read_table(spark, root, "votes").select(F.col("country").alias("member"), "country_code")
    coded = lookup_enrich(listed, "country", members, "member", "country_code")
    key = F.coalesce("name_key", "country")
    return (coded.groupBy(key.alias("key")).agg(F.min("country").alias("country"), F.count_distinct("show_id").alias("n_titles"),
                                                F.bool_or("matched").alias("matched"), F.min("country_code").alias("country_code")).drop("key"))


TITLE_COUNTRY_CODES_SQL = """
WITH t AS (
  SELECT DISTINCT show_id, trim(u.piece) AS country
  FROM (SELECT show_id, unnest(string_split(country, ',')) AS piece FROM titles) u WHERE trim(u.piece) <> ''),
k AS (SELECT *, regexp_replace(lower(strip_accents(country)), '\\s+', ' ', 'g') AS key FROM t),
v AS (
  SELECT trim(regexp_replace(lower(strip_accents(country)), '\\s+', ' ', 'g')) AS key, min(country_code) AS country_code
  FROM votes GROUP BY 1)
SELECT min(k.country) AS country, count(DISTINCT show_id) AS n_titles, bool_or(v.key IS NOT NULL) AS matched,
       min(v.country_code) AS country_code
FROM k LEFT JOIN v ON k.key = v.key GROUP BY k.key
"""

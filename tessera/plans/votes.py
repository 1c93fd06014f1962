"""Assembly votes: rates by issue, country profiles and clusters, yearly
indices and the words of roll-call descriptions.

Vote rows repeat in the raw feed; (country, rcid) identifies a vote, so
every job starts from the distinct votes.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window as W
from pyspark.sql import functions as F

from tessera.functions.text import stripped_words
from tessera.operators import aggregates as A
from tessera.operators import ordered as O
from tessera.operators import textops as T
from tessera.sources.tables import read_table


def unique_votes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "votes").dropDuplicates(["country", "rcid"])


def _is_yes(c: str = "vote"):
    return (F.col(c) == "yes").cast("double")


def votes_with_issues(spark: SparkSession, root: str) -> DataFrame:
    """Each vote once per issue of its roll call; votes on roll calls without
    an issue drop out. Issues are few per roll call, so the join fans out by
    at most their count."""
    issues = read_table(spark, root, "issues").select("rcid", "issue").distinct()
    return unique_votes(spark, root).join(issues, "rcid", "inner")


def vote_rate_by_issue(spark: SparkSession, root: str, min_votes: int = 400) -> DataFrame:
    """Yes-vote rate of each country on each issue, over groups with at least
    ``min_votes`` votes."""
    v = votes_with_issues(spark, root)
    return (v.groupBy("issue", "country").agg(F.count(F.lit(1)).alias("n_votes"), F.avg(_is_yes()).alias("yes_rate"))
            .filter(F.col("n_votes") >= min_votes))


VOTE_RATE_BY_ISSUE_SQL = """
WITH v AS (SELECT DISTINCT ON (country, rcid) * FROM votes),
i AS (SELECT DISTINCT rcid, issue FROM issues)
SELECT i.issue, v.country, count(*) AS n_votes, avg(CASE WHEN vote = 'yes' THEN 1.0 ELSE 0.0 END) AS yes_rate
FROM v JOIN i ON v.rcid = i.rcid GROUP BY i.issue, v.country HAVING count(*) >= 400
"""


def issue_rate_grand_total(spark: SparkSession, root: str) -> DataFrame:
    """Yes rate per issue plus an 'All' row over the same votes, each vote
    counted once in the total even when its roll call has two issues."""
    v = votes_with_issues(spark, root)
    per_issue = v.groupBy("issue").agg(F.count(F.lit(1)).alias("n_votes"), F.avg(_is_yes()).alias("yes_rate"))
    covered = unique_votes(spark, root).join(
        read_table(spark, root, "issues").select("rcid").distinct(), "rcid", "left_semi")
    total = covered.agg(F.count(F.lit(1)).alias("n_votes"), F.avg(_is_yes()).alias("yes_rate")).select(
        F.lit("All").alias("issue"), "n_votes", "yes_rate")
    return per_issue.unionByName(total)


ISSUE_RATE_GRAND_TOTAL_SQL = """
WITH v AS (SELECT DISTINCT ON (country, rcid) * FROM votes),
i AS (SELECT DISTINCT rcid, issue FROM issues)
SELECT i.issue, count(*) AS n_votes, avg(CASE WHEN vote = 'yes' THEN 1.0 ELSE 0.0 END) AS yes_rate
FROM v JOIN i ON v.rcid = i.rcid GROUP BY i.issue
UNION ALL
SELECT 'All', count(*), avg(CASE WHEN vote = 'yes' THEN 1.0 ELSE 0.0 END)
FROM v WHERE rcid IN (SELECT rcid FROM issues)
"""


def yearly_yes_share(spark: SparkSession, root: str) -> DataFrame:
    rc = read_table(spark, root, "roll_calls").select("rcid", F.year("date").alias("year"))
    return (unique_votes(spark, root).join(rc, "rcid", "inner").groupBy("country", "year")
            .agg(F.avg(_is_yes()).alias("yes_share")))


def country_yes_index(spark: SparkSession, root: str, base_year: int = 1990) -> DataFrame:
    """Each country's yearly yes share divided by its share in ``base_year``."""
    return O.index_to_base(yearly_yes_share(spark, root), ["country"], "year", "yes_share", base_year).select(
        "country", "year", "yes_share", "index")


COUNTRY_YES_INDEX_SQL = """
WITH v AS (SELECT DISTINCT ON (country, rcid) * FROM votes),
s AS (SELECT country, year(r.date) AS year, avg(CASE WHEN vote = 'yes' THEN 1.0 ELSE 0.0 END) AS yes_share
      FROM v JOIN roll_calls r ON v.rcid = r.rcid GROUP BY 1, 2),
b AS (SELECT country, yes_share AS base FROM s WHERE year = 1990)
SELECT s.country, s.year::INTEGER AS year, s.yes_share, s.yes_share / b.base AS "index"
FROM s JOIN b ON s.country = b.country WHERE b.base <> 0
"""


def country_yes_change(spark: SparkSession, root: str, start: int = 1980, end: int = 2010) -> DataFrame:
    """Relative change of each country's yes share between two years."""
    return O.period_change(yearly_yes_share(spark, root), ["country"], "year", "yes_share", start, end,
                           names=("share_1980", "share_2010")).select("country", "share_1980", "share_2010", "change")


COUNTRY_YES_CHANGE_SQL = """
WITH v AS (SELECT DISTINCT ON (country, rcid) * FROM votes),
s AS (SELECT country, year(r.date) AS year, avg(CASE WHEN vote = 'yes' THEN 1.0 ELSE 0.0 END) AS yes_share
      FROM v JOIN roll_calls r ON v.rcid = r.rcid GROUP BY 1, 2)
SELECT a.country, a.yes_share AS share_1980, b.yes_share AS share_2010,
       (b.yes_share - a.yes_share) / a.yes_share AS change
FROM s a JOIN s b ON a.country = b.country AND a.year = 1980 AND b.year = 2010 WHERE a.yes_share <> 0
"""


def country_modal_vote(spark: SparkSession, root: str) -> DataFrame:
    """Each country's most frequent vote; ties go to the value it cast first
    (smallest rcid), then to the smallest value."""
    return A.group_mode(unique_votes(spark, root), ["country"], "vote", "rcid", total="n_votes")


COUNTRY_MODAL_VOTE_SQL = """
WITH v AS (SELECT DISTINCT ON (country, rcid) * FROM votes),
c AS (SELECT country, vote, count(*) AS n, min(rcid) AS first FROM v GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY country ORDER BY n DESC, first, vote) AS k,
             sum(n) OVER (PARTITION BY country) AS n_votes FROM c)
SELECT country, vote, n, n_votes::BIGINT AS n_votes FROM r WHERE k = 1
"""


def country_vote_clusters(spark: SparkSession, root: str, k: int = 3, seeds: int = 10) -> DataFrame:
    """Cluster countries into ``k`` groups by their 0/1 yes profiles across
    roll calls (k-means, best of several seeded k-means|| starts).

    A profile has one coordinate per roll call, held as a sparse vector."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import CountVectorizer
    v = unique_votes(spark, root)
    yes = F.when(F.col("vote") == "yes", F.col("rcid").cast("string"))
    profiles = v.groupBy("country").agg(F.array_sort(F.collect_set(yes)).alias("yes"))
    size = max(v.agg(F.count_distinct("rcid")).first()[0], 1)
    data = CountVectorizer(inputCol="yes", outputCol="features", vocabSize=size, binary=True).fit(profiles).transform(
        profiles).select("country", "features").persist()
    best, best_cost = None, None
    for seed in range(seeds):
        m = KMeans(k=k, seed=seed, maxIter=100, tol=0.0, initMode="k-means||").fit(data)
        cost = m.summary.trainingCost
        if m.summary.k == k and (best_cost is None or cost < best_cost):
            best, best_cost = m, cost
    out = best.transform(data).select("country", F.col("prediction").cast("int").alias("cluster"))
    return out


def vote_word_yes_rate(spark: SparkSession, root: str) -> DataFrame:
    """For the country with most votes, the yes rate and count of each word in
    the descriptions of roll calls it voted on (stop words dropped)."""
    v = unique_votes(spark, root)
    top = (v.groupBy("country").agg(F.count_distinct("rcid").alias("n"))
           .orderBy(F.col("n").desc(), F.col("country").asc()).limit(1).select("country"))
    mine = v.join(top, "country", "left_semi")
    rc = read_table(spark, root, "roll_calls").select("rcid", "descr")
    d = mine.join(rc, "rcid").select(T.drop_words(stripped_words("descr")).alias("tokens"), "vote")
    return T.word_target_mean(d, "tokens", F.col("vote") == "yes").select(
        "word", "n", F.col("mean").alias("yes_rate"))


VOTE_WORD_YES_RATE_SQL = f"""
WITH v AS (SELECT DISTINCT ON (country, rcid) * FROM votes),
top AS (SELECT country FROM v GROUP BY country ORDER BY count(DISTINCT rcid) DESC, country LIMIT 1),
d AS (SELECT v.vote, r.descr FROM v JOIN roll_calls r ON v.rcid = r.rcid WHERE v.country IN (SELECT country FROM top)),
w AS (SELECT vote, unnest(regexp_split_to_array(trim(regexp_replace(lower(descr), '[^\\p{{L}}\\p{{N}}\\s]', '', 'g')),
                                              '\\s+')) AS word FROM d WHERE descr IS NOT NULL)
SELECT word, count(*) AS n, avg(CASE WHEN vote = 'yes' THEN 1.0 ELSE 0.0 END) AS yes_rate FROM w
WHERE word <> '' AND word NOT IN ({T.STOP_WORDS_SQL_LIST}) GROUP BY word
"""


def importance_word_log_odds(spark: SparkSession, root: str) -> DataFrame:
    """Words whose use differs most between important and other roll calls,
    by smoothed log odds with small cells cut to zero."""
    rc = read_table(spark, root, "roll_calls").dropna(subset=["importantvote", "descr"])
    d = rc.select(T.drop_words(stripped_words("descr")).alias("tokens"), "importantvote")
    counts = T.class_counts(d, "tokens", F.col("importantvote"), [0, 1])
    return T.log_odds_ratio(counts, "n_0", "n_1", cut=10).select("word", "n_0", "n_1", "log_odds")


IMPORTANCE_WORD_LOG_ODDS_SQL = f"""
WITH w AS (SELECT importantvote AS c,
             unnest(regexp_split_to_array(trim(regexp_replace(lower(descr), '[^\\p{{L}}\\p{{N}}\\s]', '', 'g')),
                                          '\\s+')) AS word
           FROM roll_calls WHERE importantvote IS NOT NULL AND descr IS NOT NULL),
c AS (SELECT word, count(*) FILTER (WHERE c = 0) AS n0, count(*) FILTER (WHERE c = 1) AS n1 FROM w
      WHERE word <> '' AND word NOT IN ({T.STOP_WORDS_SQL_LIST}) GROUP BY word),
k AS (SELECT word, CASE WHEN n0 > 10 THEN n0 ELSE 0 END AS n_0, CASE WHEN n1 > 10 THEN n1 ELSE 0 END AS n_1 FROM c),
f AS (SELECT * FROM k WHERE n_0 + n_1 > 0),
t AS (SELECT sum(n_0) AS N0, sum(n_1) AS N1 FROM f)
SELECT word, n_0::BIGINT AS n_0, n_1::BIGINT AS n_1,
       ln(((n_0 + 1.0) / (N0 - n_0 + 1.0)) / ((n_1 + 1.0) / (N1 - n_1 + 1.0))) AS log_odds FROM f, t
"""


AGREEMENT_BLOCK = 1024  # roll calls whose votes are compared at a time


def _agreement(block: pd.DataFrame) -> pd.DataFrame:
    """Shared and equal votes of every pair of countries, per issue of a block."""
    parts = []
    for issue, rows in block.groupby("issue"):
        countries, c = np.unique(rows["country"].to_numpy(str), return_inverse=True)
        calls, r = np.unique(rows["rcid"], return_inverse=True)
        shared, agree = np.zeros((len(calls), len(countries))), 0
        shared[r, c] = 1
        for vote in rows["vote"].unique():
            cast, own = np.zeros_like(shared), (rows["vote"] == vote).to_numpy()
            cast[r[own], c[own]] = 1
            agree = agree + cast.T @ cast
        shared = shared.T @ shared
        a, b = np.nonzero(np.triu(shared, 1))
        parts.append(pd.DataFrame({"issue": issue, "country_a": countries[a], "country_b": countries[b],
                                   "n_shared": shared[a, b].astype(int), "n_agree": agree[a, b].astype(int)}))
    return pd.concat(parts)


def country_agreement_by_issue(spark: SparkSession, root: str) -> DataFrame:
    """How often each pair of countries votes alike on each issue; roll calls
    without an issue count under 'None'.

    Blocks of roll calls multiply their vote matrices, and Spark sums the
    pairs of all blocks: no row per pair and roll call is ever made."""
    issues = read_table(spark, root, "issues").select("rcid", "issue").distinct()
    v = unique_votes(spark, root).join(issues, "rcid", "left").select(
        "rcid", "country", "vote", F.coalesce("issue", F.lit("None")).alias("issue"))
    pairs = v.groupBy(F.floor(F.col("rcid") / AGREEMENT_BLOCK)).applyInPandas(
        _agreement, "issue string, country_a string, country_b string, n_shared long, n_agree long")
    return pairs.groupBy("issue", "country_a", "country_b").agg(
        F.sum("n_shared").alias("n_shared"), F.sum("n_agree").alias("n_agree")).withColumn(
        "agreement", F.col("n_agree") / F.col("n_shared"))


COUNTRY_AGREEMENT_BY_ISSUE_SQL = """
WITH v AS (SELECT DISTINCT ON (country, rcid) * FROM votes),
i AS (SELECT DISTINCT rcid, issue FROM issues),
w AS (SELECT v.rcid, country, vote, coalesce(issue, 'None') AS issue FROM v LEFT JOIN i ON v.rcid = i.rcid)
SELECT a.issue, a.country AS country_a, b.country AS country_b, count(*) AS n_shared,
       count(*) FILTER (WHERE a.vote = b.vote) AS n_agree, n_agree / n_shared AS agreement
FROM w a JOIN w b ON a.rcid = b.rcid AND a.issue = b.issue AND a.country < b.country GROUP BY 1, 2, 3
"""

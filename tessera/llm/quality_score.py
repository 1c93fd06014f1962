"""Score text quality by Bradley-Terry ranking of labelled pairs.

Each pair holds one good and one poor text. Logistic loss on the difference of
their features teaches weights under which the good one wins; the weighted sum
of a text's features is then its score, and a quantile of the labelled scores
is the threshold. Scoring is one Spark projection.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.quality_rules import apply_quality_rules
from tessera.llm.texts import read, saved, whole_text
from tessera.operators.ordered import exact_quantiles, row_positions
from tessera.session import build_session

TURNS = 4  # pairs that every labelled row stands in, at least
THRESHOLD = 0.3


def _features() -> dict[str, Column]:
    """Measures of the text alone, all bounded."""
    n = F.greatest("n_words", F.lit(1))
    share = lambda c: F.least(c / n, F.lit(1.0))
    return {
        "symbols": share(F.col("n_symbols")),
        "stop_words": F.least(F.col("stop_word_share") * 5, F.lit(1.0)),
        "no_stop_words": (F.col("n_stop_words") == 0).cast("double"),
        "repeats": share(F.col("n_repeat_words")),
        "repeated_lines": F.col("dup_line_share"),
        "capitals": F.least(F.length(F.regexp_replace(whole_text(), r"[^\p{Lu}]+", "")) / F.greatest("word_chars", F.lit(1)), F.lit(1.0)),
        "exclamations": share(F.length(F.regexp_replace(whole_text(), "[^!?]+", ""))),
        "length": F.least(F.log1p("n_words") / 10, F.lit(1.0)),
        "short": (F.col("n_words") < 20).cast("double"),
        "word_length": F.least(F.abs(F.col("mean_word_chars") - 5) / 5, F.lit(1.0)),
    }


def with_features(documents: DataFrame) -> DataFrame:
    measured = apply_quality_rules(documents.select("doc_id", "text"))
    return measured.select("doc_id", F.array(*(F.coalesce(c, F.lit(0.0)).cast("double") for c in _features().values())).alias("features"))


def label_pairs(known: DataFrame, turns: int = TURNS) -> DataFrame:
    """``gap, label``: features of a good row less those of a poor one, or the reverse (label 0).

    Rows of either kind are numbered by a hash. The rarer kind starts over until
    every row of the other has a partner, so each row stands in at least
    ``turns`` pairs, each turn with other partners.
    """
    placed = row_positions(known.withColumn("order", F.xxhash64("doc_id")), ["quality"], "order", "doc_id")
    numbered = saved(placed.select("quality", "pos", "features"), "quality-labels")
    counts = {r["quality"]: r["count"] for r in numbered.groupBy("quality").count().collect()}
    good, poor = counts.get(1, 0), counts.get(0, 0)
    longest = max(good, poor) if good and poor else 0
    turn = F.floor(F.col("id") / max(longest, 1))
    pairs = known.sparkSession.range(longest * turns).select(
        "id", F.pmod(F.col("id") + (turn if good < poor else 0), F.lit(max(good, 1))).alias("good"),
        F.pmod(F.col("id") + (0 if good < poor else turn), F.lit(max(poor, 1))).alias("poor"))
    side = lambda quality, name: numbered.where(F.col("quality") == quality).select(F.col("pos").alias(name), F.col("features").alias(f"{name}_features"))
    sign = F.when(F.col("id") % 2 == 0, 1.0).otherwise(-1.0)
    gap = F.zip_with("good_features", "poor_features", lambda a, b: (a - b) * sign)
    return pairs.join(side(1, "good"), "good").join(side(0, "poor"), "poor").select(array_to_vector(gap).alias("gap"), (sign > 0).cast("double").alias("label"))


def fit_ranking(known: DataFrame, penalty: float = 1e-3) -> tuple[np.ndarray, float]:
    """Weights under which good rows outscore poor ones, and the score that parts the two shares.

    ``known`` holds ``doc_id, features, quality`` of every labelled row; all of them count.
    """
    weights = np.zeros(len(_features()))
    pairs = label_pairs(known).persist()
    if not pairs.isEmpty():
        learner = LogisticRegression(featuresCol="gap", regParam=penalty, fitIntercept=False, standardization=False, tol=1e-8)
        weights = learner.fit(pairs).coefficients.toArray()
    pairs.unpersist()
    scores = known.select(weighted(weights).alias("score"), "quality")
    poor = scores.agg(F.avg((F.col("quality") == 0).cast("double"))).first()[0]
    return weights, exact_quantiles(scores, [], "score", [poor], ["cut"]).first()["cut"] if poor is not None else 0.0


def rank_pairs(features: np.ndarray, good: np.ndarray) -> tuple[np.ndarray, float]:
    """``fit_ranking`` for labelled rows at hand."""
    spark = SparkSession.getActiveSession() or build_session()
    rows = [(i, row, int(label)) for i, (row, label) in enumerate(zip(features.tolist(), good))]
    return fit_ranking(spark.createDataFrame(rows, "doc_id long, features array<double>, quality int"))


def weighted(weights: np.ndarray) -> Column:
    return reduce(lambda a, b: a + b, (F.col("features")[i] * float(w) for i, w in enumerate(weights)))


def quality_scores(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, score, predicted`` of every document.

    Learns from all ``labels`` (``doc_id, quality`` 0 or 1). The score lies in
    0..1 and is at least 0.3 for the share of texts that the labels call good.
    Missing and empty texts are scored like any other. With labels of one kind
    only, all scores are equal.
    """
    labels = labels.where("doc_id IS NOT NULL AND quality IN (0, 1)").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    measured = saved(with_features(documents), "quality-features")
    weights, cut = fit_ranking(measured.join(labels, "doc_id"))
    odds = F.lit(float(np.log(THRESHOLD / (1 - THRESHOLD)))) + weighted(weights) - F.lit(cut)
    scored = measured.select("doc_id", (1 / (1 + F.exp(-odds))).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def held_out() -> Column:
    """A fifth of all documents, by checksum of the id, never learnt from."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 == 0


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learnt outside the held-out fifth."""
    scores = quality_scores(read(spark, root, "documents"), read(spark, root, "labels").where(~held_out()))
    return scores.select("doc_id", held_out().alias("held_out"), "score", "predicted")

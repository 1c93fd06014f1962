"""Track popularity models: a stack of boosted trees on audio and artist
features and a lasso on title words, and the lasso's tuning grid.

Artist features come from parsing each track's list of artist ids and
joining the artist table (mean followers and popularity of the known
artists). Every setting of every member is fitted on cross-validation folds
to get held-out predictions. The setting with the lowest error stands for its
member; non-negative blend weights are solved from the aggregated
cross-products of the members' predictions, and the chosen settings are then
refitted on all training rows.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.ml import Estimator, Model, Pipeline, PipelineModel
from pyspark.ml.feature import CountVectorizer, Imputer, RegexTokenizer, VectorAssembler
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.numeric import clamp
from tessera.operators import ingest as I
from tessera.operators import metrics as M
from tessera.operators import tuning as T
from tessera.operators.resampling import kfold
from tessera.plans.music import track_artist_enrich, tracks

AUDIO = ["duration_ms", "explicit", "release_year", "release_month", "danceability", "energy", "key", "loudness",
         "mode", "speechiness", "acousticness", "instrumentalness", "liveness", "valence", "tempo", "time_signature"]
ARTIST = ["followers_log", "popularity_mean", "n_artists", "n_known"]


def track_frame(spark: SparkSession, root: str) -> DataFrame:
    enrich = track_artist_enrich(spark, root).select(
        "id", F.log1p("followers_mean").alias("followers_log"), "popularity_mean",
        F.col("n_artists").cast("double").alias("n_artists"), F.col("n_known").cast("double").alias("n_known"))
    t = tracks(spark, root).select("id", "name", F.col("popularity").cast("double").alias("label"),
                                   *[F.col(c).cast("double").alias(c) for c in AUDIO])
    return t.join(enrich, "id", "left")


def feature_steps(vocab: int = 500) -> Pipeline:
    """Vectors of audio and artist features and of title words, as all members share them."""
    feats = AUDIO + ARTIST
    return Pipeline(stages=[
        Imputer(strategy="median", inputCols=feats, outputCols=[f"{c}_f" for c in feats]),
        VectorAssembler(inputCols=[f"{c}_f" for c in feats], outputCol="track_features"),
        RegexTokenizer(inputCol="name", outputCol="words", pattern=r"[\p{L}\p{N}']+", gaps=False),
        CountVectorizer(inputCol="words", outputCol="title_features", vocabSize=vocab),
    ])


def member_settings() -> dict[str, list[Estimator]]:
    """The settings that are tried for each member."""
    return {
        "trees": [GBTRegressor(labelCol="label", featuresCol="track_features", maxIter=30, maxDepth=depth, stepSize=step, seed=4)
                  for depth, step in [(3, 0.3), (5, 0.2), (6, 0.1)]],
        "lasso": [LinearRegression(labelCol="label", featuresCol="title_features", regParam=penalty, elasticNetParam=1.0)
                  for penalty in (0.01, 0.05, 0.2, 0.5)],
    }


class Stack(NamedTuple):
    intercept: float
    weights: dict[str, float]
    features: PipelineModel
    members: dict[str, Model]
    errors: dict[str, list[float]]  # held-out RMSE of every setting


def held_out_predictions(train: DataFrame, settings: dict[str, list[Estimator]], folds: int, seed: int) -> DataFrame:
    """(id, label, one column ``<member>_<number>`` per setting) for every
    training row, each predicted by models fitted without its fold."""
    names = [f"{member}_{i}" for member, tried in settings.items() for i in range(len(tried))]
    learners = [learner for tried in settings.values() for learner in tried]
    data = T.packed(kfold(train, "id", seed, folds), "id")
    parts = []
    for k in range(folds):
        features = feature_steps().fit(data.filter(F.col("fold") != k))
        fit = features.transform(data.filter(F.col("fold") != k)).select("label", "track_features", "title_features").persist()
        models = T.side_by_side(
            data, lambda i: learners[i].fit(fit, {learners[i].predictionCol: names[i]}), range(len(names)), workers=4)
        held = features.transform(data.filter(F.col("fold") == k))
        parts.append(PipelineModel(models).transform(held).select("id", "label", *names))
        fit.unpersist()
    predictions = reduce(DataFrame.unionByName, parts).checkpoint(eager=True)
    data.unpersist()
    return predictions


def blend_weights(preds: DataFrame, names: list[str]) -> tuple[float, dict[str, float]]:
    """Non-negative member weights and a free intercept, by least squares on
    centred held-out predictions (cross-products aggregated by Spark)."""
    means = preds.agg(F.avg("label").alias("y"), *[F.avg(n).alias(n) for n in names]).first()
    c = {n: F.col(n) - F.lit(means[n]) for n in names}
    cy = F.col("label") - F.lit(means["y"])
    row = preds.agg(*[F.sum(c[a] * c[b]).alias(f"{a}|{b}") for a in names for b in names],
                    *[F.sum(c[a] * cy).alias(f"{a}|y") for a in names]).first()
    gram = np.array([[row[f"{a}|{b}"] for b in names] for a in names])
    xty = np.array([row[f"{a}|y"] for a in names])
    w = T.nonnegative_least_squares(gram, xty)
    intercept = means["y"] - sum(w[i] * means[n] for i, n in enumerate(names))
    return float(intercept), {n: float(w[i]) for i, n in enumerate(names)}


def fit_stack(train: DataFrame, folds: int = 5, seed: int = 9) -> Stack:
    settings = member_settings()
    preds = held_out_predictions(train, settings, folds, seed)
    row = preds.agg(*[M.rmse("label", c).alias(c) for c in preds.columns[2:]]).first()
    errors = {member: [row[f"{member}_{i}"] for i in range(len(tried))] for member, tried in settings.items()}
    best = {member: int(np.argmin(tried)) for member, tried in errors.items()}
    chosen = preds.select("label", *[F.col(f"{member}_{i}").alias(member) for member, i in best.items()])
    intercept, weights = blend_weights(chosen, list(best))
    features = feature_steps().fit(train)
    fit = features.transform(train).select("label", "track_features", "title_features").persist()
    members = {}
    for member, i in best.items():
        learner = settings[member][i]
        members[member] = learner.fit(fit, {learner.predictionCol: member})
    fit.unpersist()
    return Stack(intercept, weights, features, members, errors)


def predict_stack(stack: Stack, rows: DataFrame, with_members: bool = False) -> DataFrame:
    out = PipelineModel([stack.features, *stack.members.values()]).transform(rows)
    blend = F.lit(stack.intercept)
    for name, w in stack.weights.items():
        blend = blend + F.lit(w) * F.col(name)
    shown = [clamp(F.col(name), 0.0, 100.0).alias(name) for name in stack.members] if with_members else []
    return out.select("id", clamp(blend, 0.0, 100.0).alias("popularity"), *shown)


def track_popularity_stack(spark: SparkSession, root: str) -> DataFrame:
    """Fit the stack on labelled tracks, predict unlabelled ones, and write
    the predictions, the blend weights and the error of every setting tried."""
    frame = T.packed(track_frame(spark, root), "id")
    stack = fit_stack(frame.filter(F.col("label").isNotNull()))
    base = I.run_location(spark, "track_popularity_stack", root)
    spark.createDataFrame([("(Intercept)", stack.intercept), *stack.weights.items()], "term string, weight double") \
        .write.mode("errorifexists").parquet(f"{base}/weights")
    tried = [(member, i, error) for member, errors in stack.errors.items() for i, error in enumerate(errors)]
    spark.createDataFrame(tried, "member string, setting int, rmse double").write.mode("errorifexists").parquet(f"{base}/settings")
    predict_stack(stack, frame.filter(F.col("label").isNull())).write.mode("errorifexists").parquet(f"{base}/predictions")
    frame.unpersist()
    return spark.read.parquet(f"{base}/predictions")


def popularity_lasso_grid(spark: SparkSession, root: str, penalties=(0.01, 0.1, 0.3, 1.0),
                          vocab_sizes=(50, 200, 1000), folds: int = 5, seed: int = 12) -> DataFrame:
    """Cross-validated RMSE of the title-word lasso for every combination of
    penalty and vocabulary size. Tokens are counted once per fold and
    vocabulary size; each penalty then refits only the regression."""
    train = tracks(spark, root).select("id", "name", F.col("popularity").cast("double").alias("label"))
    train = kfold(train.filter(F.col("label").isNotNull()), "id", seed, folds)
    train = RegexTokenizer(inputCol="name", outputCol="words", pattern=r"[\p{L}\p{N}']+", gaps=False) \
        .transform(train).select("id", "label", "words", "fold")
    train = T.packed(train, "id")
    scores: dict[tuple[float, int], list[float]] = {}
    for k in range(folds):
        fit, held = train.filter(F.col("fold") != k), train.filter(F.col("fold") == k)
        for v in vocab_sizes:
            cv = CountVectorizer(inputCol="words", outputCol="features", vocabSize=v).fit(fit)
            f2, h2 = cv.transform(fit).persist(), cv.transform(held)
            for pen in penalties:
                # Sums over word pairs are large; merging them in more steps leaves few for Spark's driver.
                m = LinearRegression(labelCol="label", featuresCol="features", regParam=pen,
                                     elasticNetParam=1.0, aggregationDepth=4).fit(f2)
                scores.setdefault((pen, v), []).append(M.scalar(m.transform(h2), M.rmse("label", "prediction")))
            f2.unpersist()
    train.unpersist()
    rows = []
    for (pen, v), vals in sorted(scores.items()):
        mean, se = T.summarise(vals)
        rows.append((float(pen), int(v), mean, se, len(vals)))
    return spark.createDataFrame(rows, "penalty double, vocab_size int, mean_rmse double, std_err double, n int")

"""Survival classifiers for passengers: a grid-searched tree and a small
neural network, on one shared feature pipeline.

Features: honorific title (Mr, Miss, Mrs, Master, else Exotic), cabin deck
after filling cabins within each ticket, an age-missing flag and age filled
with the training mean of the passenger's class, one-hot class, sex, port
and title (unseen levels give all zeros), and SibSp, Parch and Fare. The
class means, level lists and fare median are fitted inside the pipeline, so
each cross-validation fold refits them.
"""

from __future__ import annotations

from multiprocessing.pool import ThreadPool

import numpy as np
from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline
from pyspark.ml.classification import DecisionTreeClassifier, MultilayerPerceptronClassifier
from pyspark.ml.feature import Imputer, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import ingest as I
from tessera.operators import metrics as M
from tessera.operators import ordered as O
from tessera.operators import tuning as T
from tessera.operators.features import GroupMeanImputer
from tessera.operators.resampling import kfold, split_random
from tessera.plans.passengers import passengers, title_group_of, title_of
from tessera.sources.files import csv_sink

CATEGORIES = ["Pclass_s", "Sex", "Embarked", "title", "deck"]
NUMERIC = ["SibSp", "Parch", "Fare", "age_missing"]


def passenger_frame(spark: SparkSession, root: str) -> DataFrame:
    """Raw feature columns for every passenger. Cabin filling within a
    ticket uses no outcome, so it runs over all passengers."""
    p = O.fill_both_ways(passengers(spark, root), ["Ticket"], "PassengerId", "Cabin", "cabin_filled")
    t = title_of("Name")
    return p.select(
        "PassengerId", F.col("Survived").cast("double").alias("label"), "Pclass",
        F.col("Pclass").cast("string").alias("Pclass_s"), "Sex", "Embarked", title_group_of(t).alias("title"),
        F.coalesce(F.substring("cabin_filled", 1, 1), F.lit("U")).alias("deck"), "Age",
        F.col("Age").isNull().cast("double").alias("age_missing"),
        *[F.col(c).cast("double").alias(c) for c in ["SibSp", "Parch", "Fare"]])


def feature_stages(scale: bool = False) -> list:
    stages = [
        GroupMeanImputer(inputCol="Age", groupCol="Pclass", outputCol="age_filled"),
        Imputer(strategy="median", inputCols=["Fare", "age_filled"], outputCols=["fare_f", "age_f"]),
        StringIndexer(inputCols=CATEGORIES, outputCols=[f"{c}_i" for c in CATEGORIES], handleInvalid="keep"),
        OneHotEncoder(inputCols=[f"{c}_i" for c in CATEGORIES], outputCols=[f"{c}_v" for c in CATEGORIES],
                      dropLast=True),
        VectorAssembler(inputCols=["SibSp", "Parch", "fare_f", "age_f", "age_missing"]
                        + [f"{c}_v" for c in CATEGORIES], outputCol="raw_features"),
    ]
    if scale:
        stages.append(StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True))
    else:
        stages.append(VectorAssembler(inputCols=["raw_features"], outputCol="features"))
    return stages


def grid_search(train: DataFrame, folds: int = 5, seed: int = 5):
    """Cross-validate 18 tree settings by accuracy; the best is refitted on
    all of ``train``. Returns (model, [(params, mean accuracy)])."""
    tree = DecisionTreeClassifier(labelCol="label", featuresCol="features", seed=1)
    grid = (ParamGridBuilder().addGrid(tree.maxDepth, [2, 3, 4, 5, 6, 8])
            .addGrid(tree.minInstancesPerNode, [1, 5, 20]).build())
    data = T.packed(kfold(train, "PassengerId", seed, folds), "PassengerId")
    scores = []
    for k in range(folds):  # the features of a fold are the same for every setting
        prep = Pipeline(stages=feature_stages()).fit(data.filter(F.col("fold") != k))
        ready = prep.transform(data).select("fold", "label", "features").persist()
        fits = tree.fitMultiple(ready.filter(F.col("fold") != k), grid)
        with ThreadPool(4) as pool:
            models = dict(pool.map(inheritable_thread_target(lambda _: next(fits)), grid))
        held = ready.filter(F.col("fold") == k)
        for i, model in models.items():
            held = model.setPredictionCol(f"p{i}").setRawPredictionCol("").setProbabilityCol("").transform(held)
        scores.append(held.agg(*[M.accuracy("label", f"p{i}") for i in range(len(grid))]).first())
        ready.unpersist()
    means = np.mean([s for s in scores if s[0] is not None], axis=0)
    table = [(", ".join(f"{p.name}={v}" for p, v in pm.items()), float(m)) for pm, m in zip(grid, means)]
    best = Pipeline(stages=feature_stages() + [tree.copy(grid[int(np.argmax(means))])]).fit(data)
    data.unpersist()
    return best, table


def survival_grid_search(spark: SparkSession, root: str) -> DataFrame:
    """Choose the classifier by 5-fold grid search, refit it on all labelled
    passengers, predict the unlabelled ones and write a CSV (header, no
    index) and the table of every candidate's mean fold accuracy."""
    frame = passenger_frame(spark, root)
    model, table = grid_search(frame.filter(F.col("label").isNotNull()))
    base = I.run_location(spark, "survival_grid_search", root)
    spark.createDataFrame(table, "candidate string, mean_accuracy double").write.mode("errorifexists").parquet(
        f"{base}/candidates")
    preds = model.transform(frame.filter(F.col("label").isNull())).select(
        "PassengerId", F.col("prediction").cast("int").alias("Survived"))
    csv_sink(preds, f"{base}/predictions_csv")
    return spark.read.schema("PassengerId bigint, Survived int").option("header", True).csv(
        f"{base}/predictions_csv")


def fit_network(train: DataFrame, epochs: int = 100, patience: int = 15, seed: int = 8, valid_share: float = 0.1):
    """One hidden layer of 10 units and two outputs, on standardised
    features; 10% of ``train`` is held for validation. Training advances one
    optimiser step per epoch from the previous weights, records training and
    validation log loss after each, and keeps the weights of the best
    validation epoch (stopping once ``patience`` epochs pass without a gain).
    Returns (feature model, network, loss history)."""
    split = T.packed(split_random(train, "PassengerId", seed, 1 - valid_share, out="_fit"), "PassengerId")
    prep = Pipeline(stages=feature_stages(scale=True)).fit(split.filter("_fit"))
    data = prep.transform(split).select("PassengerId", "label", "features", "_fit").persist()
    fit_rows = data.filter("_fit")
    n_in = len(fit_rows.first()["features"])
    layers = [n_in, 10, 2]
    weights, history, best, best_w, since = None, [], float("inf"), None, 0
    model = None
    for epoch in range(1, epochs + 1):
        mlp = MultilayerPerceptronClassifier(labelCol="label", featuresCol="features", layers=layers, maxIter=1,
                                             seed=seed, solver="l-bfgs", blockSize=128)
        if weights is not None:
            mlp.setInitialWeights(weights)
        model = mlp.fit(fit_rows)
        weights = model.weights
        p = model.transform(data).withColumn("_p", vector_to_array("probability")[1])
        losses = {r["_fit"]: r["loss"] for r in p.groupBy("_fit").agg(
            M.binary_log_loss("label", "_p").alias("loss")).collect()}
        history.append((epoch, float(losses[True]), float(losses[False])))
        if losses[False] < best - 1e-9:
            best, best_w, since = losses[False], weights, 0
        else:
            since += 1
            if since >= patience:
                break
    final = MultilayerPerceptronClassifier(labelCol="label", featuresCol="features", layers=layers, maxIter=0,
                                           initialWeights=best_w, seed=seed).fit(fit_rows) if best_w is not None else model
    data.unpersist()
    split.unpersist()
    return prep, final, history


def network_scores(prep, net, rows: DataFrame) -> DataFrame:
    p = net.transform(prep.transform(rows)).withColumn("probability", vector_to_array("probability")[1])
    return p.select("PassengerId", "probability", (F.col("probability") >= 0.5).cast("int").alias("Survived"))


def survival_neural_net(spark: SparkSession, root: str) -> DataFrame:
    """Fit the network on labelled passengers, write its loss history and
    the survival probability of each unlabelled passenger."""
    frame = passenger_frame(spark, root)
    prep, net, history = fit_network(frame.filter(F.col("label").isNotNull()))
    base = I.run_location(spark, "survival_neural_net", root)
    spark.createDataFrame(history, "epoch int, train_loss double, validation_loss double").write.mode(
        "errorifexists").parquet(f"{base}/loss_history")
    network_scores(prep, net, frame.filter(F.col("label").isNull())).write.mode("errorifexists").parquet(
        f"{base}/predictions")
    return spark.read.parquet(f"{base}/predictions")

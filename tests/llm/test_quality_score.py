"""Held-out accuracy of the quality score, and odd rows."""

import numpy as np
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from tessera.llm.quality_score import label_pairs, quality_report, quality_scores, rank_pairs
from tests.conftest import data_root


def test_held_out_accuracy(spark):
    root = data_root("sf0.1")
    labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", "quality")
    rows = quality_report(spark, root).where("held_out").join(labels, "doc_id").toPandas()
    good, score = rows["quality"] == 1, rows["score"]
    ranks = score.rank()
    area = (ranks[good].sum() - good.sum() * (good.sum() + 1) / 2) / (good.sum() * (~good).sum())
    balanced = ((rows["predicted"][good] == 1).mean() + (rows["predicted"][~good] == 0).mean()) / 2
    assert area > 0.95 and balanced > 0.9, (area, balanced)


def test_odd_rows(spark):
    documents = spark.createDataFrame([(1, None), (2, ""), (2, "a b"), (None, "the " * 50000)], "doc_id long, text string")
    one_kind = spark.createDataFrame([(1, 1), (2, 1), (2, 1), (None, 0), (3, None)], "doc_id long, quality int")
    got = quality_scores(documents, one_kind).collect()
    assert len(got) == 4 and len({r.score for r in got}) == 1 and all(0 <= r.score <= 1 for r in got)
    assert quality_scores(documents, one_kind.limit(0)).count() == 4
    assert quality_scores(documents.limit(0), one_kind).count() == 0


def test_ranking():
    features = np.random.default_rng(1).normal(size=(500, 3))
    weights, cut = rank_pairs(features, features[:, 1] > 0.5)
    assert abs(weights[1]) > 10 * max(abs(weights[0]), abs(weights[2]))
    assert np.mean((features @ weights >= cut) == (features[:, 1] > 0.5)) > 0.98


def test_every_label_counts(spark):
    rows = [(i, [0.0, float(i)] if i % 7 == 0 else [float(i), 0.0], int(i % 7 == 0)) for i in range(1, 30_001)]
    known = spark.createDataFrame(rows, "doc_id long, features array<double>, quality int")
    gap = vector_to_array("gap")
    met = label_pairs(known).agg(*[F.count_distinct(F.abs(gap[i])) for i in (0, 1)]).first()
    assert sum(met) == len(rows)

"""Source mixing: exact targets, balance, bounds and repeatable runs."""

import random

import numpy as np
import pytest

from tessera.llm.mixing import _with_counts, mix_sources, settle, source_targets, take_counts
from tessera.llm.texts import word_count


def filled(sizes, weights, share=1.5, most=2.0):
    """Targets by raising the level in tiny steps of who is full."""
    full = set()
    while True:
        open_ = [s for s in sizes if s not in full]
        level = (share * sum(sizes.values()) - sum(most * sizes[s] for s in full)) / max(sum(weights[s] for s in open_), 1e-9)
        over = {s for s in open_ if level * weights[s] > most * sizes[s]}
        if not over:
            return {s: most * sizes[s] if s in full else level * weights[s] for s in sizes}
        full |= over


def test_targets(spark):
    sizes = {"b": 10, "a": 900, "é": 40, "z": 3000, "Z": 5, "zero": 0, None: 700}
    rows = spark.createDataFrame([(s, n // 5) for s, n in sizes.items() for _ in range(5)], "source string, size long")
    order = sorted((s for s in sizes if s is not None)) + [None]
    want = filled(sizes, {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)})
    got = {r.source: r.target for r in source_targets(rows).collect()}
    assert got == pytest.approx(want) and sum(got.values()) == pytest.approx(1.5 * sum(sizes.values()))


def test_settle_keeps_both_totals():
    sizes = np.random.default_rng(1).integers(0, 5000, 3000).astype(float)
    chance = np.full(3000, 0.37)
    after = settle(sizes, chance, 5, False)
    assert ((after > 0) & (after < 1)).sum() <= 2
    assert after.sum() == pytest.approx(chance.sum(), abs=1e-5) and after @ sizes == pytest.approx(chance @ sizes, rel=1e-6)
    assert set(settle(sizes, chance, 5, True)) == {0.0, 1.0}
    picked = np.mean([settle(np.array([1.0, 5, 9, 9, 2]), np.full(5, 0.4), s, True) for s in range(2000)], axis=0)
    assert picked == pytest.approx(np.full(5, 0.4), abs=0.06)


def test_mix_is_near_targets_and_repeatable(spark):
    rnd = random.Random(3)
    rows = [(i, rnd.choice(["hot"] * 5 + ["b", "c", None]), "w " * rnd.randrange(1, 60), 1) for i in range(9000)]
    rows += [(9, "b", None, 1), (9, "b", "", 1), (7, "c", "x y", 1), (7, "c", "x y", 1), (None, None, "z", 2), (None, None, "z", 2), (10000, "c", "v " * 5000, 3)]
    documents = spark.createDataFrame(rows, "doc_id long, source string, text string, copies int")
    mixed = [mix_sources(documents.repartition(n)) for n in (2, 7)]
    assert mixed[0].columns == documents.columns
    runs = [sorted(map(str, m.collect())) for m in mixed]
    assert runs[0] == runs[1]
    sizes = documents.select("doc_id", "source", word_count().alias("size"))
    counted = _with_counts(sizes, take_counts(sizes, source_targets(sizes))).collect()
    assert len(counted) == len(rows) and {r.copies for r in counted} <= {0, 1, 2}
    for source in {r.source for r in counted}:
        own = [r for r in counted if r.source == source]
        assert sum(r.size * r.copies for r in own) == pytest.approx(own[0].target, abs=2 * max(r.size for r in own if r.size < 5000) + 5000 * (source == "c"))
    assert mix_sources(documents.limit(0)).count() == 0


def test_large_and_missing_ids_keep_their_rows(spark):
    rnd = random.Random(6)
    rows = [(rnd.randrange(-(1 << 63), 1 << 63), rnd.choice("ab"), "w " * rnd.randrange(1, 40)) for _ in range(4000)] + [(None, "a", "x y z")]
    documents = spark.createDataFrame(rows, "doc_id long, source string, text string")
    sizes = documents.select("doc_id", "source", word_count().alias("size"))
    counted = _with_counts(sizes, take_counts(sizes, source_targets(sizes))).collect()
    assert sorted(str(r.doc_id) for r in counted) == sorted(str(r[0]) for r in rows)
    mixed = mix_sources(documents)
    assert {r.doc_id for r in mixed.collect()} == {r.doc_id for r in counted if r.copies}
    assert mixed.count() == sum(r.copies for r in counted)

"""Benchmark search over made-up texts: copies and paraphrases found, clean texts left."""

import random

from hypothesis import given
from hypothesis import strategies as st

from tessera.llm.decontamination import common_words, find_leaks, without_leaks


@given(st.lists(st.integers(0, 4), max_size=12), st.lists(st.integers(0, 4), max_size=12))
def test_common_words(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        last = row[:]
        for j, y in enumerate(b):
            row[j + 1] = last[j] + 1 if x == y else max(last[j + 1], row[j])
    assert common_words(a, b) == row[-1]


def test_leaks(spark):
    rnd = random.Random(8)
    words = lambda n: " ".join(rnd.choice(["the", "of", "and", "in"]) if rnd.random() < 0.4 else f"w{rnd.randrange(4000)}" for _ in range(n))
    items = [(i, words(rnd.randrange(15, 56)) + ". " + words(4) + "?") for i in range(60)]
    rows, want = [(i, words(rnd.randrange(1, 400)), "b") for i in range(200)], set()
    for i, text in items[:30]:
        changed = text.split()
        for _ in range(len(changed) // 12):
            changed[rnd.randrange(len(changed) - 5)] = "other"
        rows += [(1000 + i, words(rnd.randrange(90)) + " " + text.upper() + ", " + words(40), "c"), (2000 + i, words(33) + " " + " ".join(changed) + " " + words(9), "d")]
        want |= {(1000 + i, i), (2000 + i, i)}
    half = items[40][1].split()
    rows += [(3000, " ".join(half[: len(half) // 2]), "e"), (3001, None, "f"), (3002, "", "g"), (3003, words(60000) + " " + items[41][1], "h"), (3003, "clean", "i"), (None, items[42][1], "j")]
    want |= {(3003, 41), (None, 42)}
    documents = spark.createDataFrame(rows, "doc_id long, text string, item_id string")
    benchmark = spark.createDataFrame([*items, (90, None), (91, ""), (92, "?!"), items[3]], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in find_leaks(documents, benchmark).collect()} == want
    kept = without_leaks(documents, benchmark)
    assert kept.columns == documents.columns and {r.doc_id for r in kept.collect()} == {r[0] for r in rows} - {d for d, _ in want}
    assert find_leaks(documents, benchmark.limit(0)).count() == 0 and find_leaks(documents.limit(0), benchmark).count() == 0


def test_common_words_changed_for_rare_ones(spark):
    rnd = random.Random(3)
    words = lambda n: [f"w{rnd.randrange(200)}" for _ in range(n)]
    items, rows = [(i, words(36)) for i in range(20)], [(i, " ".join(words(300))) for i in range(200)]
    for i, item in items:
        changed = [f"rare{i}x{j}" if j % 6 == 3 else w for j, w in enumerate(item)]
        rows.append((1000 + i, " ".join(words(50) + changed + words(50))))
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(item)) for i, item in items], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in find_leaks(documents, benchmark).collect()} == {(1000 + i, i) for i, _ in items}

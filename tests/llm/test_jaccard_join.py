"""Groups of similar texts against a comparison of all pairs."""

import os
import random

import pytest

from tessera.llm.jaccard_join import similar_groups
from tessera.session import shared_dir


def plain_set(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split(" ")
    words = [w for w in words if w]
    return {tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set()


def plain_groups(rows):
    sets = [plain_set(text) for _, text in rows]
    lead = list(range(len(rows)))

    def top(i):
        while lead[i] != i:
            i = lead[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 90 * len(a | sets[j]):
                lead[top(i)] = top(j)
    smallest = {}
    for i, (doc_id, _) in enumerate(rows):
        smallest[top(i)] = min(smallest.get(top(i), doc_id), doc_id)
    return sorted((doc_id, len(sets[i]), smallest[top(i)]) for i, (doc_id, _) in enumerate(rows))


def made_up_rows():
    rnd = random.Random(8)
    prose = lambda n: [f"w{int(rnd.paretovariate(0.6)) % 3000}" for _ in range(n)]
    passage, texts = prose(60), []
    for _ in range(120):  # many texts share a passage without being similar
        texts.append(prose(rnd.randrange(1, 150)) + (passage if rnd.random() < 0.5 else []))
    for size, copies, changes in ((12, 20, 2), (40, 60, 3), (150, 90, 12), (900, 12, 60)):
        base = prose(size)
        for _ in range(copies):
            own = list(base)
            for _ in range(rnd.randrange(changes)):
                own[rnd.randrange(size)] = prose(1)[0]
            texts.append(own)
    texts += [["one"], ["ONE"], ["two", "words"], ["two", "Words"], ["É", "x", "y"], ["é", "x", "y"], [], passage * 3, passage * 4]
    rows = [(i * 7 % 1009, " ".join(t)) for i, t in enumerate(texts)]
    return rows + [(2000, None), (2001, " "), (2002, rows[0][1]), (2002, rows[0][1])]


@pytest.mark.parametrize("bounds", [{}, {"often": 2, "bucket": 6, "part_rows": 9}])
def test_groups_match_all_pairs(spark, bounds):
    rows = made_up_rows()
    documents = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, key string, n_shingles int").repartition(5)
    got = sorted(tuple(r) for r in similar_groups(documents, **bounds).collect())
    assert got == plain_groups(rows)


def test_empty_and_unnamed(spark):
    documents = spark.createDataFrame([(None, "a b c d"), (None, "A b c d"), (5, "a b c d"), (None, None)], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.n_shingles, r.component_id or 0) for r in similar_groups(documents).collect()) == [(0, 0, 0), (0, 2, 5), (0, 2, 5), (5, 2, 5)]
    assert similar_groups(documents.limit(0)).count() == 0


def test_saved_steps_take_less_room_than_the_texts(spark):
    def stored():
        return sum(os.path.getsize(os.path.join(folder, name)) for folder, _, names in os.walk(shared_dir(spark)) for name in names)

    words = [f"word{i}" for i in range(2000)]
    rows = [(i, " ".join(words[:i] + ["changed"] + words[i + 1 :])) for i in range(200)]
    before = stored()
    assert {r.component_id for r in similar_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()} == {0}
    assert stored() - before < sum(len(text) for _, text in rows) / 4

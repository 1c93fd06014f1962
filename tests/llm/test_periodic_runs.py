"""Periodic runs against a search of every period at every place."""

import hashlib
import random

from tessera.llm.periodic_runs import run_report
from tessera.llm.repair import runs


def plain_runs(words):
    """Every stretch that agrees with itself one period on, by trying all periods."""
    n, found = len(words), {}
    for period in range(1, n // 4 + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            if end > start and end + period - start >= max(6, 4 * period):
                found.setdefault((start, end + period), period)
            start = end + 1
    return sorted((s, e - s, p) for (s, e), p in found.items())


def odd_texts():
    rnd = random.Random(4)
    texts = [[rnd.randrange(k) for _ in range(rnd.randrange(90))] for k in (1, 2, 2, 3, 5) for _ in range(60)]
    for _ in range(60):  # planted runs between other words, cut at any place
        block = [rnd.randrange(6) for _ in range(rnd.randrange(1, 30))]
        texts.append([rnd.randrange(9) for _ in range(9)] + (block * 9)[: rnd.randrange(9 * len(block))] + [rnd.randrange(9) for _ in range(9)])
    texts.append(list(range(150)) * 7 + [1, 2] * 40)
    return texts


def test_runs_match_all_periods():
    for words in odd_texts():
        assert runs(words) == plain_runs(words), words


def test_report_of_every_document(spark):
    texts = {i: " \t".join(f"é{w}" for w in words) for i, words in enumerate(odd_texts())}
    texts |= {9000: None, 9001: "", 9002: "  \n", 9003: "la " * 70000, None: "a b " * 5}
    rows = [(i, t, "x") for i, t in texts.items()] + [(9001, "", "x")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(3)
    got = {r.doc_id: r for r in run_report(documents).collect()}
    assert len(got) == len(texts) and run_report(documents).count() == len(rows)
    for doc_id, text in texts.items():
        words, row = (text or "").split(), got[doc_id]
        want = plain_runs(words) if doc_id != 9003 else [(0, 70000, 1)]
        dropped = {i for s, n, p in want for i in range(s + p, s + n)}
        assert row.n_runs == len(want)
        assert row.runs_sha256 == hashlib.sha256("".join(f"{s},{n},{p}\n" for s, n, p in want).encode()).hexdigest()
        assert row.collapsed_sha256 == hashlib.sha256(" ".join(w for i, w in enumerate(words) if i not in dropped).encode()).hexdigest()
        best = min(want, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=(None,) * 3)
        assert (row.start, row.length, row.period) == best and row.exponent_milli == (want and 1000 * best[1] // best[2] or None)
    assert run_report(documents.limit(0)).count() == 0

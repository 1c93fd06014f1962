"""Repeated strings and word runs against brute force over small rows."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tessera.llm import repeats
from tessera.llm.anchors import word_codes
from tessera.llm.suffix_array import Suffixes, remove_repeated_strings
from tessera.llm.suffix_automaton import SuffixAutomaton, remove_repeated_passages


def brute(rows, split, width):
    """What stays of each text; equal rows are judged alike."""
    first = {}
    for doc_id, text in sorted(rows, key=lambda r: (-1 if r[0] is None else r[0])):
        units = split(text or "")
        for i in range(len(units) - width + 1):
            place = (-1 if doc_id is None else doc_id, i)
            first[tuple(units[i : i + width])] = min(first.get(tuple(units[i : i + width]), place), place)
    out = []
    for doc_id, text in rows:
        units = split(text or "")
        gone = [False] * len(units)
        for i in range(len(units) - width + 1):
            if first[tuple(units[i : i + width])] < (-1 if doc_id is None else doc_id, i):
                gone[i : i + width] = [True] * width
        out.append((doc_id, len(units), sum(gone), [u for u, g in zip(units, gone) if not g]))
    return out


def corpus(seed=3):
    """Made-up rows: copies, near copies, shared passages, runs of one letter or word."""
    rnd = random.Random(seed)
    words = lambda n: " ".join(rnd.choice(["alpha", "be", "gamma", "dé", "eps", "zeta", "eta", "thêta"]) + str(rnd.randrange(40)) for _ in range(n))
    shared, base = words(40), words(120)
    rows = [(i, words(rnd.randrange(5, 90))) for i in range(20)]
    rows += [(100 + i, words(25) + "\n" + shared + " " + words(20)) for i in range(6)]
    rows += [(200 + i, base) for i in range(4)]
    near = base.split()
    for i in range(8):
        near[rnd.randrange(len(near))] = "changed" + str(i)
        rows.append((300 + i, " ".join(near)))
    rows += [(400, "a" * 500), (401, "xy " * 200), (402, ""), (403, None), (404, "  \t\n"), (405, "b" * 99), (406, "b" * 99), (None, shared), (407, shared), (407, shared), (408, words(3000)), (409, "\x00" * 150 + "é" * 90)]
    return rows


@pytest.mark.parametrize("group_rows", [100_000, 3])
def test_repeated_strings_match_brute_force(spark, monkeypatch, group_rows):
    monkeypatch.setattr(repeats.repeated, "__defaults__", (group_rows,))
    rows = corpus()
    documents = spark.createDataFrame([(t, i, "x", 1) for i, t in rows], "text string, doc_id long, key string, n int").repartition(5)
    got = sorted((str(r.doc_id), r.n_bytes, r.n_removed, bytes(r.kept)) for r in remove_repeated_strings(documents).collect())
    assert got == sorted((str(i), n, gone, bytes(kept)) for i, n, gone, kept in brute(rows, str.encode, 100))


@pytest.mark.parametrize("group_rows", [100_000, 3])
def test_repeated_passages_match_brute_force(spark, monkeypatch, group_rows):
    monkeypatch.setattr(repeats.repeated, "__defaults__", (group_rows,))
    rows = corpus(5)
    documents = spark.createDataFrame([(t, i, True) for i, t in rows], "text string, doc_id long, copy boolean").repartition(5)
    got = sorted((str(r.doc_id), r.n_words, r.n_removed, r.kept) for r in remove_repeated_passages(documents).collect())
    want = brute(rows, lambda t: [w.decode() for w in t.encode().split()], 20)
    assert got == sorted((str(i), n, gone, " ".join(kept)) for i, n, gone, kept in want)


def test_empty_table(spark):
    nothing = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeated_strings(nothing).count() == 0
    assert remove_repeated_passages(nothing).count() == 0


@settings(max_examples=200, deadline=None)
@given(st.text("ab\x00\xff", min_size=1, max_size=60), st.data())
def test_two_stage_order(text, data):
    text = text.encode("latin-1")
    wanted = np.array(data.draw(st.lists(st.booleans(), min_size=len(text), max_size=len(text))))
    order = Suffixes(text, wanted, 12).order.tolist()
    cut = [(text + bytes(12))[i : i + 12] for i in order]
    assert sorted(order) == np.flatnonzero(wanted).tolist() and cut == sorted(cut)


@settings(max_examples=100, deadline=None)
@given(st.lists(st.integers(0, 2), max_size=40))
def test_automaton_reports_longest_earlier_match(tokens):
    automaton = SuffixAutomaton()
    for end, token in enumerate(tokens, 1):
        known = automaton.read(token)
        earlier = [tokens[i:j] for j in range(1, end) for i in range(j)]
        assert known == max([n for n in range(1, end) if tokens[end - n : end] in earlier], default=0)


def test_word_codes():
    text = " the cat\x0bthe\tcatthe  the the".encode()
    codes = word_codes(text).tolist()
    words = text.split()
    assert len(codes) == len(words)
    assert all((codes[i] == codes[j]) == (words[i] == words[j]) for i in range(len(words)) for j in range(len(words)))
    assert not len(word_codes(b" \n ")) and not len(word_codes(b""))

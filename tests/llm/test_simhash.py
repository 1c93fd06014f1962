"""Fingerprints and near-duplicate groups against brute force over small rows."""

import random

import xxhash

from tessera.llm import simhash
from tessera.llm.components import smallest_reachable
from tessera.llm.simhash import BkTree, close_links, fingerprint, near_duplicate_groups


def plain_fingerprint(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").encode().split()
    if not words:
        return 0
    runs = [b" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or [b" ".join(words)]
    hashes = [xxhash.xxh64_intdigest(r, seed=42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def roots_of(nodes, linked):
    """Smallest reachable node of each, by repeated sweeps."""
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if linked(a, b) and root[b] < root[a]:
                    root[a], changed = root[b], True
    return root


def test_groups_match_brute_force(spark):
    rnd = random.Random(2)
    base = [f"W{rnd.randrange(500)}É" for _ in range(400)]
    rows = [(i, " ".join(base[: 400 - i % 3])) for i in range(10, 30)]
    rows += [(40 + i, " ".join(rnd.choice(["x", "Y", "z"]) + str(rnd.randrange(9)) for _ in range(rnd.randrange(1, 7)))) for i in range(60)]
    for i in range(25):
        near = list(base)
        near[rnd.randrange(400)] = "new"
        rows.append((200 + i, " ".join(near)))
    rows += [(5, None), (6, ""), (7, " \n"), (8, "one"), (8, "one"), (9, "one two"), (3, "ONE"), (2, "long " * 30000)]
    documents = spark.createDataFrame([(t, i, 0) for i, t in rows], "text string, doc_id long, fingerprint int").repartition(3)
    prints = {i: plain_fingerprint(t) for i, t in rows}
    want = roots_of(sorted(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    got = near_duplicate_groups(documents).collect()
    assert len(got) == len(rows)
    assert {(r.doc_id, r.fingerprint & (1 << 64) - 1, r.component_id) for r in got} == {(i, prints[i], want[i]) for i, _ in rows}
    assert len(set(want.values())) < len(want) - 20


def test_large_shards_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(simhash, "SHARD", 8)
    rnd = random.Random(4)
    values = {rnd.randrange(1 << 12) for _ in range(150)}
    distinct = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    got = {r.node: r.root for r in smallest_reachable(close_links(distinct)).collect()}
    want = roots_of(sorted(values), lambda a, b: (a ^ b).bit_count() <= 2)
    assert {v: got.get(v, v) for v in values} == want


def test_long_chain_is_one_component(spark):
    chain = spark.createDataFrame([(i + 1, i) for i in range(300)] + [(900, 901), (5, 5)], "a long, b long")
    got = {r.node: r.root for r in smallest_reachable(chain).collect()}
    assert got == {i: 0 for i in range(301)} | {900: 900, 901: 900}
    assert smallest_reachable(chain.limit(0)).count() == 0


def test_tree_lookup():
    rnd = random.Random(6)
    values = [rnd.randrange(1 << 10) for _ in range(300)]
    tree = BkTree()
    for v in values:
        tree.add(v)
    for v in range(0, 1 << 10, 37):
        assert sorted(tree.within(v, 2)) == sorted({x for x in values if (x ^ v).bit_count() <= 2})
    assert not list(BkTree().within(1, 2)) and fingerprint(b"") == 0


def test_empty_table(spark):
    assert near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0

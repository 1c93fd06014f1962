"""Near-duplicate texts by SimHash fingerprints and BK-trees.

A fingerprint has 64 bits; texts link when theirs differ in a few. Bits are cut
into blocks so that two close fingerprints agree on some pair of blocks
whole. Each value of a pair is one shard with a BK-tree: children hang on
their parent by the integer Hamming distance to it, and a lookup follows only
the edges within the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.components import smallest_reachable
from tessera.llm.texts import read, row_key, saved, whole_text

LANES = np.uint64(0x0101010101010101)
SHARD = 2048  # fingerprints of one tree; larger shards are dealt out in pairs of parts


def fingerprint(text: bytes, shingle: int = 3, seed: int = 42) -> int:
    """SimHash of a text's word shingles: the bits set in over half of their hashes."""
    words = text.lower().split()  # of bytes: only A-Z change, only ASCII white space parts
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle))) if len(words) > shingle else [words]
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(run), seed) for run in runs), np.uint64)
    padded = np.zeros(-(-len(hashes) // 255) * 255, np.uint64)
    padded[: len(hashes)] = hashes
    counts = np.empty((8, 8), np.int64)  # by bit of a byte, by byte
    for bit in range(8):
        lanes = (padded >> np.uint64(bit) & LANES).reshape(-1, 255).sum(axis=1, dtype=np.uint64)
        counts[bit] = lanes.view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
    set_ = (2 * counts > len(hashes)).T.ravel()
    return int(np.packbits(set_, bitorder="little").view("<u8")[0])


class BkTree:
    """Fingerprints by Hamming distance; equal ones are kept once."""

    def __init__(self) -> None:
        self.root: tuple[int, dict] | None = None

    def add(self, value: int) -> None:
        if self.root is None:
            self.root = (value, {})
            return
        own, edges = self.root
        while distance := (value ^ own).bit_count():
            if distance not in edges:
                edges[distance] = (value, {})
                return
            own, edges = edges[distance]

    def within(self, value: int, radius: int) -> Iterator[int]:
        """Stored fingerprints at most ``radius`` bits away."""
        open_ = [self.root] if self.root else []
        while open_:
            own, edges = open_.pop()
            distance = (value ^ own).bit_count()
            if distance <= radius:
                yield own
            for step in range(max(1, distance - radius), distance + radius + 1):
                if step in edges:
                    open_.append(edges[step])


def links_of_shard(values: list[int], radius: int) -> Iterator[tuple[int, int]]:
    """Links that join all groups of a shard; as few as there are fingerprints."""
    tree, leader = BkTree(), {}

    def lead(v: int) -> int:
        while leader[v] != v:
            leader[v] = v = leader[leader[v]]
        return v

    for value in values:
        leader[value] = value
        for near in tree.within(value, radius):
            a, b = lead(near), lead(value)
            if a != b:
                leader[a] = b
                yield near, value
        tree.add(value)


def fingerprints(documents: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id, row_key, fingerprint`` (the 64 bits as a signed long) of every document."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(text.as_py(), shingle) for text in batch["text"]], np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["row_key"], pa.array(values.view(np.int64))], ["doc_id", "row_key", "fingerprint"])

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), row_key().alias("row_key"), whole_text().cast("binary").alias("text"))
    return texts.mapInArrow(hashed, "doc_id long, row_key long, fingerprint long")


def close_links(distinct: DataFrame, radius: int = 2) -> DataFrame:
    """Links ``a, b`` that join every group of fingerprints within ``radius`` bits.

    With ``radius + 2`` blocks two close fingerprints agree on two of them at
    least, so every link shows in some shard.
    """
    blocks = radius + 2
    edges = [64 * i // blocks for i in range(blocks + 1)]
    mask = lambda i: (1 << edges[i + 1]) - (1 << edges[i])
    masks = [mask(i) | mask(j) for i, j in combinations(range(blocks), 2)]
    signed = lambda m: m - (1 << 64) if m >> 63 else m
    shards = distinct.select("fingerprint", F.posexplode(F.array(*(F.col("fingerprint").bitwiseAND(F.lit(signed(m))) for m in masks))).alias("block", "bits"))
    sizes = shards.groupBy("block", "bits").count().where("count > 1")
    # a shard of several parts meets as pairs of parts, so that no tree outgrows a task
    parts = F.ceil(F.col("count") / SHARD)
    part = F.pmod(F.xxhash64("fingerprint"), parts)
    pairs = F.when(parts > 1, F.transform(F.sequence(F.lit(0), parts - 1), lambda o: F.struct(F.least(o, part).alias("i"), F.greatest(o, part).alias("j")))).otherwise(F.array(F.struct(F.lit(0).cast("long").alias("i"), F.lit(0).cast("long").alias("j"))))
    dealt = shards.join(sizes, ["block", "bits"]).select("block", "bits", F.explode(pairs).alias("pair"), "fingerprint")
    dealt = dealt.selectExpr("xxhash64(block, bits, pair.i, pair.j) AS shard", "fingerprint")

    def linked(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, last = [], None
        for frame in frames:
            links = []
            for shard, value in zip(frame["shard"].tolist(), frame["fingerprint"].tolist()):
                if shard != last:
                    links += links_of_shard(held, radius)
                    held, last = [], shard
                held.append(value & (1 << 64) - 1)
            yield _signed_links(links)
        yield _signed_links(list(links_of_shard(held, radius)))

    return dealt.repartition("shard").sortWithinPartitions("shard").mapInPandas(linked, "a long, b long")


def _signed_links(links: list[tuple[int, int]]) -> pd.DataFrame:
    return pd.DataFrame(np.array(links, np.uint64).reshape(-1, 2).view(np.int64), columns=["a", "b"])


def near_duplicate_groups(documents: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """``doc_id, fingerprint, component_id, group, row_key`` of every document.

    Texts link when the SimHash of their ``shingle``-word runs differs in at
    most ``radius`` bits; ``component_id`` is the smallest ``doc_id`` reachable
    over links and ``group`` a number of the group's own. A text of fewer words hashes as a whole; a missing text or one
    without words has fingerprint 0 and links like any other. A row without a
    ``doc_id`` takes part, but only names a group that has no other row.
    """
    prints = saved(fingerprints(documents, shingle), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    roots = smallest_reachable(close_links(distinct, radius))
    grouped = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    names = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    named = grouped.join(names, "root").select("fingerprint", "component_id", F.col("root").alias("group"))
    return prints.join(named, "fingerprint")


def one_of_each_group(documents: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """The documents without near-duplicates: the smallest ``doc_id`` of each group stays.

    Of equal rows one stays. Columns stay as they are.
    """
    groups = near_duplicate_groups(documents, shingle, radius)
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key"))
    kept = saved(groups.groupBy("group").agg(first.alias("first")).select("first.row_key"), "kept")
    rows = documents.select(row_key().alias("row_key"), F.struct("*").alias("row"))
    return rows.join(kept, "row_key", "left_semi").dropDuplicates(["row_key"]).select("row.*")


def fingerprint_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicate_groups(read(spark, root, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")

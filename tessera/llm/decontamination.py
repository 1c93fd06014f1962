"""Find benchmark items inside documents, copied or paraphrased.

Short passages become TF-IDF vectors weighted by all documents. A randomised
singular value decomposition of the benchmark's passages, summed over Spark's
partitions, gives the few directions in which items lie; document passages are
compared with items there. Each candidate then has to hold most of the item's
words in order, and most of its answer.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.anchors import MIX, word_codes
from tessera.llm.texts import read, saved, whole_text

PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or chr(c).isalnum() else 32 for c in range(256))
PASSAGE = 16  # words
STEP = 4  # between document passages; items use twice that
DIRECTIONS = 128
BLOCK_ITEMS = 4096  # items searched for in one pass over the documents
PART = 256  # passages compared at once, which bounds the memory that a long text takes
LEAST_COSINE = 0.6
LEAST_COMMON = 0.8


def _codes(text: str | None) -> np.ndarray:
    """Word codes without regard to case and ASCII punctuation."""
    return word_codes((text or "").encode().translate(PLAIN))


def _bucket(codes: np.ndarray) -> np.ndarray:
    return (codes >> np.uint64(48)).astype(np.int64)


def word_weights(documents: DataFrame) -> np.ndarray:
    """Inverse document frequency over all documents, for 65,536 groups of words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, rows = np.zeros(1 << 16, np.int64), 0
        for batch in batches:
            for text in batch["text"]:
                seen[np.unique(_bucket(_codes(text.as_py())))] += 1
            rows += batch.num_rows
        at = np.append(np.flatnonzero(seen), -1)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(np.append(seen[at[:-1]], rows))], ["bucket", "n"])

    counts = documents.select(whole_text().alias("text")).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    frequency, rows = np.zeros(1 << 16), 1
    for r in counts.toLocalIterator():
        if r.bucket < 0:
            rows = max(r.n, 1)
        else:
            frequency[r.bucket] = r.n
    return np.log((rows + 1) / (frequency + 1)) + 0.01


def _passages(codes: np.ndarray, weights: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Different words and their TF-IDF weights, of unit length, for each passage of an item."""
    last = max(0, len(codes) - PASSAGE)
    for start in sorted({*range(0, last, 2 * STEP), last}):
        words, times = np.unique(codes[start : start + PASSAGE], return_counts=True)
        value = times * weights[_bucket(words)]
        yield words, value / max(np.linalg.norm(value), 1e-9)


def leading_directions(items: DataFrame, weights: np.ndarray, size: int = DIRECTIONS) -> tuple[np.ndarray, np.ndarray]:
    """Words of the items and their coordinates in the leading singular directions.

    Partitions multiply their passages with random signs and back; the sums by
    word and direction are all that leaves them.
    """

    def signs(words: np.ndarray) -> np.ndarray:
        seeds = [words * MIX[0] + np.uint64(i) * MIX[1] for i in range(size // 64)]
        seeds = np.stack([(s ^ s >> np.uint64(31)) * MIX[3] for s in seeds], axis=1)
        return np.unpackbits(seeds.view(np.uint8), axis=1).astype(float) * 2 - 1

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total: dict[int, np.ndarray] = {}
            for text in batch["text"].to_pylist():
                for words, value in _passages(_codes(text), weights):
                    seen = value @ signs(words)
                    for word, v in zip(words.tolist(), value):
                        total[word] = total.get(word, 0) + v * seen
            words = np.array(list(total), np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(words, size)), pa.array(np.tile(np.arange(size), len(words))), pa.array(np.concatenate(list(total.values())) if total else np.empty(0))], ["word", "direction", "value"])

    sums = items.select("text").mapInArrow(multiply, "word long, direction long, value double").groupBy("word", "direction").agg(F.sum("value").alias("value")).toArrow().to_pandas()
    if sums.empty:
        return np.empty(0, np.uint64), np.empty((0, 1))
    table = sums.pivot(index="word", columns="direction", values="value")
    words = table.index.to_numpy(np.int64).view(np.uint64)
    order = np.argsort(words)
    basis, spread, _ = np.linalg.svd(table.to_numpy()[order], full_matrices=False)
    return words[order], basis[:, spread > 1e-9 * spread[0]]


def common_words(a: list, b: list) -> int:
    """Length of the longest common subsequence, all of ``a`` at once in the bits of one number."""
    places: dict = {}
    for i, x in enumerate(a):
        places[x] = places.get(x, 0) | 1 << i
    full = (1 << len(a)) - 1
    row = full
    for y in b:
        hit = row & places.get(y, 0)
        row = (row + hit | row - hit) & full
    return len(a) - row.bit_count()


def find_leaks(documents: DataFrame, benchmark: DataFrame, least_cosine: float = LEAST_COSINE, least_common: float = LEAST_COMMON) -> DataFrame:
    """``doc_id, item_id, cosine, common, answer_common``, one row per document and item it holds.

    ``common`` is the share of the item's words that the document has in order
    near the match, ``answer_common`` that of its answer: the column ``answer``
    if the benchmark has one, else the item's last sentence. Both must reach
    ``least_common``. Case and punctuation don't count. Documents are searched
    whole; missing and empty texts or items match nothing.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text"))
    answer = F.col("answer") if "answer" in benchmark.columns else F.lit(None).cast("string")
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), whole_text().alias("text"), answer.alias("answer")).distinct()
    weights = word_weights(documents)
    blocks = -(-items.count() // BLOCK_ITEMS) or 1
    found = None
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        leaks = _search(texts, own, weights, least_cosine, least_common)
        found = leaks if found is None else found.union(leaks)
    return found


def _search(texts: DataFrame, items: DataFrame, weights: np.ndarray, least_cosine: float, least_common: float) -> DataFrame:
    words, basis = leading_directions(items, weights)
    queries, owners, known = [], [], []
    for item in items.orderBy("item_id", "text").collect():  # one bounded block of the benchmark
        codes = _codes(item["text"])
        if not len(codes):
            continue
        ends = [s for s in re.split(r"(?<=[.!?])\s+", item["text"].strip()) if len(_codes(s))]
        known.append((item["item_id"], codes.tolist(), _codes(item["answer"] or ends[-1]).tolist()))
        for own, value in _passages(codes, weights):
            queries.append(value @ basis[np.searchsorted(words, own)])
            owners.append(len(known) - 1)
    lengths = np.linalg.norm(queries, axis=1, keepdims=True) if queries else 1
    # a word's part in a passage; the last row stands for words that no item has
    parts = np.vstack((basis * weights[_bucket(words)][:, None], np.zeros((1, basis.shape[1])))).astype(np.float32)
    own_words = np.searchsorted(words, np.array([c for _, own, _ in known for c in own], np.uint64))
    sizes = np.array([len(own) for _, own, _ in known], np.int64)
    model = texts.sparkSession.sparkContext.broadcast((words, parts, (queries / np.maximum(lengths, 1e-9)).astype(np.float32), np.array(owners), known, own_words, sizes))

    def leaks_of(text: str) -> Iterator[tuple]:
        words, parts, queries, owners, known, own_words, sizes = model.value
        codes = _codes(text)
        if not len(codes) or not known:
            return
        at = np.minimum(np.searchsorted(words, codes), len(words) - 1)
        at[words[at] != codes] = len(words)
        size, longest = min(PASSAGE, len(codes)), sizes.max()
        starts = np.unique(np.append(np.arange(0, len(codes) - size + 1, STEP), len(codes) - size))
        places: dict[int, list] = {}
        for first in range(0, len(starts), PART):
            some = starts[first : first + PART]
            # no item can match whose words are not here often enough in any order
            here = np.zeros(len(words) + 1, np.int64)
            here[at[max(0, some[0] - longest) : some[-1] + 2 * longest]] = 1
            possible = np.add.reduceat(here[own_words], np.cumsum(sizes) - sizes) / sizes >= least_common
            asked = np.flatnonzero(possible[owners])
            if not len(asked):
                continue
            latent = parts[at[some[:, None] + np.arange(size)]].sum(axis=1)
            cosine = latent @ queries[asked].T / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)
            for p, q in zip(*np.nonzero(cosine >= least_cosine)):
                places.setdefault(int(owners[asked[q]]), []).append((float(cosine[p, q]), int(some[p])))
        for i, near in places.items():
            item_id, own, answer = known[i]
            best, end = None, -1
            for start in sorted({s for _, s in near}):
                if start < end:
                    continue
                end = start + len(own)
                area = codes[max(0, start - len(own)) : end + len(own)].tolist()
                common, answered = common_words(own, area) / len(own), common_words(answer, area) / len(answer)
                if min(common, answered) >= least_common:
                    best = max(best or (0, 0), (common, answered))
            if best:
                yield item_id, max(c for c, _ in near), *best

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(doc_id, *leak) for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]) for leak in leaks_of(text.as_py())]
            columns = list(zip(*rows)) or [()] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 2 + [pa.float64()] * 3)], ["doc_id", "item_id", "cosine", "common", "answer_common"])

    return texts.mapInArrow(search, "doc_id long, item_id long, cosine double, common double, answer_common double")


def without_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item; rows without a ``doc_id`` share one verdict."""
    leaky = saved(find_leaks(documents, benchmark).select("doc_id").distinct(), "leaks").withColumnRenamed("doc_id", "_leaky")
    return documents.join(leaky, F.col("doc_id").eqNullSafe(F.col("_leaky")), "left_anti")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item."""
    return find_leaks(read(spark, root, "documents"), read(spark, root, "benchmark")).distinct()

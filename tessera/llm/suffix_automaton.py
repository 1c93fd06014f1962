"""Remove long word sequences that already stand earlier in a corpus.

A suffix automaton accepts every word sequence of the passages read so far, so
the longest match that ends at each further word comes out as that word is
read. Passages that may share a sequence form one reference shard with an
automaton of its own, and every text streams only through the shards that
hold one of its grams.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.anchors import word_codes, word_grams
from tessera.llm.repeats import Mark, Passage, Units, merged, repeated
from tessera.llm.texts import read


class SuffixAutomaton:
    """Grows by one token at a time; equal sequences of tokens share a path."""

    def __init__(self) -> None:
        self.next: list[dict] = [{}]
        self.link = [-1]
        self.length = [0]
        self.last = 0

    def read(self, token: int) -> int:
        """Append a token; return how many of the latest tokens also stand earlier."""
        next_, link, length = self.next, self.link, self.length
        state, at = len(next_), self.last
        next_.append({})
        length.append(length[at] + 1)
        link.append(0)
        while at >= 0 and token not in next_[at]:
            next_[at][token] = state
            at = link[at]
        if at >= 0:
            target = next_[at][token]
            if length[target] != length[at] + 1:
                copy = len(next_)
                next_.append(next_[target].copy())
                length.append(length[at] + 1)
                link.append(link[target])
                link[target] = copy
                while at >= 0 and next_[at].get(token) == target:
                    next_[at][token] = copy
                    at = link[at]
                target = copy
            link[state] = target
        self.last = state
        return length[link[state]]


def match_by_automata(passages: list[Passage], width: int) -> Iterator[Mark]:
    """Ranges of the passages covered by ``width`` words that an earlier one has, or the same one earlier."""
    for _, shard in groupby(passages, key=lambda p: p[0]):
        automaton = SuffixAutomaton()
        for i, (_, key, start, words) in enumerate(shard):
            automaton.read(-1 - i)  # a token of no other passage: matches end here
            begin = end = -1
            for at, word in enumerate(np.frombuffer(words, np.uint64).tolist(), 1):
                if automaton.read(word) >= width:
                    if at - width > end:
                        if end > 0:
                            yield key, start + begin, start + end
                        begin = at - width
                    end = at
            if end > 0:
                yield key, start + begin, start + end


def remove_repeated_passages(documents: DataFrame, width: int = 20) -> DataFrame:
    """Each text without the words covered by a run of ``width`` words that also starts earlier.

    Earlier means in a row with a smaller ``doc_id`` (none is smallest) or
    earlier in the same text. Runs are judged on the given texts, never across
    two of them. Rows with equal ``doc_id`` and text get equal results.
    Returns one row per document: ``doc_id, n_words, n_removed, kept``, with
    ``kept`` the remaining words joined by one space. A missing text has no
    words.
    """
    if not 16 <= width < 128:
        raise ValueError("width must lie in 16..127")
    units = Units(width, word_codes, lambda codes: word_grams(codes, 8), 8, 8)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for copy, text, spans in zip(batch["copy"].to_pylist(), batch["text"].to_pylist(), batch["spans"].to_pylist()):
                words = text.split()
                gone = [(0, len(words))] if copy and len(words) >= width else merged(spans)
                edges = [0, *(x for span in gone for x in span), len(words)]
                kept = [w for a, b in zip(edges[::2], edges[1::2]) for w in words[a:b]]
                rows.append((len(words), len(words) - len(kept), b" ".join(kept)))
            columns = list(zip(*rows)) or [()] * 3
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.binary())], ["doc_id", "n_words", "n_removed", "kept"])

    found = repeated(documents, units, lambda passages: match_by_automata(passages, width))
    cleaned = found.mapInArrow(keep, "doc_id long, n_words long, n_removed long, kept binary")
    return cleaned.withColumn("kept", F.col("kept").cast("string"))


def repeated_passage_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document, what removing repeated runs of 20 words leaves, as a digest."""
    cleaned = remove_repeated_passages(read(spark, root, "documents"))
    return cleaned.selectExpr("doc_id", "n_words", "n_removed", "sha2(kept, 256) AS kept_sha256")

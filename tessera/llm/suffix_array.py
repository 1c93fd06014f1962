"""Remove long byte strings that already stand earlier in a corpus.

Passages that may repeat are joined into one text per batch and its suffixes
are sorted in two stages: only suffixes smaller than their successor are
sorted directly; a scan of the buckets by first byte puts each remaining
suffix in its place, since its successor is already there. Adjacent suffixes
with a long enough common prefix are repeats, and the leftmost of them stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tessera.llm.anchors import byte_grams
from tessera.llm.repeats import Mark, Passage, Units, merged, repeated
from tessera.llm.texts import read


class Suffixes:
    """The suffixes of one text that begin at wanted positions, in order.

    Two suffixes count as equal once ``depth`` bytes agree (8 at least); equal
    ones stand together, in no particular order.
    """

    def __init__(self, text: bytes, wanted: np.ndarray, depth: int):
        self.size, self.depth = len(text), depth
        self.bytes = np.frombuffer(text + bytes(depth + 16), np.uint8)
        self.words = np.ndarray((self.size + depth + 8,), ">u8", self.bytes, strides=(1,))
        at = np.arange(self.size)
        change = np.where(self.bytes[: self.size] != self.bytes[1 : self.size + 1], at, self.size - 1)
        change = np.minimum.accumulate(change[::-1])[::-1]
        self.rises = self.bytes[change] < self.bytes[change + 1]  # smaller than the next suffix
        self.needed = self._with_successors(at, wanted)
        self.order = self._scan(self._sorted(np.flatnonzero(self.needed & self.rises)))
        self.order = self.order[wanted[self.order]]

    def _with_successors(self, at: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        """A suffix that isn't sorted directly needs the next one, up to one that is."""
        last_wanted = np.maximum.accumulate(np.where(wanted, at, -1))
        last_rise = np.maximum.accumulate(np.where(self.rises, at, -1))
        return last_wanted > np.concatenate(([-1], last_rise[:-1]))

    def _agree(self, a: np.ndarray, b: np.ndarray, done: int = 0) -> np.ndarray:
        """Whether pairs of suffixes agree from byte ``done`` to the depth."""
        left = np.arange(len(a))
        for skip in [*range(done, self.depth - 8, 8), self.depth - 8]:
            left = left[self.words[a[left] + skip] == self.words[b[left] + skip]]
        return np.bincount(left, minlength=len(a)).astype(bool)

    def _sorted(self, starts: np.ndarray) -> np.ndarray:
        """Direct sort, eight bytes at a time, of the ones not yet told apart."""
        group = np.zeros(len(starts), np.int64)
        open_ = np.arange(len(starts))
        for skip in range(0, self.depth, 8):
            own = starts[open_]
            word = self.words[own + skip].astype(np.uint64)
            by = np.argsort(word, kind="stable")
            by = by[np.argsort(group[open_][by], kind="stable")]
            own, word, old = own[by], word[by], group[open_]
            starts[open_] = own
            new = np.ones(len(own), bool)
            new[1:] = (word[1:] != word[:-1]) | (old[1:] != old[:-1])
            first = np.flatnonzero(new)
            group[open_] = np.repeat(open_[first], np.diff(np.append(first, len(own))))
            unlike = new.copy()
            if skip >= 16:  # by now most of what agrees agrees to the end
                pairs = np.flatnonzero(~new)
                unlike[pairs] = ~self._agree(own[pairs - 1], own[pairs], skip + 8 if skip + 8 < self.depth else self.depth - 8)
            else:
                unlike[~new] = True
            left = np.add.reduceat(unlike & ~new, first) > 0 if len(first) else new[:0]
            open_ = open_[np.repeat(left, np.diff(np.append(first, len(own))))]
            if not len(open_):
                break
        return starts

    def _scan(self, direct: np.ndarray) -> np.ndarray:
        """Bucket by bucket, put each placed suffix's predecessor in its own bucket."""
        fronts: list[list[np.ndarray]] = [[] for _ in range(256)]
        tails = np.searchsorted(self.bytes[direct], np.arange(257))
        out: list[np.ndarray] = []

        def place(suffixes: np.ndarray, bucket: int) -> np.ndarray:
            before = suffixes[suffixes > 0] - 1
            before = before[self.needed[before] & ~self.rises[before]]
            first = self.bytes[before]
            before = before[np.argsort(first, kind="stable")]
            ends = np.cumsum(np.bincount(first, minlength=256))
            for b in np.flatnonzero(np.bincount(first, minlength=256)):
                if b != bucket:
                    fronts[b].append(before[(ends[b - 1] if b else 0) : ends[b]])
            return before[(ends[bucket - 1] if bucket > 0 else 0) : ends[bucket]] if bucket >= 0 else before[:0]

        place(np.array([self.size]), -1)  # the empty suffix comes first
        for bucket in range(256):
            front = np.concatenate(fronts[bucket]) if fronts[bucket] else direct[:0]
            while len(front):
                out.append(front)
                front = place(front, bucket)
            tail = direct[tails[bucket] : tails[bucket + 1]]
            if len(tail):
                out.append(tail)
                place(tail, bucket)
        return np.concatenate(out) if out else direct

    def repeats(self) -> np.ndarray:
        """True at each position whose suffix also stands further left."""
        seen = np.zeros(self.size, bool)
        if len(self.order):
            new = np.append(True, ~self._agree(self.order[:-1], self.order[1:]))
            leftmost = np.minimum.reduceat(self.order, np.flatnonzero(new))
            seen[self.order] = True
            seen[leftmost] = False
        return seen


def match_by_suffixes(passages: list[Passage], width: int) -> Iterator[Mark]:
    """Ranges of the passages whose ``width``-byte strings stand in an earlier one, or earlier in the same."""
    if not passages:
        return
    sizes = np.array([len(p[3]) for p in passages])
    begins = np.cumsum(sizes) - sizes
    edge = np.zeros(sizes.sum() + 1, np.int64)
    edge[begins] += 1
    edge[begins + sizes - width + 1] -= 1
    wanted = np.cumsum(edge[:-1]) > 0
    seen = np.diff(Suffixes(b"".join(p[3] for p in passages), wanted, width).repeats(), prepend=False, append=False)
    runs = np.flatnonzero(seen).reshape(-1, 2)
    for (begin, end), i in zip(runs.tolist(), (np.searchsorted(begins, runs[:, 0], "right") - 1).tolist()):
        _, key, start, _ = passages[i]
        yield key, start + begin - int(begins[i]), start + end - int(begins[i]) + width - 1


def remove_repeated_strings(documents: DataFrame, width: int = 100) -> DataFrame:
    """Each text without the bytes covered by a ``width``-byte string that also starts earlier.

    Earlier means in a row with a smaller ``doc_id`` (none is smallest) or
    earlier in the same text. Strings are judged on the given texts, never
    across two of them. Rows with equal ``doc_id`` and text get equal results.
    Returns one row per document: ``doc_id, n_bytes, n_removed, n_spans,
    kept`` (binary), with ``n_spans`` maximal removed runs. A missing text
    counts as empty.
    """
    if not 32 <= width < 151:
        raise ValueError("width must lie in 32..150")
    units = Units(width, lambda text: np.frombuffer(text, np.uint8), byte_grams, 24, 1)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for copy, text, spans in zip(batch["copy"].to_pylist(), batch["text"].to_pylist(), batch["spans"].to_pylist()):
                gone = [(0, len(text))] if copy and len(text) >= width else merged(spans)
                edges = [0, *(x for span in gone for x in span), len(text)]
                kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))
                rows.append((len(text), len(text) - len(kept), len(gone), kept))
            columns = list(zip(*rows)) or [()] * 4
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.binary())], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    found = repeated(documents, units, lambda passages: match_by_suffixes(passages, width))
    return found.mapInArrow(keep, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def repeated_string_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document, what removing repeated 100-byte strings leaves, as a digest."""
    cleaned = remove_repeated_strings(read(spark, root, "documents"))
    return cleaned.selectExpr("doc_id", "n_bytes", "n_removed", "n_spans", "sha2(kept, 256) AS kept_sha256")

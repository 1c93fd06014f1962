"""Find passages that repeat anywhere in a corpus, without comparing pairs.

Windows of equal content pick the same anchor gram (see ``anchors``). So one
shuffle by gram brings all windows that can be equal together, and grams met
once settle most of the corpus before any text moves. The caller supplies the
matcher that decides, inside one gram's group, which windows stand earlier.

Whole copies of a text never enter the search: all but the first are repeats
from end to end. A gram with very many different surroundings is dealt out by
single windows, so no group grows with the corpus.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.anchors import anchors
from tessera.llm.texts import FIRST_ID, whole_text

Passage = tuple[int, int, int, bytes]  # gram, key of its text, first unit, units
Mark = tuple[int, int, int]  # key of a text, first repeated unit, end
BATCH_BYTES = 4 << 20  # passages matched at once
GROUP_ROWS = 100_000  # a gram with more passages is dealt out by window


@dataclass(frozen=True)
class Units:
    """How texts split into units, and which windows count."""

    width: int
    split: Callable[[bytes], np.ndarray]
    grams: Callable[[np.ndarray], np.ndarray]
    gram_width: int
    unit_bytes: int


def corpus(documents: DataFrame) -> DataFrame:
    """Texts as bytes with a key of row content; equal rows share a key."""
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text"))
    digest = F.md5("text")
    return rows.select("doc_id", F.xxhash64(F.coalesce("doc_id", F.lit(FIRST_ID)), digest).alias("key"), digest.alias("digest"), F.col("text").cast("binary").alias("text"))


def first_copies(texts: DataFrame) -> DataFrame:
    """Keys of the rows that hold a text first."""
    firsts = texts.groupBy("digest").agg(F.min(F.coalesce("doc_id", F.lit(FIRST_ID))).alias("first"))
    return firsts.select(F.xxhash64("first", "digest").alias("key"), F.lit(True).alias("is_first"))


def repeated(documents: DataFrame, units: Units, match: Callable[[list[Passage]], Iterator[Mark]], group_rows: int = GROUP_ROWS) -> DataFrame:
    """Rows ``doc_id, text, copy, spans``: each text with the unit ranges that stand earlier too.

    ``copy`` is true where the whole text stands earlier; such rows have no
    spans. Ranges may touch or overlap.
    """
    texts = corpus(documents)
    by_key = texts.select("key", "doc_id", "text")
    firsts = first_copies(texts)
    originals = by_key.join(firsts.hint("shuffle_hash"), "key").select("key", "doc_id", "text")

    found = originals.mapInArrow(lambda batches: _anchor_rows(batches, units), "gram long, key long, place long")
    met = found.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("gram"))).where("n > 1")
    places = met.groupBy("key").agg(F.collect_set(F.struct("gram", "place", (F.col("n") > group_rows).alias("hot"))).alias("places"))
    passages = by_key.join(places.hint("shuffle_hash"), "key").select("key", "doc_id", "text", "places").mapInArrow(lambda batches: _passage_rows(batches, units), "gram long, doc_id long, start long, key long, units binary")
    marks = passages.repartition("gram").sortWithinPartitions("gram", "doc_id", "start").mapInArrow(lambda batches: _mark_rows(batches, match, units.unit_bytes), "key long, start long, end long")

    spans = marks.groupBy("key").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    settled = firsts.join(spans, "key", "left")
    return by_key.join(settled.hint("shuffle_hash"), "key", "left").select("doc_id", "text", F.col("is_first").isNull().alias("copy"), "spans")


def merged(spans: list[dict] | None) -> list[tuple[int, int]]:
    """Maximal ranges covered by the given ones."""
    out: list[tuple[int, int]] = []
    for start, end in sorted((s["start"], s["end"]) for s in spans or ()):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def _anchor_rows(batches: Iterator[pa.RecordBatch], units: Units) -> Iterator[pa.RecordBatch]:
    per_window = units.width - units.gram_width + 1
    for batch in batches:
        grams, keys, places = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for key, text in zip(batch["key"].to_pylist(), batch["text"]):
            hashes = units.grams(units.split(text.as_py()))
            at, first, last = anchors(hashes, per_window)
            grams.append(hashes[at])
            keys.append(np.full(len(at), key))
            places.append(first << 7 | last - first)  # a gram serves fewer than 128 windows in a row
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(grams).view(np.int64)), pa.array(np.concatenate(keys)), pa.array(np.concatenate(places))], ["gram", "key", "place"])


def _passage_rows(batches: Iterator[pa.RecordBatch], units: Units) -> Iterator[pa.RecordBatch]:
    rows: list[tuple] = []
    size = 0

    def packed() -> pa.RecordBatch:
        columns = list(zip(*rows)) or [()] * 5
        return pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in columns[:4]), pa.array(columns[4], pa.binary())], ["gram", "doc_id", "start", "key", "units"])

    for batch in batches:
        for key, doc_id, text, places in zip(batch["key"].to_pylist(), batch["doc_id"].to_pylist(), batch["text"], batch["places"]):
            own, doc_id = units.split(text.as_py()), FIRST_ID if doc_id is None else doc_id
            for gram, place, hot in zip(*(places.values.field(name).to_pylist() for name in ("gram", "place", "hot"))):
                start, end = place >> 7, (place >> 7) + (place & 127) + units.width
                if hot:
                    for i in range(start, end - units.width + 1):
                        window = own[i : i + units.width].tobytes()
                        rows.append((xxhash.xxh64_intdigest(window) - (1 << 63), doc_id, i, key, window))
                else:
                    rows.append((gram, doc_id, start, key, own[start:end].tobytes()))
                size += (end - start) * units.unit_bytes
                if size > BATCH_BYTES:
                    yield packed()
                    rows, size = [], 0
    yield packed()


def _mark_rows(batches: Iterator[pa.RecordBatch], match: Callable[[list[Passage]], Iterator[Mark]], unit_bytes: int) -> Iterator[pa.RecordBatch]:
    """Match whole groups of a gram; equal passages of a group are matched once."""
    held: list[Passage] = []
    seen: dict[bytes, tuple[int, int]] = {}
    size, last = 0, None

    def packed(marks: list[Mark]) -> pa.RecordBatch:
        columns = np.array(marks, np.int64).reshape(-1, 3).T
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["key", "start", "end"])

    for batch in batches:
        marks: list[Mark] = []
        for gram, doc_id, start, key, piece in zip(*(batch[n].to_pylist() for n in ("gram", "doc_id", "start", "key", "units"))):
            if gram != last:
                if size > BATCH_BYTES:
                    marks += match(held)
                    held, size = [], 0
                seen, last = {}, gram
            first = seen.get(piece)
            if first is None:
                seen[piece] = (doc_id, start)
                held.append((gram, key, start, piece))
                size += len(piece)
            elif first != (doc_id, start):  # a repeated row meets itself and shares its key
                marks.append((key, start, start + len(piece) // unit_bytes))
        yield packed(marks)
    yield packed(list(match(held)))

"""Find text that repeats itself at a fixed period, and cut it to one period.

Words that can't lie in a run are set aside first: in a run that holds its
period four times, each word occurs four times. What remains is compressed by
Re-Pair, and the runs are read off the grammar (see ``repair``).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.anchors import word_codes
from tessera.llm.repair import LEAST_PERIODS, LEAST_WORDS, Run, runs
from tessera.llm.texts import whole_text

BYTES_AT_ONCE = 3 << 20
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def stretches(codes: np.ndarray, text: np.ndarray) -> Iterator[tuple[int, list[int]]]:
    """Where runs can be: first position and numbered words of each stretch.

    ``text`` numbers the text of each word. A stretch keeps only words that
    occur in it often enough, and falls apart where others are taken out.
    """
    at, piece, ids = np.arange(len(codes)), text, np.unique(codes, return_inverse=True)[1]
    while len(at):
        cells, inverse, counts = np.unique(piece * len(codes) + ids, return_inverse=True, return_counts=True)
        often = counts[inverse] >= LEAST_PERIODS
        at, piece, ids, before = at[often], piece[often], ids[often], len(at)
        starts = np.r_[True, (np.diff(at) != 1) | (np.diff(piece) != 0)][: len(at)]
        piece = np.cumsum(starts)
        long = np.bincount(piece)[piece] >= LEAST_WORDS if len(at) else starts
        at, piece, ids = at[long], piece[long], ids[long]
        if len(at) == before:
            break
    cuts = np.flatnonzero(np.diff(piece)) + 1
    for part, numbers in zip(np.split(at, cuts), np.split(ids, cuts)):
        if len(part):
            yield int(part[0]), np.unique(numbers, return_inverse=True)[1].tolist()


def _described(texts: list[bytes]) -> tuple[list[list[Run]], list[bytes]]:
    """Runs of each text, and its words without the repeats."""
    codes = [word_codes(t) for t in texts]
    ends = np.cumsum([len(c) for c in codes])
    found: list[list[Run]] = [[] for _ in texts]
    for start, ids in stretches(np.concatenate(codes), np.repeat(np.arange(len(codes)), [len(c) for c in codes])):
        own = int(np.searchsorted(ends, start, "right"))
        found[own] += [(start - int(ends[own]) + len(codes[own]) + s, length, period) for s, length, period in runs(ids)]
    collapsed = []
    for text, own in zip(texts, found):
        words = text.split()
        if own:
            kept = np.ones(len(words), bool)
            for start, length, period in own:
                kept[start + period : start + length] = False
            words = [words[i] for i in np.flatnonzero(kept)]
        collapsed.append(b" ".join(words))
    return found, collapsed


def periodic_runs(documents: DataFrame) -> DataFrame:
    """``doc_id, runs, collapsed`` of every row of ``documents``.

    ``runs`` lists ``start, length, period`` in words, by start and then
    period: the longest stretches that repeat their smallest period at least
    four times over six words or more. ``collapsed`` is the text with each run
    cut to its first period, words parted by one space. A missing or empty
    text has no runs and collapses to nothing; repeated rows are each
    described.
    """

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            read = np.cumsum(pc.binary_length(batch["text"]).to_numpy())
            cuts = np.flatnonzero(np.diff(read // BYTES_AT_ONCE)) + 1
            for begin, end in zip([0, *cuts], [*cuts, len(batch)]):
                part = batch.slice(begin, end - begin)
                found, collapsed = _described(part["text"].to_pylist())
                listed = [[dict(zip(("start", "length", "period"), run)) for run in own] for own in found]
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(listed, pa.list_(RUN)), pa.array(collapsed, pa.binary()).cast(pa.string())], ["doc_id", "runs", "collapsed"])

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().cast("binary").alias("text"))
    return rows.mapInArrow(described, "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def run_report(documents: DataFrame) -> DataFrame:
    """Per document: how many runs, the one that repeats its period most often, and digests.

    Columns: ``doc_id, n_runs, start, length, period, exponent_milli,
    runs_sha256, collapsed_sha256``. Ties go to the smallest start, then
    period; without a run the four middle columns are missing.
    """
    more = lambda a, b: a["length"] * b["period"] - b["length"] * a["period"]
    order = lambda a, b: F.when(more(a, b) > 0, -1).when(more(a, b) < 0, 1).when(a["start"] != b["start"], F.signum(a["start"] - b["start"]).cast("int")).otherwise(F.signum(a["period"] - b["period"]).cast("int"))
    best = F.get(F.array_sort("runs", order), F.lit(0))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    described = periodic_runs(documents).withColumn("best", best)
    return described.select("doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period", F.floor(F.lit(1000) * F.col("best.length") / F.col("best.period")).alias("exponent_milli"), F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))

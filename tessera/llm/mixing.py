"""Mix sources to target weights by cube-method balanced sampling.

Each source has a target number of words. A document is taken a whole number
of times plus once more with a probability, the same across its source. The
cube method turns probabilities into decisions: it moves three undecided
documents at a time along the direction that changes neither the expected
words nor the expected number of documents, until one of them is settled.
Blocks of a source run side by side; the two documents each may leave open
meet in further blocks, until one small landing problem per source remains.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.texts import read, saved, word_count

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST = 2.0
BLOCK = 4096
UNIT = ["unit", "source", "size"]


def with_unit(rows: DataFrame) -> DataFrame:
    """Number what shares one fate in ``unit``: rows of equal ``doc_id``, source and size."""
    doc_id = F.col("doc_id").cast("long")
    return rows.withColumn("unit", F.xxhash64(F.coalesce(doc_id, F.lit(0)), doc_id.isNull(), "source", "size"))


def source_targets(sizes: DataFrame, weights: tuple = WEIGHTS, share: float = SHARE, most: float = MOST) -> DataFrame:
    """``source, source_size, target`` from rows of ``source, size``.

    Sources by code point, none last, take the weights in turn and split
    ``share`` times all words. No target exceeds ``most`` times its source;
    what is above goes to the others by weight.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1  # one row per source
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (turn % len(weights) + 1).cast("int"))
    sources = saved(totals.withColumn("weight", weight), "sources")
    cap = F.col("source_size") * most
    level, full = 0.0, -1
    while True:  # words per unit of weight; it only rises as sources fill up
        below = cap > F.col("weight") * level
        now = sources.agg(F.sum("source_size").alias("all"), F.sum(F.when(below, F.col("weight"))).alias("open"), F.sum(F.when(~below, cap)).alias("filled"), F.count(F.when(~below, 1)).alias("full")).first()
        if not now["open"] or now["full"] == full:
            break
        full = now["full"]
        level = (share * now["all"] - (now["filled"] or 0)) / now["open"]
    return sources.select("source", "source_size", F.least(cap, F.col("weight") * level).alias("target"))


def settle(sizes: np.ndarray, chance: np.ndarray, seed: int, land: bool) -> np.ndarray:
    """Move chances to 0 or 1, keeping their sum and that of chance times size.

    At most two stay open. Landing settles those as well: it lets go of the
    words first, then of the number of documents.
    """
    chance, rng = chance.astype(float), np.random.default_rng(seed)
    top = max(float(np.max(sizes, initial=0)), 1.0)
    size = sizes / top
    waiting = [i for i in range(len(chance)) if 0 < chance[i] < 1][::-1]
    active: list[int] = []
    while True:
        while len(active) < 3 and waiting:
            active.append(waiting.pop())
        if len(active) == 3:
            a, b, c = size[active]
            move = np.array([c - b, a - c, b - a]) if a != b or b != c else np.array([1.0, -1.0, 0.0])
        elif land and active:
            move = np.array([1.0, -1.0][: len(active)])
        else:
            return chance
        own, moving = chance[active], move != 0
        up = np.min(np.where(move > 0, 1 - own, own)[moving] / np.abs(move[moving]))
        down = np.min(np.where(move > 0, own, 1 - own)[moving] / np.abs(move[moving]))
        own = own + (up if rng.random() * (up + down) < down else -down) * move
        chance[active] = np.where(own < 1e-9, 0.0, np.where(own > 1 - 1e-9, 1.0, own))
        active = [i for i in active if 0 < chance[i] < 1]


def take_counts(sizes: DataFrame, targets: DataFrame, seed: int = 1) -> DataFrame:
    """``unit, source, size, source_size, target, copies``, one row per unit of ``with_unit``.

    ``copies`` is how often the mix takes each document of the unit.
    """
    units = with_unit(sizes).groupBy(*UNIT).agg(F.count(F.lit(1)).alias("rows"))
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    units = units.join(targets.withColumnRenamed("source", "_s"), F.col("source").eqNullSafe(F.col("_s"))).drop("_s")
    units = saved(units.withColumn("whole", F.floor(ratio)).withColumn("chance", ratio - F.floor(ratio)), "units")
    schema = units.schema
    settled, open_, turn = units.where("chance = 0"), units.where("chance > 0"), 0
    while True:
        blocks = open_.groupBy("source").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks")).withColumnRenamed("source", "_s")
        dealt = open_.join(blocks, F.col("source").eqNullSafe(F.col("_s"))).drop("_s")
        dealt = dealt.withColumn("block", F.xxhash64("source", F.lit(seed + turn), F.pmod(F.xxhash64("unit", F.lit(seed + turn)), "blocks")))

        def decide(block: pd.DataFrame) -> pd.DataFrame:
            block = block.sort_values("unit", ignore_index=True)
            total = (block["size"] * block["rows"]).to_numpy(float)
            block["chance"] = settle(total, block["chance"].to_numpy(), int(block["block"][0]) & (1 << 63) - 1, bool(block["blocks"][0] == 1))
            return block[schema.names]

        after = saved(dealt.groupBy("block").applyInPandas(decide, schema), "units")
        settled = settled.union(after.where("chance IN (0, 1)"))
        open_, turn = after.where("chance > 0 AND chance < 1"), turn + 1
        if open_.isEmpty():
            return settled.select(*UNIT, "source_size", "target", (F.col("whole") + F.col("chance")).cast("long").alias("copies"))


def _with_counts(rows: DataFrame, counts: DataFrame) -> DataFrame:
    """Join each row's count; the same plan at every size, as counts grow with the rows."""
    own = counts.select("unit", "size", "source_size", "target", "copies").hint("shuffle_hash")
    return with_unit(rows).join(own, ["unit", "size"]).drop("unit")


def mix_sources(documents: DataFrame, seed: int = 1) -> DataFrame:
    """The mixed corpus: each document repeated as often as the mix takes it.

    Columns stay as they are. Sizes are words; a missing text has none. Equal
    inputs give equal mixes, however they are partitioned.
    """
    sized = documents.select("doc_id", "source", word_count().alias("size"), F.struct("*").alias("row"))
    sizes = saved(sized.select("doc_id", "source", "size"), "sizes")
    taken = _with_counts(sized, take_counts(sizes, source_targets(sizes), seed)).where("copies > 0")
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")


def mix_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document, its size, its source's size and target, and the words the mix takes."""
    sizes = saved(read(spark, root, "documents").select("doc_id", "source", word_count().alias("size")), "sizes")
    counts = take_counts(sizes, source_targets(sizes))
    return _with_counts(sizes, counts).select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")

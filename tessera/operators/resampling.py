"""Seeded splits, stratified splits and folds.

Assignment depends only on a seed and each row's key (through an md5 hash),
never on partitioning or row order. Exact sizes come from positions by the
hash, computed with the scalable ``row_positions``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.frames import seeded_uniform
from tessera.operators.ordered import join_groups, row_positions


def split_random(df: DataFrame, key: str, seed: int, p: float, out: str = "is_train") -> DataFrame:
    """Approximate share ``p`` to training by thresholding the seeded hash."""
    return df.withColumn(out, seeded_uniform(seed, key) < F.lit(p))


def split_stratified(df: DataFrame, key: str, strata: str, seed: int, p: float, out: str = "is_train") -> DataFrame:
    """Exactly ``floor(n_s * p)`` training rows within each stratum."""
    u = df.withColumn("_u", seeded_uniform(seed, key))
    pos = row_positions(u, [strata], "_u", key, out="_pos")
    sizes = df.groupBy(strata).agg(F.count(F.lit(1)).alias("_n"))
    return (join_groups(pos, sizes, [strata])
            .withColumn(out, F.col("_pos") < F.floor(F.col("_n") * F.lit(p))).drop("_u", "_pos", "_n"))


def kfold(df: DataFrame, key: str, seed: int, v: int = 10, strata: str | None = None, out: str = "fold") -> DataFrame:
    """Folds 0..v-1 of near-equal size (differing by at most 1, within each
    stratum when given): position by seeded hash, modulo v."""
    keys = [strata] if strata else []
    u = df.withColumn("_u", seeded_uniform(seed, key))
    pos = row_positions(u, keys, "_u", key, out="_pos")
    return pos.withColumn(out, F.pmod(F.col("_pos"), F.lit(v)).cast("int")).drop("_u", "_pos")


def shuffle_splits(df: DataFrame, key: str, seeds: list[int], p: float) -> DataFrame:
    """Repeated independent holdouts: one ``split`` index per seed and an
    ``is_train`` flag, stacked (rows appear once per repeat)."""
    parts = [split_random(df, key, s, p).withColumn("split", F.lit(i)) for i, s in enumerate(seeds)]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out

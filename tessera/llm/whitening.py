"""Whiten embeddings: project on the main directions, each scaled to unit variance.

Rows are centred exactly and reduced block by block to one small triangular
matrix (QR), which keeps the precision that a covariance matrix would lose.
That matrix alone reaches the driver, where ``qd`` finds the directions.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.qd import right_vectors
from tessera.llm.texts import saved

FAN = 16  # triangular factors merged at once
SCHEMA = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


@dataclass(frozen=True)
class Whitening:
    """What a fit learned: the number of rows, their sums and the scaled directions."""

    n: int
    sums: np.ndarray
    directions: np.ndarray  # one column per component
    explained: np.ndarray

    def centred(self, rows: np.ndarray) -> np.ndarray:
        """Rows minus their mean; the whole part is taken off as integers."""
        whole = self.sums // self.n
        return (rows - whole).astype(float) - (self.sums - whole * self.n) / self.n

    def deviations(self, rows: np.ndarray) -> list[int | None]:
        """Sum over dimensions of ``(n * x - sum) ** 2``, exact; none where a long can't hold it."""
        whole = self.sums // self.n
        apart, rest = rows - whole, self.sums - whole * self.n
        if len(rows) and float(np.abs(apart).max() + 1) * self.n * rows.shape[1] ** 0.5 < 3e9:
            return ((apart * self.n - rest) ** 2).sum(axis=1).tolist()
        exact = (sum((self.n * a - r) ** 2 for a, r in zip(row, rest.tolist())) for row in apart.tolist())
        return [x if x < 1 << 63 else None for x in exact]


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id, vector`` of the rows that hold a whole vector of the usual length."""
    whole = vectors.selectExpr("CAST(vec_id AS long) AS vec_id", "CAST(vector AS array<long>) AS vector").where("vector IS NOT NULL AND size(vector) > 0 AND NOT exists(vector, x -> x IS NULL)")
    usual = whole.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return whole.where(F.size("vector") == (usual["length"] if usual else 0))


def _rows(batch: pa.RecordBatch) -> np.ndarray:
    return batch["vector"].flatten().to_numpy().reshape(len(batch), -1)


def _triangle(blocks: Iterator[np.ndarray]) -> np.ndarray | None:
    factor = None
    for block in blocks:
        if len(block):
            factor = np.linalg.qr(block if factor is None else np.vstack([factor, block]), mode="r")
    return factor


def _packed(factor: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    if factor is not None:
        yield pa.RecordBatch.from_arrays([pa.array([factor.tobytes()], pa.binary())], ["factor"])


def fit(vectors: DataFrame, components: int = 32) -> Whitening | None:
    """Learn the whitening of ``usable`` vectors; none without rows."""
    by_place = vectors.select(F.posexplode("vector").alias("place", "x")).groupBy("place")
    sums = by_place.agg(F.sum("x").alias("s"), F.count("x").alias("n")).orderBy("place").collect()  # one row per dimension
    if not sums:
        return None
    blank = Whitening(sums[0]["n"], np.array([r["s"] for r in sums]), np.empty((0, 0)), np.empty(0))
    width = len(sums)
    unpack = lambda data: np.frombuffer(data).reshape(-1, width)

    factors = saved(vectors.select("vector").mapInArrow(lambda batches: _packed(_triangle(blank.centred(_rows(b)) for b in batches)), "factor binary"), "factors")
    while (left := factors.count()) > FAN:
        factors = saved(factors.repartition(-(-left // FAN)).mapInArrow(lambda batches: _packed(_triangle(unpack(f.as_py()) for b in batches for f in b["factor"])), "factor binary"), "factors")
    factor = _triangle(unpack(bytes(r["factor"])) for r in factors.collect())
    factor = np.vstack([factor, np.zeros((width - len(factor), width))])
    values, directions = right_vectors(factor)
    kept = slice(0, components)
    return Whitening(blank.n, blank.sums, directions[:, kept] / np.sqrt(values[kept] / blank.n), values[kept] / max((factor**2).sum(), 1e-300))


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """Largest entry by which the covariance of the whitened rows misses the identity."""
    k = model.directions.shape[1]

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k + 1, k))
        for batch in batches:
            own = model.centred(_rows(batch)) @ model.directions
            total += np.vstack([own.T @ own, own.sum(axis=0)])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["cell", "part"])

    cells = vectors.select("vector").mapInArrow(totals, "cell long, part double").groupBy("cell").agg(F.sum("part").alias("total"))
    total = np.array([r["total"] for r in cells.orderBy("cell").collect()]).reshape(k + 1, k) / model.n  # components squared
    return float(np.abs(total[:k] - np.outer(total[k], total[k]) - np.eye(k)).max())


def whitened(vectors: DataFrame, components: int = 32) -> DataFrame:
    """One row per vector and component: ``vec_id, component, n, deviation, whitened, explained, identity_error``.

    ``vectors`` has ``vec_id`` and ``vector``, an array of whole numbers
    (fixed point), so that sums are exact however rows are spread. A vector
    that is missing, empty, holds a gap or has another length than most is
    left out; repeated rows count each time. Directions without any variance
    are left out, so equal rows or an empty table give no rows. ``deviation``
    is the squared distance from the mean times the squared row count, and
    ``explained`` the component's share of all variance.
    """
    rows = usable(vectors)
    model = fit(rows, components)
    if model is None or not len(model.explained):
        return vectors.sparkSession.createDataFrame([], SCHEMA)
    error, k = identity_error(rows, model), len(model.explained)

    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = _rows(batch)
            size = len(values) * k
            wide = lambda column: pa.array(column).take(pa.array(np.repeat(np.arange(len(values)), k)))
            columns = [batch["vec_id"].take(pa.array(np.repeat(np.arange(len(values)), k))), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(values))), pa.array(np.full(size, model.n)), wide(pa.array(model.deviations(values), pa.int64())), pa.array((model.centred(values) @ model.directions).ravel()), pa.array(np.tile(model.explained, len(values))), pa.array(np.full(size, error))]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(projected, SCHEMA)

"""Whitening of vectors: equal vectors are counted once, with their number as weight.

The distinct vectors carry how often they occur. Their weighted covariance is summed from one
centred matrix product for each task, its eigenvectors turn each distinct vector into
uncorrelated components of variance 1, and the result is joined back to the rows it stands for.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corridorkit.llm.shared import stored

COMPONENTS = 32
LONG_MAX = (1 << 63) - 1


def on_grid(vectors: DataFrame, vector: str = "embedding", steps: int = 64, offset: int = 1_000_000) -> DataFrame:
    """``vectors`` with ``x``, the vector in whole steps of 1 / ``steps``; without null vectors or entries and non-finite ones."""
    entries = F.col(f"`{vector}`")
    usable = entries.isNotNull() & F.forall(entries, lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) < float("inf")), F.lit(False)))
    return vectors.where(usable).withColumn("x", F.transform(entries, lambda c: F.floor(c.cast("double") * steps).cast("long") + offset))


@dataclass
class Fit:
    """What is known of the fit list: its size, sums, and the whitening matrix with its eigenvalues."""

    n: int
    sums: list[int]
    matrix: np.ndarray | None = None
    explained: list[float] | None = None

    def centred(self, x: np.ndarray) -> np.ndarray:
        """``x`` less the mean; whole steps are taken off first, so nothing is lost to rounding."""
        whole = np.array([s // self.n for s in self.sums], np.int64)
        return (x - whole) - np.array([(s % self.n) / self.n for s in self.sums])

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """Exact sum over dimensions of (n x - sum)² for each row; null where it leaves 64 bits."""
        whole = np.array([s // self.n for s in self.sums], np.int64)
        rest, steps = [s % self.n for s in self.sums], x - whole
        far = (int(np.abs(steps).max(initial=0)) + 1) * self.n
        if far * far * max(len(rest), 1) <= LONG_MAX:
            return ((steps * self.n - np.array(rest, np.int64)) ** 2).sum(axis=1).tolist()
        exact = (sum((self.n * int(a) - b) ** 2 for a, b in zip(row, rest)) for row in steps)
        return [v if v <= LONG_MAX else None for v in exact]


def as_matrix(column: pa.Array) -> np.ndarray:
    """Lists of equal length as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def covariance(distinct: DataFrame, fit: Fit, change: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """Weighted covariance of ``change`` of the distinct vectors, which centres them; each task sums its own part."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in filter(len, batches):
            rows = change(as_matrix(batch.column(0)))
            total += (rows * batch.column(1).to_numpy()[:, None]).T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(range(size), pa.int32()), pa.array(list(total), pa.list_(pa.float64()))], names=["i", "row"])

    parts = distinct.select("x", "weight").mapInArrow(multiply, "i int, row array<double>")
    cells = parts.select("i", F.posexplode("row").alias("j", "v")).groupBy("i", "j").agg(F.sum("v").alias("v"))
    found = np.zeros((size, size))  # as large as the vectors are long, however many there are
    for i, j, v in cells.collect():
        found[i, j] = v
    return found / fit.n


def whiten(vectors: DataFrame, components: int = COMPONENTS, weigh_copies: bool = True) -> DataFrame:
    """``vectors`` with a whole-number vector ``x``, each with its ``components`` uncorrelated coordinates.

    Adds ``n`` (size of the fit list), ``deviation`` (exact sum of squares of n x less the sums),
    ``whitened`` and ``explained`` (a value for each component, largest variance first) and
    ``identity_error``, by how much the covariance of what is returned misses the identity.
    The fit list holds all vectors, or each distinct one once without ``weigh_copies``.

    Components without variance are left out, so equal vectors only, or no vectors, give empty lists.
    Vectors of another length than the commonest one take no part and are not returned.
    """
    weight = F.count("*") if weigh_copies else F.lit(1).cast("long")
    distinct = stored(vectors.select("x").groupBy("x").agg(weight.alias("weight")), "distinct-vectors")
    lengths = distinct.groupBy(F.size("x").alias("d")).agg(F.sum("weight").alias("n")).orderBy(F.desc("n"), F.desc("d")).first()
    d, n = lengths or (0, 0)
    distinct = distinct.where(F.size("x") == d)
    totals = distinct.select("weight", F.posexplode("x").alias("i", "v")).groupBy("i")
    sums = totals.agg(F.sum(F.col("v").cast("decimal(38,0)") * F.col("weight")).alias("s")).orderBy("i").collect()
    fit = Fit(n, [int(r.s) for r in sums])
    v = covariance(distinct, fit, fit.centred, d) if d else np.zeros((0, 0))
    values, directions = np.linalg.eigh(v)
    order = [k for k in np.argsort(-values, kind="stable")[:components] if values[k] > max(values.max(), 0) * d * np.finfo(float).eps]
    fit.matrix = directions[:, order] / np.sqrt(values[order])
    fit.explained = (values[order] / np.trace(v)).tolist() if order else []
    spread = covariance(distinct, fit, lambda x: fit.centred(x) @ fit.matrix, len(order)) if order else np.zeros((0, 0))
    error = float(np.abs(spread - np.eye(len(order))).max(initial=0))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            x = as_matrix(batch.column(0))
            made = pa.array(list(fit.centred(x) @ fit.matrix), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(fit.deviations(x), pa.int64()), made], names=["x", "deviation", "whitened"])

    done = distinct.select("x").mapInArrow(apply, "x array<long>, deviation long, whitened array<double>")
    added = {"n": F.lit(n).cast("long"), "explained": F.array(*map(F.lit, fit.explained)).cast("array<double>"), "identity_error": F.lit(error)}
    kept = vectors.drop("deviation", "whitened", *added)
    return kept.join(done, "x").withColumns(added)


def components_of(vectors: DataFrame) -> DataFrame:
    """One row for each ``vec_id`` and component of whitened ``vectors``; components count from 1."""
    each = F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "c")
    return vectors.select("vec_id", "n", "deviation", "identity_error", each).select(
        "vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "c.whitened", "c.explained", "identity_error"
    )

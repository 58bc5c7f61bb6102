"""Whitening of embeddings on their principal components.

The covariance is never formed: each product with it is one pass over the vectors, which
lie packed in the checkpoint folder, and only sums as long as a few vectors reach
Spark's driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermatch.llm.jacobi_davidson import largest_eigenpairs
from ledgermatch.operators.numbering import materialize

WIDTHS = (np.int16, np.int32, np.int64)
PART_BYTES = 1 << 27
DIRECT_PARTS = 64  # so many partitions send their sums to the driver without adding them up in tasks
LEAST_SHARE = 1e-12  # of the largest eigenvalue; directions with less are rounding noise and can't be scaled


def matrix(lists: pa.Array, size: int) -> np.ndarray:
    """Whole-number vectors of an Arrow batch as rows; short ones are filled up with zeros."""
    lengths = lists.value_lengths().to_numpy(zero_copy_only=False)
    flat = lists.flatten().to_numpy(zero_copy_only=False)
    if (lengths == size).all():
        return flat.reshape(len(lists), size)
    rows = np.zeros((len(lists), size), np.int64)
    rows[np.arange(size) < lengths[:, None]] = flat
    return rows


@dataclass
class PackedVectors:
    """Different vectors as blocks of bytes that Python reads without unpacking."""

    blocks: DataFrame
    size: int
    parts: int

    @staticmethod
    def of(vectors: DataFrame, column: str) -> PackedVectors:
        """Pack the different vectors into few, large partitions, as every pass has one task for each."""
        size, n = vectors.agg(F.coalesce(F.max(F.size(column)), F.lit(0)), F.count(column)).first()
        parts = max(vectors.sparkSession.sparkContext.defaultParallelism, n * size * 8 // PART_BYTES)

        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = matrix(batch.column(0), size)
                most = int(np.abs(rows).max(initial=0))
                width = next(w for w in WIDTHS if most <= np.iinfo(w).max)
                packed = [pa.array([np.dtype(width).itemsize], pa.int32()), pa.array([rows.astype(width).tobytes()])]
                yield pa.RecordBatch.from_arrays(packed, ["width", "rows"])

        different = vectors.select(column).distinct().coalesce(parts)
        return PackedVectors(materialize(different.mapInArrow(pack, "width int, rows binary")), size, parts)

    def total(self, part: Callable[[np.ndarray], np.ndarray], kind: type) -> np.ndarray:
        """Sum over all blocks of what ``part`` makes of each, as one flat array of ``kind``.

        Every partition adds up its own blocks.  Beyond a few partitions their sums are
        added up in tasks again, so Spark's driver gets the square root of their number.
        """
        size = self.size

        def added(arrays: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
            total = next(arrays, None)
            if total is not None:
                for array in arrays:
                    total = total + array
                yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["sums"])

        def from_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            blocks = ((w, data.as_buffer()) for b in batches for w, data in zip(b.column(0).to_pylist(), b.column(1)))
            return added(part(np.frombuffer(data, f"i{w}").reshape(-1, size)).ravel().astype(kind) for w, data in blocks)

        def from_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return added(np.frombuffer(data.as_buffer(), kind) for b in batches for data in b.column(0))

        sums = self.blocks.mapInArrow(from_blocks, "sums binary")
        if self.parts > DIRECT_PARTS:
            sums = sums.repartition(int(self.parts**0.5)).mapInArrow(from_sums, "sums binary")
        return sum(np.frombuffer(row.sums, kind) for row in sums.collect())


@dataclass
class Whitening:
    """Mean and principal components of a set of different vectors."""

    n: int
    sums: np.ndarray  # of each dimension, exact
    scales: np.ndarray  # eigenvalues of the covariance, falling
    components: np.ndarray  # their unit eigenvectors, as columns
    trace: float  # of the covariance
    identity_error: float  # largest entry of the whitened vectors' covariance minus the identity


def fit_whitening(vectors: DataFrame, column: str, components: int) -> Whitening:
    """Principal components of the different vectors of whole numbers in ``column``.

    There are as many as asked for, or fewer if the vectors don't vary in as many directions.
    """
    packed = PackedVectors.of(vectors, column)
    size = packed.size
    if not size:
        return Whitening(0, np.zeros(0, np.int64), np.zeros(0), np.zeros((0, 0)), 0.0, 0.0)
    *sums, n = packed.total(lambda x: np.append(x.sum(axis=0, dtype=np.int64), len(x)), np.int64)
    mean = np.array(sums) / n

    def covariance_times(block: np.ndarray) -> np.ndarray:
        def part(rows: np.ndarray) -> np.ndarray:
            centred = rows - mean
            return centred.T @ (centred @ block)

        return packed.total(part, np.float64).reshape(block.shape) / n

    scales, axes = largest_eigenpairs(covariance_times, size, components)
    kept = scales > LEAST_SHARE * scales[0]
    scales, axes = scales[kept], axes[:, kept]
    whiten = axes / np.sqrt(scales)

    def moments(rows: np.ndarray) -> np.ndarray:
        centred = rows - mean
        white = centred @ whiten
        return np.concatenate([(white.T @ white).ravel(), white.sum(axis=0), [np.square(centred).sum()]])

    k = len(scales)
    found = packed.total(moments, np.float64) / n
    middle = found[k * k : k * k + k]
    error = np.abs(found[: k * k].reshape(k, k) - np.outer(middle, middle) - np.eye(k)).max(initial=0.0)
    return Whitening(int(n), np.array(sums), scales, axes, float(found[-1]), float(error))


def apply_whitening(model: Whitening) -> Callable[[Column], Column]:
    """An expression over vectors of whole numbers: ``deviation`` and the list ``whitened``.

    ``deviation`` is the sum over dimensions of (n * entry - sum) ** 2, exact, or null where a long can't hold it.
    """
    n, sums, mean = model.n, model.sums, model.sums / max(model.n, 1)
    whiten = model.components / np.sqrt(model.scales)

    @F.arrow_udf("deviation long, whitened array<double>")
    def expression(vectors: pa.Array) -> pa.Array:
        rows = matrix(vectors, len(sums))
        away = rows * n - sums
        fits = np.square((rows - mean) * n).sum(axis=1) < 2.0**62
        deviation = pa.array(np.square(away).sum(axis=1), pa.int64(), mask=~fits)
        white = (rows - mean) @ whiten
        ends = pa.array(np.arange(len(rows) + 1, dtype=np.int32) * white.shape[1])
        lists = pa.ListArray.from_arrays(ends, pa.array(white.ravel()))
        return pa.StructArray.from_arrays([deviation, lists], ["deviation", "whitened"])

    return expression


def whole_numbers(vector: Column, scale: int) -> Column:
    """Entries times ``scale``, rounded down; null if the vector or an entry is null or not finite."""
    entries = vector.cast("array<double>")
    finite = F.forall(entries, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))  # NaN is above infinity
    return F.when(finite, F.transform(entries, lambda c: F.floor(c * scale)))


def whitened_embeddings(embeddings: DataFrame, components: int = 4, scale: int = 256) -> DataFrame:
    """Embeddings on their principal components, each with mean 0 and variance 1 over the different vectors.

    Entries are taken as whole numbers of 1 / ``scale``.  Returns for each row and
    component ``vec_id``, ``component`` (from 1, by falling variance), ``n`` (different
    vectors), ``deviation``, ``whitened``, ``explained`` (share of the whole variance) and
    ``identity_error``.  Rows whose vector is null or has a null or non-finite entry are
    left out; repeated rows and ids are kept.  Shorter vectors count as ending in zeros.
    If the vectors vary in fewer directions, there are fewer components; with no variance
    or no rows the result is empty.  Equal variances may give any axes of their plane.
    """
    whole = embeddings.select("vec_id", whole_numbers(F.col("embedding"), scale).alias("x")).where("x IS NOT NULL")
    model = fit_whitening(whole, "x", components)
    explained = F.array(*(F.lit(float(e / model.trace)) for e in model.scales)).cast("array<double>")
    placed = whole.select("vec_id", apply_whitening(model)("x").alias("r"))
    return placed.select("vec_id", "r.deviation", F.posexplode("r.whitened").alias("at", "whitened")).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("at")).alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )

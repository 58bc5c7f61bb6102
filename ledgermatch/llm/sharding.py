"""Shards of equal row counts along a Hilbert curve through the documents' metadata.

Source, language and size are quantised at their quantiles and mapped to one curve
index.  Neighbours on the curve are alike in every dimension, so runs cut from the
sorted order have narrow value ranges and readers can skip files by any of them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermatch.operators.numbering import materialize, number_rows

BITS = 6  # per dimension: 64 cells between quantiles
ROW_BYTES = 16
DIMENSIONS = ("source_key", "lang_key", "size")
ORDER = ("curve", "text_crc32", "doc_id")


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position on the Hilbert curve of points given as one row of cell numbers per dimension (Skilling, 2004)."""
    x = cells.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        high, low = 1 << level, (1 << level) - 1
        for axis in range(len(x)):
            turned = (x[axis] & high) != 0
            swap = np.where(turned, 0, (x[0] ^ x[axis]) & low)
            x[0] ^= np.where(turned, low, swap)
            if axis:
                x[axis] ^= swap
    for axis in range(1, len(x)):
        x[axis] ^= x[axis - 1]
    flip = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] & (1 << level), (1 << level) - 1, 0)
    x ^= flip
    index = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for axis in x:
            index = index << 1 | (axis >> level & 1)
    return index


def ordered_key(value: Column) -> Column:
    """A string's first seven bytes as a number in the same order; -1 for null."""
    digits = F.rpad(F.substring(F.hex(value.cast("binary")), 1, 14), 14, "0")
    return F.coalesce(F.conv(digits, 16, 10).cast("long"), F.lit(-1))


def sort_keys() -> dict[str, Column]:
    """What decides a document's place, beside its id; all of it is narrow."""
    text = F.col("text")
    return {
        "size": (F.coalesce(F.octet_length(text), F.lit(0)) + F.lit(ROW_BYTES)).cast("long"),
        "text_crc32": F.coalesce(F.crc32(text.cast("binary")), F.lit(0)),
        "source_key": ordered_key(F.col("source")),
        "lang_key": ordered_key(F.col("lang")),
    }


def quantile_cuts(keys: DataFrame) -> list[np.ndarray]:
    """At most ``2 ** BITS - 1`` cut values per dimension, from mergeable quantile sketches."""
    shares = F.array(*[F.lit(i / 2**BITS) for i in range(1, 2**BITS)])
    row = keys.agg(*[F.percentile_approx(d, shares, F.lit(10_000)).alias(d) for d in DIMENSIONS]).first()
    return [np.unique(np.array(cuts or [], np.int64)) for cuts in row]


def curve_index(cuts: list[np.ndarray]) -> Column:
    """Hilbert index of the row's dimensions."""

    @F.arrow_udf("long")
    def curve(source: pa.Array, lang: pa.Array, size: pa.Array) -> pa.Array:
        values = (x.to_numpy(zero_copy_only=False) for x in (source, lang, size))
        cells = np.stack([np.searchsorted(c, v, "right") for c, v in zip(cuts, values)])
        return pa.array(hilbert_index(cells, BITS), pa.int64())

    return curve(*DIMENSIONS)


def _place(documents: DataFrame, n_shards: int) -> tuple[DataFrame, list[np.ndarray]]:
    """Every row's shard and slot, and the quantile cuts that led to them."""
    keys = materialize(documents.select("doc_id", *[c.alias(n) for n, c in sort_keys().items()]))
    cuts = quantile_cuts(keys)
    placed, total = number_rows(keys.withColumn("curve", curve_index(cuts)), list(ORDER), start=-1, out="place")
    total = max(total, 1)
    placed = placed.withColumn("shard", F.expr(f"place * {n_shards} div {total}"))
    return placed.withColumn("slot", F.expr(f"place - (shard * {total} + {n_shards - 1}) div {n_shards}")), cuts


def assign_shards(documents: DataFrame, n_shards: int) -> DataFrame:
    """Shard and slot of every row: ``doc_id``, ``size``, ``text_crc32``, ``law``, ``shard``, ``slot``, ``grown_shard``.

    Rows are sorted by curve index, text checksum and ``doc_id`` and cut into runs
    whose counts differ by one at most (law ``rows``); slots count from 0 without
    gaps.  Null texts have size 16 and checksum 0; null sources and languages come
    first in their dimension; repeated rows get a slot each.  ``grown_shard`` is
    null, as one more shard moves rows between all runs.
    """
    placed, _ = _place(documents, n_shards)
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        F.col("shard").cast("int"),
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def shard_documents(documents: DataFrame, n_shards: int) -> DataFrame:
    """All columns of the documents and their ``shard``, laid out so that each file holds one run of the curve.

    A row belongs to the last shard that starts at or before it, so only the shard
    starts reach the driver and texts move once.  A column ``shard`` is replaced.
    """
    placed, cuts = _place(documents, n_shards)
    starts = placed.where("slot = 0").select(*ORDER, "shard").collect()
    starts.sort(key=lambda r: r.shard)
    wide = documents.drop("shard").select(F.struct("*").alias("row"), *[c.alias(n) for n, c in sort_keys().items()])
    wide = wide.withColumn("curve", curve_index(cuts)).withColumn("doc_id", F.col("row.doc_id"))
    bounds = F.array(*[F.struct(*[F.lit(r[n]).cast("long").alias(n) for n in ORDER]) for r in starts])
    passed = F.size(F.filter(bounds, lambda start: start <= F.struct(*ORDER)))
    shard = F.element_at(F.array(*[F.lit(r.shard).cast("int") for r in starts]), passed) if starts else F.lit(0)
    order = ["shard", *ORDER]
    return wide.withColumn("shard", shard).repartitionByRange(*order).sortWithinPartitions(*order).select("row.*", "shard")

"""Splitting hot keys, so that the pairs of one key are formed in many tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermatch.operators.numbering import materialize

SLICE_ROWS = 1024  # left rows of one key that meet its right rows in one task
BROADCAST_KEYS = 100_000  # a longer list of hot keys is joined by a shuffle


def slice_hot_keys(
    left: DataFrame, right: DataFrame, left_keys: list[str], right_keys: list[str], left_id: str, names: tuple[str, str]
) -> tuple[DataFrame, DataFrame]:
    """Give both sides a slice number to join on beside the keys.

    A key has one slice for every ``SLICE_ROWS`` left rows.  A left row is in one slice by
    its id and a right row is repeated in each, so every pair still meets once.  Only the
    hot keys, of which there are few, are looked up; all others have one slice.
    """
    count = F.ceil(F.count(F.lit(1)) / SLICE_ROWS).cast("int")
    hot = materialize(left.groupBy(*left_keys).agg(count.alias("_slices")).where("_slices > 1"))
    keys = hot.count()
    if not keys:
        return left.withColumn(names[0], F.lit(0)), right.withColumn(names[1], F.lit(0))

    def looked_up(side: DataFrame, on: list[str]) -> DataFrame:
        listed = hot.select(*[F.col(a).alias(b) for a, b in zip(left_keys, on)], "_slices")
        return side.join(F.broadcast(listed) if keys <= BROADCAST_KEYS else listed.hint("rebalance"), on, "left")

    slices = F.coalesce(F.col("_slices"), F.lit(1))
    own = F.pmod(F.xxhash64(left_id), slices).cast("int")
    each = F.explode(F.sequence(F.lit(0), slices - 1))
    return (
        looked_up(left, left_keys).withColumn(names[0], own).drop("_slices"),
        looked_up(right, right_keys).withColumn(names[1], each).drop("_slices"),
    )

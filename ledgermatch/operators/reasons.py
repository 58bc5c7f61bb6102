"""Why the exact rule leaves an item open."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermatch.operators.items import VALUES
from ledgermatch.operators.prepare import keys_present

# Reason, and the one value in which an item of the other side may differ, in the order in which they are tried.
NEAR_MISSES = (("other_date", "txn_date"), ("other_provider", "provider"), ("other_amount", "amount"))


def open_reasons(source: DataFrame, target: DataFrame) -> DataFrame:
    """The first reason that holds for each open row: ``is_source``, ``row_id``, ``reason``.

    ``missing_value``: one of the four values is NULL.  ``repeated``: another row of its own
    side, a copy included, has the same four.  ``matchable``: exactly one row of the other
    side has them.  ``repeated_there``: several have.  Then a row of the other side that
    agrees in all but one value: ``other_date``, ``other_provider``, ``other_amount``.
    ``no_counterpart``: none of these.  Copies of a row give one row.
    """
    both = source.withColumn("is_source", F.lit(True)).unionByName(target.withColumn("is_source", F.lit(False)))
    rows = both.groupBy("is_source", "row_id", *VALUES).agg(F.count(F.lit(1)).alias("copies"))

    def per_side(keys: list[str], name: str) -> DataFrame:
        """Rows of each side for every key; the hint lets a hot key's rows be split over tasks in the join."""
        count = lambda side: F.sum(F.when(F.col("is_source") == side, F.col("copies")).otherwise(0))
        found = rows.where(keys_present(keys)).groupBy(*keys).agg(count(True).alias(f"{name}_s"), count(False).alias(f"{name}_t"))
        return found.hint("rebalance")

    def here(name: str):
        return F.when(F.col("is_source"), F.col(f"{name}_s")).otherwise(F.col(f"{name}_t"))

    def there(name: str):
        return F.when(F.col("is_source"), F.col(f"{name}_t")).otherwise(F.col(f"{name}_s"))

    reason = (
        F.when(~keys_present(VALUES), "missing_value")
        .when(here("all") > 1, "repeated")
        .when(there("all") == 1, "matchable")
        .when(there("all") > 1, "repeated_there")
    )
    found = rows.join(per_side(VALUES, "all"), VALUES, "left")
    for name, value in NEAR_MISSES:
        keys = [v for v in VALUES if v != value]
        found = found.join(per_side(keys, name), keys, "left")
        reason = reason.when(there(name) > 0, name)
    return found.select("is_source", "row_id", reason.otherwise("no_counterpart").alias("reason"))

"""Which payer each bank spelling of a name stands for, learned from payments that fit one bank line only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermatch.operators.items import VALUES
from ledgermatch.operators.prepare import keys_present

LEAST_PAIRS = 2


def _only_rows(rows: DataFrame, keys: list[str], *kept: str) -> DataFrame:
    """Rows that are the only one with their keys, copies counted."""
    alone = rows.where(keys_present(keys)).groupBy(*keys)
    return alone.agg(F.count(F.lit(1)).alias("_n"), *(F.min(c).alias(c) for c in kept)).where("_n = 1").drop("_n")


def learn_names(payments: DataFrame, lines: DataFrame, least: int = LEAST_PAIRS) -> DataFrame:
    """The payer that each bank name has most evidence with: ``bank_name``, ``stands_for``.

    Evidence is a payment and a bank line that are the only ones of their side with their
    currency, day and amount.  A name needs at least ``least`` such pairs with a payer; of
    equally frequent payers the first by code point is taken.
    """
    keys = VALUES[1:]
    paid = _only_rows(payments, keys, "provider").where("provider IS NOT NULL")
    booked = _only_rows(lines, keys, "provider").where("provider IS NOT NULL").withColumnRenamed("provider", "bank_name")
    pairs = paid.join(booked, keys).groupBy("bank_name", "provider").agg(F.count(F.lit(1)).alias("pairs"))
    best = F.min(F.struct((-F.col("pairs")).alias("rank"), "provider")).alias("best")
    return pairs.where(F.col("pairs") >= least).groupBy("bank_name").agg(best).select("bank_name", F.col("best.provider").alias("stands_for"))


def match_with_names(payments: DataFrame, lines: DataFrame, names: DataFrame) -> DataFrame:
    """Pairs equal in all four values once each bank name is replaced by what it stands for.

    Returns ``source_row_id``, ``target_row_id``, ``provider`` and the line's own
    ``bank_name``.  Each row must be the only one of its side with its values, which is
    judged after the replacement; names that nothing was learned for stand for themselves.
    """
    named = lines.withColumnRenamed("provider", "bank_name").join(names.hint("rebalance"), "bank_name", "left")
    named = named.withColumn("provider", F.coalesce("stands_for", "bank_name"))
    paid = _only_rows(payments, VALUES, "row_id").withColumnRenamed("row_id", "source_row_id")
    booked = _only_rows(named, VALUES, "row_id", "bank_name").withColumnRenamed("row_id", "target_row_id")
    return paid.join(booked, VALUES).select("source_row_id", "target_row_id", "provider", "bank_name")

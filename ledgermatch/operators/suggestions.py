"""The bank lines that lie nearest to each payment, for matching by hand.

The different amounts of all lines are numbered in sorted order.  The nearest lines have
the amounts with the next numbers below and above a payment's own amount, so a payer's
payments never meet all of the payer's lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgermatch.operators.items import PARTY
from ledgermatch.operators.numbering import running_count
from ledgermatch.operators.prepare import keys_present

NEVER = 1 << 30  # days: a line or payment without a date comes last


def lines_by_amount(lines: DataFrame, most: int) -> DataFrame:
    """For each party and amount, the ``most`` first row ids of every day as ``entries``: a few for each calendar day."""
    first = Window.partitionBy(*PARTY, "amount", "txn_date").orderBy("row_id")
    kept = lines.withColumn("_nth", F.row_number().over(first)).where(F.col("_nth") <= most)
    return kept.groupBy(*PARTY, "amount").agg(F.collect_list(F.struct("txn_date", "row_id")).alias("entries"))


def near_amounts(payments: DataFrame, lines: DataFrame, most: int) -> DataFrame:
    """For each party and payment amount, the ``most`` next line amounts below (or equal) and above, with their entries."""
    key = [*PARTY, "amount"]
    either = payments.select(*key, F.lit(False).alias("is_line")).unionByName(lines.select(*key, F.lit(True).alias("is_line")))
    amounts = running_count(either.groupBy(*key).agg(F.max("is_line").alias("is_line"), F.min("is_line").alias("only_line")), key, "is_line", "place")
    placed = lines.join(amounts.where("is_line").select(*key, "place"), key)
    line = placed.select("place", F.struct(*PARTY).alias("of"), F.struct("amount", "entries").alias("line"))
    around = F.explode(F.sequence(F.col("place") - (most - 1), F.col("place") + most)).alias("place")
    wanted = amounts.where("NOT only_line").select(*key, around)
    return wanted.join(line, "place").where(F.struct(*PARTY) == F.col("of")).groupBy(*key).agg(F.collect_list("line").alias("lines"))


def nearest_lines(payments: DataFrame, lines: DataFrame, most: int = 3) -> DataFrame:
    """The ``most`` nearest bank lines of each payment's provider and currency.

    Ranked by difference in amount, then days apart (last where a date is missing), then
    row id.  Returns ``source_row_id``, ``rank``, ``target_row_id``, ``amount_difference`` and
    ``days_apart``, both line minus payment.  Rows without provider, currency or amount take
    no part, copies count once, and a line may be suggested for many payments.
    """
    key = [*PARTY, "amount"]
    paid = payments.where(keys_present(key)).distinct()
    booked = lines_by_amount(lines.where(keys_present(key)).distinct(), most)
    near = near_amounts(paid, booked, most).withColumnRenamed("lines", "near").hint("rebalance")

    def candidates(line):
        def candidate(entry):
            days = F.date_diff(entry["txn_date"], F.col("txn_date"))
            apart = line["amount"] - F.col("amount")
            return F.struct(
                F.abs(apart).alias("far"), F.coalesce(F.abs(days), F.lit(NEVER)).alias("long"), entry["row_id"].alias("row_id"),
                apart.alias("amount_difference"), days.alias("days_apart"),
            )

        return F.transform(line["entries"], candidate)

    ranked = F.slice(F.array_sort(F.flatten(F.transform("near", candidates))), 1, most)
    return paid.join(near, key).select(F.col("row_id").alias("source_row_id"), F.posexplode(ranked).alias("at", "line")).select(
        "source_row_id",
        (F.col("at") + 1).alias("rank"),
        F.col("line.row_id").alias("target_row_id"),
        F.col("line.amount_difference").cast("decimal(38,5)").alias("amount_difference"),
        F.col("line.days_apart").alias("days_apart"),
    )

"""Statements that set the books against the bank: per month and currency, and per invoice."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgermatch.operators.prepare import keys_present

INVOICE = r"(?i)INV-([0-9]+)"  # the digits that directly follow the first INV- with any
FIGURES = ["book_balance", "bank_balance", "open_payments", "open_bank_lines"]


def _total(amount: Column) -> Column:
    return F.coalesce(F.sum(amount), F.lit(0)).cast("decimal(38,5)")


def month_end_statement(payments: DataFrame, lines: DataFrame, year: int) -> DataFrame:
    """Balances at each month end of ``year`` and what explains their difference, per currency.

    Both sides are items with ``is_open``.  Every figure adds up all rows dated on or
    before the month end; rows without currency, day or amount take no part and copies
    count once.  ``book_balance - bank_balance`` equals ``open_payments - open_bank_lines +
    matched_difference``.
    """
    both = payments.withColumn("is_payment", F.lit(True)).unionByName(lines.withColumn("is_payment", F.lit(False)))
    rows = both.where(keys_present(["currency", "txn_date", "amount"])).distinct()
    first, last = F.lit(f"{year}-01-31").cast("date"), F.lit(f"{year}-12-31").cast("date")
    own = {
        "book_balance": F.col("is_payment"),
        "bank_balance": ~F.col("is_payment"),
        "open_payments": F.col("is_payment") & F.col("is_open"),
        "open_bank_lines": ~F.col("is_payment") & F.col("is_open"),
    }
    moved = rows.groupBy("currency", F.greatest(F.last_day("txn_date"), first).alias("month_end")).agg(
        *[_total(F.when(counts, F.col("amount"))).alias(name) for name, counts in own.items()]
    )
    # a few hundred rows from here on: currencies times months
    months = F.transform(F.sequence(F.lit(0), F.lit(11)), lambda n: F.last_day(F.add_months(first, n)))
    grid = moved.select("currency").distinct().select("currency", F.explode(months).alias("month_end"))
    so_far = Window.partitionBy("currency").orderBy("month_end")
    found = grid.join(moved.where(F.col("month_end") <= last), ["currency", "month_end"], "left").select(
        "currency", "month_end", *[F.coalesce(F.sum(f).over(so_far), F.lit(0)).cast("decimal(38,5)").alias(f) for f in FIGURES]
    )
    matched = F.col("book_balance") - F.col("open_payments") - (F.col("bank_balance") - F.col("open_bank_lines"))
    return found.withColumn("matched_difference", matched.cast("decimal(38,5)"))


def invoice_rows(rows: DataFrame, text: str) -> DataFrame:
    """Rows that name an invoice in ``text``, once each: ``row_id``, ``currency``, ``amount``, ``invoice``."""
    named = rows.select("row_id", "currency", "amount", F.regexp_extract(text, INVOICE, 1).alias("invoice"))
    return named.where("invoice != ''").distinct()


def invoice_status(payments: DataFrame, lines: DataFrame) -> DataFrame:
    """Whether the bank settled each invoice, per currency, from the rows of :func:`invoice_rows`.

    ``not_at_bank``: no bank line.  ``not_in_books``: no payment.  ``settled``: equal totals.
    ``entered_twice``: two payments have the same amount, and without one the totals are
    equal.  Else ``different``.  A missing currency is a group of its own.
    """
    key = ["invoice", F.struct("currency").alias("of")]  # as a struct, a missing currency equals itself
    both = payments.withColumn("paid", F.lit(True)).unionByName(lines.withColumn("paid", F.lit(False)))
    count = lambda side: F.count_if(F.col("paid") == side)
    total = lambda side: _total(F.when(F.col("paid") == side, F.col("amount")))
    totals = both.groupBy(*key).agg(
        count(True).alias("payment_rows"), count(False).alias("bank_rows"), total(True).alias("paid"), total(False).alias("received")
    ).withColumn("amount", (F.col("paid") - F.col("received")).cast("decimal(38,5)"))
    twice = payments.groupBy(*key, "amount").agg(F.count(F.lit(1)).alias("times")).where("times > 1")
    status = (
        F.when(F.col("bank_rows") == 0, "not_at_bank")
        .when(F.col("payment_rows") == 0, "not_in_books")
        .when(F.col("amount") == 0, "settled")
        .when(F.col("times").isNotNull(), "entered_twice")
        .otherwise("different")
    )
    return totals.join(twice, ["invoice", "of", "amount"], "left").select(
        "invoice", "of.currency", "payment_rows", "bank_rows", "paid", "received", status.alias("status")
    )

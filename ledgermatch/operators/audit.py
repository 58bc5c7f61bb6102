"""Audit reports over the ledger and the matching views.

Each report is one DataFrame query: aggregations are partial-then-final, and
the only joins are on references or row ids, so they shuffle by a well spread
key.  References are compared as stored text; where a number is needed the
text is read as a 64-bit integer and anything else is ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermatch.functions.normalize import normalize_decimal, reference_number
from ledgermatch.operators.ledger import exclude_matched, taken_ids


def _source_legs(ledger: DataFrame) -> DataFrame:
    return ledger.where(F.col("original_row_id").isNotNull())


def _target_legs(ledger: DataFrame) -> DataFrame:
    return ledger.where(F.col("target_row_id").isNotNull())


def matched_pairs(ledger: DataFrame, user_pattern: str) -> DataFrame:
    """Source-target id pairs per reference, source legs limited to users LIKE the pattern."""
    src = _source_legs(ledger).where(F.col("reconciliation_user_id").like(user_pattern)).select(
        F.col("original_row_id").alias("source_row_id"), F.col("recon_reference").cast("string").alias("ref")
    )
    tgt = _target_legs(ledger).select(
        F.col("target_row_id").alias("target_row_id"), F.col("recon_reference").cast("string").alias("ref")
    )
    return src.join(tgt, "ref").select(
        F.col("source_row_id").cast("bigint"), F.col("target_row_id").cast("bigint"), F.col("ref").alias("recon_reference")
    )


def unmatched_rows(view: DataFrame, ledger: DataFrame, side: str, view_id: int, id_col: str = "row_id") -> DataFrame:
    """Complete raw rows of a view that the ledger has not taken on that side."""
    return exclude_matched(view, taken_ids(ledger, side, view_id), id_col)


def view_entries(ledger: DataFrame, target_view_id: int) -> DataFrame:
    """Every stored ledger row recorded against one view as target."""
    return ledger.where(F.col("target_view_id") == target_view_id)


def distinct_rules(ledger: DataFrame) -> DataFrame:
    """Rules that produced at least one ledger row."""
    return ledger.select("reconciliation_rule_id").where(F.col("reconciliation_rule_id").isNotNull()).distinct()


def distinct_runs(ledger: DataFrame) -> DataFrame:
    """Run start times present in the ledger."""
    return ledger.select("reconciled_date").where(F.col("reconciled_date").isNotNull()).distinct()


def rule_max_reference(ledger: DataFrame, rule_id: int) -> DataFrame:
    """Highest numeric reference among one rule's target legs (NULL when none)."""
    return (
        _target_legs(ledger)
        .where(F.col("reconciliation_rule_id") == rule_id)
        .agg(F.max(reference_number(F.col("recon_reference"))).cast("bigint").alias("max_reference"))
    )


def rule_summary(ledger: DataFrame, user_pattern: str) -> DataFrame:
    """Per rule: highest numeric reference and row count, for users LIKE the pattern."""
    return (
        ledger.where(F.col("reconciliation_user_id").like(user_pattern))
        .groupBy("reconciliation_rule_id")
        .agg(
            F.max(reference_number(F.col("recon_reference"))).cast("bigint").alias("max_reference"),
            F.count(F.lit(1)).alias("row_count"),
        )
    )


LEG_CONTENT = ["original_row_id", "original_view_id", "target_row_id", "target_view_id", "recon_reference"]


def duplicate_entries(ledger: DataFrame) -> DataFrame:
    """Leg contents stored more than once (NULL equals NULL), with the number of copies."""
    return (
        ledger.select(*[F.col(c).cast("string" if c == "recon_reference" else "bigint").alias(c) for c in LEG_CONTENT])
        .groupBy(*LEG_CONTENT)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def unbalanced_references(ledger: DataFrame) -> DataFrame:
    """References with source legs but no target legs, or the reverse."""
    counts = ledger.groupBy(F.col("recon_reference").cast("string").alias("recon_reference")).agg(
        F.count("original_row_id").alias("source_legs"), F.count("target_row_id").alias("target_legs")
    )
    return counts.where((F.col("source_legs") == 0) != (F.col("target_legs") == 0))


def leg_triples(ledger: DataFrame) -> DataFrame:
    """(side, view_id, row_id, reference) for every leg."""
    src = _source_legs(ledger).select(
        F.lit("source").alias("side"),
        F.col("original_view_id").cast("bigint").alias("view_id"),
        F.col("original_row_id").cast("bigint").alias("row_id"),
        F.col("recon_reference").cast("string").alias("ref"),
    )
    tgt = _target_legs(ledger).select(
        F.lit("target").alias("side"),
        F.col("target_view_id").cast("bigint").alias("view_id"),
        F.col("target_row_id").cast("bigint").alias("row_id"),
        F.col("recon_reference").cast("string").alias("ref"),
    )
    return src.unionByName(tgt)


def rows_matched_twice(ledger: DataFrame) -> DataFrame:
    """Input rows taken by two or more distinct references on the same side."""
    return (
        leg_triples(ledger)
        .select("side", "view_id", "row_id", "ref")
        .distinct()
        .groupBy("side", "view_id", "row_id")
        .agg(F.count(F.lit(1)).alias("references"))
        .where(F.col("references") >= 2)
    )


def _amounts(view: DataFrame, amount_col: str, id_col: str = "row_id") -> DataFrame:
    schema = {f.name: f.dataType for f in view.schema.fields}
    return view.select(
        F.col(id_col).alias("row_id"), normalize_decimal(F.col(amount_col), schema[amount_col]).alias("amount")
    ).dropDuplicates(["row_id"])


def reference_differences(
    ledger: DataFrame,
    source_view: DataFrame,
    target_view: DataFrame,
    tenant_id: int,
    source_view_id: int,
    target_view_id: int,
    source_amount: str = "amount",
    target_amount: str = "amt",
) -> DataFrame:
    """Per reference of a tenant: source total, target total and their difference.

    Each row id counts once per reference however often its leg is stored;
    copies of a row id in a view are identical, so one copy's amount is used.
    """
    legs = ledger.where(F.col("tenant_id") == tenant_id)
    src = (
        legs.where(F.col("original_view_id") == source_view_id)
        .select(F.col("recon_reference").cast("string").alias("recon_reference"), F.col("original_row_id").alias("row_id"))
        .where(F.col("row_id").isNotNull())
        .distinct()
        .join(_amounts(source_view, source_amount), "row_id", "left")
        .groupBy("recon_reference")
        .agg(F.sum("amount").cast("decimal(38,5)").alias("source_total"))
    )
    tgt = (
        legs.where(F.col("target_view_id") == target_view_id)
        .select(F.col("recon_reference").cast("string").alias("recon_reference"), F.col("target_row_id").alias("row_id"))
        .where(F.col("row_id").isNotNull())
        .distinct()
        .join(_amounts(target_view, target_amount), "row_id", "left")
        .groupBy("recon_reference")
        .agg(F.sum("amount").cast("decimal(38,5)").alias("target_total"))
    )
    both = src.join(tgt, "recon_reference", "full")
    return both.select(
        "recon_reference",
        "source_total",
        "target_total",
        (F.col("source_total") - F.col("target_total")).cast("decimal(38,5)").alias("difference"),
    )


def rule_yield(
    ledger: DataFrame,
    source_view: DataFrame,
    target_view: DataFrame,
    tenant_id: int,
    source_view_id: int,
    target_view_id: int,
    source_amount: str = "amount",
    target_amount: str = "amt",
) -> DataFrame:
    """Per rule of a tenant: matches, distinct legs per side and the matched amounts per side.

    A leg counts once per (reference, row id) however often it is stored.
    """
    legs = ledger.where(F.col("tenant_id") == tenant_id)
    src = (
        legs.where(F.col("original_view_id") == source_view_id)
        .where(F.col("original_row_id").isNotNull())
        .select("reconciliation_rule_id", F.col("recon_reference").cast("string").alias("ref"),
                F.col("original_row_id").alias("row_id"))
        .distinct()
        .join(_amounts(source_view, source_amount), "row_id", "left")
        .groupBy("reconciliation_rule_id")
        .agg(F.count(F.lit(1)).alias("source_legs"), F.sum("amount").cast("decimal(38,5)").alias("source_amount"))
    )
    tgt = (
        legs.where(F.col("target_view_id") == target_view_id)
        .where(F.col("target_row_id").isNotNull())
        .select("reconciliation_rule_id", F.col("recon_reference").cast("string").alias("ref"),
                F.col("target_row_id").alias("row_id"))
        .distinct()
        .join(_amounts(target_view, target_amount), "row_id", "left")
        .groupBy("reconciliation_rule_id")
        .agg(F.count(F.lit(1)).alias("target_legs"), F.sum("amount").cast("decimal(38,5)").alias("target_amount"))
    )
    matches = (
        legs.where(
            (F.col("original_view_id") == source_view_id) | (F.col("target_view_id") == target_view_id)
        )
        .groupBy("reconciliation_rule_id")
        .agg(F.count_distinct(F.col("recon_reference").cast("string")).alias("matches"))
    )
    return (
        matches.join(src, "reconciliation_rule_id", "left")
        .join(tgt, "reconciliation_rule_id", "left")
        .select(
            F.col("reconciliation_rule_id").cast("bigint"),
            "matches",
            F.coalesce("source_legs", F.lit(0)).cast("bigint").alias("source_legs"),
            F.coalesce("target_legs", F.lit(0)).cast("bigint").alias("target_legs"),
            "source_amount",
            "target_amount",
        )
    )

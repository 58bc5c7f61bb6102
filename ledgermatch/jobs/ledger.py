"""Ledger jobs: taken ids, numbering offsets, stamped legs, rollbacks and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermatch.jobs.common import GROUP_RUN, payment_views, read_table
from ledgermatch.jobs.matching import rule_legs
from ledgermatch.operators import audit
from ledgermatch.operators import ledger as lg
from ledgermatch.operators.matching import match_pairs
from ledgermatch.operators.numbering import number_rows
from ledgermatch.plans import payment_rules as pr
from ledgermatch.sources.ledger_store import repaired, rollback_job, rollback_user, snapshot


def _ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "match_ledger")


def scan_matched_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (side, view_id, row_id) the ledger has taken, over every tenant and user."""
    return lg.matched_ids(_ledger(spark, data_dir))


def max_reference(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger's highest numeric reference, 0 when none: the next rule's numbering offset."""
    return lg.max_reference(_ledger(spark, data_dir))


def exclude_matched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments not yet taken as source legs of view 301, all columns unchanged."""
    payments = read_table(spark, data_dir, "payments")
    return lg.exclude_matched(payments, lg.taken_ids(_ledger(spark, data_dir), "source", pr.PAYMENTS_VIEW))


def assign_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact 1:1 pairs numbered gap-free after the ledger's highest reference."""
    views = payment_views(spark, data_dir)
    pairs, _, _ = match_pairs(pr.EXACT, views[pr.PAYMENTS_VIEW], views[pr.BANK_VIEW])
    start = lg.max_reference_value(_ledger(spark, data_dir))
    numbered, _ = number_rows(pairs.select("s_id", "t_id"), ["s_id", "t_id"], start)
    return numbered.select(
        F.col("s_id").alias("source_row_id"), F.col("t_id").alias("target_row_id"), "recon_reference"
    )


def _stamped(spark: SparkSession, data_dir: str) -> DataFrame:
    return lg.ledger_legs(rule_legs(spark, data_dir, pr.EXACT), pr.EXACT, GROUP_RUN)


def ledger_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source legs of the exact 1:1 matches, stamped with the 14 core ledger columns."""
    return lg.source_legs(_stamped(spark, data_dir))


def union_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both legs of every exact 1:1 match, stamped."""
    stamped = _stamped(spark, data_dir)
    return lg.union_legs(lg.source_legs(stamped), stamped.where(F.col("target_row_id").isNotNull()))


def approval_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stamped legs widened to the 35 written columns."""
    return lg.approval_columns(union_legs(spark, data_dir))


def ledger_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the trial user's rows ('trial-%'), written as a new ledger snapshot."""
    kept = rollback_user(_ledger(spark, data_dir), "trial-%")
    return snapshot(spark, kept).read()


def ledger_rollback_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every row written by job 'job-20260930-03', written as a new ledger snapshot."""
    kept = rollback_job(_ledger(spark, data_dir), "job-20260930-03")
    return snapshot(spark, kept).read()


def ledger_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop legs stored twice, then matches without one of their sides, written as a new ledger snapshot."""
    return snapshot(spark, repaired(_ledger(spark, data_dir))).read()


# Audits -------------------------------------------------------------------------------


def audit_matched_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source-target pairs of every match, source legs by users 'u%'."""
    return audit.matched_pairs(_ledger(spark, data_dir), "u%")


def audit_unmatched_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw bank lines no match has taken yet."""
    return audit.unmatched_rows(read_table(spark, data_dir, "bank_lines"), _ledger(spark, data_dir), "target", pr.BANK_VIEW)


def audit_view_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ledger rows recorded against view 302 as target."""
    return audit.view_entries(_ledger(spark, data_dir), pr.BANK_VIEW)


def audit_distinct_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules that have produced ledger rows."""
    return audit.distinct_rules(_ledger(spark, data_dir))


def audit_distinct_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run start times in the ledger."""
    return audit.distinct_runs(_ledger(spark, data_dir))


def audit_rule_max_reference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest reference among rule 801's target legs."""
    return audit.rule_max_reference(_ledger(spark, data_dir), 801)


def audit_rule_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rule, highest reference and row count for users 'u%'."""
    return audit.rule_summary(_ledger(spark, data_dir), "u%")


def audit_duplicate_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legs stored more than once, as a retried append leaves them."""
    return audit.duplicate_entries(_ledger(spark, data_dir))


def audit_unbalanced_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """References missing their source or their target legs."""
    return audit.unbalanced_references(_ledger(spark, data_dir))


def audit_rows_matched_twice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Input rows taken by more than one match on the same side."""
    return audit.rows_matched_twice(_ledger(spark, data_dir))


def audit_reference_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per match of tenant 11, source total against target total."""
    views = payment_views(spark, data_dir)
    return audit.reference_differences(
        _ledger(spark, data_dir), views[pr.PAYMENTS_VIEW], views[pr.BANK_VIEW], 11, pr.PAYMENTS_VIEW, pr.BANK_VIEW
    )


def audit_match_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Would-be 1:1 matches of open rows on provider, currency and amount, with both sides' values."""
    views = payment_views(spark, data_dir)
    ledger = _ledger(spark, data_dir)
    source = lg.exclude_matched(views[pr.PAYMENTS_VIEW], lg.taken_ids(ledger, "source", pr.PAYMENTS_VIEW))
    target = lg.exclude_matched(views[pr.BANK_VIEW], lg.taken_ids(ledger, "target", pr.BANK_VIEW))
    rule = pr.single_compare_rule(890, pr.SAME_PROVIDER, pr.SAME_CURRENCY, pr.SAME_AMOUNT)
    pairs, s, t = match_pairs(rule, source, target)
    names = {"provider": (pr.PAYER, pr.COUNTERPARTY), "currency": (pr.CURRENCY, pr.CCY), "amount": (pr.AMOUNT, pr.AMT)}
    return pairs.select(
        F.col("s_id").alias("source_row_id"),
        F.col("t_id").alias("target_row_id"),
        *[F.col(s.layout.name(sf)).alias(f"s_{n}") for n, (sf, _) in names.items()],
        *[F.col(t.layout.name(tf)).alias(f"t_{n}") for n, (_, tf) in names.items()],
    )


def audit_rule_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rule of tenant 11: matches, legs per side and matched amounts per side."""
    views = payment_views(spark, data_dir)
    return audit.rule_yield(
        _ledger(spark, data_dir), views[pr.PAYMENTS_VIEW], views[pr.BANK_VIEW], 11, pr.PAYMENTS_VIEW, pr.BANK_VIEW
    )

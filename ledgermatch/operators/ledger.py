"""The ledger: legs of matches in long format, and the ids it has already taken.

One ledger row per matched input row per match.  A *source leg* fills
``original_row_id``/``original_view_id`` and leaves the target pair NULL; a
*target leg* does the reverse.  All legs of one match share ``recon_reference``.
Rows already in the ledger for a view are not open to later rules or runs.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermatch.functions.normalize import reference_number
from ledgermatch.rules import Rule, RunContext

# The 14 core columns every rule writes, in write order, with their types.
CORE_COLUMNS = [
    ("original_row_id", "bigint"),
    ("original_view_id", "bigint"),
    ("original_view", "string"),
    ("target_row_id", "bigint"),
    ("target_view_id", "bigint"),
    ("target_view", "string"),
    ("recon_reference", "bigint"),
    ("reconciliation_rule_name", "string"),
    ("reconciliation_rule_group_id", "bigint"),
    ("reconciliation_rule_id", "bigint"),
    ("reconciliation_user_id", "string"),
    ("recon_job_reference", "string"),
    ("reconciled_date", "timestamp"),
    ("tenant_id", "bigint"),
]

# The 21 approval placeholders written after the core columns, all NULL.
APPROVAL_COLUMNS = (
    [
        ("approval_group_id", "bigint"),
        ("approval_rule_id", "bigint"),
        ("approval_initiation_date", "timestamp"),
        ("approval_batch_id", "bigint"),
    ]
    + [(f"appr_ref_{i:02d}", "string") for i in range(1, 16)]
    + [("final_status", "string"), ("final_action_date", "timestamp")]
)

WRITTEN_COLUMNS = CORE_COLUMNS + APPROVAL_COLUMNS


def _utc_timestamp(moment: _dt.datetime) -> Column:
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=_dt.timezone.utc)
    micros = int(moment.timestamp()) * 1_000_000 + moment.microsecond
    return F.timestamp_micros(F.lit(micros))


def ledger_legs(
    legs: DataFrame, rule: Rule, ctx: RunContext, reference_col: str = "recon_reference"
) -> DataFrame:
    """Stamp legs (``original_row_id``, ``target_row_id``, reference) with the 14 core columns.

    View ids are set on the side a leg belongs to; view and rule names are blank.
    """
    is_source = F.col("original_row_id").isNotNull()
    return legs.select(
        F.col("original_row_id").cast("bigint").alias("original_row_id"),
        F.when(is_source, F.lit(rule.source_view_id)).cast("bigint").alias("original_view_id"),
        F.lit("").alias("original_view"),
        F.col("target_row_id").cast("bigint").alias("target_row_id"),
        F.when(~is_source, F.lit(rule.target_view_id)).cast("bigint").alias("target_view_id"),
        F.lit("").alias("target_view"),
        F.col(reference_col).cast("bigint").alias("recon_reference"),
        F.lit("").alias("reconciliation_rule_name"),
        F.lit(ctx.rule_group_id).cast("bigint").alias("reconciliation_rule_group_id"),
        F.lit(rule.rule_id).cast("bigint").alias("reconciliation_rule_id"),
        F.lit(ctx.user_id).cast("string").alias("reconciliation_user_id"),
        F.lit(ctx.job_reference).cast("string").alias("recon_job_reference"),
        _utc_timestamp(ctx.run_time).alias("reconciled_date"),
        F.lit(ctx.tenant_id).cast("bigint").alias("tenant_id"),
    )


def source_legs(stamped: DataFrame) -> DataFrame:
    """Only the source legs of stamped rows."""
    return stamped.where(F.col("original_row_id").isNotNull())


def union_legs(first: DataFrame, second: DataFrame) -> DataFrame:
    """UNION ALL of two sets of legs, matched by column name."""
    return first.unionByName(second)


def approval_columns(stamped: DataFrame) -> DataFrame:
    """Widen the 14 core columns to the 35 written ones with typed NULL approval fields."""
    extra = [F.lit(None).cast(t).alias(n) for n, t in APPROVAL_COLUMNS]
    return stamped.select(*[F.col(n) for n, _ in CORE_COLUMNS], *extra)


def matched_ids(ledger: DataFrame) -> DataFrame:
    """Distinct (side, view_id, row_id) already taken, over every tenant, user and status."""
    src = ledger.where(F.col("original_row_id").isNotNull()).select(
        F.lit("source").alias("side"),
        F.col("original_view_id").cast("bigint").alias("view_id"),
        F.col("original_row_id").cast("bigint").alias("row_id"),
    )
    tgt = ledger.where(F.col("target_row_id").isNotNull()).select(
        F.lit("target").alias("side"),
        F.col("target_view_id").cast("bigint").alias("view_id"),
        F.col("target_row_id").cast("bigint").alias("row_id"),
    )
    return src.unionByName(tgt).distinct()


def taken_ids(ledger: DataFrame, side: str, view_id: int) -> DataFrame:
    """Row ids the ledger holds for one view on one side (a single ``row_id`` column).

    The view filter sits on bare stored columns, so it is pushed to the scan.
    """
    if side == "source":
        rows = ledger.where(F.col("original_view_id") == view_id).select(
            F.col("original_row_id").alias("row_id")
        )
    else:
        rows = ledger.where(F.col("target_view_id") == view_id).select(
            F.col("target_row_id").alias("row_id")
        )
    return rows.where(F.col("row_id").isNotNull())


def exclude_matched(view: DataFrame, taken: DataFrame, id_col: str = "row_id") -> DataFrame:
    """Rows of ``view`` whose id is not in ``taken`` (a left anti-join; NULL ids exclude nothing).

    The ids of a long ledger pack into a small file, so by its size Spark would take them for
    a short list and gather them on the driver to broadcast them; the hint keeps them distributed.
    """
    ids = taken.select(F.col(taken.columns[0]).alias("_taken_id")).where(F.col("_taken_id").isNotNull()).hint("merge")
    return view.join(ids, view[id_col] == ids["_taken_id"], "left_anti")


def max_reference(ledger: DataFrame) -> DataFrame:
    """One row: the numeric maximum reference over the whole ledger, 0 when none qualifies."""
    return ledger.agg(
        F.coalesce(F.max(reference_number(F.col("recon_reference"))), F.lit(0)).cast("bigint").alias("max_reference")
    )


def max_reference_value(ledger: DataFrame) -> int:
    """:func:`max_reference` as a Python int (one aggregate row reaches the driver)."""
    return int(max_reference(ledger).first()["max_reference"])

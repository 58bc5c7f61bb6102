"""Multi-rule and whole-group jobs over the payments and bank-statement views.

Jobs that write go to a ledger store in a new folder under the session's
checkpoint folder; the given ``match_ledger`` table is only ever read, as the
store's base.
"""

from __future__ import annotations

import datetime as _dt
import warnings
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermatch.jobs.common import AS_OF, GROUP_RUN, payment_views, read_table
from ledgermatch.operators.ledger import WRITTEN_COLUMNS, approval_columns, ledger_legs, max_reference_value
from ledgermatch.operators.matching import match_rule
from ledgermatch.operators.stages import stage_counts as rule_stage_counts
from ledgermatch.plans import payment_rules as pr
from ledgermatch.plans.catalog import CATALOG_TABLES, Catalog
from ledgermatch.plans.group_run import (
    GroupRun,
    RunRefused,
    run_rule_group as run_group,
    run_rules_into_store,
    runnable_groups,
)
from ledgermatch.plans.waterfall import OpenRows, run_rules, run_to_fixpoint
from ledgermatch.rules import RunContext
from ledgermatch.sources.ledger_store import open_store, rollback_user, snapshot

LEG_COLUMNS = ["original_row_id", "target_row_id", "recon_reference", "reconciliation_rule_id"]
YEAR_END = _dt.datetime(2027, 1, 1, tzinfo=_dt.timezone.utc)
LATE_JOB = "job-test-0002"  # the second run of the year-end close
LEG_SCHEMA = "original_row_id bigint, target_row_id bigint, recon_reference bigint, reconciliation_rule_id bigint"


def load_catalog(spark: SparkSession, data_dir: str) -> Catalog:
    """The eight catalog tables of a data folder."""
    return Catalog(**{name: read_table(spark, data_dir, name) for name in CATALOG_TABLES})


def _ledger_path(data_dir: str) -> str:
    return f"{data_dir.rstrip('/')}/match_ledger.parquet"


def _legs_or_empty(spark: SparkSession, legs: DataFrame | None, schema: str = LEG_SCHEMA) -> DataFrame:
    return legs if legs is not None else spark.createDataFrame([], schema)


def rule_waterfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules 801-807 in turn on an empty ledger; each sees what earlier rules left open."""
    result = run_rules(pr.WATERFALL, payment_views(spark, data_dir))
    return _legs_or_empty(spark, result.legs).select(*LEG_COLUMNS)


def reconcile_to_fixpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeat the seven-rule waterfall until a pass adds nothing; legs carry their pass number."""
    legs, _, _ = run_to_fixpoint(pr.WATERFALL, payment_views(spark, data_dir))
    return _legs_or_empty(spark, legs, LEG_SCHEMA + ", pass_number int").select(*LEG_COLUMNS, "pass_number")


def _run_on_store(spark: SparkSession, data_dir: str, rules, ctx: RunContext, folder: str | None) -> GroupRun:
    store = open_store(spark, [_ledger_path(data_dir)], folder)
    return run_rules_into_store(spark, list(rules), payment_views(spark, data_dir), store, ctx, record_stages=False)


def incremental_run(
    spark: SparkSession, data_dir: str, ledger_folder: str | None = None, ctx: RunContext = GROUP_RUN
) -> DataFrame:
    """Resume from the stored ledger: new and leftover rows through the seven rules, appended.

    Runs that name the same ``ledger_folder`` continue one lasting ledger; each needs
    a job reference of its own, as a repeated one is a restart.  Without a folder the
    run appends to a new one.
    """
    run = _run_on_store(spark, data_dir, pr.WATERFALL, ctx, ledger_folder)
    return run.written().select(
        "original_row_id", "target_row_id", F.col("recon_reference").cast("bigint"), "reconciliation_rule_id"
    )


def year_end_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two runs of the seven rules on one lasting ledger: what had arrived by the year's end, then the late rows.

    The ledger starts without the trial user's rows ('trial-%'), so those are open again.
    The new legs carry the job that wrote them.
    """
    store = snapshot(spark, rollback_user(read_table(spark, data_dir, "match_ledger"), "trial-%"))
    views = payment_views(spark, data_dir)
    arrived = F.col("loaded_at") < F.timestamp_micros(F.lit(int(YEAR_END.timestamp()) * 1_000_000))
    legs = []
    for job, seen in ((GROUP_RUN.job_reference, {k: v.where(arrived) for k, v in views.items()}), (LATE_JOB, views)):
        ctx = replace(GROUP_RUN, job_reference=job)
        run = run_rules_into_store(spark, list(pr.WATERFALL), seen, store, ctx, record_stages=False)
        legs.append(run.written())
    return legs[0].unionByName(legs[1]).select(
        "original_row_id", "target_row_id", F.col("recon_reference").cast("bigint"), "reconciliation_rule_id", "recon_job_reference"
    )


def apply_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule 809 (currency and narrative filters, memo contains narrative) on rows the ledger leaves open."""
    views = payment_views(spark, data_dir)
    ledger = read_table(spark, data_dir, "match_ledger")
    state = OpenRows()
    state.add_ledger(ledger, [(pr.PAYMENTS_VIEW, pr.BANK_VIEW)])
    rule = pr.MEMO_CONTAINS
    source = state.open(views[pr.PAYMENTS_VIEW], "source", pr.PAYMENTS_VIEW)
    target = state.open(views[pr.BANK_VIEW], "target", pr.BANK_VIEW)
    result = match_rule(rule, source, target, max_reference_value(ledger))
    return result.legs.withColumn("reconciliation_rule_id", F.lit(rule.rule_id).cast("bigint")).select(*LEG_COLUMNS)


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per side and stage of rule 801 against the stored ledger."""
    views = payment_views(spark, data_dir)
    state = OpenRows()
    state.add_ledger(read_table(spark, data_dir, "match_ledger"), [(pr.PAYMENTS_VIEW, pr.BANK_VIEW)])
    return rule_stage_counts(pr.EXACT, views[pr.PAYMENTS_VIEW], views[pr.BANK_VIEW], state)


def ledger_append(
    spark: SparkSession, data_dir: str, ledger_folder: str | None = None, ctx: RunContext = GROUP_RUN
) -> DataFrame:
    """Rule 801 on open rows, its stamped legs appended to the ledger and read back; see ``incremental_run``."""
    return _group_output(_run_on_store(spark, data_dir, [pr.EXACT], ctx, ledger_folder))


def _written_columns() -> list[str]:
    return [n for n, _ in WRITTEN_COLUMNS]


def ledger_reset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Empty the ledger, run rule 801 again and return the ledger: references restart at 1."""
    # The emptied ledger is a new, empty store; the stored ledger itself is left untouched.
    store = open_store(spark, [])
    run_rules_into_store(spark, [pr.EXACT], payment_views(spark, data_dir), store, GROUP_RUN, record_stages=False)
    return store.read().select("original_row_id", "target_row_id", F.col("recon_reference").cast("bigint"))


def _group_output(run: GroupRun) -> DataFrame:
    written = run.written()
    return written.withColumn("recon_reference", F.col("recon_reference").cast("bigint")).select(*_written_columns())


def run_rule_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole job for group 7001: checks, catalog rules in order, stamped legs appended."""
    cat = load_catalog(spark, data_dir)
    store = open_store(spark, [_ledger_path(data_dir)])
    run = run_group(spark, cat, 7001, AS_OF, lambda name: read_table(spark, data_dir, name), store, GROUP_RUN)
    if run.stages is not None:
        run.stages.write.mode("append").parquet(f"{store.root}/stage_counts")
    return _group_output(run)


def resume_interrupted_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group 7001 stopped while writing rule 804, then restarted with the same job reference."""
    cat = load_catalog(spark, data_dir)
    store = open_store(spark, [_ledger_path(data_dir)])

    def read(name: str) -> DataFrame:
        return read_table(spark, data_dir, name)

    try:
        run_group(spark, cat, 7001, AS_OF, read, store, GROUP_RUN, stop=lambda rule: rule.rule_id == 804)
    except InterruptedError:
        pass
    run_group(spark, cat, 7001, AS_OF, read, store, GROUP_RUN)
    final = store.read().where(F.col("recon_job_reference") == GROUP_RUN.job_reference)
    return final.withColumn("recon_reference", F.col("recon_reference").cast("bigint")).select(*_written_columns())


def run_all_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every runnable group of every entitled tenant, one after another over one shared ledger."""
    cat = load_catalog(spark, data_dir)
    store = open_store(spark, [_ledger_path(data_dir)])
    outputs = []
    for group_id, tenant in runnable_groups(cat, AS_OF):
        ctx = RunContext(group_id, GROUP_RUN.user_id, f"{GROUP_RUN.job_reference}-g{group_id}", GROUP_RUN.run_time, tenant)
        try:
            run = run_group(spark, cat, group_id, AS_OF, lambda name: read_table(spark, data_dir, name), store, ctx)
        except RunRefused as exc:
            # One group's broken configuration does not stop the other groups.
            warnings.warn(f"group {group_id} skipped: {exc}", stacklevel=2)
            continue
        outputs.append(_group_output(run))
    if not outputs:
        return approval_columns(ledger_legs(spark.createDataFrame([], LEG_SCHEMA), pr.EXACT, GROUP_RUN))
    out = outputs[0]
    for o in outputs[1:]:
        out = out.unionByName(o)
    return out

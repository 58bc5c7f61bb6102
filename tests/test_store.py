"""The append-only ledger store: appends, restarts, rollbacks and resets."""

from __future__ import annotations

import dataclasses
import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgermatch.jobs.common import GROUP_RUN
from ledgermatch.jobs.runs import incremental_run, ledger_append
from ledgermatch.rules import Compare, Field, Rule
from ledgermatch.sources.ledger_store import rollback_job, rollback_user, scratch_folder, snapshot

AS_OF = dt.date(2026, 12, 31)


def _ledger_path(folder: str) -> str:
    return f"{folder}/match_ledger.parquet"


def test_rollbacks_write_new_snapshots(spark, sf0001):
    base = spark.read.parquet(_ledger_path(sf0001))
    before = base.count()
    by_user = snapshot(spark, rollback_user(base, "trial-%")).read()
    assert by_user.where(F.col("reconciliation_user_id").like("trial-%")).count() == 0
    by_job = snapshot(spark, rollback_job(base, "job-20260930-03")).read()
    assert by_job.where(F.col("recon_job_reference") == "job-20260930-03").count() == 0
    assert spark.read.parquet(_ledger_path(sf0001)).count() == before


def test_runs_on_one_folder_continue_one_ledger(spark, sf0001):
    folder = scratch_folder(spark, "lasting")
    first = ledger_append(spark, sf0001, folder).select("recon_reference", "original_row_id").collect()
    again = dataclasses.replace(GROUP_RUN, job_reference="job-second")
    second = incremental_run(spark, sf0001, folder, again).collect()
    taken = {r["original_row_id"] for r in first} - {None}
    assert second and not taken & {r["original_row_id"] for r in second}
    assert min(r["recon_reference"] for r in second) == max(r["recon_reference"] for r in first) + 1

"""Shared helpers for jobs: reading the tables of a data folder and run stamps."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from ledgermatch.plans.payment_rules import BANK_VIEW, PAYMENTS_VIEW
from ledgermatch.rules import RunContext

# Stamp of the scheduled group-7001 run: group, user, job reference, run start, tenant.
GROUP_RUN = RunContext(
    rule_group_id=7001,
    user_id="u1042",
    job_reference="job-test-0001",
    run_time=_dt.datetime(2027, 1, 1, tzinfo=_dt.timezone.utc),
    tenant_id=11,
)
AS_OF = _dt.date(2026, 12, 31)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of the data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def payment_views(spark: SparkSession, data_dir: str) -> dict[int, DataFrame]:
    """The two matching views by view id: 301 payments, 302 bank lines."""
    return {
        PAYMENTS_VIEW: read_table(spark, data_dir, "payments"),
        BANK_VIEW: read_table(spark, data_dir, "bank_lines"),
    }

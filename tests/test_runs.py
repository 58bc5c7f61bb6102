"""Repeated passes and stream matching, checked against independent statements of the same work."""

from __future__ import annotations

import dataclasses
import tempfile

import pytest
from pyspark.sql import functions as F

from ledgermatch.jobs import runs


def test_groups_run_together_share_one_ledger(spark, sf0001):
    out = runs.run_all_groups(spark, sf0001)
    refs = out.groupBy("reconciliation_rule_group_id").agg(F.min("recon_reference"), F.max("recon_reference")).collect()
    assert {r[0] for r in refs} == {7001, 7002}
    spans = sorted((r[1], r[2]) for r in refs)
    assert spans[0][1] < spans[1][0]

"""Repairing and compacting a ledger, and refusing groups before a run."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from ledgermatch.jobs import runs
from ledgermatch.operators.audit import duplicate_entries, unbalanced_references
from ledgermatch.sources import ledger_store
from ledgermatch.sources.ledger_store import open_store, repaired
from tests.conftest import canon

LEGS = "id long, original_row_id long, original_view_id long, target_row_id long, target_view_id long, recon_reference string"


def legs(spark, rows):
    return ledger_store.to_stored(spark.createDataFrame(rows, LEGS))


def test_repair_keeps_the_first_copy_and_whole_matches(spark):
    whole = [(1, 10, 301, None, None, "1"), (2, None, None, 20, 302, "1"), (9, 11, 301, None, None, "1")]
    copies = [(4, 10, 301, None, None, "1"), (5, None, None, 20, 302, "1")]
    one_sided = [(6, 12, 301, None, None, "2"), (7, 12, 301, None, None, "2"), (8, None, None, 21, 302, None)]
    ledger = legs(spark, whole + copies + one_sided)
    kept = repaired(ledger)
    assert sorted(r.id for r in kept.collect()) == [1, 2, 9]
    assert canon(repaired(kept).collect()) == canon(kept.collect())
    no_reference = [(1, 10, 301, None, None, None), (2, None, None, 20, 302, None)]
    assert repaired(legs(spark, no_reference)).count() == 2 and repaired(legs(spark, [])).count() == 0


def test_audits_find_nothing_after_a_repair(spark, sf0001):
    ledger = spark.read.parquet(f"{sf0001}/match_ledger.parquet")
    kept = repaired(ledger).persist()
    assert duplicate_entries(ledger).count() and 0 < kept.count() < ledger.count()
    assert duplicate_entries(kept).count() == unbalanced_references(kept).count() == 0


def test_compaction_changes_no_row_and_appends_go_on(spark, sf0001, monkeypatch):
    ledger = spark.read.parquet(f"{sf0001}/match_ledger.parquet")
    store = open_store(spark, [f"{sf0001}/match_ledger.parquet"])
    for i in range(4):
        store.adopt(legs(spark, [(10**6 + i, i, 301, None, None, "x")]), f"job-{i}")
    before = canon(store.read().collect())
    with monkeypatch.context() as patch:  # stops after the data is written and before readers can see it
        patch.setattr(ledger_store, "SNAPSHOT_SCHEMA", "no schema at all")
        with pytest.raises(Exception):
            store.compact()
    assert canon(store.read().collect()) == before and store.latest_snapshot()[0] == 0
    store.compact()
    files = store.read().select(F.input_file_name()).distinct().count()
    assert canon(store.read().collect()) == before and len(before) == ledger.count() + 4 and files == 1
    store.adopt(legs(spark, [(10**6 + 9, 9, 301, None, None, "x")]), "job-9")
    assert store.read().count() == len(before) + 1
    store.compact()
    assert store.read().count() == len(before) + 1 and ledger_store.path_exists(spark, store.batches)


def test_a_file_of_a_compacted_ledger_is_sorted_in_little_memory():
    row_bytes = 8 * len(ledger_store.STORED_COLUMNS)  # at least
    assert row_bytes * ledger_store.FILE_ROWS < 512 * 2**20

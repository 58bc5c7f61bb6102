"""Physical-plan checks: keyed, band and OR-of-keyed rules never join as all pairs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgermatch.functions.predicates import compile_term
from ledgermatch.jobs import matching
from ledgermatch.jobs.common import payment_views, read_table
from ledgermatch.operators.ledger import exclude_matched, taken_ids
from ledgermatch.operators.matching import match_pairs, match_rule
from ledgermatch.plans import payment_rules as pr


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


ALL_PAIRS = ("CartesianProduct", "BroadcastNestedLoopJoin")
PYTHON = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF")


def test_band_rule_joins_on_a_bucket_key(spark, sf0001):
    views = payment_views(spark, sf0001)
    rule = pr.single_compare_rule(
        1,
        pr.SAME_CURRENCY,
        pr.Compare(pr.AMOUNT, pr.AMT, tolerance=pr.Tolerance("AMOUNT", pr.TARGET, "-0.44", "0.44")),
    )
    pairs, _, _ = match_pairs(rule, views[301], views[302])
    plan = physical_plan(pairs)
    assert "bk1" in plan and ("SortMergeJoin" in plan or "BroadcastHashJoin" in plan)


def test_group_totals_use_partial_aggregation(spark, sf0001):
    views = payment_views(spark, sf0001)
    pairs, _, _ = match_pairs(pr.SPLIT_TARGET, views[301], views[302])
    plan = physical_plan(pairs)
    assert "partial_sum" in plan and "partial_count" in plan


def test_parquet_scan_prunes_columns(spark, sf0001):
    plan = physical_plan(matching.match_equals(spark, sf0001))
    assert "memo" not in plan and "narrative" not in plan


def test_a_hot_key_is_tested_in_many_tasks(spark):
    """5,000 payments and 20 lines of one payer: every pair is found, in several partitions."""
    source = spark.range(5000).selectExpr("id AS row_id", "'hot' AS who", "CAST(id AS string) AS amount")
    target = spark.range(20).selectExpr("id AS row_id", "'hot' AS who", "CAST(id * 250 AS string) AS amount")
    amount = pr.Field("amount", "DECIMAL")
    rule = pr.Rule(1, "ONE_TO_ONE", (pr.Compare(pr.Field("who"), pr.Field("who")), pr.Compare(amount, amount, op="<")), (), 1, 2)
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # small partitions would be merged again
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        pairs, _, _ = match_pairs(rule, source, target)
        found = pairs.selectExpr("s_id", "t_id", "spark_partition_id() AS part").collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    assert sorted((r.s_id, r.t_id) for r in found) == [(s, t) for s in range(5000) for t in range(20) if s < t * 250]
    assert len({r.part for r in found}) > 1


def test_taken_ids_are_not_gathered_on_the_driver(spark, sf0001):
    views, ledger = payment_views(spark, sf0001), read_table(spark, sf0001, "match_ledger")
    plan = physical_plan(exclude_matched(views[301], taken_ids(ledger, "source", 301)))
    assert "SortMergeJoin" in plan and "Broadcast" not in plan, plan


@pytest.mark.parametrize("rule", [pr.EXACT, pr.AMOUNT_044, pr.DATE_3, pr.SPLIT_BOTH], ids=lambda r: r.code)
def test_candidates_are_not_gathered_on_the_driver(spark, sf0001, rule):
    views = payment_views(spark, sf0001)
    plan = physical_plan(match_pairs(rule, views[301], views[302])[0])
    assert "SortMergeJoin" in plan and "Broadcast" not in plan, plan


def test_group_members_stay_where_they_are(spark, sf0001):
    """Of the members and the few matched groups, only the groups are sent."""
    views = payment_views(spark, sf0001)
    legs = match_rule(pr.SPLIT_SOURCE, views[301], views[302]).legs
    plan = physical_plan(legs)
    assert "BuildRight" in plan and "BuildLeft" not in plan and "hashpartitioning" not in plan, plan


def test_amount_band_is_looked_up_in_few_buckets(spark):
    amounts = spark.range(1, 2000).select((F.col("id") / 7).cast("decimal(38,5)").alias("s"), F.lit(None).cast("decimal(38,5)").alias("t"))
    for low, high in (("-0.44", "0.44"), ("-2%", "2%")):
        band = pr.Compare(pr.AMOUNT, pr.AMT, tolerance=pr.Tolerance("AMOUNT", pr.TARGET, low, high))
        _, buckets = compile_term(0, band, "s", "t").bucket_columns()
        assert amounts.select("s", buckets).groupBy("s").count().agg(F.max("count")).first()[0] <= 3 - (low == "-0.44")


def test_source_rows_are_not_joined_again_when_every_pattern_has_a_gram(spark):
    rule = pr.single_compare_rule(817, pr.SAME_PROVIDER, pr.Compare(pr.MEMO, pr.NARRATIVE, op="BEGINS WITH"))
    payments = spark.createDataFrame([(1, "a", "inv-1 paid"), (2, "a", "x9")], "row_id bigint, payer_name string, memo string")
    for short, matches, joined_again in (([], [(1, 1)], False), ([(2, "a", "x_")], [(1, 1), (2, 2)], True)):
        lines = spark.createDataFrame([(1, "a", "inv-1"), *short], "row_id bigint, counterparty string, narrative string")
        pairs = match_pairs(rule, payments, lines)[0].select("s_id", "t_id")
        assert ("Union" in physical_plan(pairs)) == joined_again
        assert sorted(map(tuple, pairs.collect())) == matches

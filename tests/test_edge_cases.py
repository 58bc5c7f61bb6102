"""Hand-worked edge cases of one rule on tiny views built here.

Every view has ``row_id, provider, currency, amount, txn_date, memo``; other
key columns are equal unless a case says otherwise.
"""

from __future__ import annotations

import datetime as dt
import warnings

import pytest
from pyspark.sql import functions as F

from ledgermatch.operators.ledger import max_reference_value
from ledgermatch.operators.matching import match_rule
from ledgermatch.rules import (
    MANY_TO_ONE,
    ONE_TO_MANY,
    ONE_TO_ONE,
    SOURCE,
    TARGET,
    Compare,
    Field,
    Filter,
    Rule,
    RuleError,
    Tolerance,
)

SCHEMA = "row_id bigint, provider string, currency string, amount string, txn_date string, memo string"
PROVIDER = Compare(Field("provider"), Field("provider"))
CURRENCY = Compare(Field("currency"), Field("currency"))
DATE = Compare(Field("txn_date", "DATE"), Field("txn_date", "DATE"))
AMOUNT = Field("amount", "DECIMAL")


def view(spark, *rows):
    """Rows are (amount, date, memo) or (amount,) with provider 'acme' and currency 'eur'."""
    out = []
    for i, r in enumerate(rows, start=1):
        amount = r[0]
        day = r[1] if len(r) > 1 else "2026-03-01"
        memo = r[2] if len(r) > 2 else "memo"
        out.append((i, "Acme", "EUR", amount, day, memo))
    return spark.createDataFrame(out, SCHEMA)


def rule(rule_type, *compares, filters=()):
    return Rule(900, rule_type, compares, filters, 1, 2)


def run(spark, r, source, target, start=0):
    result = match_rule(r, source, target, start)
    legs = sorted(
        ((row["original_row_id"], row["target_row_id"], row["recon_reference"]) for row in result.legs.collect()),
        key=lambda leg: tuple(-1 if v is None else v for v in leg),
    )
    return result.count, legs


def equal_amount(**kw):
    return Compare(AMOUNT, AMOUNT, **kw)


def test_duplicate_key_on_one_side_matches_nothing(spark):
    count, _ = run(spark, rule(ONE_TO_ONE, PROVIDER, DATE, equal_amount()), view(spark, ("10",), ("10",)), view(spark, ("10",)))
    assert count == 0


def test_many_side_needs_two_rows(spark):
    r = rule(ONE_TO_MANY, PROVIDER, DATE, equal_amount(target_many=True))
    assert run(spark, r, view(spark, ("10",)), view(spark, ("10",)))[0] == 0


def test_subsets_are_not_searched(spark):
    r = rule(ONE_TO_MANY, PROVIDER, DATE, equal_amount(target_many=True))
    assert run(spark, r, view(spark, ("10",)), view(spark, ("4",), ("6",), ("1",)))[0] == 0


def test_null_measure_is_a_member(spark):
    r = rule(ONE_TO_MANY, PROVIDER, DATE, equal_amount(target_many=True))
    count, legs = run(spark, r, view(spark, ("10",)), view(spark, ("10",), (None,)))
    assert count == 1 and len(legs) == 3


def test_date_under_day_tolerance_is_still_a_group_key(spark):
    days = Compare(Field("txn_date", "DATE"), Field("txn_date", "DATE"), tolerance=Tolerance("DAYS", TARGET, "0", "3"))
    r = rule(ONE_TO_MANY, PROVIDER, days, equal_amount(target_many=True))
    target = view(spark, ("4", "2026-03-01"), ("6", "2026-03-02"))
    assert run(spark, r, view(spark, ("10", "2026-03-01")), target)[0] == 0


def test_null_key_drops_row_even_under_or(spark):
    memo = Compare(Field("memo"), Field("memo"))
    r = rule(ONE_TO_ONE, PROVIDER, equal_amount(connector="OR"), PROVIDER, memo)
    assert run(spark, r, view(spark, ("10", "2026-03-01", None)), view(spark, ("10",)))[0] == 0


def test_one_row_can_be_in_several_matches(spark):
    band = equal_amount(tolerance=Tolerance("AMOUNT", TARGET, "-1", "1"))
    count, legs = run(spark, rule(ONE_TO_ONE, PROVIDER, DATE, band), view(spark, ("10",)), view(spark, ("9.5",), ("10.5",)))
    assert count == 2 and len(legs) == 4


def test_amount_band_is_inclusive(spark):
    band = equal_amount(tolerance=Tolerance("AMOUNT", TARGET, "-0.44", "0.44"))
    _, legs = run(spark, rule(ONE_TO_ONE, PROVIDER, DATE, band), view(spark, ("10",)), view(spark, ("10.44",), ("10.45",)))
    assert [t for _, t, _ in legs if t is not None] == [1]


def test_symmetric_percent_band_around_negative_amount_is_empty(spark):
    band = equal_amount(tolerance=Tolerance("AMOUNT", TARGET, "-2%", "2%"))
    assert run(spark, rule(ONE_TO_ONE, PROVIDER, DATE, band), view(spark, ("-100",)), view(spark, ("-100",)))[0] == 0


def test_asymmetric_percent_band(spark):
    band = equal_amount(tolerance=Tolerance("AMOUNT", TARGET, "-1%", "2%"))
    # 200 * 0.99 = 198 and 200 * 1.02 = 204 are the inclusive edges.
    target = view(spark, ("197.99",), ("198",), ("204",), ("204.01",))
    _, legs = run(spark, rule(ONE_TO_ONE, PROVIDER, DATE, band), view(spark, ("200",)), target)
    assert sorted(t for _, t, _ in legs if t is not None) == [2, 3]


def test_contains_treats_underscore_as_wildcard(spark):
    memo = Compare(Field("memo"), Field("memo"), op="CONTAINS")
    source = view(spark, ("1", "2026-03-01", "abc"))
    target = view(spark, ("1", "2026-03-01", "a_c"))
    assert run(spark, rule(ONE_TO_ONE, PROVIDER, memo), source, target)[0] == 1


def test_formula_wraps_the_group_total(spark):
    r = rule(ONE_TO_MANY, PROVIDER, DATE, equal_amount(target_many=True, target_formula="abs(field)"))
    assert run(spark, r, view(spark, ("2",)), view(spark, ("4",), ("-6",)))[0] == 1


def test_and_binds_tighter_than_or_and_brackets_warn(spark):
    a = equal_amount(connector="OR")
    b = Compare(Field("memo"), Field("memo"), connector="AND")
    c = Compare(Field("currency"), Field("currency"))
    r = Rule(900, ONE_TO_ONE, (PROVIDER, a, b, c), (), 1, 2, brackets=True)
    source = spark.createDataFrame([(1, "Acme", "EUR", "10", "2026-03-01", "x")], SCHEMA)
    target = spark.createDataFrame([(1, "Acme", "GBP", "10", "2026-03-01", "y")], SCHEMA)
    with warnings.catch_warnings(record=True) as caught:
        warnings.simplefilter("always")
        count, _ = run(spark, r, source, target)
    assert count == 1
    assert any("brackets" in str(w.message) for w in caught)


def test_ends_with_matches_suffix(spark):
    memo = Compare(Field("memo"), Field("memo"), op="ENDS WITH")
    source = view(spark, ("1", "2026-03-01", "Paid INV-7"))
    target = view(spark, ("1", "2026-03-01", "inv-7"))
    assert run(spark, rule(ONE_TO_ONE, PROVIDER, memo), source, target)[0] == 1


def test_row_in_two_groups_gets_one_reference_per_group(spark):
    days = Compare(Field("txn_date", "DATE"), Field("txn_date", "DATE"), tolerance=Tolerance("DAYS", TARGET, "0", "3"))
    r = rule(ONE_TO_MANY, PROVIDER, days, equal_amount(target_many=True))
    target = view(spark, ("4", "2026-03-01"), ("6", "2026-03-01"), ("3", "2026-03-02"), ("7", "2026-03-02"))
    count, legs = run(spark, r, view(spark, ("10", "2026-03-01")), target)
    assert count == 2 and len(legs) == 6
    assert sorted(n for s, _, n in legs if s is not None) == [1, 2]


def test_column_names_with_spaces(spark):
    schema = "row_id bigint, provider string, `Net Amount` string"
    source = spark.createDataFrame([(1, "a", "10")], schema)
    target = spark.createDataFrame([(1, "a", "4"), (2, "a", "6")], schema)
    net = Field("Net Amount", "DECIMAL")
    r = rule(ONE_TO_MANY, PROVIDER, Compare(net, net, target_many=True))
    count, legs = run(spark, r, source, target)
    assert count == 1 and len(legs) == 3


def test_filters_run_before_uniqueness(spark):
    flt = Filter(SOURCE, Field("memo"), "=", "Paid")
    r = rule(ONE_TO_ONE, PROVIDER, DATE, equal_amount(), filters=(flt,))
    source = view(spark, ("10", "2026-03-01", "PAID"), ("10", "2026-03-01", "void"))
    assert run(spark, r, source, view(spark, ("10",)))[0] == 1


def test_next_reference_follows_numeric_maximum(spark):
    ledger = spark.createDataFrame([("9",), ("10",), ("x",), (None,)], "recon_reference string")
    start = max_reference_value(ledger)
    assert start == 10
    _, legs = run(spark, rule(ONE_TO_ONE, PROVIDER, DATE, equal_amount()), view(spark, ("10",)), view(spark, ("10",)), start)
    assert {n for _, _, n in legs} == {11}


def test_many_to_one_numbers_by_target(spark):
    r = rule(MANY_TO_ONE, PROVIDER, DATE, equal_amount(source_many=True))
    count, legs = run(spark, r, view(spark, ("4",), ("6",)), view(spark, ("10",)))
    assert count == 1 and sorted(s for s, _, _ in legs if s is not None) == [1, 2]


@pytest.mark.parametrize(
    "bad,problem",
    [
        (Rule(1, "ONE_TO_FEW", (PROVIDER,), (), 1, 2), "bad_rule_type"),
        (Rule(1, ONE_TO_ONE, (), (), 1, 2), "no_key"),
        (Rule(1, ONE_TO_MANY, (PROVIDER,), (), 1, 2), "missing_measure"),
        (Rule(1, ONE_TO_ONE, (equal_amount(target_many=True),), (), 1, 2), "measure_on_one_side"),
        (Rule(1, ONE_TO_ONE, (Compare(Field("a", "TIME"), Field("b")),), (), 1, 2), "unknown_type"),
        (Rule(1, ONE_TO_ONE, (Compare(Field("a"), Field("b"), op="LIKE"),), (), 1, 2), "unknown_operator"),
    ],
)
def test_broken_rules_are_rejected_by_name(bad, problem):
    assert problem in bad.problems()
    with pytest.raises(RuleError, match="rule 1"):
        bad.validate()


def test_normalisers_on_junk(spark):
    from ledgermatch.functions.normalize import normalize

    df = spark.createDataFrame(
        [(" 12.7 ", "2026-1-5 10:00"), ("-3.7", "04/03/2026"), ("B12", "2026-02-30"), ("1e5", None), ("12.123456", "2026-12-31x")],
        "v string, d string",
    )
    rows = df.select(
        normalize(F.col("v"), "INTEGER", df.schema["v"].dataType).alias("i"),
        normalize(F.col("v"), "DECIMAL", df.schema["v"].dataType).cast("string").alias("dec"),
        normalize(F.col("d"), "DATE", df.schema["d"].dataType).cast("string").alias("d"),
    ).collect()
    assert [r["i"] for r in rows] == [12, -3, None, None, 12]
    assert [r["dec"] for r in rows] == ["12.70000", "-3.70000", None, None, None]
    assert [r["d"] for r in rows] == ["2026-01-05", None, None, None, "2026-12-31"]


def test_unknown_filter_word_is_ignored_with_a_warning(spark):
    flt = Filter(SOURCE, Field("memo"), "STARTS", "x")
    r = rule(ONE_TO_ONE, PROVIDER, DATE, equal_amount(), filters=(flt,))
    with warnings.catch_warnings(record=True) as caught:
        warnings.simplefilter("always")
        count, _ = run(spark, r, view(spark, ("10",)), view(spark, ("10",)))
    assert count == 1
    assert any("ignored" in str(w.message) for w in caught)


def memo_pairs(spark, word, memos, patterns):
    memo = Compare(Field("memo"), Field("memo"), op=word)
    source = view(spark, *[(str(i), "2026-03-01", m) for i, m in enumerate(memos)])
    target = view(spark, *[(str(i), "2026-03-01", m) for i, m in enumerate(patterns)])
    _, legs = run(spark, rule(ONE_TO_ONE, PROVIDER, memo), source, target)
    sources = {ref: s for s, _, ref in legs if s is not None}
    return {(sources[ref], t) for _, t, ref in legs if t is not None}


def test_like_takes_backslashes_literally_and_wildcards_as_such(spark):
    memos = [r"pay c:\temp\x now", "invoice 12345", "ab", "50 percent off"]
    patterns = [r"c:\temp\x", "inv_ice%45", "b", "\\", "5%off"]
    found = memo_pairs(spark, "CONTAINS", memos, patterns)
    assert found == {(1, 1), (2, 2), (3, 3), (1, 4), (4, 5)}
    assert memo_pairs(spark, "ENDS WITH", ["x\\abcd"], ["\\abcd"]) == {(1, 1)}


def band(low, high):
    return equal_amount(tolerance=Tolerance("AMOUNT", TARGET, low, high))


def test_amount_with_21_digits_and_tiny_tolerance(spark):
    long = "123456789012345678901"
    rows = view(spark, (long,), ("10",))
    assert run(spark, rule(ONE_TO_ONE, PROVIDER, band("-0.44", "0.44")), rows, rows)[0] == 2
    close = view(spark, ("10.0004",), ("99",))
    assert run(spark, rule(ONE_TO_ONE, PROVIDER, band("-0.0005", "0.0005")), view(spark, ("10",)), close)[0] == 1


def test_rules_with_two_measures_or_a_filter_without_value_are_refused():
    measure = equal_amount(target_many=True)
    assert "several_measures" in rule(ONE_TO_MANY, PROVIDER, measure, measure).problems()
    empty = Filter(SOURCE, Field("currency"), "=", None)
    assert "filter_without_value" in rule(ONE_TO_ONE, PROVIDER, filters=(empty,)).problems()

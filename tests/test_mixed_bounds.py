"""Tolerance bands with one percent and one absolute bound join on a bucket key and lose no pair."""

from __future__ import annotations

import random
from decimal import Decimal

import pytest

from ledgermatch.operators.matching import match_pairs
from ledgermatch.rules import ONE_TO_ONE, SOURCE, TARGET, Compare, Field, Rule, Tolerance

WHO, AMOUNT = Field("who"), Field("amount", "DECIMAL")


def offset(bound: str, anchor: Decimal) -> Decimal:
    return anchor * Decimal(bound[:-1]) / 100 if bound.endswith("%") else Decimal(bound)


@pytest.mark.parametrize("side", [SOURCE, TARGET])
@pytest.mark.parametrize("lower, upper", [("-1%", "0.44"), ("-5000", "3%"), ("0", "200%"), ("-0.01", "0%")])
def test_pairs_equal_trying_all(spark, side, lower, upper):
    draw = random.Random(f"{side}{lower}")
    near = [Decimal(n) / 100 for n in (0, 1, -1, 44, 45, -44, 99, 100, 101, 10**7, 101 * 10**5, 99 * 10**5)]
    make = lambda: {*near, *(Decimal(draw.randint(-(10**e), 10**e)) / 100 for e in range(1, 9) for _ in range(25))}
    amounts = [sorted(make()) for _ in range(2)]
    source, target = (spark.createDataFrame([(i, "a", str(x)) for i, x in enumerate(a)], "row_id long, who string, amount string") for a in amounts)
    rule = Rule(1, ONE_TO_ONE, (Compare(WHO, WHO), Compare(AMOUNT, AMOUNT, tolerance=Tolerance("AMOUNT", side, lower, upper))), (), 1, 2)
    pairs = match_pairs(rule, source, target)[0]
    assert "_bk1" in pairs._jdf.queryExecution().executedPlan().toString()
    expected = []
    for i, s in enumerate(amounts[0]):
        for j, t in enumerate(amounts[1]):
            free, anchor = (s, t) if side == SOURCE else (t, s)
            if anchor + offset(lower, anchor) <= free <= anchor + offset(upper, anchor):
                expected.append((i, j))
    assert sorted((r.s_id, r.t_id) for r in pairs.collect()) == expected and expected

"""Operators on open items against plain Python, on small made-up rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from decimal import Decimal
from itertools import combinations

import pytest
from ledgermatch.operators.names import learn_names, match_with_names
from ledgermatch.operators.reasons import open_reasons
from ledgermatch.operators.suggestions import nearest_lines

SCHEMA = "row_id long, provider string, currency string, txn_date date, amount decimal(38,5)"
DAY = dt.date(2026, 5, 1)


def row(row_id, amount, provider="a", day=0, currency="eur"):
    date = None if day is None else DAY + dt.timedelta(days=day)
    return (row_id, provider, currency, date, None if amount is None else Decimal(str(amount)))


def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def splits(payments, lines):
    """Every set of two or three payments that adds up to a line; only those that share nothing are kept."""
    payments, lines = {p for p in payments if None not in p}, {b for b in lines if None not in b}
    found = [
        (b[0], tuple(p[0] for p in some))
        for b in lines
        for n in (2, 3)
        for some in combinations([p for p in payments if p[1:4] == b[1:4]], n)
        if sum(p[4] for p in some) == b[4]
    ]
    uses = Counter(x for line, some in found for x in [("line", line), *some])
    return sorted((p, line) for line, some in found if all(uses[x] == 1 for x in [("line", line), *some]) for p in some)


def test_suggestions_rank_ties_and_missing_dates(spark):
    lines = [row(5, 90), row(3, 110), row(4, 110, day=9), row(6, 110, day=None), row(7, 100, "b"), row(8, 100, currency=None), row(3, 110)]
    payments = [row(1, 100, day=8), row(2, 100, day=None), row(9, None), row(10, 7, "c"), row(1, 100, day=8)]
    found = nearest_lines(frame(spark, payments), frame(spark, lines)).collect()
    assert sorted(map(tuple, found)) == [
        (1, 1, 4, 10, 1), (1, 2, 3, 10, -8), (1, 3, 5, -10, -8), (2, 1, 3, 10, None), (2, 2, 4, 10, None), (2, 3, 5, -10, None),
    ]


def test_suggestions_equal_ranking_all_lines(spark):
    draw = random.Random(2)
    make = lambda i: row(i, draw.choice([draw.randint(-9, 9), draw.randint(0, 999)]), draw.choice("aaaab"), draw.choice([None, *range(9)]))
    payments, lines = [make(i) for i in range(300)], [make(i) for i in range(200)]
    expected = []
    for p in payments:
        near = []
        for b in lines:
            if b[1:3] == p[1:3]:
                days = (b[3] - p[3]).days if b[3] and p[3] else None
                near.append((abs(b[4] - p[4]), days is None, abs(days or 0), b[0], b[4] - p[4], days))
        expected += [(p[0], n, *b[3:]) for n, b in enumerate(sorted(near, key=lambda x: x[:4])[:3], 1)]
    assert sorted(map(str, map(tuple, nearest_lines(frame(spark, payments), frame(spark, lines)).selectExpr(
        "source_row_id", "rank", "target_row_id", "CAST(amount_difference AS int)", "days_apart").collect()))) == sorted(
        str((*e[:3], int(e[3]), e[4])) for e in expected)


def test_each_reason(spark):
    payments = [
        row(1, 10, None), row(2, 20), row(3, 20), row(4, 30), row(4, 30), row(5, 40), row(6, 50),
        row(7, 60), row(8, 70, "x"), row(9, 85, day=3), row(10, 95, "nobody"), row(11, 99, day=4),
    ]
    lines = [
        row(1, 40), row(2, 50), row(3, 50), row(4, 60, day=None), row(5, 70, "y"), row(6, 86, day=3), row(7, 99, day=5), row(8, 1, day=4),
    ]
    found = {(r.is_source, r.row_id): r.reason for r in open_reasons(frame(spark, payments), frame(spark, lines)).collect()}
    assert [found[True, i] for i in range(1, 12)] == [
        "missing_value", "repeated", "repeated", "repeated", "matchable", "repeated_there",
        "other_date", "other_provider", "other_amount", "no_counterpart", "other_date",
    ]
    assert len(found) == 11 + 8 and found[False, 1] == "matchable" and found[False, 4] == "missing_value"


def test_names_need_two_pairs_and_ties_go_to_the_first(spark):
    spelled = ["acme lt", "acme lt", "zed", "zed", "zed", "zed", "once"]
    payers = ["acme ltd", "acme ltd", "zb", "za", "zb", "za", "single"]
    payments = [row(i, 100 + i, p) for i, p in enumerate(payers)]
    lines = [row(i, 100 + i, b) for i, b in enumerate(spelled)]
    names = learn_names(frame(spark, payments), frame(spark, lines))
    assert dict(map(tuple, names.collect())) == {"acme lt": "acme ltd", "zed": "za"}
    # after the replacement lines 20 and 21 have the same values, so neither matches
    payments = [row(10, 1, "acme ltd"), row(11, 2, "acme ltd"), row(12, 3, "once")]
    lines = [row(20, 1, "acme lt"), row(21, 1, "acme ltd"), row(22, 2, "acme lt"), row(23, 3, "once"), row(24, 3, None)]
    found = match_with_names(frame(spark, payments), frame(spark, lines), names).collect()
    assert sorted(map(tuple, found)) == [(11, 22, "acme ltd", "acme lt"), (12, 23, "once", "once")]

"""Random small views: each cardinality equals a brute-force model, whatever the partitioning."""

from __future__ import annotations

from collections import Counter, defaultdict
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from ledgermatch.operators.matching import match_rule
from ledgermatch.rules import MANY_TO_MANY, MANY_TO_ONE, ONE_TO_MANY, ONE_TO_ONE, Compare, Field, Rule

SCHEMA = "row_id bigint, provider string, day string, amount string"
ROW = st.tuples(
    st.sampled_from(["a", "b", None]),
    st.sampled_from(["2026-01-01", "2026-01-02", None]),
    st.sampled_from(["1", "2", "3", "4", "n/a", None]),
)
VIEW = st.lists(ROW, min_size=0, max_size=12)


def _rule(kind: str) -> Rule:
    many_s = kind in (MANY_TO_ONE, MANY_TO_MANY)
    many_t = kind in (ONE_TO_MANY, MANY_TO_MANY)
    amount = Field("amount", "DECIMAL")
    return Rule(1, kind, (
        Compare(Field("provider"), Field("provider")),
        Compare(Field("day", "DATE"), Field("day", "DATE")),
        Compare(amount, amount, source_many=many_s, target_many=many_t),
    ), (), 1, 2)


def _amount(text):
    return Decimal(text) if text is not None and text != "n/a" else None


def _candidates(rows, many):
    """ONE: unique (p, d, a) rows; MANY: (p, d) groups of two or more rows, with total and members."""
    if not many:
        keys = Counter((p, d, _amount(a)) for _, p, d, a in rows if p and d and _amount(a) is not None)
        return [
            {"id": i, "key": (p, d), "value": _amount(a), "members": [i]}
            for i, p, d, a in rows
            if p and d and _amount(a) is not None and keys[(p, d, _amount(a))] == 1
        ]
    groups = defaultdict(list)
    for i, p, d, a in rows:
        if p and d:
            groups[(p, d)].append((i, _amount(a)))
    out = []
    for key, members in groups.items():
        if len(members) >= 2:
            values = [v for _, v in members if v is not None]
            out.append({"id": min(i for i, _ in members), "key": key,
                        "value": sum(values) if values else None, "members": [i for i, _ in members]})
    return out


def brute_force(kind, source, target):
    s = _candidates(source, kind in (MANY_TO_ONE, MANY_TO_MANY))
    t = _candidates(target, kind in (ONE_TO_MANY, MANY_TO_MANY))
    pairs = [(a, b) for a in s for b in t if a["key"] == b["key"] and a["value"] is not None and a["value"] == b["value"]]
    if kind == MANY_TO_MANY:
        pairs.sort(key=lambda m: (m[1]["value"], m[0]["id"], m[1]["id"]))
    elif kind == MANY_TO_ONE:
        pairs.sort(key=lambda m: (m[1]["id"], m[0]["id"]))
    else:
        pairs.sort(key=lambda m: (m[0]["id"], m[1]["id"]))
    legs = []
    for n, (a, b) in enumerate(pairs, start=1):
        legs += [(i, None, n) for i in a["members"]] + [(None, i, n) for i in b["members"]]
    return sorted(legs, key=lambda leg: tuple(-1 if v is None else v for v in leg))


def _frame(spark, rows, parts):
    data = [(i, p, d, a) for i, p, d, a in rows]
    return spark.createDataFrame(data, SCHEMA).repartition(parts)


@settings(max_examples=10, deadline=None)
@given(
    kind=st.sampled_from([ONE_TO_ONE, ONE_TO_MANY, MANY_TO_ONE, MANY_TO_MANY]),
    source=VIEW,
    target=VIEW,
    parts=st.integers(1, 4),
    dup=st.booleans(),
)
def test_matches_equal_brute_force(spark, kind, source, target, parts, dup):
    src = [(i + 1, *r) for i, r in enumerate(source)]
    tgt = [(i + 1, *r) for i, r in enumerate(target)]
    if dup and tgt:
        tgt.append(tgt[0])  # a line delivered twice: same id, same content
    result = match_rule(_rule(kind), _frame(spark, src, parts), _frame(spark, tgt, parts))
    got = sorted(
        ((r["original_row_id"], r["target_row_id"], r["recon_reference"]) for r in result.legs.collect()),
        key=lambda leg: tuple(-1 if v is None else v for v in leg),
    )
    assert got == brute_force(kind, src, tgt)

"""Match predicates between a source operand and a target operand.

Each comparison of a rule becomes a :class:`Term`: an exact boolean ``Column``
plus, where it helps the join, a *key*.  Equalities are equi-join keys.  A
tolerance band becomes a *bucket* key: the free side's value is bucketed and
the anchor side is exploded over the few buckets its band can reach, so a band
join is a keyed join followed by the exact test rather than a join of every
pair that shares the other keys.  Operators that are neither (``<``, LIKE...)
stay residual filters on the keyed join.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgermatch.rules import SOURCE, Compare, RuleError, operator_key


LAST_BUCKET = 4e18
ROUNDING = 1e-12  # relative; far above what doubles round away
MOST_BUCKETS = 32  # about so many buckets hold a band around zero with one absolute and one percent bound


def apply_formula(formula: str | None, operand: str) -> Column:
    """Wrap the column named ``operand`` in a SQL formula where ``field`` stands for it.

    ``field`` is replaced as a whole word in any case, outside quoted text.  A
    formula that does not mention ``field`` is ignored and the operand is used
    as it is.  Formulas are trusted configuration.
    """
    if formula is None or not re.search(r"\bfield\b", formula, flags=re.IGNORECASE):
        return F.col(operand)
    pieces = re.split(r"('(?:[^'\\]|\\.)*'|\"(?:[^\"\\]|\\.)*\")", formula)
    out = []
    for i, piece in enumerate(pieces):
        if i % 2 == 1:
            out.append(piece)
        else:
            out.append(re.sub(r"\bfield\b", f"`{operand}`", piece, flags=re.IGNORECASE))
    return F.expr("".join(out))


def _pattern(s: Column, t: Column, kind: str) -> Column:
    # % and _ are wildcards; a backslash is an ordinary character
    s_text, t_text = s.cast("string"), F.replace(t.cast("string"), F.lit("\\"), F.lit("\\\\"))
    if kind == "contains":
        return F.like(s_text, F.concat(F.lit("%"), t_text, F.lit("%")))
    if kind == "begins":
        return F.like(s_text, F.concat(t_text, F.lit("%")))
    return F.like(s_text, F.concat(F.lit("%"), t_text))


def compare_operator(s: Column, t: Column, word: str) -> Column:
    """Exact predicate for a comparison word (no tolerance)."""
    kind = operator_key(word)
    if kind is None:
        raise RuleError(f"unknown operator {word!r}")
    if kind == "eq":
        return s == t
    if kind == "lt":
        return s < t
    if kind == "le":
        return s <= t
    if kind == "gt":
        return s > t
    if kind == "ge":
        return s >= t
    if kind == "ne":
        return s != t
    return _pattern(s, t, kind)


def _dec(value: Decimal) -> Column:
    scale = max(-value.as_tuple().exponent, 0)
    return F.lit(value).cast(f"decimal({max(len(value.as_tuple().digits), scale) + 2},{scale})")


def _bucket_number(value: Column) -> Column:
    """A bucket as a 64-bit number; values beyond the range share its ends, where the exact test still decides."""
    return F.floor(F.least(F.greatest(value, F.lit(-LAST_BUCKET)), F.lit(LAST_BUCKET))).cast("bigint")


def band_bounds(free: Column, anchor: Column, cmp: Compare) -> Column:
    """Exact inclusive test that ``free`` lies in the tolerance band around ``anchor``."""
    tol = cmp.tolerance
    lo, lo_pct = tol.bound("lower")
    hi, hi_pct = tol.bound("upper")
    if tol.kind == "DAYS":
        return (free >= F.date_add(anchor, int(lo))) & (free <= F.date_add(anchor, int(hi)))

    def edge(value: Decimal, pct: bool, is_lower: bool) -> Column:
        if pct:
            scaled = free * F.lit(100)
            limit = anchor * _dec(Decimal(100) + value)
        else:
            scaled = free
            limit = anchor + _dec(value)
        return scaled >= limit if is_lower else scaled <= limit

    return edge(lo, lo_pct, True) & edge(hi, hi_pct, False)


@dataclass
class Term:
    """One comparison compiled for the join.

    ``kind`` is ``eq`` (an equi-join key on ``source_key``/``target_key``),
    ``band`` (bucket keys, see :meth:`bucket_columns`) or ``residual``.
    ``predicate`` is always the exact test.
    """

    index: int
    kind: str
    predicate: Column
    compare: Compare
    source_operand: str
    target_operand: str

    def free_side(self) -> str:
        return self.compare.tolerance.side

    def bucket_columns(self) -> tuple[Column, Column]:
        """(bucket of the free side's value, exploded buckets the anchor's band reaches)."""
        tol = self.compare.tolerance
        free_name = self.source_operand if tol.side == SOURCE else self.target_operand
        anchor_name = self.target_operand if tol.side == SOURCE else self.source_operand
        free, anchor = F.col(free_name), F.col(anchor_name)
        lo, lo_pct = tol.bound("lower")
        hi, hi_pct = tol.bound("upper")
        if tol.kind == "DAYS":
            width = max(int(hi) - int(lo) + 1, 1)

            def bucket(x: Column) -> Column:
                return F.floor(F.unix_date(x) / F.lit(width)).cast("bigint")

            first = bucket(F.date_add(anchor, int(lo)))
            last = bucket(F.date_add(anchor, int(hi)))
        elif not lo_pct and not hi_pct:
            width = hi - lo if hi > lo else Decimal(1)

            def bucket(x: Column) -> Column:
                return _bucket_number(x.cast("double") / F.lit(float(width)))

            # the exact test has the same two limits, and a larger value never has a smaller bucket
            first = bucket(anchor + _dec(lo))
            last = bucket(anchor + _dec(hi))
        else:
            step = max(float(abs(hi - lo)) / 100.0, 0.001)
            if lo_pct != hi_pct:
                # the band is as wide as its absolute bound around small amounts, and grows with large ones
                percent, absolute = (lo, hi) if lo_pct else (hi, lo)
                step = max(float(abs(percent)) / 100.0, math.log1p(float(abs(absolute))) / MOST_BUCKETS, 0.001)

            def bucket(x: Column) -> Column:
                v = x.cast("double")
                return (F.signum(v) * F.floor(F.log1p(F.abs(v)) / F.lit(step))).cast("bigint")

            a = anchor.cast("double")

            def edge(value: Decimal, pct: bool) -> Column:
                return a * F.lit((100.0 + float(value)) / 100.0) if pct else a + F.lit(float(value))

            # edges are rounded here but not in the exact test, so the band is widened by more than the rounding
            one, other = edge(lo, lo_pct), edge(hi, hi_pct)
            slack = (F.abs(a) + F.lit(float(max(abs(lo), abs(hi), 1)))) * F.lit(ROUNDING)
            first, last = bucket(F.least(one, other) - slack), bucket(F.greatest(one, other) + slack)
        return bucket(free), F.explode(F.sequence(F.least(first, last), F.greatest(first, last)))


def compile_term(index: int, cmp: Compare, s_name: str, t_name: str) -> Term:
    """Compile comparison ``index`` with operands in columns ``s_name`` and ``t_name``."""
    s, t = F.col(s_name), F.col(t_name)
    if cmp.tolerance is not None:
        if cmp.tolerance.side == SOURCE:
            pred = band_bounds(s, t, cmp)
        else:
            pred = band_bounds(t, s, cmp)
        return Term(index, "band", pred, cmp, s_name, t_name)
    if operator_key(cmp.op) == "eq":
        return Term(index, "eq", s == t, cmp, s_name, t_name)
    return Term(index, "residual", compare_operator(s, t, cmp.op), cmp, s_name, t_name)


def or_branches(compares: tuple[Compare, ...]) -> list[list[int]]:
    """Split comparisons into OR branches of AND-ed comparisons.

    Each comparison's connector links it to the next one; AND binds tighter than
    OR; a trailing connector is ignored and a missing one means AND.
    """
    branches: list[list[int]] = [[]]
    for i, cmp in enumerate(compares):
        branches[-1].append(i)
        last = i == len(compares) - 1
        word = (cmp.connector or "AND").strip().upper()
        if not last and word == "OR":
            branches.append([])
    return [b for b in branches if b]

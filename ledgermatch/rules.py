"""Immutable rule values.

A :class:`Rule` pairs a source view with a target view.  Its :class:`Compare`
conditions relate a source column to a target column; its :class:`Filter`
conditions keep rows of one side equal to, or containing, a literal.  Rules are
written in Python or loaded from the catalog tables (see ``plans.catalog``).
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field
from decimal import Decimal, InvalidOperation

SOURCE = "source"
TARGET = "target"

ONE_TO_ONE = "ONE_TO_ONE"
ONE_TO_MANY = "ONE_TO_MANY"
MANY_TO_ONE = "MANY_TO_ONE"
MANY_TO_MANY = "MANY_TO_MANY"
RULE_TYPES = (ONE_TO_ONE, ONE_TO_MANY, MANY_TO_ONE, MANY_TO_MANY)

# Declared column types a rule may compare on.  A blank or missing type is text.
KNOWN_TYPES = ("VARCHAR", "INTEGER", "NUMBER", "FLOAT", "DECIMAL", "DATE")

# Comparison words, trimmed and upper-cased, mapped to the predicate they name.
OPERATOR_WORDS = {
    "=": "eq",
    "EQUALS": "eq",
    "<": "lt",
    "LESS THAN": "lt",
    "<=": "le",
    "LESS THAN OR EQUAL": "le",
    ">": "gt",
    "GREATER THAN": "gt",
    ">=": "ge",
    "GREATER THAN OR EQUAL": "ge",
    "GREATER THAN EQUAL": "ge",
    "!=": "ne",
    "NOT EQUALS": "ne",
    "CONTAINS": "contains",
    "BEGINS WITH": "begins",
    "ENDS WITH": "ends",
}

# Literal filter words: equality and plain substring containment.
FILTER_WORDS = {"=": "eq", "EQUALS": "eq", "CONTAINS": "contains"}


class RuleError(ValueError):
    """A rule that cannot run; the message names the rule."""


def normalize_type(declared: str | None) -> str:
    """Trim and upper-case a declared type; blank or NULL means VARCHAR."""
    if declared is None or not str(declared).strip():
        return "VARCHAR"
    return str(declared).strip().upper()


def operator_key(word: str | None) -> str | None:
    """The predicate name for a comparison word, or None when it is unknown."""
    if word is None:
        return None
    return OPERATOR_WORDS.get(" ".join(str(word).split()).upper())


@dataclass(frozen=True)
class Field:
    """A column of a view and its declared type."""

    name: str
    dtype: str = "VARCHAR"

    def __post_init__(self) -> None:
        object.__setattr__(self, "dtype", normalize_type(self.dtype))


@dataclass(frozen=True)
class Tolerance:
    """A DAYS or AMOUNT band on one side of a comparison.

    ``side`` is the side whose value must fall in the band around the other
    side's value.  ``lower`` and ``upper`` are signed offsets as text; an offset
    ending in ``%`` is a percentage of the other side's value.  Bounds are
    inclusive and each bound is absolute or percent on its own.
    """

    kind: str
    side: str
    lower: str
    upper: str

    def __post_init__(self) -> None:
        kind = str(self.kind).strip().upper()
        if kind == "DAY":
            kind = "DAYS"
        if kind not in ("DAYS", "AMOUNT"):
            raise RuleError(f"unknown tolerance type {self.kind!r}")
        object.__setattr__(self, "kind", kind)
        if self.side not in (SOURCE, TARGET):
            raise RuleError(f"tolerance side must be source or target, not {self.side!r}")

    @staticmethod
    def signed(sign: str | None, value: str | None) -> str:
        """Combine a catalog sign (``+``, ``-`` or none, meaning plus) with a value."""
        text = "0" if value is None or not str(value).strip() else str(value).strip()
        if text[0] in "+-":
            return text
        return ("-" if sign is not None and str(sign).strip() == "-" else "") + text

    def bound(self, which: str) -> tuple[Decimal, bool]:
        """``(offset, is_percent)`` for the ``lower`` or ``upper`` bound."""
        text = (self.lower if which == "lower" else self.upper).strip()
        percent = text.endswith("%")
        if percent:
            text = text[:-1].strip()
        try:
            value = Decimal(text)
        except InvalidOperation as exc:
            raise RuleError(f"bad tolerance bound {text!r}") from exc
        return value, percent


@dataclass(frozen=True)
class Compare:
    """A source-to-target comparison.

    ``op`` is one of the words in :data:`OPERATOR_WORDS`.  A tolerance replaces
    the operator.  A side flagged ``many`` compares its group total; a formula
    such as ``abs(field)`` wraps the operand after grouping.  ``connector``
    (``AND`` or ``OR``) links this comparison to the next one.
    """

    source: Field
    target: Field
    op: str = "="
    tolerance: Tolerance | None = None
    source_many: bool = False
    target_many: bool = False
    source_formula: str | None = None
    target_formula: str | None = None
    connector: str | None = "AND"

    def many(self, side: str) -> bool:
        return self.source_many if side == SOURCE else self.target_many

    def field_of(self, side: str) -> Field:
        return self.source if side == SOURCE else self.target

    def formula_of(self, side: str) -> str | None:
        return self.source_formula if side == SOURCE else self.target_formula


@dataclass(frozen=True)
class Filter:
    """Keep rows of one side whose column equals, or contains, a literal (lower-cased)."""

    side: str
    field: Field
    op: str
    value: str


@dataclass(frozen=True)
class Rule:
    """One matching rule between a source view and a target view."""

    rule_id: int
    rule_type: str
    compares: tuple[Compare, ...]
    filters: tuple[Filter, ...] = ()
    source_view_id: int = 0
    target_view_id: int = 0
    code: str = ""
    brackets: bool = False

    def __post_init__(self) -> None:
        object.__setattr__(self, "rule_type", str(self.rule_type).strip().upper())
        object.__setattr__(self, "compares", tuple(self.compares))
        object.__setattr__(self, "filters", tuple(self.filters))

    def many_side(self, side: str) -> bool:
        """True when ``side`` is a MANY side under this rule's type."""
        if side == SOURCE:
            return self.rule_type in (MANY_TO_ONE, MANY_TO_MANY)
        return self.rule_type in (ONE_TO_MANY, MANY_TO_MANY)

    def problems(self) -> list[str]:
        """Reasons the rule cannot run, as short problem codes."""
        found: list[str] = []
        if self.rule_type not in RULE_TYPES:
            found.append("bad_rule_type")
        for cmp in self.compares:
            for fld in (cmp.source, cmp.target):
                if fld.dtype not in KNOWN_TYPES:
                    found.append("unknown_type")
            if cmp.tolerance is None and operator_key(cmp.op) is None:
                found.append("unknown_operator")
        for flt in self.filters:
            if flt.field.dtype not in KNOWN_TYPES:
                found.append("unknown_type")
            if flt.value is None:
                found.append("filter_without_value")
        if not self.compares:
            found.append("no_key")
        if self.rule_type in RULE_TYPES:
            for side in (SOURCE, TARGET):
                flagged = sum(c.many(side) for c in self.compares)
                if flagged > 1:
                    found.append("several_measures")
                if self.many_side(side) and not flagged:
                    found.append("missing_measure")
                if not self.many_side(side) and flagged:
                    found.append("measure_on_one_side")
        return sorted(set(found))

    def validate(self) -> "Rule":
        """Raise :class:`RuleError` naming the rule when it cannot run."""
        problems = self.problems()
        if problems:
            raise RuleError(f"rule {self.rule_id} ({self.code}): {', '.join(problems)}")
        return self


@dataclass(frozen=True)
class RunContext:
    """Stamp written on every ledger leg of a run."""

    rule_group_id: int
    user_id: str
    job_reference: str
    run_time: _dt.datetime
    tenant_id: int
    extra: dict = field(default_factory=dict, compare=False)

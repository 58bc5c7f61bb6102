"""Per-side preparation of a rule: projection, literal filters and candidates.

The order is fixed and matters: normalise, filter, then judge uniqueness or
form groups among what is left (a row that is ambiguous now can become
matchable once an earlier rule takes its twin).
"""

from __future__ import annotations

import warnings
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermatch.functions.normalize import literal_as, normalize, normalize_text
from ledgermatch.rules import FILTER_WORDS, SOURCE, Field, Filter, Rule, RuleError

ROW_ID = "_rid"


@dataclass(frozen=True)
class SideLayout:
    """Generated column names for the fields one side of a rule uses.

    Names are per side (``s0``, ``s1``... or ``t0``...), so columns with spaces
    in their names, and names shared by both views, never clash.
    """

    side: str
    fields: tuple[Field, ...]

    @property
    def prefix(self) -> str:
        return "s" if self.side == SOURCE else "t"

    def name(self, fld: Field) -> str:
        return f"{self.prefix}{self.fields.index(fld)}"

    @property
    def id_col(self) -> str:
        return f"{self.prefix}_id"


def side_layout(rule: Rule, side: str) -> SideLayout:
    """Distinct fields the rule reads on ``side``: comparisons first, then filters."""
    seen: list[Field] = []
    for cmp in rule.compares:
        fld = cmp.field_of(side)
        if fld not in seen:
            seen.append(fld)
    for flt in rule.filters:
        if flt.side == side and flt.field not in seen:
            seen.append(flt.field)
    return SideLayout(side, tuple(seen))


def key_fields(rule: Rule, side: str) -> list[Field]:
    """A side's match key: the distinct fields of every comparison not flagged many."""
    keys: list[Field] = []
    for cmp in rule.compares:
        if not cmp.many(side):
            fld = cmp.field_of(side)
            if fld not in keys:
                keys.append(fld)
    return keys


def measure_field(rule: Rule, side: str) -> Field | None:
    """The field flagged many on ``side`` (the summed measure), if any."""
    flagged = [c.field_of(side) for c in rule.compares if c.many(side)]
    return flagged[-1] if flagged else None


def project(df: DataFrame, layout: SideLayout, id_col: str = "row_id") -> DataFrame:
    """Keep the row id and each field the rule names, normalised to its declared type."""
    schema = {f.name: f.dataType for f in df.schema.fields}
    cols: list[Column] = [F.col(id_col).alias(ROW_ID)]
    for fld in layout.fields:
        if fld.name not in schema:
            raise RuleError(f"column {fld.name!r} is not in the {layout.side} view")
        cols.append(normalize(F.col(f"`{fld.name}`"), fld.dtype, schema[fld.name]).alias(layout.name(fld)))
    return df.select(*cols)


def filter_condition(flt: Filter, column: Column) -> Column:
    """``=``/``EQUALS`` or ``CONTAINS`` against a lower-cased literal; other words are ignored."""
    kind = FILTER_WORDS.get(" ".join(str(flt.op).split()).upper()) if flt.op else None
    if kind == "eq":
        return column == literal_as(flt.value, flt.field.dtype)
    if kind == "contains":
        return column.cast("string").contains(F.lit(str(flt.value).lower()))
    warnings.warn(f"filter word {flt.op!r} on {flt.field.name} is not = or CONTAINS and is ignored", stacklevel=2)
    return F.lit(True)


def passes_filters(rule: Rule, layout: SideLayout) -> Column:
    """Whether a projected row passes every literal filter on this side (always AND-ed)."""
    cond = F.lit(True)
    for flt in rule.filters:
        if flt.side == layout.side:
            cond = cond & filter_condition(flt, F.col(layout.name(flt.field)))
    return cond


def keys_present(names: list[str]) -> Column:
    cond = F.lit(True)
    for n in names:
        cond = cond & F.col(n).isNotNull()
    return cond


def distributed(rows: DataFrame) -> DataFrame:
    """``rows`` marked so that a keyed join with them gathers neither side on the driver.

    Views pack into small files, so by file size Spark would take millions of rows for a
    short list and broadcast them.
    """
    return rows.hint("merge")


def unique_rows(df: DataFrame, keys: list[str]) -> DataFrame:
    """ONE side: rows whose fully non-NULL key occurs exactly once; every copy of a repeat drops.

    A partial-then-final aggregation, so a hot key costs one combined row per map task.
    """
    return (
        df.where(keys_present(keys))
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_n"), F.min(ROW_ID).alias(ROW_ID))
        .where(F.col("_n") == 1)
        .drop("_n")
    )


def group_totals(df: DataFrame, keys: list[str], measure: str) -> DataFrame:
    """MANY side: one row per fully non-NULL key held by two or more rows.

    ``_total`` is the exact sum of non-NULL measures, ``_n`` counts every member
    (NULL measures and repeated rows included) and ``_rid`` is the least member id.
    """
    return (
        df.where(keys_present(keys))
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.sum(measure).alias("_total"),
            F.min(ROW_ID).alias(ROW_ID),
        )
        .where(F.col("_n") >= 2)
    )


def repeated_rows(df: DataFrame, keys: list[str]) -> DataFrame:
    """MANY-side members: every row whose fully non-NULL key occurs two or more times.

    The counts come from an aggregation (skew-safe partial counts) joined back
    on the key; a hot key's rows are split by adaptive skew-join handling.
    """
    present = df.where(keys_present(keys))
    repeated = present.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2)
    return present.join(distributed(repeated.select(*keys)), on=keys, how="inner")


def normalized_side(
    df: DataFrame, rule: Rule, side: str, id_col: str = "row_id"
) -> tuple[DataFrame, SideLayout]:
    """Project and filter one side of a rule: the rows its candidates are formed from."""
    layout = side_layout(rule, side)
    rows = project(df, layout, id_col).where(passes_filters(rule, layout))
    return rows, layout


__all__ = [
    "ROW_ID",
    "SideLayout",
    "distributed",
    "group_totals",
    "key_fields",
    "measure_field",
    "normalize_text",
    "normalized_side",
    "passes_filters",
    "project",
    "repeated_rows",
    "side_layout",
    "unique_rows",
]

"""Scalar normalisation of view columns to their declared types.

Every expression here is a built-in Spark expression, so it stays inside
whole-stage code generation.  Junk never raises: a value that does not parse
becomes NULL (the ``invalid_value_rows`` report lists such values).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A plain signed decimal number with at most five decimals, spaces around allowed.
DECIMAL_TEXT = r"^\s*([+-]?(?:\d+\.?\d{0,5}|\.\d{1,5}))\s*$"
# A plain signed decimal number with any number of decimals: sign, whole part, fraction.
NUMBER_TEXT = r"^\s*([+-]?)(\d*)(?:\.\d*)?\s*$"
# A leading ISO date with one- or two-digit month and day.
ISO_DATE_PREFIX = r"^(\d{4}-\d{1,2}-\d{1,2})"
# Plain integer text, used for ledger references.
INTEGER_TEXT = r"^\s*([+-]?\d+)\s*$"

MICROS_PER_DAY = 86_400_000_000


def normalize_text(col: Column) -> Column:
    """Lower-case with full Unicode case mapping; no trimming; NULL stays NULL."""
    return F.lower(col.cast("string"))


def normalize_decimal(col: Column, physical: T.DataType | None = None) -> Column:
    """Exact ``decimal(38,5)``; text must be a plain signed decimal, else NULL."""
    if physical is not None and isinstance(physical, T.NumericType):
        return col.try_cast("decimal(38,5)")
    text = col.cast("string")
    digits = F.regexp_extract(text, DECIMAL_TEXT, 1)
    return F.when(digits != "", digits.try_cast("decimal(38,5)"))


def normalize_integer(col: Column, physical: T.DataType | None = None) -> Column:
    """32-bit int truncated toward zero; junk and out-of-range values give NULL."""
    if physical is not None and isinstance(physical, (T.IntegralType,)):
        return col.try_cast("int")
    if physical is not None and isinstance(physical, T.NumericType):
        return col.try_cast("decimal(38,0)").try_cast("int")
    text = col.cast("string")
    sign = F.regexp_extract(text, NUMBER_TEXT, 1)
    whole = F.regexp_extract(text, NUMBER_TEXT, 2)
    valid = F.regexp_like(text, F.lit(NUMBER_TEXT)) & F.regexp_like(text, F.lit(r"\d"))
    whole = F.when(whole == "", F.lit("0")).otherwise(whole)
    return F.when(valid, F.concat(sign, whole).try_cast("int"))


def normalize_float(col: Column, physical: T.DataType | None = None) -> Column:
    """32-bit float, rounded to nearest; junk gives NULL."""
    return col.try_cast("float")


def utc_date(col: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    days = F.floor(F.unix_micros(col) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def normalize_date(col: Column, physical: T.DataType | None = None) -> Column:
    """Plain date: a timestamp's UTC date, or the date named by a leading ISO prefix."""
    if isinstance(physical, T.DateType):
        return col
    if isinstance(physical, (T.TimestampType,)):
        return utc_date(col)
    if isinstance(physical, T.TimestampNTZType):
        return col.cast("date")
    prefix = F.regexp_extract(col.cast("string"), ISO_DATE_PREFIX, 1)
    return F.when(prefix != "", prefix.try_cast("date"))


def normalize(col: Column, declared: str, physical: T.DataType | None = None) -> Column:
    """Normalise ``col`` to its declared type (VARCHAR, INTEGER/NUMBER, FLOAT, DECIMAL, DATE)."""
    kind = (declared or "VARCHAR").strip().upper()
    if kind == "VARCHAR":
        return normalize_text(col)
    if kind in ("INTEGER", "NUMBER"):
        return normalize_integer(col, physical)
    if kind == "FLOAT":
        return normalize_float(col, physical)
    if kind == "DECIMAL":
        return normalize_decimal(col, physical)
    if kind == "DATE":
        return normalize_date(col, physical)
    raise ValueError(f"unsupported declared type {declared!r}")


def spark_type(declared: str) -> str:
    """The Spark SQL type a declared type normalises to."""
    return {
        "VARCHAR": "string",
        "INTEGER": "int",
        "NUMBER": "int",
        "FLOAT": "float",
        "DECIMAL": "decimal(38,5)",
        "DATE": "date",
    }[(declared or "VARCHAR").strip().upper()]


def literal_as(value: str, declared: str) -> Column:
    """A filter literal, lower-cased and normalised like the column it is compared with."""
    lit = F.lit(str(value).lower())
    return normalize(lit, declared, T.StringType())


def reference_number(col: Column) -> Column:
    """A stored match reference read as a 64-bit integer; anything else gives NULL."""
    text = F.regexp_extract(col.cast("string"), INTEGER_TEXT, 1)
    return F.when(text != "", text.try_cast("bigint"))

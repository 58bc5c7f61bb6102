"""The payments-to-bank-statement rule set, declared in Python.

Source view 301 is ``payments``; target view 302 is ``bank_lines``.  These are
the same rules the catalog tables hold for group 7001 (a test checks that
loading them from the catalog gives the same ledger), so jobs that need only
the two views can run them without reading the catalog.
"""

from __future__ import annotations

from ledgermatch.rules import (
    MANY_TO_MANY,
    MANY_TO_ONE,
    ONE_TO_MANY,
    ONE_TO_ONE,
    SOURCE,
    TARGET,
    Compare,
    Field,
    Filter,
    Rule,
    Tolerance,
)

PAYMENTS_VIEW = 301
BANK_VIEW = 302

# Source (payments) columns and declared types.
PAYER = Field("payer_name", "VARCHAR")
CURRENCY = Field("currency_code", "VARCHAR")
AMOUNT = Field("amount", "DECIMAL")
VALUE_DATE = Field("value_date", "DATE")
MEMO = Field("memo", "VARCHAR")
BATCH = Field("batch_no", "INTEGER")

# Target (bank_lines) columns and declared types.
COUNTERPARTY = Field("counterparty", "VARCHAR")
CCY = Field("ccy", "VARCHAR")
AMT = Field("amt", "DECIMAL")
BOOKING_DATE = Field("booking_date", "DATE")
NARRATIVE = Field("narrative", "VARCHAR")
END_TO_END = Field("end_to_end_ref", "VARCHAR")
FX_RATE = Field("fx_rate", "FLOAT")

SAME_PROVIDER = Compare(PAYER, COUNTERPARTY)
SAME_CURRENCY = Compare(CURRENCY, CCY)
SAME_DATE = Compare(VALUE_DATE, BOOKING_DATE)
SAME_AMOUNT = Compare(AMOUNT, AMT)


def one_to_one(rule_id: int, *compares: Compare, code: str = "", filters=()) -> Rule:
    return Rule(rule_id, ONE_TO_ONE, compares, filters, PAYMENTS_VIEW, BANK_VIEW, code)


EXACT = one_to_one(801, SAME_PROVIDER, SAME_CURRENCY, SAME_DATE, SAME_AMOUNT, code="PAY-BNK-EXACT")
AMOUNT_044 = one_to_one(
    802,
    SAME_PROVIDER,
    SAME_CURRENCY,
    SAME_DATE,
    Compare(AMOUNT, AMT, tolerance=Tolerance("AMOUNT", TARGET, "-0.44", "0.44")),
    code="PAY-BNK-AMT044",
)
DATE_3 = one_to_one(
    803,
    SAME_PROVIDER,
    SAME_CURRENCY,
    SAME_AMOUNT,
    Compare(VALUE_DATE, BOOKING_DATE, tolerance=Tolerance("DAYS", TARGET, "0", "3")),
    code="PAY-BNK-DATE3",
)
PERCENT_2 = one_to_one(
    804,
    SAME_PROVIDER,
    SAME_CURRENCY,
    SAME_DATE,
    Compare(AMOUNT, AMT, tolerance=Tolerance("AMOUNT", TARGET, "-2%", "2%")),
    code="PAY-BNK-PCT2",
)
SPLIT_TARGET = Rule(
    805,
    ONE_TO_MANY,
    (SAME_PROVIDER, SAME_CURRENCY, SAME_DATE, Compare(AMOUNT, AMT, target_many=True)),
    (),
    PAYMENTS_VIEW,
    BANK_VIEW,
    "PAY-BNK-SPLIT-T",
)
SPLIT_SOURCE = Rule(
    806,
    MANY_TO_ONE,
    (SAME_PROVIDER, SAME_CURRENCY, SAME_DATE, Compare(AMOUNT, AMT, source_many=True)),
    (),
    PAYMENTS_VIEW,
    BANK_VIEW,
    "PAY-BNK-SPLIT-S",
)
SPLIT_BOTH = Rule(
    807,
    MANY_TO_MANY,
    (
        SAME_PROVIDER,
        SAME_CURRENCY,
        SAME_DATE,
        Compare(AMOUNT, AMT, source_many=True, target_many=True),
    ),
    (),
    PAYMENTS_VIEW,
    BANK_VIEW,
    "PAY-BNK-SPLIT-B",
)
MEMO_CONTAINS = one_to_one(
    809,
    SAME_PROVIDER,
    Compare(MEMO, NARRATIVE, op="CONTAINS"),
    code="PAY-BNK-MEMO",
    filters=(Filter(TARGET, NARRATIVE, "CONTAINS", "INV-"), Filter(SOURCE, CURRENCY, "=", "EUR")),
)
END_TO_END_OR_AMOUNT = Rule(
    822,
    ONE_TO_ONE,
    (
        SAME_PROVIDER,
        Compare(MEMO, END_TO_END, op="ENDS WITH", connector="OR"),
        SAME_PROVIDER,
        SAME_AMOUNT,
        SAME_DATE,
    ),
    (),
    PAYMENTS_VIEW,
    BANK_VIEW,
    "E2E-OR-AMOUNT",
    brackets=True,
)

# The seven-rule waterfall, in priority order.
WATERFALL = (EXACT, AMOUNT_044, DATE_3, PERCENT_2, SPLIT_TARGET, SPLIT_SOURCE, SPLIT_BOTH)


def single_compare_rule(rule_id: int, *compares: Compare, code: str = "") -> Rule:
    """A one-to-one rule from payments to bank lines with the given comparisons."""
    return one_to_one(rule_id, *compares, code=code)

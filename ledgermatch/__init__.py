"""ledgermatch: rule-driven transaction matching on Spark DataFrames.

Payments (a *source* view) are matched against bank statement lines (a *target*
view) by prioritised rules.  Each rule pairs rows one-to-one, one-to-many,
many-to-one or many-to-many, every match is written to a ledger as numbered
legs, and later rules and runs skip what the ledger already holds.
"""

from ledgermatch.rules import (
    Compare,
    Field,
    Filter,
    Rule,
    RuleError,
    RunContext,
    Tolerance,
)

__all__ = [
    "Compare",
    "Field",
    "Filter",
    "Rule",
    "RuleError",
    "RunContext",
    "Tolerance",
]

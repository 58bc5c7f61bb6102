"""Single-rule matching jobs over ``payments`` (source) and ``bank_lines`` (target).

Pair jobs return every accepted pair of ONE-side candidates (``source_row_id``,
``target_row_id``) without numbering; leg jobs return numbered ledger legs.
All run on an empty ledger, so every row is open.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermatch.jobs.common import payment_views
from ledgermatch.operators.matching import match_pairs, match_rule
from ledgermatch.plans import payment_rules as pr
from ledgermatch.rules import SOURCE, TARGET, Compare, Rule, Tolerance

LEGS = ["original_row_id", "target_row_id", "recon_reference"]


def rule_pairs(spark: SparkSession, data_dir: str, rule: Rule) -> DataFrame:
    """Accepted candidate pairs of a one-to-one rule, as source and target row ids."""
    views = payment_views(spark, data_dir)
    pairs, _, _ = match_pairs(rule, views[rule.source_view_id], views[rule.target_view_id])
    return pairs.select(F.col("s_id").alias("source_row_id"), F.col("t_id").alias("target_row_id"))


def rule_legs(spark: SparkSession, data_dir: str, rule: Rule, start: int = 0) -> DataFrame:
    """Numbered legs of one rule on an empty ledger."""
    views = payment_views(spark, data_dir)
    result = match_rule(rule, views[rule.source_view_id], views[rule.target_view_id], start)
    return result.legs.select(*LEGS)


def _amount_rule(rule_id: int, op: str) -> Rule:
    """Equal provider, currency and date; amounts related by ``op``."""
    return pr.single_compare_rule(
        rule_id, pr.SAME_PROVIDER, pr.SAME_CURRENCY, pr.SAME_DATE, Compare(pr.AMOUNT, pr.AMT, op=op)
    )


def _text_rule(rule_id: int, target_field, op: str) -> Rule:
    """Equal provider; memo related to a bank text column by ``op``."""
    return pr.single_compare_rule(rule_id, pr.SAME_PROVIDER, Compare(pr.MEMO, target_field, op=op))


def _band_rule(rule_id: int, fld: str, side: str, lower: str, upper: str) -> Rule:
    if fld == "date":
        band = Compare(pr.VALUE_DATE, pr.BOOKING_DATE, tolerance=Tolerance("DAYS", side, lower, upper))
        return pr.single_compare_rule(rule_id, pr.SAME_PROVIDER, pr.SAME_CURRENCY, pr.SAME_AMOUNT, band)
    band = Compare(pr.AMOUNT, pr.AMT, tolerance=Tolerance("AMOUNT", side, lower, upper))
    return pr.single_compare_rule(rule_id, pr.SAME_PROVIDER, pr.SAME_CURRENCY, pr.SAME_DATE, band)


# Matching legs --------------------------------------------------------------------------


def match_one_to_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact 1:1 rule: unique payments equal to unique bank lines on provider, currency, date, amount."""
    return rule_legs(spark, data_dir, pr.EXACT)


def match_one_to_many(spark: SparkSession, data_dir: str) -> DataFrame:
    """A unique payment against a same-day group of bank lines whose amounts sum to it."""
    return rule_legs(spark, data_dir, pr.SPLIT_TARGET)


def match_many_to_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """A same-day group of payments whose amounts sum to one unique bank line."""
    return rule_legs(spark, data_dir, pr.SPLIT_SOURCE)


def match_many_to_many(spark: SparkSession, data_dir: str) -> DataFrame:
    """Same-day payment groups against same-day bank-line groups with equal totals."""
    return rule_legs(spark, data_dir, pr.SPLIT_BOTH)


def expand_group_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every bank line of a matched one-to-many target group, with the match reference."""
    legs = rule_legs(spark, data_dir, pr.SPLIT_TARGET)
    return legs.where(F.col("target_row_id").isNotNull()).select("target_row_id", "recon_reference")


# Matching pairs -------------------------------------------------------------------------


def match_equals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs equal on provider, currency, date and amount."""
    return rule_pairs(spark, data_dir, pr.EXACT)


def match_less(spark: SparkSession, data_dir: str) -> DataFrame:
    """Same provider, currency and date; source amount below the target amount."""
    return rule_pairs(spark, data_dir, _amount_rule(811, "<"))


def match_less_equal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Same provider, currency and date; source amount at most the target amount."""
    return rule_pairs(spark, data_dir, _amount_rule(812, "LESS THAN OR EQUAL"))


def match_greater(spark: SparkSession, data_dir: str) -> DataFrame:
    """Same provider, currency and date; source amount above the target amount."""
    return rule_pairs(spark, data_dir, _amount_rule(813, ">"))


def match_greater_equal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Same provider, currency and date; source amount at least the target amount."""
    return rule_pairs(spark, data_dir, _amount_rule(814, "GREATER THAN EQUAL"))


def match_not_equals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Same provider, currency and date; amounts differ."""
    return rule_pairs(spark, data_dir, _amount_rule(815, "!="))


def match_contains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Same provider; the payment memo contains the bank narrative (LIKE wildcards apply)."""
    return rule_pairs(spark, data_dir, _text_rule(816, pr.NARRATIVE, "CONTAINS"))


def match_begins_with(spark: SparkSession, data_dir: str) -> DataFrame:
    """Same provider; the payment memo begins with the bank narrative."""
    return rule_pairs(spark, data_dir, _text_rule(817, pr.NARRATIVE, "BEGINS WITH"))


def match_ends_with(spark: SparkSession, data_dir: str) -> DataFrame:
    """Same provider; the payment memo ends with the bank end-to-end reference."""
    return rule_pairs(spark, data_dir, _text_rule(818, pr.END_TO_END, "ENDS WITH"))


def match_formula(spark: SparkSession, data_dir: str) -> DataFrame:
    """Same provider and currency; amounts equal in absolute value (uniqueness on signed amounts)."""
    rule = pr.single_compare_rule(
        821,
        pr.SAME_PROVIDER,
        pr.SAME_CURRENCY,
        Compare(pr.AMOUNT, pr.AMT, source_formula="abs(field)", target_formula="ABS(field)"),
    )
    return rule_pairs(spark, data_dir, rule)


def tolerance_days_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source date 0 to 3 days before the target date; provider, currency, amount equal."""
    return rule_pairs(spark, data_dir, _band_rule(841, "date", SOURCE, "-3", "0"))


def tolerance_days_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target date 0 to 3 days after the source date; provider, currency, amount equal."""
    return rule_pairs(spark, data_dir, _band_rule(842, "date", TARGET, "0", "3"))


def tolerance_amount_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source amount 0.44 below to equal the target; provider, currency, date equal."""
    return rule_pairs(spark, data_dir, _band_rule(843, "amount", SOURCE, "-0.44", "0"))


def tolerance_amount_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target amount within 0.44 of the source; provider, currency, date equal."""
    return rule_pairs(spark, data_dir, _band_rule(844, "amount", TARGET, "-0.44", "0.44"))


def tolerance_percent_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source amount 0% to 2% above the target; provider, currency, date equal."""
    return rule_pairs(spark, data_dir, _band_rule(845, "amount", SOURCE, "0%", "2%"))


def tolerance_percent_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target amount within 2% of the source; provider, currency, date equal."""
    return rule_pairs(spark, data_dir, _band_rule(846, "amount", TARGET, "-2%", "2%"))


def match_and_or(spark: SparkSession, data_dir: str) -> DataFrame:
    """Provider and currency with equal amounts, OR provider and currency with equal dates."""
    rule = pr.single_compare_rule(
        847,
        pr.SAME_PROVIDER,
        pr.SAME_CURRENCY,
        Compare(pr.AMOUNT, pr.AMT, connector="OR"),
        pr.SAME_PROVIDER,
        pr.SAME_CURRENCY,
        pr.SAME_DATE,
    )
    return rule_pairs(spark, data_dir, rule)


def match_without_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ignore names: equal currency, target amount within 0.44, target date 0 to 3 days later."""
    rule = pr.single_compare_rule(
        848,
        pr.SAME_CURRENCY,
        Compare(pr.AMOUNT, pr.AMT, tolerance=Tolerance("AMOUNT", TARGET, "-0.44", "0.44")),
        Compare(pr.VALUE_DATE, pr.BOOKING_DATE, tolerance=Tolerance("DAYS", TARGET, "0", "3")),
    )
    return rule_pairs(spark, data_dir, rule)


def match_or_reference_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule 822: provider and end-to-end reference, OR provider, amount and date."""
    return rule_pairs(spark, data_dir, pr.END_TO_END_OR_AMOUNT)

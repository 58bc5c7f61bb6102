"""Running one rule: candidates, the keyed join, numbering and group expansion.

For each side the rule's fields are normalised and filtered; a ONE side keeps
rows with a unique key, a MANY side is reduced to group totals.  Candidates are
joined once per OR branch of the rule's predicate (later branches exclude pairs
an earlier branch found, so the union needs no de-duplication).  Within a
branch, equalities are join keys and tolerance bands become bucket keys, so no
keyed, band or OR-of-keyed rule runs as a Cartesian product.  Matches are
numbered gap-free, and MANY groups are expanded back to their member rows.
"""

from __future__ import annotations

import warnings
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermatch.functions.grams import has_literal_gram, literal_grams, text_grams
from ledgermatch.functions.predicates import Term, apply_formula, compile_term, or_branches
from ledgermatch.operators.numbering import materialize, number_rows
from ledgermatch.operators.prepare import (
    ROW_ID,
    SideLayout,
    distributed,
    group_totals,
    key_fields,
    keys_present,
    measure_field,
    normalized_side,
    unique_rows,
)
from ledgermatch.operators.slices import BROADCAST_KEYS, slice_hot_keys
from ledgermatch.rules import (
    MANY_TO_MANY,
    MANY_TO_ONE,
    SOURCE,
    TARGET,
    Rule,
    operator_key,
)


@dataclass
class SidePlan:
    """One side of a rule after preparation."""

    side: str
    layout: SideLayout
    rows: DataFrame  # filtered, normalised rows: _rid plus layout columns
    keys: list[str]  # key column names
    many: bool
    candidates: DataFrame  # id column, keys, totals (MANY) and operands


@dataclass
class RuleMatches:
    """Numbered matches of one rule and the legs they produce."""

    matches: DataFrame  # s_id, t_id, recon_reference (+ group keys)
    legs: DataFrame  # original_row_id, target_row_id, recon_reference
    count: int  # number of matches
    source: SidePlan
    target: SidePlan
    rule: Rule


def _operand_name(side: str, index: int) -> str:
    return f"{'s' if side == SOURCE else 't'}_op{index}"


def prepare_side(rule: Rule, df: DataFrame, side: str, id_col: str = "row_id") -> SidePlan:
    """Normalise and filter one side, then form its ONE or MANY candidates with operands."""
    rows, layout = normalized_side(df, rule, side, id_col)
    keys = [layout.name(f) for f in key_fields(rule, side)]
    many = rule.many_side(side)
    if many:
        measure = measure_field(rule, side)
        cand = group_totals(rows, keys, layout.name(measure))
        cand = cand.withColumnRenamed("_total", f"{layout.prefix}_total").withColumnRenamed(
            "_n", f"{layout.prefix}_n"
        )
    else:
        cand = unique_rows(rows, keys)
    cand = cand.withColumnRenamed(ROW_ID, layout.id_col)
    operands = []
    for i, cmp in enumerate(rule.compares):
        base = f"{layout.prefix}_total" if cmp.many(side) else layout.name(cmp.field_of(side))
        operands.append(apply_formula(cmp.formula_of(side), base).alias(_operand_name(side, i)))
    cand = cand.select("*", *operands)
    return SidePlan(side, layout, rows, keys, many, cand)


LIKE_KINDS = ("contains", "begins", "ends")


def _is_like(term: Term) -> bool:
    return term.kind == "residual" and term.compare.tolerance is None and operator_key(term.compare.op) in LIKE_KINDS


def _spread(s: DataFrame, t: DataFrame, eq_pairs: list[tuple[str, str]]) -> tuple[DataFrame, DataFrame]:
    """Split hot keys of both sides; the slice numbers are dropped after the join like bucket keys."""
    s_keys, t_keys = [a for a, _ in eq_pairs], [b for _, b in eq_pairs]
    return slice_hot_keys(s, t, s_keys, t_keys, "s_id", ("s_bk_slice", "t_bk_slice"))


SAMPLED_TEXTS = 4_000  # source texts that tell common grams from rare ones
COMMON_GRAMS = 50_000
FILTER_BITS = 1 << 21


def _common_grams(texts: DataFrame, grams: Column) -> DataFrame:
    """The most frequent grams of a sample of texts: ``_gram`` and ``_f``, a list of bounded length."""
    share = min(1.0, SAMPLED_TEXTS / max(texts.count(), 1))
    counts = texts.sample(share, 0).select(F.explode(grams).alias("_gram")).groupBy("_gram").agg(F.count(F.lit(1)).alias("_f"))
    return counts.orderBy(F.desc("_f"), "_gram").limit(COMMON_GRAMS)


def _may_hold(values: DataFrame, column: str) -> Column:
    """A condition that ``column`` meets for every value in ``values`` and for few others: a bit map of fixed size."""
    place = F.pmod(F.xxhash64(column), F.lit(FILTER_BITS))
    word = F.shiftright(place, 6).cast("int")
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.pmod(place, F.lit(64)).cast("int"))
    words = [0] * (FILTER_BITS // 64)
    for at, bits in values.groupBy(word.alias("at")).agg(F.bit_or(bit)).collect():
        words[at] = bits
    table = F.from_json(F.lit(str(words)), "array<bigint>")
    return F.get(table, word).bitwiseAND(bit) != 0


def _gram_join(s: DataFrame, t: DataFrame, cond: Column, like: Term, eq_pairs: list[tuple[str, str]]) -> DataFrame:
    """Join for a branch whose only non-equality key is a LIKE: exact q-gram blocking.

    Each target keeps one literal q-gram, the rarest in a sample of source texts, and
    meets only the source rows holding that gram under the same equality keys.  Any gram
    finds every match, so the sample decides the speed only.  Of the source's grams only
    those that some target keeps are shuffled; texts join the surviving pairs once per
    side, where the full predicate is tested.  Targets without a literal run of q
    characters fall back to the plain keyed join.
    """
    s_keys = [a for a, _ in eq_pairs]
    grams = text_grams(F.col(like.source_operand).cast("string"))
    common = _common_grams(s, grams)
    t_grams = t.select(
        "t_id",
        *[F.col(b).alias(a) for a, b in eq_pairs],
        F.explode(literal_grams(F.col(like.target_operand).cast("string"))).alias("_gram"),
    )
    rarest = F.min(F.struct(F.coalesce(F.col("_f"), F.lit(0)).alias("_f"), "_gram"))["_gram"].alias("_gram")
    chosen = materialize(t_grams.join(F.broadcast(common), "_gram", "left").groupBy("t_id", *s_keys).agg(rarest))
    s_grams = s.select("s_id", *s_keys, F.explode(grams).alias("_gram")).where(_may_hold(chosen, "_gram"))
    pairs = s_grams.join(distributed(chosen), [*s_keys, "_gram"]).select("s_id", "t_id")
    blocked = pairs.join(distributed(s), "s_id").join(distributed(t), "t_id").where(cond)
    rest = t.where(~has_literal_gram(F.col(like.target_operand).cast("string")))
    if rest.isEmpty():
        return blocked  # the plain join would count and shuffle every source row for nothing
    if eq_pairs:
        s, rest = _spread(s, rest, eq_pairs)
        cond = cond & (F.col("s_bk_slice") == F.col("t_bk_slice"))
        rest = distributed(rest)
    return blocked.unionByName(s.join(rest, cond, "inner").drop("s_bk_slice", "t_bk_slice"))


def _branch_join(source: DataFrame, target: DataFrame, terms: list[Term], earlier: list[Column], spread: bool) -> DataFrame:
    """Join candidates for one AND branch; exclude pairs an earlier branch already matched.

    ``spread`` splits keys that many candidates of both sides may share.
    """
    cond: Column | None = None

    def add(c: Column) -> None:
        nonlocal cond
        cond = c if cond is None else cond & c

    keyed = False
    banded = False
    eq_pairs: list[tuple[str, str]] = []
    s, t = source, target
    for term in terms:
        if term.kind == "eq":
            add(F.col(term.source_operand) == F.col(term.target_operand))
            eq_pairs.append((term.source_operand, term.target_operand))
            keyed = True
        elif term.kind == "band":
            free_bucket, anchor_buckets = term.bucket_columns()
            s_name, t_name = f"s_bk{term.index}", f"t_bk{term.index}"
            if term.free_side() == SOURCE:
                s = s.withColumn(s_name, free_bucket)
                t = t.withColumn(t_name, anchor_buckets)
            else:
                t = t.withColumn(t_name, free_bucket)
                s = s.withColumn(s_name, anchor_buckets)
            add(F.col(s_name) == F.col(t_name))
            add(term.predicate)
            keyed = banded = True
        else:
            add(term.predicate)
    for prior in earlier:
        add(~F.coalesce(prior, F.lit(False)))
    likes = [term for term in terms if _is_like(term)]
    if likes and not banded:
        joined = _gram_join(s, t, cond, likes[0], eq_pairs)
    else:
        if not keyed:
            warnings.warn("rule branch has no equality or band: its candidates join as all pairs", stacklevel=3)
        elif spread and not banded:
            s, t = _spread(s, t, eq_pairs)
            add(F.col("s_bk_slice") == F.col("t_bk_slice"))
        joined = s.join(distributed(t) if keyed else t, on=cond if cond is not None else F.lit(True), how="inner")
    drop = [c for c in joined.columns if c.startswith(("s_bk", "t_bk"))]
    return joined.drop(*drop)


def candidate_pairs(rule: Rule, source: SidePlan, target: SidePlan) -> DataFrame:
    """Every candidate pair the rule's predicate accepts (union over its OR branches)."""
    terms = [
        compile_term(i, cmp, _operand_name(SOURCE, i), _operand_name(TARGET, i))
        for i, cmp in enumerate(rule.compares)
    ]
    branches = or_branches(rule.compares)
    if rule.brackets and len(branches) > 1:
        warnings.warn(
            f"rule {rule.rule_id}: brackets are ignored; AND binds tighter than OR", stacklevel=2
        )
    s_cand, t_cand = source.candidates, target.candidates
    # equalities alone make a candidate's whole key, which at most one candidate a side has
    several = len(branches) > 1 or any(t.kind == "residual" for t in terms)
    if several:
        # Several joins read the candidates, each pruning different columns, so Spark would
        # recompute them (scan, anti-join, aggregation) once per reader: materialise them once.
        s_cand, t_cand = materialize(s_cand), materialize(t_cand)
    result: DataFrame | None = None
    earlier: list[Column] = []
    for branch in branches:
        branch_terms = [terms[i] for i in branch]
        part = _branch_join(s_cand, t_cand, branch_terms, earlier, several)
        result = part if result is None else result.unionByName(part)
        whole = branch_terms[0].predicate
        for term in branch_terms[1:]:
            whole = whole & term.predicate
        earlier.append(whole)
    return result


def numbering_order(rule: Rule) -> list[str]:
    """Total order of matches: by source id (1:1, 1:N), target id (N:1), target total (N:M)."""
    if rule.rule_type == MANY_TO_MANY:
        return ["t_total", "s_id", "t_id"]
    if rule.rule_type == MANY_TO_ONE:
        return ["t_id", "s_id"]
    return ["s_id", "t_id"]


def _leg_rows(plan: SidePlan, numbered: DataFrame, count: int) -> DataFrame:
    """Row id and reference of every member of a matched candidate on one side.

    Few matched groups are sent to the members, which then needn't be shuffled.
    """
    if not plan.many:
        return numbered.select(F.col(plan.layout.id_col).alias("row_id"), "recon_reference")
    groups = numbered.select(*plan.keys, "recon_reference")
    members = plan.rows.where(keys_present(plan.keys)).select(ROW_ID, *plan.keys)
    groups = F.broadcast(groups) if count <= BROADCAST_KEYS else distributed(groups)
    return members.join(groups, on=plan.keys, how="inner").select(
        F.col(ROW_ID).alias("row_id"), "recon_reference"
    )


def expand_legs(source: SidePlan, target: SidePlan, numbered: DataFrame, count: int) -> DataFrame:
    """Source and target legs of ``count`` matches: one row per matched member per match."""
    s_legs = _leg_rows(source, numbered, count).select(
        F.col("row_id").alias("original_row_id"),
        F.lit(None).cast("bigint").alias("target_row_id"),
        "recon_reference",
    )
    t_legs = _leg_rows(target, numbered, count).select(
        F.lit(None).cast("bigint").alias("original_row_id"),
        F.col("row_id").alias("target_row_id"),
        "recon_reference",
    )
    return s_legs.unionByName(t_legs)


def match_pairs(
    rule: Rule,
    source_df: DataFrame,
    target_df: DataFrame,
    source_id: str = "row_id",
    target_id: str = "row_id",
) -> tuple[DataFrame, SidePlan, SidePlan]:
    """Candidate pairs of a rule without numbering: ``s_id``, ``t_id`` plus keys and totals."""
    rule.validate()
    source = prepare_side(rule, source_df, SOURCE, source_id)
    target = prepare_side(rule, target_df, TARGET, target_id)
    return candidate_pairs(rule, source, target), source, target


def match_rule(
    rule: Rule,
    source_df: DataFrame,
    target_df: DataFrame,
    start: int = 0,
    source_id: str = "row_id",
    target_id: str = "row_id",
) -> RuleMatches:
    """Run one rule over open source and target rows; references continue after ``start``."""
    pairs, source, target = match_pairs(rule, source_df, target_df, source_id, target_id)
    keep = ["s_id", "t_id"]
    if source.many:
        keep += source.keys + ["s_total", "s_n"]
    if target.many:
        keep += target.keys + ["t_total", "t_n"]
    pairs = pairs.select(*dict.fromkeys(keep))
    numbered, count = number_rows(pairs, numbering_order(rule), start)
    legs = expand_legs(source, target, numbered, count)
    return RuleMatches(numbered, legs, count, source, target, rule)

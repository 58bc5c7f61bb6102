"""Secrets in texts, with credentials that are spread over several parts.

Patterns for assignments, access keys and hexadecimal strings give the certain
findings.  Weaker candidates are reported only where they complete a credential: a
user name or an opaque string close to its counterpart, an endpoint close to both.
Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermatch.llm.texts import let
from ledgermatch.operators.numbering import materialize

# Certain findings: kind, pattern, the group whose length counts, and its least length.
CERTAIN = (
    (
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]+", 0, 24),
)
# A text without these has no certain finding of the kind.
HINTS = {
    "assign": r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]""",
    "access": r"AKIA[A-Z0-9]{16}",
    "hex": r"[0-9a-f]{24}",
}
# Weak parts of a credential.
WEAK = (
    (
        "identifier",
        r"""(?i:user(?:_?name)?|login|account|client_?id|access_?key_?id)["']?\x20*[:=]\x20*["']?([A-Za-z0-9@._-]+)""",
        1,
        3,
    ),
    ("opaque", r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])(?=[a-z0-9+/_-]*+[A-Z])[A-Za-z0-9+/_-]{20,}", 0, 20),
    ("endpoint", r"(?i:https?|jdbc:[a-z]+|s3)://[^\s\x22'<>]+|(?<![0-9.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9.])", 0, 7),
)
ROLES = {"identifier": "who", "access": "who", "assign": "key", "hex": "key", "opaque": "key", "endpoint": "where"}
STEPS = 1000
STRETCH = 1 << 14
ORDER = [k for k, *_ in (*CERTAIN, *WEAK)]


def spans(text: Column, kind: str, pattern: str, group: int, least: int) -> Column:
    """Leftmost non-overlapping matches as ``(start, rank, end)`` in code points; short ones are dropped afterwards.

    The pieces between matches and the matches themselves alternate, so running
    lengths give every position.  They are added up in blocks of ``STEPS`` matches, as a
    list is copied for each span that it gets.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    counted = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else found
    steps = F.arrays_zip(
        F.transform(F.split(text, pattern, -1), lambda gap: F.length(gap)).alias("gap"),
        F.transform(found, lambda m: F.length(m)).alias("width"),
        F.transform(counted, lambda m: F.length(m) >= least).alias("long"),
    )
    span = "array<struct<start:int,rank:int,end:int>>"

    def step(state: Column, s: Column) -> Column:
        start = state["at"] + s["gap"]
        end = start + F.coalesce(s["width"], F.lit(0))
        this = F.struct(start.alias("start"), F.lit(ORDER.index(kind)).alias("rank"), end.alias("end"))
        grown = F.when(s["long"], F.array_append(state["spans"], this)).otherwise(state["spans"])
        return F.struct(end.alias("at"), grown.cast(span).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(span).alias("spans"))

    def in_blocks(s: Column) -> Column:
        block = lambda b: F.aggregate(F.slice(s, b * STEPS + 1, F.lit(STEPS)), start, step)
        return F.transform(F.sequence(F.lit(0), F.floor((F.size(s) - 1) / STEPS).cast("int")), block)

    def shifted(blocks: Column) -> Column:
        ends = F.aggregate(blocks, F.array(F.lit(0)), lambda ends, b: F.array_append(ends, F.element_at(ends, -1) + b["at"]))
        move = lambda s, by: F.struct((s["start"] + by).alias("start"), s["rank"].alias("rank"), (s["end"] + by).alias("end"))
        return let(ends, lambda e: F.flatten(F.transform(blocks, lambda b, i: F.transform(b["spans"], lambda s: move(s, F.get(e, i))))))

    return let(let(steps, in_blocks), shifted)


def uncovered(weak: Column, certain: Column, length: Column) -> Column:
    """The weak spans that overlap no certain one, compared within stretches of ``STRETCH`` characters."""

    def in_stretch(n: Column) -> Column:
        own = F.filter(weak, lambda s: F.floor(s["start"] / STRETCH) == n)

        def alone(own: Column) -> Column:
            last = F.array_max(F.transform(own, lambda s: s["end"]))
            near = F.filter(certain, lambda c: (c["end"] > n * STRETCH) & (c["start"] < last))
            return let(near, lambda near: F.filter(own, lambda s: ~F.exists(near, lambda c: (c["start"] < s["end"]) & (s["start"] < c["end"]))))

        return let(own, alone)

    stretches = F.sequence(F.lit(0), F.floor(length / STRETCH).cast("int"))
    return F.when(F.size(weak) > 0, F.flatten(F.transform(stretches, in_stretch))).otherwise(weak)


def _where(condition: Column, value: Column) -> Column:
    return F.when(condition, value).otherwise(F.array().cast("array<struct<start:int,rank:int,end:int>>"))


def listed(found: Column) -> Column:
    """``kind:start:end`` of all spans by start, then kind, comma-joined."""
    names = F.array(*[F.lit(k) for k in ORDER])
    return F.array_join(
        F.transform(F.array_sort(found), lambda s: F.concat_ws(":", F.get(names, s["rank"]), s["start"], s["end"])), ","
    )


def link_parts(found: DataFrame, scope: int) -> DataFrame:
    """Weak parts of credentials: ``doc_id``, ``text_hash``, ``linked``.

    An identifier and a key within ``scope`` characters make a credential; an endpoint
    belongs to it if both lie within ``scope`` characters of the endpoint.

    An interval join by bins as wide as the scope.  Each role's parts are reduced to
    their first and last start per bin before the join: that decides nearness exactly,
    and a text with many parts never meets itself pairwise.
    """
    role = F.get(F.array(*[F.lit(ROLES[k]) for k in ORDER]), F.col("part.rank"))
    parts = (
        found.where("exists(weak, s -> true)")
        .select("doc_id", "text_hash", F.explode(F.concat("certain", "weak")).alias("part"))
        .select("doc_id", "text_hash", "part", role.alias("role"), F.expr(f"part.start div {scope}").alias("bin"))
    )
    reach = (
        parts.where("role != 'where'")
        .groupBy("doc_id", "text_hash", "role", "bin")
        .agg(F.min("part.start").alias("first"), F.max("part.start").alias("last"))
        .select("doc_id", "text_hash", F.col("role").alias("other"), "first", "last", F.explode(F.expr("sequence(bin - 1, bin + 1)")).alias("bin"))
    )
    weak = parts.where(F.col("part.rank") >= len(CERTAIN)).distinct().alias("p")
    near = (
        (F.col("p.text_hash") == F.col("r.text_hash"))
        & F.col("p.doc_id").eqNullSafe(F.col("r.doc_id"))
        & (F.col("p.bin") == F.col("r.bin"))
        & (F.col("role") != F.col("other"))
        & (F.col("first") <= F.col("part.start") + scope)
        & (F.col("last") >= F.col("part.start") - scope)
    )
    complete = (
        weak.join(reach.alias("r"), near)
        .groupBy("p.doc_id", "p.text_hash", "part", "role")
        .agg(F.min("other").alias("one"), F.max("other").alias("two"))
        .where("role != 'where' OR one != two")
    )
    return complete.groupBy("doc_id", "text_hash").agg(F.collect_list("part").alias("linked"))


def find_secrets(documents: DataFrame, scope: int = 200) -> DataFrame:
    """Secrets of every text: counts per certain kind, a digest of their places, and all spans.

    Reads ``doc_id`` and ``text``; null texts count as empty and have no spans.
    Returns ``doc_id``, ``n_assign``, ``n_access``, ``n_hex``, ``base_sha256`` and
    ``spans``.  Places are code points, the end exclusive.  Rows that repeat both id
    and text have equal results.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    certain = {k: _where(text.rlike(HINTS[k]), spans(text, k, p, g, n)) for k, p, g, n in CERTAIN}
    read = documents.select("doc_id", F.xxhash64(text).alias("text_hash"), text.alias("text"), *[c.alias(k) for k, c in certain.items()])
    weak = F.concat(*[_where(F.col("text").rlike(p), spans(F.col("text"), k, p, g, n)) for k, p, g, n in WEAK])
    found = (
        read.withColumn("certain", F.concat(*certain))
        .withColumn("weak", weak)
        .withColumn("weak", uncovered(F.col("weak"), F.col("certain"), F.length("text")))
        .drop("text")
    )
    found = materialize(found)
    linked = link_parts(found, scope).select(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash"), "linked")
    joined = found.join(linked, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash")), "left")
    return joined.select(
        "doc_id",
        *[F.size(k).cast("long").alias(f"n_{k}") for k in certain],
        F.sha2(listed(F.col("certain")).cast("binary"), 256).alias("base_sha256"),
        listed(F.concat("certain", F.coalesce("linked", F.array().cast("array<struct<start:int,rank:int,end:int>>")))).alias("spans"),
    )

"""Connected components of a distributed link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermatch.llm.texts import splittable
from ledgermatch.operators.numbering import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node of every linked node: ``(node, component)``.

    ``links`` has two long columns ``a`` and ``b``; null ends and self-links are
    ignored.  Alternates large-star and small-star steps (Kiveris et al., 2014),
    which need a logarithmic number of rounds for any shape of group.  Links stay
    distributed; the driver sees one count and one checksum per round.
    """
    edges = materialize(
        links.where("a != b").select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct()
    )
    state = _fingerprint(edges)
    while True:
        edges = materialize(_small_star(_large_star(edges)))
        last, state = state, _fingerprint(edges)
        if state == last:
            break
    roots = edges.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()
    return edges.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(roots)


def _fingerprint(edges: DataFrame) -> tuple:
    """Count and order-free checksum of the links; both stay the same once every group is a star."""
    checksum = F.bit_xor(F.xxhash64("hi", "lo"))
    return tuple(edges.agg(F.count(F.lit(1)), checksum).first())


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node next to it."""
    both = edges.select(F.col("hi").alias("u"), F.col("lo").alias("v")).union(edges.select("lo", "hi"))
    lowest = splittable(both.groupBy("u").agg(F.min("v").alias("m")))
    return (
        both.join(lowest, "u")
        .where("v > u")
        .select(F.col("v").alias("hi"), F.least("m", "u").alias("lo"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    lowest = splittable(edges.groupBy("hi").agg(F.min("lo").alias("m")))
    near = edges.join(lowest, "hi")
    moved = near.where("lo != m").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
    return moved.union(near.select("hi", F.col("m").alias("lo"))).distinct()

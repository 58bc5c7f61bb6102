"""Mix sources to target weights by cube-method balanced sampling (Deville and Tille, 2004).

Each source is taken at one rate: whole copies plus a fraction.  The fraction is each
document's chance of one more copy.  A flight moves these chances through the null
space of the constraints - document count and word total - until all but two are 0 or
1; buckets of bounded size fly in parallel, and what they leave open flies again.
"""

from __future__ import annotations

import math
import random
from collections.abc import Sequence
from itertools import islice, product

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermatch.llm.texts import keyed
from ledgermatch.operators.numbering import materialize, number_rows

BUCKET_ROWS = 4096
NEAR = 1e-9
FLOWN = "doc_id long, size long, source_size long, target double, copies long, chance double, source_no long, bucket long, buckets long"


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Word target per source: ``source``, ``source_no``, ``rows``, ``source_size``, ``target``.

    Sources by code point, null last, take the weights in turn.  Targets share
    ``share`` times all words by weight; none exceeds ``most`` times its source, and
    what is cut off is shared again among the others.
    """
    totals = sizes.groupBy("source").agg(F.count(F.lit(1)).alias("rows"), F.sum("size").alias("source_size"))
    numbered, _ = number_rows(totals, [F.col("source").asc_nulls_last()], start=-1, out="source_no")
    turn = F.array(*[F.lit(float(w)) for w in weights])
    numbered = numbered.withColumn("weight", F.get(turn, (F.col("source_no") % len(weights)).cast("int")))
    words = numbered.agg(F.sum("source_size")).first()[0] or 0
    cap, level = F.col("source_size") * most, 0.0
    while True:  # the level only rises, so each round fills more sources or is the last
        full = F.col("weight") * level > cap
        filled, open_weight = numbered.agg(
            F.sum(F.when(full, cap).otherwise(0.0)), F.sum(F.when(full, 0.0).otherwise(F.col("weight")))
        ).first()
        risen = (share * words - filled) / open_weight if open_weight else level
        if risen <= level * (1 + 1e-12):
            break
        level = risen
    return numbered.withColumn("target", F.least(F.col("weight") * level, cap)).drop("weight")


def fly(sizes: list[int], chances: list[float], rng: random.Random) -> list[int]:
    """Move chances to 0 or 1 in place, with their sum and their expected words unchanged; returns the two at most left open."""
    window: list[int] = []
    waiting = iter([i for i, c in enumerate(chances) if NEAR < c < 1 - NEAR])
    while True:
        window += islice(waiting, 3 - len(window))
        s = [sizes[i] for i in window]
        if len(window) == 3:
            move = [s[1] - s[2], s[2] - s[0], s[0] - s[1]]
            if not any(move):
                move = [1, -1, 0]
        elif len(window) == 2 and s[0] == s[1]:
            move = [1, -1]
        else:
            return window
        up, down = (
            min(((1 - chances[i]) if m * sign > 0 else chances[i]) / abs(m) for i, m in zip(window, move) if m)
            for sign in (1, -1)
        )
        step = up if rng.random() * (up + down) < down else -down
        for i, m in zip(window, move):
            chances[i] += step * m
        for i in [i for i in window if not NEAR < chances[i] < 1 - NEAR]:
            chances[i] = float(round(chances[i]))
            window.remove(i)


def land(sizes: list[int], chances: list[float], still_open: list[int]) -> None:
    """Settle the last open chances so that the words taken come nearest to the expected ones.

    One settled document may change sides if that brings them nearer still.
    """
    expected = sum(sizes[i] * chances[i] for i in still_open)
    outcomes = product((0.0, 1.0), repeat=len(still_open))
    best = min(outcomes, key=lambda o: abs(sum(sizes[i] * x for i, x in zip(still_open, o)) - expected))
    for i, x in zip(still_open, best):
        chances[i] = x
    excess = sum(sizes[i] * x for i, x in zip(still_open, best)) - expected
    side = float(excess > 0)
    swap = min((i for i, c in enumerate(chances) if c == side), key=lambda i: abs(sizes[i] - abs(excess)), default=None)
    if swap is not None and abs(sizes[swap] - abs(excess)) < abs(excess):
        chances[swap] = 1 - side


def fly_bucket(table: pa.Table) -> pa.Table:
    """One bucket's flight, long documents first, so that short ones are left to balance with."""
    table = table.sort_by([("size", "descending"), ("doc_id", "ascending")])
    rows = table.select(["source_no", "bucket", "buckets"]).slice(0, 1).to_pylist()[0]
    rng = random.Random(f"{rows['source_no']}/{rows['bucket']}/{rows['buckets']}")
    sizes, chances = table["size"].to_pylist(), table["chance"].to_pylist()
    still_open = fly(sizes, chances, rng)
    if rows["buckets"] == 1 and still_open:
        land(sizes, chances, still_open)
    return table.set_column(table.schema.get_field_index("chance"), "chance", pa.array(chances, pa.float64()))


def mix_sources(
    documents: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0
) -> DataFrame:
    """How often each document enters the mix: ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``, ``copies``.

    Size is the number of words between ASCII white space; null texts have none.
    Null is a source of its own.  ``taken`` counts words with repeats and never
    exceeds ``most`` times the size, rounded up to whole copies.  The same rows give
    the same mix, however they are partitioned.
    """
    words = F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+"))
    sizes = materialize(documents.select("doc_id", "source", F.coalesce(words, F.lit(0)).cast("long").alias("size")))
    targets = materialize(source_targets(sizes, weights, share, most)).withColumnRenamed("source", "of")
    rate = F.when(F.col("source_size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(float(most)))).otherwise(0.0)
    whole = F.floor(rate + NEAR)
    buckets = F.ceil(F.col("rows") / BUCKET_ROWS).cast("long")
    rows = sizes.join(targets, F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id", "size", "source_size", "target",
        whole.cast("long").alias("copies"),
        F.greatest(rate - whole, F.lit(0.0)).alias("chance"),
        "source_no",
        F.pmod(F.xxhash64("doc_id"), buckets).alias("bucket"),
        buckets.alias("buckets"),
    )
    settled = []
    most_buckets = targets.agg(F.max(buckets)).first()[0]
    while most_buckets:
        flown = materialize(rows.groupBy("source_no", "bucket").applyInArrow(fly_bucket, FLOWN))
        landed = F.col("chance").isin(0.0, 1.0)
        settled.append(flown.where(landed))
        # at most two rows of a bucket are open, so this many buckets make one of bounded size
        fewer = F.ceil(F.col("buckets") / (BUCKET_ROWS // 2)).cast("long")
        rows = flown.where(~landed).withColumn("buckets", fewer).withColumn("bucket", F.col("bucket") % F.col("buckets"))
        most_buckets = math.ceil(most_buckets / (BUCKET_ROWS // 2)) if most_buckets > 1 else 0
    chosen = settled[0] if settled else rows
    for more in settled[1:]:
        chosen = chosen.union(more)
    copies = F.col("copies") + F.col("chance").cast("long")
    return chosen.select("doc_id", "size", "source_size", "target", (F.col("size") * copies).alias("taken"), copies.alias("copies"))


def mixed_documents(documents: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """The mix itself: each document as often as it is taken, all columns unchanged.

    Rows that repeat a ``doc_id``, or lack one and have the same text, are each taken as
    often as the id as a whole would allow a single row.
    """
    rows = keyed(documents, "source", "text")
    taken = mix_sources(rows.select("doc_id", "source", "text"), weights, share, most)
    times = taken.where("copies > 0").groupBy("doc_id").agg(F.max("copies").alias("copies"))
    joined = rows.select("doc_id", "row").join(times, "doc_id")
    return joined.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")

"""Gap-free global numbering without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.
Instead the rows are range-partitioned and sorted on the numbering order, each
row records its partition and its position inside it, and the result is
checkpointed (range bounds are sampled, so every later use must see the same
partitioning).  One count per partition is then collected - a list as long as
the number of partitions, never the data - and turned into running offsets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

POSITION_BITS = 33  # monotonically_increasing_id keeps the in-partition position in its low 33 bits


def require_checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the session names (``spark.checkpoint.dir``).

    Lineage is cut with reliable checkpoints only, so a lost executor never
    loses numbered matches.  The folder must be on storage every executor can
    reach; it is read from the session and never invented here.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    raise RuntimeError(
        "set spark.checkpoint.dir to a shared folder before running matching jobs"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Reliable, eager checkpoint of ``df`` into the session's checkpoint folder."""
    require_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def number_rows(
    df: DataFrame,
    order: list[Column | str],
    start: int = 0,
    out: str = "recon_reference",
) -> tuple[DataFrame, int]:
    """Number rows ``start + 1, start + 2, ...`` by ``order`` (a total order).

    Range partitions are in key order and each is sorted, so once materialised a
    row's number is its partition's offset plus its position in the partition.
    Returns the materialised, numbered frame and the number of rows.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    ranged = df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols)
    return index_rows(materialize(ranged), start, out)


def index_rows(materialized: DataFrame, start: int = 0, out: str = "id") -> tuple[DataFrame, int]:
    """Unique consecutive numbers ``start + 1 ...`` for an already materialised frame, in no particular order.

    The frame must come straight from a checkpoint or a written table, so its
    partitions are stable; only one count per partition reaches the driver.
    """
    mask = (1 << POSITION_BITS) - 1
    tagged = materialized.withColumn("_part", F.spark_partition_id()).withColumn(
        "_pos", F.monotonically_increasing_id().bitwiseAND(F.lit(mask))
    )
    counts = {
        r["_part"]: r["n"]
        for r in tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("n")).collect()
    }
    total = sum(counts.values())
    if total == 0:
        return materialized.withColumn(out, F.lit(None).cast("bigint")), 0
    offsets, running = [], int(start)
    for part in range(max(counts) + 1):
        offsets.append(running)
        running += counts.get(part, 0)
    offset = F.element_at(F.array(*[F.lit(o).cast("bigint") for o in offsets]), F.col("_part") + 1)
    numbered = tagged.withColumn(out, (offset + F.col("_pos") + F.lit(1)).cast("bigint"))
    return numbered.drop("_part", "_pos"), total


def running_count(df: DataFrame, order: list[str], counted: str, out: str) -> DataFrame:
    """How many rows up to and including each one have ``counted`` true, over the whole frame in ``order`` (total)."""
    ranged = materialize(df.repartitionByRange(*order).sortWithinPartitions(*order)).withColumn("_part", F.spark_partition_id())
    number = F.count_if(counted)
    before, running = {}, 0
    for part, n in sorted(map(tuple, ranged.groupBy("_part").agg(number).collect())):
        before[part], running = running, running + n
    offset = F.element_at(F.array(*[F.lit(before.get(i, 0)) for i in range(max(before, default=0) + 1)]), F.col("_part") + 1)
    within = number.over(Window.partitionBy("_part").orderBy(*order))  # parts are equally large, whatever the keys
    return ranged.withColumn(out, (offset + within).cast("bigint")).drop("_part")

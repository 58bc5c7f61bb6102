"""A Parquet ledger that is only ever appended to.

The store is a base ledger (any number of Parquet paths, read-only to us) plus
a folder of appended batches.  Each batch - one rule's legs in one run - is
written to its own sub-folder and becomes visible only when a one-row commit
record naming it is written afterwards.  So:

* existing rows are never rewritten or overwritten while being read;
* a run stopped part-way leaves at most an uncommitted batch, which readers
  ignore, and a restart re-runs exactly the rules without a commit record;
* rollbacks and resets write a *new* snapshot folder and leave the old one be;
* compaction writes base and batches together as a snapshot, which readers use from the
  moment a one-row record names it; batches appended meanwhile stay beside it.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermatch.operators.audit import LEG_CONTENT
from ledgermatch.operators.ledger import APPROVAL_COLUMNS, CORE_COLUMNS
from ledgermatch.functions.normalize import reference_number
from ledgermatch.operators.numbering import index_rows, require_checkpoint_dir

# Stored ledger layout: a storage id, then the written columns with the reference as text.
STORED_COLUMNS = [("id", "bigint")] + [
    (n, "string" if n == "recon_reference" else t) for n, t in CORE_COLUMNS + APPROVAL_COLUMNS
]
STORED_SCHEMA = ", ".join(f"`{n}` {t}" for n, t in STORED_COLUMNS)
SNAPSHOT_SCHEMA = "number bigint, folder string, batches array<string>"
FILE_ROWS = 1_000_000  # rows in a file of a compacted ledger; one task sorts them in memory
COMMIT_SCHEMA = "batch string, job_reference string, rule_id bigint, rows bigint"


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A new folder under the session's shared checkpoint folder."""
    return f"{require_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def to_stored(rows: DataFrame) -> DataFrame:
    """Cast written columns to the stored layout (reference as text; id left NULL)."""
    cols = []
    for name, typ in STORED_COLUMNS:
        if name in rows.columns:
            cols.append(F.col(name).cast(typ).alias(name))
        else:
            cols.append(F.lit(None).cast(typ).alias(name))
    return rows.select(*cols)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, in any file system that Spark reads."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


@dataclass
class LedgerStore:
    """An append-only ledger: read-only ``base`` paths plus committed batches under ``root``."""

    spark: SparkSession
    root: str
    base: tuple[str, ...] = ()

    @property
    def batches(self) -> str:
        return f"{self.root.rstrip('/')}/batches"

    @property
    def commits(self) -> str:
        return f"{self.root.rstrip('/')}/commits"

    @property
    def snapshots(self) -> str:
        return f"{self.root.rstrip('/')}/snapshots"

    def commit_log(self) -> DataFrame:
        """One row per committed batch (small: one row per rule per run)."""
        if not path_exists(self.spark, self.commits):
            return self.spark.createDataFrame([], COMMIT_SCHEMA)
        return self.spark.read.schema(COMMIT_SCHEMA).parquet(self.commits)

    def latest_snapshot(self) -> tuple[int, str | None, set[str]]:
        """Number and folder of the compacted snapshot that readers use, and the batches it holds."""
        if not path_exists(self.spark, self.snapshots):
            return 0, None, set()
        record = self.spark.read.schema(SNAPSHOT_SCHEMA).parquet(self.snapshots).orderBy(F.desc("number")).first()
        return (record["number"], record["folder"], set(record["batches"])) if record else (0, None, set())

    def committed_batches(self) -> set[str]:
        """Folders of every committed batch that has rows, compacted ones included."""
        return {r["batch"] for r in self.commit_log().where("batch IS NOT NULL").select("batch").distinct().collect()}

    def read(self) -> DataFrame:
        """Every visible ledger row: the latest snapshot or the base, and the batches committed since."""
        _, snapshot_folder, held = self.latest_snapshot()
        return self._rows(snapshot_folder, self.committed_batches() - held)

    def _rows(self, snapshot_folder: str | None, batches: set[str]) -> DataFrame:
        if snapshot_folder:
            parts = [self.spark.read.schema(STORED_SCHEMA).parquet(f"{self.root}/{snapshot_folder}")]
        else:
            parts = [to_stored(self.spark.read.parquet(p)) for p in self.base]
        if batches:
            paths = [f"{self.batches}/{b}" for b in sorted(batches)]
            parts.append(self.spark.read.schema(STORED_SCHEMA).parquet(*paths))
        if not parts:
            return self.spark.createDataFrame([], STORED_SCHEMA)
        return reduce(DataFrame.unionByName, parts)

    def compact(self) -> None:
        """Write all rows as one snapshot with few, large files, then let readers switch to it.

        No row changes, and nothing is removed: until the record is written, and for
        readers that began before, the old files hold.  A job that stops half-way leaves a
        folder that no record names.  Rows are ordered by ``id`` between and within files.
        """
        number, snapshot_folder, held = self.latest_snapshot()
        batches = self.committed_batches()
        rows = self._rows(snapshot_folder, batches - held)
        files = max(1, -(-rows.count() // FILE_ROWS))
        folder = f"compacted/{uuid.uuid4().hex}"
        rows.repartitionByRange(files, "id").sortWithinPartitions("id").write.parquet(f"{self.root}/{folder}")
        record = self.spark.createDataFrame([(number + 1, folder, sorted(batches))], SNAPSHOT_SCHEMA)
        record.coalesce(1).write.mode("append").parquet(self.snapshots)

    def committed_rules(self, job_reference: str) -> set[int]:
        """Rules of a job whose legs are fully written."""
        log = self.commit_log().where((F.col("job_reference") == job_reference) & F.col("rule_id").isNotNull())
        return {int(r["rule_id"]) for r in log.select("rule_id").distinct().collect()}

    def maxima(self) -> tuple[int, int]:
        """(highest numeric reference, highest storage id) in one scan; 0 for an empty ledger."""
        row = self.read().agg(
            F.coalesce(F.max(reference_number(F.col("recon_reference"))), F.lit(0)).alias("ref"),
            F.coalesce(F.max("id"), F.lit(0)).alias("id"),
        ).first()
        return int(row["ref"]), int(row["id"])

    def write_batch(
        self,
        rows: DataFrame,
        job_reference: str,
        rule_id: int,
        first_id: int,
        commit: bool = True,
        pairs_after: int | None = None,
        pairs: int = 0,
    ) -> tuple[str | None, int]:
        """Write one rule's legs as a new batch with storage ids after ``first_id``.

        ``rows`` must be a projection of materialised legs, so their partitions
        are stable while ids are assigned.  When every match has exactly one
        source and one target leg, pass ``pairs_after`` (the reference before the
        first match) and ``pairs`` (the number of matches): ids then follow from
        references without counting.  Nothing is written when ``rows`` is empty.
        With ``commit=False`` the data is written but not made visible (what an
        interrupted run leaves behind).  Returns the batch and row count.
        """
        stored = to_stored(rows).drop("id")
        if pairs_after is not None:
            leg = F.when(F.col("original_row_id").isNotNull(), F.lit(1)).otherwise(F.lit(2))
            offset = (F.col("recon_reference").cast("bigint") - F.lit(pairs_after) - F.lit(1)) * F.lit(2)
            numbered = stored.withColumn("id", (F.lit(first_id) + offset + leg).cast("bigint"))
            count = 2 * pairs
        else:
            numbered, count = index_rows(stored, first_id, out="id")
        if count == 0:
            return None, 0
        batch = f"job={job_reference}-rule={rule_id}-{uuid.uuid4().hex[:12]}"
        numbered.select(*[n for n, _ in STORED_COLUMNS]).write.mode("errorifexists").parquet(
            f"{self.batches}/{batch}"
        )
        if commit:
            self._commit(batch, job_reference, rule_id, count)
        return batch, count

    def adopt(self, rows: DataFrame, job_reference: str) -> None:
        """Append the stored rows of one earlier job as they are, with their own ids."""
        batch = f"job={job_reference}-adopted-{uuid.uuid4().hex[:12]}"
        to_stored(rows).write.parquet(f"{self.batches}/{batch}")
        self._commit(batch, job_reference, None, self.read_batches([batch]).count())

    def commit_nothing(self, job_reference: str, rule_id: int) -> None:
        """Record that a rule ran and matched nothing, so that a restart doesn't try it on what later rules left."""
        self._commit(None, job_reference, rule_id, 0)

    def _commit(self, batch: str | None, job_reference: str, rule_id: int | None, count: int) -> None:
        record = self.spark.createDataFrame([(batch, job_reference, rule_id, int(count))], COMMIT_SCHEMA)
        record.coalesce(1).write.mode("append").parquet(self.commits)

    def read_batches(self, batches: Iterable[str]) -> DataFrame:
        paths = [f"{self.batches}/{b}" for b in batches if b]
        if not paths:
            return self.spark.createDataFrame([], STORED_SCHEMA)
        return self.spark.read.schema(STORED_SCHEMA).parquet(*paths)


def open_store(spark: SparkSession, base: Iterable[str] = (), root: str | None = None) -> LedgerStore:
    """A store over read-only ``base`` ledgers, appending under ``root`` (a new folder by default)."""
    return LedgerStore(spark, root or scratch_folder(spark, "ledger"), tuple(base))


def snapshot(spark: SparkSession, rows: DataFrame, root: str | None = None) -> LedgerStore:
    """Write ``rows`` as a new ledger snapshot and return a store whose base it is."""
    folder = root or scratch_folder(spark, "ledger-snapshot")
    to_stored(rows).write.mode("errorifexists").parquet(f"{folder}/base")
    return LedgerStore(spark, f"{folder}/appends", (f"{folder}/base",))


def rollback_user(ledger: DataFrame, pattern: str) -> DataFrame:
    """Ledger rows whose user id does not match a SQL LIKE pattern (NULL users stay)."""
    return ledger.where(~F.coalesce(F.col("reconciliation_user_id").like(pattern), F.lit(False)))


def rollback_job(ledger: DataFrame, job_reference: str) -> DataFrame:
    """Ledger rows not written by one job (NULL job references stay)."""
    return ledger.where(~F.coalesce(F.col("recon_job_reference") == F.lit(job_reference), F.lit(False)))


def repaired(ledger: DataFrame) -> DataFrame:
    """Ledger rows without what failed or retried writes left behind.

    Of legs stored several times the row with the least ``id`` stays.  Then whole matches go
    that lack a source or a target leg, so the rows they had taken are open again.
    Repairing the result again changes nothing.
    """
    side = lambda name: F.max(F.col(name).isNotNull())
    first = ledger.groupBy(*LEG_CONTENT).agg(F.min("id").alias("id"))
    # a struct, as a missing reference counts as one of its own
    legs = first.select("id", "original_row_id", "target_row_id", F.struct("recon_reference").alias("match"))
    whole = legs.groupBy("match").agg(side("original_row_id").alias("source"), side("target_row_id").alias("target"))
    staying = legs.join(whole.where("source AND target").hint("rebalance"), "match", "left_semi")
    return ledger.join(staying.select("id"), "id", "left_semi").select(*ledger.columns)


def empty_ledger(spark: SparkSession) -> DataFrame:
    """A ledger with the stored layout and no rows."""
    return spark.createDataFrame([], STORED_SCHEMA)

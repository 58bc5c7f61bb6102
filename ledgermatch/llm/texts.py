"""Small helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def utf8(texts: pa.Array) -> Iterator[bytes | None]:
    """The UTF-8 bytes of each text of an Arrow batch, one at a time; None for null."""
    for value in texts.cast(pa.large_binary()):
        yield value.as_py()


def splittable(df: DataFrame) -> DataFrame:
    """Detach an aggregated table from its key partitioning before a join on that key.

    Adaptive execution splits a hot key's partition only when both join sides come
    from a plain exchange.  The extra exchange moves one row per key.
    """
    return df.hint("rebalance")


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once."""
    return F.transform(F.array(value), use)[0]


def keyed(documents: DataFrame, *columns: str) -> DataFrame:
    """Whole documents as ``row``, beside ``columns`` and a ``doc_id`` that is never null.

    A document without an id gets one from its text, above all usual ids, so documents
    without ids are judged like others; those with the same text are one document.
    """
    from_text = F.xxhash64(F.coalesce("text", F.lit(""))).bitwiseAND(F.lit((1 << 62) - 1)) + F.lit(1 << 62)
    return documents.select(F.struct("*").alias("row"), F.coalesce(F.col("doc_id"), from_text).alias("doc_id"), *columns)


def id_bucket(doc_id: Column, divisor: int) -> Column:
    """CRC-32 of an id's text, modulo ``divisor``: a fixed split that any tool can reproduce; null for a null id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % divisor

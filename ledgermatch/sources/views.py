"""Reading matching views and pushed-down queries.

A view is named in the catalog; it can live as a Parquet table in a folder, a
table in the session catalog, or a JDBC table.  JDBC reads are split into
parallel range partitions on the row id when bounds are given, instead of one
task reading every row.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ViewSource:
    """Where views live: a folder of ``<name>.parquet`` tables, the session catalog, or JDBC."""

    kind: str  # "parquet", "table" or "jdbc"
    location: str = ""  # folder for parquet, database for table, URL for jdbc
    options: dict = field(default_factory=dict)  # JDBC properties (user, driver, ...)
    partition_column: str | None = None
    lower_bound: int | None = None
    upper_bound: int | None = None
    num_partitions: int | None = None


def read_view(spark: SparkSession, source: ViewSource, name: str) -> DataFrame:
    """The view called ``name`` (compared lower-cased), every row and column unchanged."""
    table = name.strip().lower()
    if source.kind == "parquet":
        return spark.read.parquet(f"{source.location.rstrip('/')}/{table}.parquet")
    if source.kind == "table":
        return spark.table(f"{source.location}.{table}" if source.location else table)
    if source.kind == "jdbc":
        reader = spark.read.format("jdbc").option("url", source.location).option("dbtable", table)
        for key, value in source.options.items():
            reader = reader.option(key, value)
        if source.partition_column and source.num_partitions:
            reader = (
                reader.option("partitionColumn", source.partition_column)
                .option("lowerBound", source.lower_bound)
                .option("upperBound", source.upper_bound)
                .option("numPartitions", source.num_partitions)
            )
        return reader.load()
    raise ValueError(f"unknown view source kind {source.kind!r}")


def view_name(data_views: DataFrame, view_id: int) -> str:
    """The lower-cased name the catalog gives a view id."""
    row = data_views.where(F.col("id") == view_id).select(F.lower("data_view_name").alias("n")).first()
    if row is None:
        raise KeyError(f"view {view_id} is not in the catalog")
    return row["n"]


def read_query(spark: SparkSession, query: str, jdbc: ViewSource | None = None, **tables: DataFrame) -> DataFrame:
    """The result of a query evaluated where the data lives.

    With a JDBC source the query text is sent to the database (``query``
    option), so only its result crosses the wire.  Otherwise the query runs in
    Spark over the given DataFrames, referenced as ``{name}`` placeholders, and
    Catalyst pushes its filters and column pruning into the Parquet scans.
    """
    if jdbc is not None:
        reader = spark.read.format("jdbc").option("url", jdbc.location).option("query", query)
        for key, value in jdbc.options.items():
            reader = reader.option(key, value)
        return reader.load()
    return spark.sql(query, **tables)

"""Source jobs: reading a view the catalog names, and a pushed-down query."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgermatch.jobs.common import read_table
from ledgermatch.plans import payment_rules as pr
from ledgermatch.sources.views import ViewSource, read_query, read_view, view_name


def scan_data_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """View 301, read by the lower-cased name the catalog gives it, every row unchanged."""
    name = view_name(read_table(spark, data_dir, "data_views"), pr.PAYMENTS_VIEW)
    return read_view(spark, ViewSource("parquet", data_dir), name)


# The ledger's highest numeric reference, evaluated where the ledger lives.
MAX_REFERENCE_QUERY = (
    "SELECT coalesce(max(try_cast(regexp_extract(recon_reference, '^\\\\s*([+-]?\\\\d+)\\\\s*$', 1) AS BIGINT)), 0) "
    "AS max_reference FROM {ledger}"
)


def scan_pushdown_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The maximum reference computed by a query over the ledger table."""
    return read_query(spark, MAX_REFERENCE_QUERY, ledger=read_table(spark, data_dir, "match_ledger"))

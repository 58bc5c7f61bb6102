"""Catalog jobs: what is in force on the as-of day, and group 7001's resolved rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgermatch.jobs.common import AS_OF
from ledgermatch.jobs.runs import load_catalog
from ledgermatch.plans import catalog as c
from ledgermatch.plans import refusals


def catalog_effective_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of tenant contracts, rule groups, rules and views in force on the as-of day."""
    return c.catalog_effective_rows(load_catalog(spark, data_dir), AS_OF)


def catalog_group_tenant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Owning tenant of each rule group and whether a run may start."""
    return c.catalog_group_tenant(load_catalog(spark, data_dir))


def catalog_entitled_tenants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tenants with a live RECON contract on the as-of day."""
    return c.catalog_entitled_tenants(load_catalog(spark, data_dir), AS_OF)


def catalog_valid_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each group id with its number of effective rows and whether it is valid."""
    return c.catalog_valid_groups(load_catalog(spark, data_dir), AS_OF)


def catalog_ordered_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules each group runs, with their run positions."""
    return c.catalog_ordered_rules(load_catalog(spark, data_dir), AS_OF)


def catalog_rule_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each effective rule's source and target view names."""
    return c.catalog_rule_views(load_catalog(spark, data_dir), AS_OF)


def catalog_rule_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each effective rule's conditions, in order, classed as comparisons or filters."""
    return c.catalog_rule_conditions(load_catalog(spark, data_dir), AS_OF)


def catalog_template_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """File-template columns resolved to alias, type and format."""
    return c.catalog_template_columns(load_catalog(spark, data_dir))


def catalog_derived_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data-view columns resolved to name, type and format."""
    return c.catalog_derived_columns(load_catalog(spark, data_dir))


def validate_rule_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every problem of every enabled member rule, per group."""
    return c.validate_rule_group(load_catalog(spark, data_dir), AS_OF)


def load_rule_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group 7001's conditions in run order with resolved columns, types and operators."""
    return c.load_rule_group(load_catalog(spark, data_dir), 7001, AS_OF)


def refused_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reason that stops a rule group from running on the as-of day."""
    return refusals.refused_groups(load_catalog(spark, data_dir), AS_OF)

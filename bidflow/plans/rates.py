"""Queries over a data folder: exchange rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bidflow.operators import rates as ops
from bidflow.sources.tables import Tables


def eur_rate_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hourly USD-to-EUR rate mapping: junk dropped, duplicates collapsed, conflicts left out."""
    return ops.rate_table(Tables(spark, tables_dir).exchange_rates)


def rate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct rate line with its rate scaled by 1.025, rounded half to even."""
    return ops.rate_report(Tables(spark, tables_dir).exchange_rates)


def rate_report_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first twenty lines of the rate report in a repeatable order."""
    return ops.rate_report_preview(Tables(spark, tables_dir).exchange_rates)


def rate_line_mapping(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rate line as its hour text and the unrounded rate times 1.025."""
    return ops.rate_line_mapping(Tables(spark, tables_dir).exchange_rates)


def rate_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Currency hours that carry two or more different rates."""
    return ops.rate_conflicts(Tables(spark, tables_dir).exchange_rates)


def rate_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours without a usable EUR rate inside the span of usable hours."""
    return ops.rate_gaps(spark, Tables(spark, tables_dir).exchange_rates)


def eur_rate_hourly_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the usable EUR rate moves from one usable hour to the next."""
    return ops.rate_hourly_change(Tables(spark, tables_dir).exchange_rates)

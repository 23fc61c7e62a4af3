"""Profiles of an input table: stored schema, missing values and summary per column."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import profile
from tessera.sources import read_table, table_path


def schema_profile(spark: SparkSession, base_dir: str, table: str = "launches") -> DataFrame:
    """Position, name, Spark SQL type and nullability of each top-level column, as stored."""
    return profile.schema_profile(spark, spark.read.parquet(table_path(base_dir, table)))


def null_profile(spark: SparkSession, base_dir: str, table: str = "launches") -> DataFrame:
    """Null count and percent of rows per top-level column (one aggregation pass)."""
    return profile.null_profile(read_table(spark, base_dir, table))


def table_summary(spark: SparkSession, base_dir: str, table: str = "trips_new") -> DataFrame:
    """Exact five-number summary, mean and missing values of each number and time column of a table, as stored."""
    return profile.table_summary(spark.read.parquet(table_path(base_dir, table)))

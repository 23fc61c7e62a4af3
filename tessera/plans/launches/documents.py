"""Launch documents, as the API answers them, flattened to one table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.json import dotted_columns, json_object
from tessera.session import job_path
from tessera.sources import read_table, save_table
from tessera.sources.tables import LAUNCH_DOCUMENT_SCHEMA


def flatten_documents(documents: DataFrame, schema: T.StructType = LAUNCH_DOCUMENT_SCHEMA) -> DataFrame:
    """One row per document: its fields by dotted path, and ``undeclared``, the outer fields that ``schema`` lacks.

    ``body`` stays only where it isn't a JSON object; all fields are null then.
    """
    known = F.array(*[F.lit(name) for name in schema.names])
    parsed = documents.withColumn("_object", json_object("body", schema))
    return parsed.select(
        "object_id", "fetched_at", *dotted_columns("_object", schema),
        F.when(F.col("_object").isNotNull(), F.array_sort(F.array_except(F.json_object_keys("body"), known))).alias("undeclared"),
        F.when(F.col("_object").isNull(), F.col("body")).alias("body"),
        F.col("_object").isNotNull().alias("readable"))


def launch_documents_flat(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Save all readable launch documents as a flat table, and the unreadable ones beside it."""
    target = output or job_path(spark, "launch_documents_flat", base_dir)
    rows = flatten_documents(read_table(spark, base_dir, "launch_documents"))
    save_table(rows.filter(~F.col("readable")).select("object_id", "fetched_at", "body"), target + "/quarantine")
    return save_table(rows.filter("readable").drop("readable", "body"), target + "/launches")

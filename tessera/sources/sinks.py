"""Writers for job outputs: versioned parquet tables, and CSV exports.

A table is a folder of versions.  Each save writes a new one, so results that
still read an earlier version stay valid while a job runs again.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def _file_system(spark: SparkSession, path: str):
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place, place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def files_tag(spark: SparkSession, path: str) -> str:
    """A text that changes when a file at ``path`` is added, removed or rewritten."""
    place, fs = _file_system(spark, path)
    found = sorted((f.getPath().getName(), f.getLen(), f.getModificationTime()) for f in fs.listStatus(place) or [])
    return ";".join(f"{name}:{size}:{changed}" for name, size, changed in found)


def newest_version(spark: SparkSession, path: str) -> str | None:
    """Folder of the last completely written version of a saved table, or None."""
    place, fs = _file_system(spark, f"{path}/version-*/_SUCCESS")
    return max((f.getPath().getParent().toString() for f in fs.globStatus(place) or []), default=None)


def save_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
               read_as: StructType | None = None) -> DataFrame:
    """Write ``df`` as the next version of the parquet table at ``path``; returns the rows as saved.

    ``read_as`` names other types for the rows returned, where the files allow it.
    """
    version = f"{path}/version-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(version)
    return df.sparkSession.read.schema(read_as or df.schema).parquet(version)


def export_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV with a header row and no index column, for other tools to read."""
    (df.write.mode("overwrite").option("header", True).option("escape", '"')
       .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
       .csv(path))

"""Keyed upsert of batches into a table of parquet snapshots.

A table is a folder of snapshots ``v<n>`` plus a small log of merged batch
ids.  A merge takes all batches at hand, writes the next snapshot once as
``latest_per_key(current ∪ new batches)`` and then appends their ids to the log.

* "Keep the row with the greatest ordering value" is a maximum, so the final
  table does not depend on batch order and a repeated batch changes nothing.
* A batch id already in the log is skipped.  A run stopped between the
  snapshot write and the log append rewrites the same snapshot when repeated.
* Each snapshot is written whole from a shuffle on the key, so a run should hand
  over its batches together; older snapshots stay readable (pruning them is left
  to the table's owner).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators.dedupe import latest_per_key

_LOG_SCHEMA = T.StructType([T.StructField("batch_id", T.StringType()),
                            T.StructField("version", T.IntegerType())])


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def merged_batches(spark: SparkSession, root: str, batch_ids: list[str]) -> tuple[int, set[str]]:
    """The newest snapshot's version (0: none yet) and which of ``batch_ids`` are merged."""
    log = f"{root}/_batches"
    if not path_exists(spark, log):
        return 0, set()
    found = F.collect_set(F.when(F.col("batch_id").isin(batch_ids), F.col("batch_id")))
    version, merged = spark.read.schema(_LOG_SCHEMA).parquet(log).agg(F.max("version"), found).first()
    return version or 0, set(merged)


def merge_batches(spark: SparkSession, root: str, batches: dict[str, DataFrame],
                  keys: list[str], order_cols: list[str]) -> DataFrame:
    """Upsert the rows of each batch id by ``keys`` keeping the greatest ``order_cols``; returns the table.

    All batches have the same columns.
    """
    version, merged = merged_batches(spark, root, list(batches))
    new = {batch_id: rows for batch_id, rows in batches.items() if batch_id not in merged}
    schema = next(iter(batches.values())).schema
    parts = list(new.values())
    if new:
        if version:
            parts.append(spark.read.schema(schema).parquet(f"{root}/v{version}"))
        version += 1
        latest_per_key(reduce(DataFrame.unionByName, parts), keys, order_cols) \
            .write.mode("overwrite").parquet(f"{root}/v{version}")
        (spark.createDataFrame([(batch_id, version) for batch_id in new], _LOG_SCHEMA)
            .coalesce(1).write.mode("append").parquet(f"{root}/_batches"))
    return spark.read.schema(schema).parquet(f"{root}/v{version}")

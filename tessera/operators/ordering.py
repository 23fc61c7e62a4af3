"""Global ordering operators that stay distributed.

A window with ``orderBy`` and no ``partitionBy`` pulls every row into one task.
``ranked_running_total`` gives the same row numbers and running sums with a
two-pass prefix scheme instead:

1. range-partition the rows on the sort key (Spark samples the key to pick
   balanced boundaries; ties on the full key are impossible because the key
   ends with a unique column);
2. checkpoint, so the partition ids are fixed before they are read twice;
3. per partition: row count and value sum (one small row per partition);
4. prefix offsets over those few rows, broadcast back (size = partition count);
5. a window partitioned by range partition adds the local rank and running sum
   to the offsets.

Every task handles one range partition, so the work spreads over the cluster
whatever the size of the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import ensure_checkpoint_dir

_PART = "_range_part"


def ranked_running_total(df: DataFrame, order_by: list[Column], value_col: str,
                         rank_col: str = "rank", running_col: str = "running_total",
                         partitions: int | None = None) -> DataFrame:
    """Add a 1-based ``rank_col`` and the running sum of ``value_col`` in ``order_by`` order.

    ``order_by`` must end with a unique key so that the order is total.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *order_by)
                .withColumn(_PART, F.spark_partition_id())
                .checkpoint(eager=True))
    sizes = ranged.groupBy(_PART).agg(F.count(F.lit(1)).alias("_part_rows"),
                                      F.sum(value_col).alias("_part_sum"))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        _PART,
        F.coalesce(F.sum("_part_rows").over(before), F.lit(0)).alias("_rank_offset"),
        F.coalesce(F.sum("_part_sum").over(before), F.lit(0)).alias("_sum_offset"),
    )
    local = Window.partitionBy(_PART).orderBy(*order_by)
    local_running = local.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (ranged.join(F.broadcast(offsets), _PART)
            .withColumn(rank_col, (F.row_number().over(local) + F.col("_rank_offset")))
            .withColumn(running_col, F.sum(value_col).over(local_running) + F.col("_sum_offset"))
            .drop(_PART, "_rank_offset", "_sum_offset"))


def ranked(df: DataFrame, order_by: list[Column], rank_col: str = "rank",
           partitions: int | None = None) -> DataFrame:
    """Add a dense 1..n row number in ``order_by`` order without a single-task window."""
    out = ranked_running_total(df.withColumn("_one", F.lit(1)), order_by, "_one",
                               rank_col=rank_col, running_col="_one_total",
                               partitions=partitions)
    return out.drop("_one", "_one_total")


def rank_small(df: DataFrame, order_by: list[Column], rank_col: str = "rank") -> DataFrame:
    """Row number over a result already reduced to a bounded number of groups.

    Used only on the output of an aggregation whose group count is bounded by a
    small domain (outcome names, orbits, sites), where one task is cheap.
    """
    return df.withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)).cast("int"))

"""Exact percentiles per group without holding a group's rows in one task.

Equal values are counted first, with partial counts before the shuffle.  A
running sum over the distinct values of a group then tells which value stands at
a rank.  Measures in whole units, such as seconds, have few distinct values
however many rows there are.

Position of percentile p among n sorted values (1-based): 1 + p * (n - 1);
between two ranks the value is interpolated linearly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_percentiles(df: DataFrame, groups: list[str], value: str, probs: list[float]) -> DataFrame:
    """Rows (groups..., p, <value>) with the exact interpolated percentile of ``value``; nulls don't count."""
    counts = df.filter(F.col(value).isNotNull()).groupBy(*groups, value).agg(F.count(F.lit(1)).alias("_n"))
    group = Window.partitionBy(*groups)
    ranked = (counts
              .withColumn("_to", F.sum("_n").over(group.orderBy(value).rowsBetween(Window.unboundedPreceding, 0)))
              .withColumn("_all", F.sum("_n").over(group))
              .withColumn("p", F.explode(F.array(*[F.lit(float(p)) for p in probs])))
              .withColumn("_at", F.lit(1.0) + F.col("p") * (F.col("_all") - 1))
              .withColumn("_low", F.floor("_at")))

    def at(rank):
        return F.max(F.when((F.col("_to") - F.col("_n") < rank) & (rank <= F.col("_to")), F.col(value).cast("double")))

    part = F.col("_part")
    return (ranked.groupBy(*groups, "p")
            .agg(at(F.col("_low")).alias("_v0"), at(F.col("_low") + 1).alias("_v1"),
                 F.first(F.col("_at") - F.col("_low")).alias("_part"))
            .select(*groups, "p", F.when(part > 0, F.col("_v0") + (F.col("_v1") - F.col("_v0")) * part)
                    .otherwise(F.col("_v0")).alias(value)))

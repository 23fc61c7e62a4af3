"""Deal rows as if at random, in exact numbers.

Rows are ordered by a seeded hash of their key.  Hashes are cut into ranges of equal width;
the rows per range are counted, and a range's rows are numbered from the count of those before it.
So every row gets its exact place without one task seeing them all, and the place depends on nothing
but the keys and the seed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Hashes that share these leading bits form a range: 16,384 ranges.
RANGE_BITS = 14


def seeded_places(df: DataFrame, key: str, seed: int, within: tuple[str, ...] = (), place: str = "place") -> DataFrame:
    """Number the rows of each group of ``within`` from 1 in seeded order; ``key`` is unique and not null."""
    hashed = df.withColumn("_hash", F.xxhash64(F.lit(seed), key)).withColumn("_range", F.shiftright("_hash", 64 - RANGE_BITS))
    sizes = hashed.groupBy(*within, "_range").agg(F.count("*").alias("_rows"))
    earlier = Window.partitionBy(*within).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select(*within, "_range", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    own = F.row_number().over(Window.partitionBy(*within, "_range").orderBy("_hash", key))
    return hashed.join(before, [*within, "_range"]).withColumn(place, F.col("_before") + own).select(*df.columns, place)

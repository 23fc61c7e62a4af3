"""Keep one row per key.

``latest_per_key`` picks, per key, the row with the largest ordering value
using ``max(struct(order, row))``: repeated keys are combined before the
shuffle, and no key's rows are gathered.  Select the columns a report needs first:
every column of ``df`` is compared and shuffled.  Ties on the ordering value are broken by the rest
of the row, which makes the choice deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str], order_cols: list[str]) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order_cols`` (then greatest row)."""
    rest = [c for c in df.columns if c not in keys and c not in order_cols]
    packed = F.struct(*[F.col(c) for c in order_cols + rest]).alias("_latest")
    return (df.groupBy(*keys).agg(F.max(packed).alias("_latest"))
              .select(*keys, *[F.col("_latest")[c].alias(c) for c in order_cols + rest])
              .select(*df.columns))


"""Attach one-row totals to every row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Every row of ``df`` with the columns of ``one_row`` appended.

    ``one_row`` must be a global aggregate (``df.agg(...)`` without grouping),
    which has exactly one row by construction, so broadcasting it is bounded
    and the join emits exactly the rows of ``df``.
    """
    return df.crossJoin(F.broadcast(one_row))

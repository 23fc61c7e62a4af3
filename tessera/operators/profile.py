"""Table profiles: declared schema and null counts per column.

The null profile is a single aggregation pass with one ``count_if`` per column
(partial aggregation on every partition, one shuffle of one row per task), then
an unpivot of that single row into one row per column.
"""

from __future__ import annotations

import datetime
import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def schema_profile(spark: SparkSession, df: DataFrame) -> DataFrame:
    """One row per top-level column: position, name, Spark SQL type, nullability."""
    rows = [(i + 1, f.name, f.dataType.simpleString(), f.nullable)
            for i, f in enumerate(df.schema.fields)]
    schema = T.StructType([
        T.StructField("position", T.IntegerType(), False),
        T.StructField("column", T.StringType(), False),
        T.StructField("data_type", T.StringType(), False),
        T.StructField("nullable", T.BooleanType(), False),
    ])
    return spark.createDataFrame(rows, schema)


def null_profile(df: DataFrame) -> DataFrame:
    """One row per top-level column: null count and percent of rows."""
    cols = df.columns
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"_n{i}") for i, c in enumerate(cols)],
    )
    entries = F.array(*[
        F.struct(F.lit(c).alias("column"), F.lit(i + 1).alias("position"),
                 F.col(f"_n{i}").alias("null_count"))
        for i, c in enumerate(cols)
    ])
    return (counts.select(F.col("_rows"), F.inline(entries))
            .select(
                "column",
                F.col("position").cast("int").alias("position"),
                F.col("null_count").cast("bigint").alias("null_count"),
                F.when(F.col("_rows") > 0, F.col("null_count") * 100.0 / F.col("_rows"))
                 .cast("double").alias("null_pct"),
            ))


QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
# Rank error of the sketches, as one in so many rows, and the rows below which ranges aren't narrowed.
SKETCH_ACCURACY, SMALL_TABLE = 10_000, 10_000
EPOCH = datetime.datetime(1970, 1, 1)
SUMMARY_SCHEMA = "column string, statistic string, number double, time timestamp_ntz, missing bigint"


def _as_number(name: str, kind: T.DataType) -> Column | None:
    """A number or time column as double (times in microseconds, a date as its midnight), or None for other types."""
    column = F.col(f"`{name}`")
    if isinstance(kind, T.NumericType):
        return F.nanvl(column.cast("double"), F.lit(None).cast("double"))
    if isinstance(kind, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        return F.expr(f"timestampdiff(MICROSECOND, timestamp_ntz'1970-01-01 00:00:00', cast(`{name}` as timestamp_ntz))").cast("double")
    return None


def table_summary(df: DataFrame) -> DataFrame:
    """Minimum, quartiles, median, mean and maximum of each number and time column, with its missing values.

    A first pass sketches the quantiles of all columns together.  The sketches leave a narrow range of values in
    which each quartile must lie.  A second pass counts what lies below these ranges and the distinct values inside
    them, which gives the exact quartiles, interpolated between neighbours, without sorting any column.
    """
    kinds = {f.name: f.dataType for f in df.schema.fields if _as_number(f.name, f.dataType) is not None}
    names = list(kinds)
    values = df.select(*(_as_number(n, kinds[n]).alias(f"v{i}") for i, n in enumerate(names)), F.lit(1).alias("one"))
    margin = 5 / SKETCH_ACCURACY
    shares = [share + side for share in QUARTILES.values() for side in (-margin, margin)]

    def mean(i: int) -> Column:
        # Sums of microseconds don't fit into a double.
        value = F.col(f"v{i}")
        return F.avg(value if isinstance(kinds[names[i]], T.NumericType) else value.cast("decimal(20,0)")).cast("double")

    first = values.agg(F.count("one").alias("rows"), *(c for i in range(len(names)) for c in (
        F.count(f"v{i}").alias(f"n{i}"), F.min(f"v{i}").alias(f"min{i}"), F.max(f"v{i}").alias(f"max{i}"), mean(i).alias(f"mean{i}"),
        F.percentile_approx(f"v{i}", shares, SKETCH_ACCURACY).alias(f"q{i}")))).first()

    ranges = []
    for i in range(len(names)):
        for j, share in enumerate(QUARTILES.values()):
            if first[f"n{i}"]:
                low, high = first[f"q{i}"][2 * j : 2 * j + 2] if first[f"n{i}"] > SMALL_TABLE else (first[f"min{i}"], first[f"max{i}"])
                ranges.append((i, j, share * (first[f"n{i}"] - 1), low, high))
    quartiles = _values_at(values, ranges) if ranges else {}

    out = []
    for i, name in enumerate(names):
        found = {"min": first[f"min{i}"], "mean": first[f"mean{i}"], "max": first[f"max{i}"]} | {
            statistic: quartiles.get((i, j)) for j, statistic in enumerate(QUARTILES)}
        for statistic in ("min", "q1", "median", "mean", "q3", "max"):
            value, is_number = found[statistic], isinstance(kinds[name], T.NumericType)
            time = None if is_number or value is None else EPOCH + datetime.timedelta(seconds=math.floor(value / 1_000_000))
            out.append((name, statistic, value if is_number else None, time, first["rows"] - first[f"n{i}"]))
    return df.sparkSession.createDataFrame(out, SUMMARY_SCHEMA)


def _values_at(values: DataFrame, ranges: list[tuple[int, int, float, float, float]]) -> dict[tuple[int, int], float]:
    """The value at each place (from 0, between two rows where it has a fraction) of a column ``v<i>`` in ascending order.

    ``ranges`` has the column, a number to tell its places apart, the place, and the least and greatest value it can have.
    """
    inside = F.array(*(F.when(F.col(f"v{i}") <= high, F.struct(
        F.lit(n).alias("range"), F.when(F.col(f"v{i}") >= low, F.col(f"v{i}")).alias("value"))) for n, (i, _, _, low, high) in enumerate(ranges)))
    counts = values.select(F.inline(F.array_compact(inside))).groupBy("range", "value").count()
    up_to = Window.partitionBy("range").orderBy(F.col("value").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    places = F.element_at(F.array(*(F.lit(float(place)) for _, _, place, _, _ in ranges)), F.col("range") + 1)
    ends = counts.withColumn("end", F.sum("count").over(up_to))
    found = ends.groupBy("range").agg(F.min(F.when(F.col("end") > F.floor(places), F.col("value"))).alias("low"),
                                      F.min(F.when(F.col("end") > F.ceil(places), F.col("value"))).alias("high"))
    out = {}
    for row in found.collect():
        i, j, place, _, _ = ranges[row["range"]]
        out[i, j] = row["low"] + (place - math.floor(place)) * (row["high"] - row["low"])
    return out

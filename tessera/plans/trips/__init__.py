"""Bike-share trips: unify two export formats, clean, and report ride usage.

Two quarterly exports with different layouts are mapped to one rides schema.
Rows with an unknown rider type, a start at the maintenance station or a
negative duration are quarantined with the reason; a ride exported more than
once keeps its row with the latest end time.  All reports read the cleaned
rides.

Scale notes: the keep-latest step is a hash aggregate of ``max(struct)`` per
ride id (map-side combined, no sort); per-station and per-type counts use
partial aggregation, so a station with a large share of rides is combined on
the map side; exact medians and quartiles use the distributed ranking of
:mod:`tessera.operators.quantiles` instead of a one-task percentile buffer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.broadcast import with_scalars
from tessera.operators.dedupe import latest_per_key
from tessera.operators.ordering import rank_small
from tessera.operators.quantiles import exact_percentiles
from tessera.session import job_path
from tessera.sources import read_table, save_table

MAINTENANCE_STATION = "HQ QR"
# Rider type labels of both formats, lower-cased, and the unified label.
RIDER_TYPES = {"subscriber": "member", "member": "member",
               "customer": "casual", "casual": "casual"}
WEEKDAYS = ["Sun", "Mon", "Tue", "Wed", "Thu", "Fri", "Sat"]
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

MAPPED_COLUMNS = ["ride_id", "started_at", "ended_at", "start_station_id", "start_station_name",
                  "end_station_id", "end_station_name", "member_casual", "source"]
RIDE_COLUMNS = ["ride_id", "started_at", "ended_at", "start_station_id", "start_station_name",
                "end_station_id", "end_station_name", "member_casual", "ride_length", "ride_date",
                "year", "month", "day", "week_day", "source"]


def _rider_type(raw: Column) -> Column:
    pairs = [x for k, v in RIDER_TYPES.items() for x in (F.lit(k), F.lit(v))]
    return F.create_map(*pairs)[F.lower(F.trim(raw))]


def map_old(trips_old: DataFrame) -> DataFrame:
    """Older export layout to the unified columns (rider type still raw)."""
    return trips_old.select(
        F.col("trip_id").cast("string").alias("ride_id"),
        F.col("start_time").alias("started_at"), F.col("end_time").alias("ended_at"),
        F.col("from_station_id").alias("start_station_id"),
        F.trim("from_station_name").alias("start_station_name"),
        F.col("to_station_id").alias("end_station_id"),
        F.trim("to_station_name").alias("end_station_name"),
        F.col("usertype").alias("raw_type"), F.lit("old").alias("source"))


def map_new(trips_new: DataFrame) -> DataFrame:
    """Newer export layout to the unified columns (rider type still raw)."""
    return trips_new.select(
        "ride_id", "started_at", "ended_at", "start_station_id",
        F.trim("start_station_name").alias("start_station_name"),
        "end_station_id", F.trim("end_station_name").alias("end_station_name"),
        F.col("member_casual").alias("raw_type"), F.lit("new").alias("source"))


def with_reason(mapped: DataFrame) -> DataFrame:
    """Add the unified rider type and the quarantine reason (null for valid rows)."""
    typed = mapped.withColumn("member_casual", _rider_type(F.col("raw_type")))
    reason = (F.when(F.col("member_casual").isNull(), F.lit("unknown rider type"))
              .when(F.col("start_station_name") == MAINTENANCE_STATION, F.lit("maintenance station"))
              .when(F.col("ended_at") < F.col("started_at"), F.lit("negative duration")))
    return typed.withColumn("reason", reason)


def ride_parts(rides: DataFrame) -> DataFrame:
    """Ride length in whole seconds and calendar parts of the start."""
    d = F.to_date("started_at")
    return (rides
            .withColumn("ride_length", F.expr("timestampdiff(SECOND, started_at, ended_at)").cast("bigint"))
            .withColumn("ride_date", d)
            .withColumn("year", F.date_format(d, "yyyy"))
            .withColumn("month", F.date_format(d, "MMM"))
            .withColumn("day", F.date_format(d, "dd"))
            .withColumn("week_day", F.date_format(d, "EEE")))


def cleaned_rows(mapped: DataFrame) -> DataFrame:
    """Valid mapped rows with length and date parts (ride ids may still repeat)."""
    valid = with_reason(mapped).filter(F.col("reason").isNull()).select(*MAPPED_COLUMNS)
    return ride_parts(valid).select(*RIDE_COLUMNS)


def clean_rides(mapped: DataFrame) -> DataFrame:
    """Valid mapped rows, one per ride id (the row with the latest end)."""
    return latest_per_key(cleaned_rows(mapped), ["ride_id"], ["ended_at"])


def quarantined(mapped: DataFrame) -> DataFrame:
    """Rows that are left out of the rides, with the reason."""
    return (with_reason(mapped).filter(F.col("reason").isNotNull())
            .select("ride_id", "started_at", "ended_at", "start_station_name",
                    F.col("raw_type").alias("rider_type"), "source", "reason"))


def mapped_exports(spark: SparkSession, base_dir: str) -> DataFrame:
    old = map_old(read_table(spark, base_dir, "trips_old"))
    new = map_new(read_table(spark, base_dir, "trips_new"))
    return old.unionByName(new)


def rides(spark: SparkSession, base_dir: str, *columns: str) -> DataFrame:
    """Cleaned, unified rides of both exports (not saved), with all columns or only those named.

    Named columns are chosen before repeated rides are dropped, so no others are read or shuffled.
    """
    mapped = mapped_exports(spark, base_dir)
    if not columns:
        return clean_rides(mapped)
    needed = cleaned_rows(mapped).select(*dict.fromkeys(("ride_id", "ended_at", *columns)))
    return latest_per_key(needed, ["ride_id"], ["ended_at"]).select(*columns)


# ---------------------------------------------------------------------------
# Jobs


def trips_unify(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Clean both exports into one saved rides table; quarantined rows are saved beside it."""
    mapped = mapped_exports(spark, base_dir)
    target = output or job_path(spark, "trips_unify", base_dir)
    save_table(quarantined(mapped), target + "/quarantine")
    return save_table(clean_rides(mapped), target + "/rides")


def rides_by_rider_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of rides and mean ride length per rider type."""
    return (rides(spark, base_dir, "member_casual", "ride_length").groupBy("member_casual")
            .agg(F.count(F.lit(1)).alias("rides"),
                 F.avg("ride_length").cast("double").alias("mean_ride_length")))


def rides_with_group_means(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each ride next to the number and mean length of all rides of its rider type and year.

    The groups are two rider types by year, so their figures are sent to all tasks and rides stay where they are.
    """
    columns = ["ride_id", "member_casual", "year", "ride_length"]
    own = save_table(rides(spark, base_dir, *columns), job_path(spark, "rides_with_group_means", base_dir))
    groups = own.groupBy("member_casual", "year").agg(
        F.count("*").alias("number_of_rides"), F.avg("ride_length").alias("average_ride_length"))
    return own.join(F.broadcast(groups), ["member_casual", "year"]).select(*columns, "number_of_rides", "average_ride_length")


def ride_length_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean, exact median, longest and shortest ride per rider type."""
    r = rides(spark, base_dir, "member_casual", "ride_length")
    basic = r.groupBy("member_casual").agg(
        F.avg("ride_length").cast("double").alias("mean_ride_length"),
        F.max("ride_length").alias("max_ride_length"),
        F.min("ride_length").alias("min_ride_length"))
    med = (exact_percentiles(r, ["member_casual"], "ride_length", [0.5])
           .select("member_casual", F.col("ride_length").alias("median_ride_length")))
    return (basic.join(med, "member_casual")
            .select("member_casual", "mean_ride_length", "median_ride_length",
                    "max_ride_length", "min_ride_length"))


def ride_length_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Min, quartiles, median, mean and max of ride length over all rides."""
    r = rides(spark, base_dir, "ride_length").withColumn("_one", F.lit(1))
    q = (exact_percentiles(r, ["_one"], "ride_length", [0.25, 0.5, 0.75])
         .groupBy("_one")
         .agg(*[F.max(F.when(F.col("p") == p, F.col("ride_length"))).alias(name)
                for p, name in [(0.25, "q1"), (0.5, "median"), (0.75, "q3")]]))
    basic = r.groupBy("_one").agg(F.min("ride_length").cast("double").alias("min"),
                                  F.avg("ride_length").cast("double").alias("mean"),
                                  F.max("ride_length").cast("double").alias("max"))
    return (basic.join(q, "_one")
            .select("min", "q1", "median", "mean", "q3", "max"))


def _ordinal(values: list[str], c: Column) -> Column:
    return F.array_position(F.array(*[F.lit(v) for v in values]), c).cast("int")


def rides_by_weekday(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rides and mean ride length per rider type and day of the week."""
    return (rides(spark, base_dir, "member_casual", "week_day", "ride_length")
            .groupBy("member_casual", "week_day")
            .agg(F.count(F.lit(1)).alias("rides"),
                 F.avg("ride_length").cast("double").alias("mean_ride_length"))
            .select("member_casual", "week_day", _ordinal(WEEKDAYS, F.col("week_day")).alias("day_order"),
                    "rides", "mean_ride_length"))


def ride_length_by_weekday(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rides, mean and exact median ride length per rider type and day of the week."""
    r = rides(spark, base_dir, "member_casual", "week_day", "ride_length")
    keys = ["member_casual", "week_day"]
    median = exact_percentiles(r, keys, "ride_length", [0.5]).withColumnRenamed("ride_length", "median_ride_length")
    basic = r.groupBy(*keys).agg(F.count(F.lit(1)).alias("rides"), F.avg("ride_length").cast("double").alias("mean_ride_length"))
    return basic.join(median, keys).select(
        *keys, _ordinal(WEEKDAYS, F.col("week_day")).alias("day_order"), "rides", "mean_ride_length", "median_ride_length")


def station_bike_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bikes that must stand ready and docks that must be free, per station and day.

    A station's balance starts each day at 0, falls with each departure and rises with each
    arrival; events at one instant count together, as the running sum takes them in at once.
    Events move once, to the task of their station and day, whose window holds that day.
    """
    r = rides(spark, base_dir, "start_station_id", "started_at", "end_station_id", "ended_at")
    events = r.select(F.explode(F.array(
        F.struct(F.col("start_station_id").alias("station_id"), F.col("started_at").alias("at"), F.lit(-1).alias("change")),
        F.struct(F.col("end_station_id").alias("station_id"), F.col("ended_at").alias("at"), F.lit(1).alias("change")))).alias("e"))
    day = Window.partitionBy("station_id", "date").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    balance = events.select("e.*", F.to_date("e.at").alias("date")).withColumn("balance", F.sum("change").over(day))
    lowest = F.min(F.struct("balance", "at"))
    days = balance.groupBy("station_id", "date").agg(
        F.count_if(F.col("change") < 0).alias("departures"), F.count_if(F.col("change") > 0).alias("arrivals"),
        lowest.alias("low"), F.max("balance").alias("high"))
    return days.select(
        "station_id", "date", "departures", "arrivals", F.greatest(-F.col("low.balance"), F.lit(0)).cast("bigint").alias("bikes_needed"),
        F.greatest("high", F.lit(0)).cast("bigint").alias("docks_needed"), F.when(F.col("low.balance") < 0, F.col("low.at")).alias("lowest_at"))


def top_start_stations(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` busiest (start station, rider type) pairs.

    ``orderBy(...).limit(n)`` plans as a per-partition top-n followed by a
    merge of n rows per task, so no full sort is needed.
    """
    counts = (rides(spark, base_dir, "start_station_name", "member_casual").filter(F.col("start_station_name").isNotNull())
              .groupBy("start_station_name", "member_casual").agg(F.count(F.lit(1)).alias("rides")))
    order = [F.col("rides").desc(), F.col("start_station_name").asc(), F.col("member_casual").asc()]
    top = counts.orderBy(*order).limit(n)
    return rank_small(top, order).select("rank", "start_station_name", "member_casual", "rides")


def _change_pct(current: Column, previous: Column) -> Column:
    return F.try_divide((current - previous).cast("double") * 100.0, previous.cast("double"))


def yearly_ride_change(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rides and mean length per rider type and year, with change from the previous year."""
    yearly = (rides(spark, base_dir, "member_casual", "ride_date", "ride_length")
              .groupBy("member_casual", F.year("ride_date").alias("year"))
              .agg(F.count(F.lit(1)).alias("rides"),
                   F.avg("ride_length").cast("double").alias("mean_ride_length")))
    w = Window.partitionBy("member_casual").orderBy("year")
    return yearly.select(
        "member_casual", "year", "rides", "mean_ride_length",
        _change_pct(F.col("rides"), F.lag("rides").over(w)).alias("rides_change_pct"),
        _change_pct(F.col("mean_ride_length"), F.lag("mean_ride_length").over(w)).alias("length_change_pct"))


def monthly_ride_change(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rides per rider type, year and month with change from the previous month of that year."""
    monthly = (rides(spark, base_dir, "member_casual", "ride_date", "ride_length")
               .groupBy("member_casual", F.year("ride_date").alias("year"),
                        F.month("ride_date").alias("month_number"))
               .agg(F.count(F.lit(1)).alias("rides"),
                    F.avg("ride_length").cast("double").alias("mean_ride_length")))
    w = Window.partitionBy("member_casual", "year").orderBy("month_number")
    month_names = F.array(*[F.lit(m) for m in MONTHS])
    return monthly.select(
        "member_casual", "year", F.element_at(month_names, F.col("month_number")).alias("month"),
        F.col("month_number").cast("int").alias("month_number"), "rides", "mean_ride_length",
        _change_pct(F.col("rides"), F.lag("rides").over(w)).alias("rides_change_pct"))


def _duplicate_summary(df: DataFrame, id_col: str, source: str) -> DataFrame:
    per_id = df.groupBy(id_col).agg(F.count(F.lit(1)).alias("_c"))
    ids = per_id.agg(F.sum("_c").alias("rows"), F.count(F.lit(1)).alias("distinct_ids"),
                     F.count_if(F.col("_c") > 1).alias("repeated_ids"))
    whole = df.groupBy(*df.columns).count().agg(F.count(F.lit(1)).alias("distinct_rows"))
    return with_scalars(ids, whole).select(
        F.lit(source).alias("source"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.col("distinct_ids").cast("bigint").alias("distinct_ids"),
        F.col("repeated_ids").cast("bigint").alias("repeated_ids"),
        (F.coalesce(F.col("rows"), F.lit(0)) - F.col("distinct_rows")).cast("bigint").alias("exact_repeats"))


def trip_duplicate_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw rows, distinct ids, repeated ids and exact repeated rows of each export."""
    old = read_table(spark, base_dir, "trips_old")
    new = read_table(spark, base_dir, "trips_new")
    return _duplicate_summary(old, "trip_id", "old").unionByName(
        _duplicate_summary(new, "ride_id", "new"))


def ride_length_quantiles_approx(spark: SparkSession, base_dir: str,
                                 accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile per rider type and month.

    ``percentile_approx`` keeps a bounded sketch per group (relative rank error
    1/accuracy) and merges sketches across partitions, so it scales to any
    group size; every reported value is a value of the group.
    """
    return (rides(spark, base_dir, "member_casual", "ride_date", "ride_length")
            .groupBy("member_casual", F.year("ride_date").alias("year"),
                     F.month("ride_date").alias("month_number"))
            .agg(F.count(F.lit(1)).alias("rides"),
                 F.percentile_approx("ride_length", [0.5, 0.9], accuracy).alias("_q"))
            .select("member_casual", "year", F.col("month_number").cast("int").alias("month_number"),
                    "rides", F.col("_q")[0].cast("bigint").alias("p50"),
                    F.col("_q")[1].cast("bigint").alias("p90")))


def station_name_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Station ids seen with more than one stored name across both exports."""
    def stations(table: str, *ends: str) -> DataFrame:
        both = F.array(*(F.struct(F.col(f"{end}_station_id").alias("station_id"), F.col(f"{end}_station_name").alias("name")) for end in ends))
        return read_table(spark, base_dir, table).select(F.inline(both))

    pairs = stations("trips_old", "from", "to").unionByName(stations("trips_new", "start", "end")).filter(F.col("name").isNotNull())
    per_name = pairs.groupBy("station_id", "name").agg(F.count(F.lit(1)).alias("_rows"))
    return (per_name.groupBy("station_id")
            .agg(F.sort_array(F.collect_list("name")).alias("names"),
                 F.sum("_rows").cast("bigint").alias("rows"))
            .withColumn("name_count", F.size("names").cast("int"))
            .filter(F.col("name_count") >= 2)
            .select("station_id", "name_count", "names", "rows"))

"""Trip jobs against their reference SQL, the upsert laws and the streaming job."""

from __future__ import annotations

import datetime
import tempfile

import pytest
from pyspark.sql import functions as F

from tessera.plans import reference_sql, trips
from tessera.sources.tables import SCHEMAS
from tessera.streaming import ride_counts
from tests.conftest import assert_same_rows

KEYS = {
    "trips_unify": ["ride_id"],
    "rides_by_rider_type": ["member_casual"],
    "ride_length_stats": ["member_casual"],
    "ride_length_summary": None,
    "rides_by_weekday": ["member_casual", "week_day"],
    "top_start_stations": ["rank"],
    "yearly_ride_change": ["member_casual", "year"],
    "monthly_ride_change": ["member_casual", "year", "month_number"],
    "trip_duplicate_check": ["source"],
    "station_name_conflicts": ["station_id"],
}


def test_stream_daily_counts_match_and_survive_rerun(spark, sf, duck):
    root = tempfile.mkdtemp(prefix="stream-")
    sql = reference_sql("tessera.streaming", "rides_stream_daily_counts")
    out = ride_counts.rides_stream_daily_counts(spark, sf, root=root)
    assert_same_rows(out, duck, sql, ["ride_date", "member_casual"])
    again = ride_counts.rides_stream_daily_counts(spark, sf, root=root)
    assert_same_rows(again, duck, sql, ["ride_date", "member_casual"])


@pytest.mark.parametrize("order", [[0, 1, 2], [2, 1, 0], [1, 2, 0]])
def test_stream_counts_a_ride_once_on_any_date(spark, order):
    """Re-exports with another start date, in one batch, in many, in any order and with a restart between."""
    def row(ride, day, minutes, rider="member"):
        start = datetime.datetime(2020, 2, day, 8)
        return (ride, "docked_bike", start, start + datetime.timedelta(minutes=minutes), "A", 1, "B", 2, 41.9, -87.6, 41.9, -87.6, rider)

    # Rides made up for the test: "moved" leaves its first date empty, "back" returns to it.
    exports = [
        [row("moved", 1, 10), row("back", 2, 10), row("stays", 2, 5)],
        [row("moved", 3, 20), row("back", 4, 20), row("stays", 2, 5)],
        [row("back", 2, 60 * 72), row("new", 3, 7, "casual")],
    ]
    source, root = tempfile.mkdtemp(prefix="exports-"), tempfile.mkdtemp(prefix="stream-")
    whole = tempfile.mkdtemp(prefix="exports-")
    for number in order:
        rows = spark.createDataFrame(exports[number], SCHEMAS["trips_new"]).coalesce(1)
        rows.write.mode("append").parquet(source)
        rows.write.mode("append").parquet(whole)
        found = ride_counts.run_daily_counts(spark, source, root, max_files=1)
    at_once = ride_counts.run_daily_counts(spark, whole, tempfile.mkdtemp(prefix="stream-"))
    expected = [(datetime.date(2020, 2, 2), "member", 2, 60 * 5 + 3600 * 72), (datetime.date(2020, 2, 3), "casual", 1, 420),
                (datetime.date(2020, 2, 3), "member", 1, 1200)]
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, at_once.collect())) == expected


def test_approx_quantiles_are_group_values_within_rank_error(spark, sf):
    approx = trips.ride_length_quantiles_approx(spark, sf).collect()
    r = trips.rides(spark, sf).withColumn("year", F.year("ride_date")).withColumn(
        "month_number", F.month("ride_date"))
    groups = {}
    for row in r.select("member_casual", "year", "month_number", "ride_length").collect():
        groups.setdefault((row[0], row[1], row[2]), []).append(row[3])
    for a in approx:
        values = sorted(groups[(a["member_casual"], a["year"], a["month_number"])])
        n = len(values)
        assert a["rides"] == n
        for p, v in ((0.5, a["p50"]), (0.9, a["p90"])):
            assert v in values
            lo = values.index(v)
            hi = n - 1 - values[::-1].index(v)
            target = p * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_station_balance_moves_events_once_and_counts_an_instant_together(spark, tmp_path):
    """Made-up rides; one lacks its start time and its end station."""
    eight, nine, ten = (datetime.datetime(2020, 2, 1, hour) for hour in (8, 9, 10))
    stops = [("a", eight, 1, nine, 2), ("b", eight, 1, nine, 1), ("c", nine, 2, nine, 1), ("c", nine, 2, nine, 1), ("d", None, 2, ten, None)]
    rides = [(ride, None, start, end, None, left, None, reached, None, None, None, None, "member") for ride, start, left, end, reached in stops]
    spark.createDataFrame(rides, SCHEMAS["trips_new"]).write.parquet(f"{tmp_path}/trips_new.parquet")
    spark.createDataFrame([], SCHEMAS["trips_old"]).write.parquet(f"{tmp_path}/trips_old.parquet")
    found = trips.station_bike_balance(spark, str(tmp_path))
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 2
    day = eight.date()
    assert sorted(map(tuple, found.collect()), key=str) == [
        (1, day, 2, 2, 2, 0, eight), (2, None, 1, 0, 1, 0, None), (2, day, 1, 1, 0, 0, None), (None, day, 0, 1, 0, 1, None)]

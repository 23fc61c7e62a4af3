"""Whole-table summary, HTML grids, map clusters, payload ranges, group means and class history against plain versions."""

from __future__ import annotations

import datetime
import math
import random
from collections import defaultdict

import numpy as np
import pytest

from tessera.functions.html_tables import table_cells
from tessera.operators import profile
from tessera.plans import inventory, launches, profiles, trips
from tests.conftest import data_dir


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.1"])
def test_summary_equals_sorted_columns(spark, duck, scale):
    """The larger table is beyond the size at which ranges are narrowed."""
    found = {(r.column, r.statistic): r for r in profiles.table_summary(spark, data_dir(scale)).collect()}
    assert len(found) == 48
    table = f"read_parquet('{data_dir(scale)}/trips_new.parquet')"
    for column in {c for c, _ in found}:
        is_time = column.endswith("_at")
        value = f"epoch_us({column})::double" if is_time else f"{column}::double"
        low, quartiles, mean, high, missing = duck.execute(
            f"select min(v), quantile_cont(v, [0.25, 0.5, 0.75]), avg(v), max(v), count(*) - count(v) from (select {value} v from {table})").fetchone()
        for statistic, expected in zip(("min", "q1", "median", "q3", "mean", "max"), (low, *quartiles, mean, high)):
            row = found[column, statistic]
            assert row.missing == missing
            if is_time:
                seconds = (row.time - datetime.datetime(1970, 1, 1)).total_seconds()
                assert row.number is None and abs(seconds - math.floor(expected / 1e6)) <= (statistic == "mean")
            else:
                assert row.time is None and row.number == pytest.approx(expected, rel=1e-12)


def test_summary_of_odd_columns(spark):
    day = datetime.date(2020, 1, 31)
    rows = [(1.0, None, day, "x", True), (float("nan"), None, None, "y", None), (4.0, None, day + datetime.timedelta(1), "z", False), (2.0, None, day, None, None)]
    found = {(r.column, r.statistic): (r.number, r.time, r.missing) for r in profile.table_summary(
        spark.createDataFrame(rows, "`a b` double, empty int, day date, text string, flag boolean")).collect()}
    assert {c for c, _ in found} == {"a b", "empty", "day"}
    assert [found["a b", s][0] for s in ("min", "q1", "median", "mean", "q3", "max")] == [1.0, 1.5, 2.0, pytest.approx(7 / 3), 3.0, 4.0]
    assert set(v for (c, _), v in found.items() if c == "empty") == {(None, None, 4)}
    assert found["day", "median"] == (None, datetime.datetime(2020, 1, 31), 1) and found["day", "q3"][1] == datetime.datetime(2020, 1, 31, 12)


# Pages made up for the test.
NESTED = """<TABLE class="x"><tr><TH ColSpan=2>Head&nbsp;&amp;  co<td rowspan='3'>tall<br>cell
<tr><td>a<table><tr><td>inner<th>i2</table>b<td>c
<tr></tr><tr><td colspan="0">d</td><td colspan="x" rowspan=99>e<b>f</b></td></tr></table><table></table><p>text</p>"""


def test_nested_tables_and_spans():
    cells = {(t, r, c): (h, text) for t, r, c, h, text in table_cells(NESTED)}
    assert cells == {
        (1, 1, 1): (True, "Head & co"), (1, 1, 2): (True, "Head & co"), (1, 1, 3): (False, "tall cell"),
        (1, 2, 1): (False, "a b"), (1, 2, 2): (False, "c"), (1, 2, 3): (False, "tall cell"), (1, 3, 3): (False, "tall cell"),
        (1, 4, 1): (False, "d"), (1, 4, 2): (False, "ef"), (2, 1, 1): (False, "inner"), (2, 1, 2): (True, "i2")}
    assert list(table_cells(None)) == list(table_cells("")) == []
    wide = list(table_cells("<table><tr><td colspan=5000>w<tr><td rowspan=2>a<td>b<tr><td colspan=2>c</table>"))
    assert sum(r == 1 for _, r, *_ in wide) == 1000 and [(r, c, text) for _, r, c, _, text in wide if r == 3] == [(3, 1, "a"), (3, 2, "c"), (3, 3, "c")]


def test_clusters_split_up_with_the_zoom(spark, sf):
    markers = [r for r in launches.launch_markers(spark, sf).collect() if r.Latitude is not None]
    expected = defaultdict(list)
    for m in markers:
        a = math.radians(max(-85.0, min(85.0, m.Latitude)))
        for z in range(19):
            x, y = (2**z * (m.Longitude + 180) / 360, 2**z * (1 - math.log(math.tan(a) + 1 / math.cos(a)) / math.pi) / 2)
            expected[(z, *(max(0, min(2**z - 1, math.floor(v))) for v in (x, y)))].append(m)
    rows = launches.marker_clusters_by_zoom(spark, sf).collect()
    assert len(rows) == len(expected)
    for r in rows:
        own = expected[r.zoom, r.tile_x, r.tile_y]
        assert (r.markers, r.successes, r.failures) == (len(own), sum(m.Class == 1 for m in own), sum(m.Class == 0 for m in own))
        assert r.latitude == pytest.approx(np.mean([m.Latitude for m in own])) and r.sites == sorted({m.LaunchSite for m in own})


def test_any_payload_range_is_a_difference_of_two_rows(spark, sf):
    rng, counts = random.Random(6), defaultdict(list)
    for r in launches.payload_range_counts(spark, sf).collect():
        counts[r.site].append((r.PayloadMass, r.launches, r.successes))
    flown = launches.selected_launches(spark, sf).select("LaunchSite", "PayloadMass", "Class").collect()
    for site in counts:
        for _ in range(10):
            low, high = sorted(rng.choice(counts["ALL"])[0] + rng.choice([0, 0, 1]) for _ in range(2))
            up_to, below = (max((row for row in counts[site] if keep(row[0])), default=(0, 0, 0)) for keep in (lambda m: m <= high, lambda m: m < low))
            own = [r.Class for r in flown if r.PayloadMass is not None and low <= r.PayloadMass <= high and site in ("ALL", r.LaunchSite)]
            assert (up_to[1] - below[1], up_to[2] - below[2]) == (len(own), sum(own))


def test_every_ride_has_its_groups_figures(spark, sf):
    groups = defaultdict(list)
    rows = trips.rides_with_group_means(spark, sf).collect()
    for r in rows:
        groups[r.member_casual, r.year].append(r.ride_length)
    assert len(rows) == trips.rides(spark, sf, "ride_id").count() and len(groups) > 2
    for r in rows:
        own = groups[r.member_casual, r.year]
        assert r.number_of_rides == len(own)
    means = {(r.member_casual, r.year): r.average_ride_length for r in rows}
    assert all(means[g] == pytest.approx(np.mean(own)) for g, own in groups.items())


def test_last_month_of_class_history_is_the_current_classification(spark, sf):
    rows = {(r.month, r.productCode): r for r in inventory.abc_class_history(spark, sf).collect()}
    last = max(month for month, _ in rows)
    current = {r.productCode: r for r in inventory.abc_classification(spark, sf, start=str(last.replace(year=last.year - 1, month=last.month % 12 + 1) if last.month < 12 else last.replace(month=1))).collect()}
    assert {p for m, p in rows if m == last} == set(current)
    for product, r in current.items():
        own = rows[last, product]
        assert (own["rank"], own.revenue, own.abc_class) == (r["rank"], r.revenue, r.abc_class)
        assert own.cumulative_share == pytest.approx(r.cumulative_share)
    for (month, product), r in rows.items():
        before = rows.get(((month - datetime.timedelta(1)).replace(day=1), product))
        assert r.previous_class == (before and before.abc_class)

"""Wiki extraction against an independent parser, proximity and profiles against SQL."""

from __future__ import annotations

import datetime
import math
import re
from html.parser import HTMLParser

import pytest

from tessera.plans import geo, profiles, reference_sql
from tessera.sources import read_table
from tests.conftest import assert_same_rows


class _Cells(HTMLParser):
    """Independent reading of launch tables with the standard library parser."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.tables, self.depth_sup, self.in_a = [], 0, 0
        self.table = self.row = self.cell = None

    def handle_starttag(self, tag, attrs):
        a = dict(attrs)
        if tag == "table":
            classes = (a.get("class") or "").split()
            target = all(c in classes for c in ("wikitable", "plainrowheaders", "collapsible"))
            self.table = [] if target else None
        elif tag == "tr" and self.table is not None:
            self.row = []
        elif tag in ("td", "th") and self.row is not None:
            self.cell = {"tag": tag, "text": "", "plain": "", "link": None, "link_text": ""}
        elif tag == "br" and self.cell is not None:
            self.cell["text"] += "\n"
            self.cell["plain"] += "\n"
        elif tag == "sup":
            self.depth_sup += 1
        elif tag == "a" and self.cell is not None:
            self.in_a += 1

    def handle_endtag(self, tag):
        if tag == "table" and self.table is not None:
            self.tables.append(self.table)
            self.table = None
        elif tag == "tr" and self.row is not None:
            self.table.append(self.row)
            self.row = None
        elif tag in ("td", "th") and self.cell is not None:
            self.row.append(self.cell)
            self.cell = None
        elif tag == "sup":
            self.depth_sup -= 1
        elif tag == "a" and self.cell is not None:
            self.in_a -= 1
            if self.cell["link"] is None and not self.depth_sup:
                self.cell["link"] = self.cell["link_text"]

    def handle_data(self, data):
        if self.cell is None:
            return
        self.cell["text"] += data
        if not self.depth_sup:
            self.cell["plain"] += data
            if self.in_a:
                self.cell["link_text"] += data


def _clean(s):
    s = s.replace(" ", " ").strip()
    return s or None


def _expected_records(html_pages):
    out = []
    for page_id, html in html_pages:
        p = _Cells()
        p.feed(html)
        for ti, table in enumerate(p.tables, start=1):
            for row in table:
                ths = [c for c in row if c["tag"] == "th"]
                tds = [c for c in row if c["tag"] == "td"]
                if not ths or not re.fullmatch(r"[0-9]+", _clean(ths[0]["text"].replace("\n", " ")) or ""):
                    continue
                date_part, _, time_part = tds[0]["text"].partition("\n")
                try:
                    date = datetime.datetime.strptime(_clean(date_part) or "", "%d %B %Y").date()
                except ValueError:
                    date = None
                mass_text = _clean(tds[4]["text"])
                m = re.match(r"^(.*?kg)", mass_text or "")
                mass_text = m.group(1) if m else None
                num = re.search(r"([0-9][0-9,]*(?:\.[0-9]+)?)", mass_text or "")
                link_or_text = lambda c: _clean(c["link"] or "") or _clean(c["plain"].replace("\n", " "))
                out.append((page_id, ti, int(_clean(ths[0]["text"])), date, _clean(time_part),
                            link_or_text(tds[1]), _clean(tds[2]["text"]), _clean(tds[3]["text"]),
                            mass_text, float(num.group(1).replace(",", "")) if num else None,
                            _clean(tds[5]["text"]), link_or_text(tds[6]), _clean(tds[7]["text"]),
                            _clean(re.sub(r"\s*\n\s*", " ", tds[8]["text"]))))
    return sorted(out, key=lambda r: (r[0], r[1], r[2]))


def test_proximity_matches_reference_sql(spark, sf, duck):
    assert_same_rows(geo.launch_site_proximity(spark, sf), duck,
                     reference_sql("tessera.plans.geo", "launch_site_proximity"), ["launchpad_id", "kind"])


def test_null_profile_matches_reference_sql(spark, sf, duck):
    assert_same_rows(profiles.null_profile(spark, sf), duck,
                     reference_sql("tessera.plans", "null_profile"), ["column"])


def test_schema_profile_lists_declared_types(spark, sf):
    rows = profiles.schema_profile(spark, sf, table="trips_new").orderBy("position").collect()
    assert [r["column"] for r in rows][:3] == ["ride_id", "rideable_type", "started_at"]
    assert rows[2]["data_type"] == "timestamp_ntz"


def _sorted_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: (r[0], str(r[2])))


def _assert_same(a, b):
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert x[:5] == y[:5] and abs(x[5] - y[5]) < 1e-6, (x, y)


def _scan(pads, marks):
    """Every pad with every landmark, in plain Python."""
    nearest = {}
    for p in pads.collect():
        for m in marks.collect():
            a, b, c, d = map(math.radians, (p.latitude, p.longitude, m.latitude, m.longitude))
            h = math.sin((c - a) / 2) ** 2 + math.cos(a) * math.cos(c) * math.sin((d - b) / 2) ** 2
            row = (2 * 6373.0 * math.asin(min(1, math.sqrt(h))), m.landmark_id, m.name, p.name)
            key = (p.launchpad_id, m.kind)
            nearest[key] = min(nearest.get(key, row), row, key=lambda r: (round(r[0], 6), r[1]))
    return sorted(((k[0], r[3], k[1], r[1], r[2], r[0]) for k, r in nearest.items()), key=lambda r: (r[0], str(r[2])))


def test_pad_without_coordinates_has_no_distance(spark, sf):
    pads = spark.createDataFrame([("x", "X", None, 1.0)], "launchpad_id string, name string, latitude double, longitude double")
    rows = geo.nearest_landmarks(pads, read_table(spark, sf, "landmarks")).collect()
    assert len(rows) == 4 and all(r.distance_km is None and r.landmark_id is None for r in rows)


def test_cell_search_equals_full_scan(spark, sf):
    pads = read_table(spark, sf, "launchpads")
    marks = read_table(spark, sf, "landmarks")
    _assert_same(_sorted_rows(geo.nearest_landmarks(pads, marks)), _scan(pads, marks))


def test_cell_search_near_poles_and_date_line(spark):
    # Made-up points for the test: pads at a pole, on both sides of the date
    # line, and one far from every landmark; landmarks of two kinds, one kind
    # only on the other side of the globe.
    pads = spark.createDataFrame(
        [("n", "North", 89.99, 10.0), ("e", "East", 0.5, 179.99), ("w", "West", -0.5, -179.99),
         ("far", "Far", -60.0, 60.0)],
        "launchpad_id string, name string, latitude double, longitude double")
    marks = spark.createDataFrame(
        [(1, "city", "c1", 89.98, -170.0), (2, "city", "c2", 0.4, -179.98), (3, "city", "c3", 10.0, 10.0),
         (4, "rail", "r1", -0.4, 179.995), (5, "rail", "r2", 45.0, -100.0), (6, "city", "c4", 0.4, -179.98)],
        "landmark_id long, kind string, name string, latitude double, longitude double")
    scan = _scan(pads, marks)
    cells = _sorted_rows(geo.nearest_landmarks(pads, marks))
    assert len(scan) == 8
    _assert_same(cells, scan)
    by_key = {(r[0], r[2]): r for r in cells}
    assert by_key[("e", "city")][3] == 2 and by_key[("w", "rail")][3] == 4


def test_landmark_lines_match_reference_sql(spark, sf, duck):
    assert_same_rows(geo.pad_landmark_lines(spark, sf), duck,
                     reference_sql("tessera.plans.geo", "pad_landmark_lines"), ["launchpad_id", "kind"])


def test_landmark_line_labels_and_end_points(spark, sf):
    lines = geo.pad_landmark_lines(spark, sf).collect()
    near = {(r["launchpad_id"], r["kind"]): r for r in geo.launch_site_proximity(spark, sf).collect()}
    assert len(lines) == len(near)
    for r in lines:
        assert r["distance_label"] == "{:10.2f} KM".format(r["distance_km"])
        assert near[(r["launchpad_id"], r["kind"])]["landmark_id"] == r["landmark_id"]

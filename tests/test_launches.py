"""Launch jobs against their reference SQL, plus the laws of labels and markers."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from tessera.plans import launches, reference_sql
from tessera.plans.launches import documents
from tests.conftest import assert_same_rows

KEYS = {
    "api_object_latest": ["object_id"],
    "launch_enrichment": ["FlightNumber"],
    "launch_outcome_labels": ["FlightNumber"],
    "landing_success_rate": None,
    "launches_per_site": ["LaunchSite"],
    "launches_per_orbit": ["Orbit"],
    "landing_outcome_counts": ["Outcome"],
    "launch_core_landings": ["id", "core_position"],
    "success_rate_by_orbit": ["Orbit"],
    "success_rate_by_year": ["year"],
    "launch_scatter_bins": ["flight_bin", "mass_bin", "LaunchSite", "Orbit", "Class"],
    "launch_markers": ["FlightNumber"],
    "site_marker_clusters": ["cell_lat", "cell_lon"],
    "pads_by_equator_distance": ["launchpad_id"],
    "dashboard_success_by_site": ["LaunchSite"],
    "dashboard_site_outcomes": ["outcome"],
    "dashboard_payload_scatter": ["FlightNumber"],
    "dashboard_payload_bounds": None,
}
WRITES = {"api_object_latest": "root", "launch_enrichment": "output", "launch_outcome_labels": "output"}


def test_flight_numbers_are_dense(spark, sf):
    nums = [r[0] for r in launches.enriched_launches(spark, sf).select("FlightNumber").collect()]
    assert sorted(nums) == list(range(1, len(nums) + 1))


def test_no_null_payload_mass_after_imputing(spark, sf):
    assert launches.enriched_launches(spark, sf).filter(F.col("PayloadMass").isNull()).count() == 0


def test_invalid_bodies_are_quarantined(spark):
    # Made-up fetch log for the test: one truncated body, one body without id,
    # one JSON array and two fetches of one object.
    rows = [
        ("p1", "payloads", "2022-01-01 00:00:00", '{"id": "p1", "mass_kg": 10, "orbit": "LEO", "customers": ["A"]}'),
        ("p1", "payloads", "2022-01-02 00:00:00", '{"id": "p1", "mass_kg": 12.5, "orbit": null, "customers": ["B", "C"]}'),
        ("p2", "payloads", "2022-01-03 00:00:00", '{"id": "p2", "mass_kg": 1'),
        ("c1", "cores", "2022-01-01 00:00:00", '{"serial": "B1", "block": 5}'),
        ("c2", "cores", "2022-01-01 00:00:00", '[{"id": "c2"}]'),
        ("c3", "cores", "2022-01-01 00:00:00", '{"id": "c3", "serial": "B3", "block": null, "reuse_count": 2}'),
    ]
    df = spark.createDataFrame(rows, "object_id string, endpoint string, fetched_at string, body string") \
        .withColumn("fetched_at", F.col("fetched_at").cast("timestamp_ntz"))
    out = {r["object_id"]: r for r in launches.latest_objects(df).collect()}
    assert sorted(out) == ["c3", "p1"]
    assert out["p1"]["mass_kg"] == 12.5 and out["p1"]["orbit"] is None and out["p1"]["customers"] == ["B", "C"]
    assert out["c3"]["serial"] == "B3" and out["c3"]["block"] is None and out["c3"]["reuse_count"] == 2
    bad = launches.parse_objects(df).filter(~F.col("valid")).select("object_id").collect()
    assert sorted(r[0] for r in bad) == ["c1", "c2", "p2"]


def test_flat_documents_match_reference_sql(spark, sf, duck, tmp_path):
    df = documents.launch_documents_flat(spark, sf, output=str(tmp_path))
    assert_same_rows(df, duck, reference_sql("tessera.plans.launches", "launch_documents_flat"), ["object_id"])
    set_aside = spark.read.parquet(f"{tmp_path}/quarantine/version-*").count()
    assert set_aside > 0 and df.count() + set_aside == spark.read.parquet(f"{sf}/launch_documents.parquet").count()


def test_flat_documents_keep_odd_bodies_apart(spark):
    # Made-up bodies for the test: a new field, a nested null, an empty object, and five that are no single object.
    bodies = ['{"id": "a", "links": {"patch": {"small": "s"}}, "new": 1, "crew": []}', '{"id": "b", "links": {"patch": null}}',
              "{}", '{"id": "c"', '{"id": "d"} x', '[{"id": "e"}]', "", None]
    rows = spark.createDataFrame([(str(i), b) for i, b in enumerate(bodies)], "object_id string, body string")
    found = {r["object_id"]: r for r in documents.flatten_documents(
        rows.withColumn("fetched_at", F.lit(None).cast("timestamp_ntz"))).collect()}
    assert [found[str(i)]["readable"] for i in range(8)] == [True] * 3 + [False] * 5
    assert (found["0"]["links.patch.small"], found["0"]["undeclared"]) == ("s", ["crew", "new"])
    assert (found["1"]["id"], found["1"]["links.patch.small"], found["1"]["undeclared"]) == ("b", None, [])
    assert [found[str(i)]["id"] for i in range(2, 8)] == [None] * 6 and found["3"]["body"] == bodies[3]

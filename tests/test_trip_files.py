"""Raw CSV exports: made-up files with known accepted and rejected records, and the given files."""

from __future__ import annotations

import datetime

from tessera.plans.trips import files
from tessera.sources import newest_version

OLD, NEW = ",".join(files.OLD), ",".join(files.NEW)


def _new(ride: str, start: str = "2020-01-05 10:00:00", station: str = "7", name: str = "A") -> str:
    return f'{ride},bike,{start},2020-01-05 10:05:00,{name},{station},,8,1.0,2.0,,,member'


def test_records_are_typed_or_set_aside(spark):
    old = '1,2019-01-05 10:00:00,2019-01-05 10:05:00,5,"1,031.0",7,"A ""B"",\nC",8,D,Subscriber,,\r\n'
    content = {
        1: f"{OLD}\r\n{old}\r\n2,cut\r\n",
        2: "\n".join([NEW, _new("r1"), _new(""), _new("r3", start="2020-02-30 10:00:00"), _new("r4", station="x"),
                      _new("r5", station=""), _new("r6") + ",more", _new("r7", name='"open')]),
        3: "id,name\n1,A\n", 4: "", 5: None, 6: NEW,
    }
    rows = files.typed_records(spark.createDataFrame(list(content.items()), "file_id long, content string")).collect()
    found = {(r.file_id, r.record_no): r.reason for r in rows}
    assert found == {
        (1, 1): None, (1, 2): "wrong number of fields", (2, 1): None, (2, 2): "no ride id", (2, 3): "unreadable time",
        (2, 4): "unreadable station id", (2, 5): None, (2, 6): "wrong number of fields", (2, 7): "unclosed quote",
        (3, 0): "unknown header", (4, 0): "unknown header", (5, 0): "unknown header"}
    first = next(r for r in rows if r.file_id == 1 and r.record_no == 1)
    assert (first.ride_id, first.started_at, first.start_station_id, first.start_station_name, first.member_casual) == (
        "1", datetime.datetime(2019, 1, 5, 10), 7, 'A "B",\nC', "Subscriber")


def test_accepted_and_rejected_are_all_records(spark, sf, tmp_path):
    rides = files.trip_csv_import(spark, sf, output=str(tmp_path))
    rejected = spark.read.parquet(newest_version(spark, f"{tmp_path}/quarantine"))
    contents = spark.read.parquet(f"{sf}/trip_export_files.parquet").collect()
    records = sum(sum(1 for _ in files.csv_records(f.content)) - 1 for f in contents if f.content.startswith((OLD, NEW)))
    assert rides.count() + rejected.filter("record_no > 0").count() == records > 0
    assert 0 < rejected.count() < 0.05 * records

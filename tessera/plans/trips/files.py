"""Raw CSV trip exports, one file per row, read into one typed table.

A small helper cuts each file into records, because quoted fields may hold line
breaks and rejected records are numbered too.  Everything after that, types and
checks included, is done by Spark columns.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import job_path
from tessera.sources import SCHEMAS, save_table

OLD, NEW = SCHEMAS["trips_old"].fieldNames(), SCHEMAS["trips_new"].fieldNames()
#: Column of the typed table: (its name in the older, in the newer export).
MAPPING = {
    "ride_id": ("trip_id", "ride_id"),
    "started_at": ("start_time", "started_at"), "ended_at": ("end_time", "ended_at"),
    "start_station_id": ("from_station_id", "start_station_id"), "start_station_name": ("from_station_name", "start_station_name"),
    "end_station_id": ("to_station_id", "end_station_id"), "end_station_name": ("to_station_name", "end_station_name"),
    "member_casual": ("usertype", "member_casual"),
}
_RECORD = "file_id long, record_no long, format string, fields array<string>, closed boolean"


def csv_records(content: str) -> Iterator[tuple[list[str], bool]]:
    """Fields of each record that isn't an empty line, and whether its last quote is closed."""
    csv.field_size_limit(2**31 - 1)
    read: list[str] = []

    def lines() -> Iterator[str]:
        for line in io.StringIO(content, newline=""):
            read.append(line)
            yield line

    for fields in csv.reader(lines()):
        raw = "".join(read)
        read.clear()
        if fields:
            yield fields, raw.count('"') % 2 == 0


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [c.split()[0] for c in _RECORD.split(", ")]
    types = [pa.int64(), pa.int64(), pa.string(), pa.list_(pa.string()), pa.bool_()]
    for batch in batches:
        for file_id, content in zip(batch["file_id"].to_pylist(), batch["content"]):
            records = csv_records(content.as_py() or "")
            header, _ = next(records, ([], True))
            kind = "old" if header == OLD else "new" if header == NEW else None
            rows = [(file_id, 0, None, header, True)] if kind is None else [
                (file_id, n, kind, fields, closed) for n, (fields, closed) in enumerate(records, 1)]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)


def typed_records(files: DataFrame) -> DataFrame:
    """The typed columns of each record with the ``reason`` why it is rejected (null: accepted).

    A file whose header is neither export's is one row with record_no 0.
    """
    records = files.select("file_id", "content").mapInArrow(_records, _RECORD)

    def text(name: str) -> Column:
        old, new = MAPPING[name]
        place = F.when(F.col("format") == "old", OLD.index(old) + 1).otherwise(NEW.index(new) + 1)
        return F.nullif(F.try_element_at("fields", place), F.lit(""))

    times, stations = ("started_at", "ended_at"), ("start_station_id", "end_station_id")
    typed = records.select("*", *(text(c).alias(c) for c in MAPPING)).withColumns({
        **{f"_{c}": F.when(F.col(c).rlike(r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$"), F.col(c).try_cast("timestamp_ntz")) for c in times},
        **{f"_{c}": F.when(F.col(c).rlike(r"^[+-]?\d+$"), F.col(c).try_cast("bigint")) for c in stations}})
    width = F.when(F.col("format") == "old", len(OLD)).otherwise(len(NEW))
    reason = (F.when(F.col("format").isNull(), "unknown header").when(~F.col("closed"), "unclosed quote")
              .when(F.size("fields") != width, "wrong number of fields").when(F.col("ride_id").isNull(), "no ride id")
              .when(F.col("_started_at").isNull() | F.col("_ended_at").isNull(), "unreadable time")
              .when(F.greatest(*(F.col(c).isNotNull() & F.col(f"_{c}").isNull() for c in stations)), "unreadable station id"))
    return typed.select("file_id", "record_no", *(F.col(f"_{c}" if c in times + stations else c).alias(c) for c in MAPPING),
                        "fields", reason.alias("reason"))


def trip_csv_import(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Save the accepted records of all raw exports as a typed table, and the rejected ones beside it with the reason."""
    target = output or job_path(spark, "trip_csv_import", base_dir)
    records = typed_records(spark.read.parquet(f"{base_dir}/trip_export_files.parquet"))
    save_table(records.filter("reason is not null").select("file_id", "record_no", "fields", "reason"), target + "/quarantine")
    return save_table(records.filter("reason is null").drop("fields", "reason"), target + "/rides")

"""Declared schemas of the input tables and readers that apply them.

Inputs are read with a declared schema rather than inferred, so a changed
export fails loudly at the scan instead of silently changing types downstream.
Each table is one parquet dataset ``<base_dir>/<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _L, _I, _D = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType()
_B, _DT, _TS = T.BooleanType(), T.DateType(), T.TimestampNTZType()
_MONEY = T.DecimalType(18, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


CORE_SCHEMA = _schema(
    ("core", _S), ("flight", _I), ("gridfins", _B), ("legs", _B), ("reused", _B),
    ("landing_attempt", _B), ("landing_success", _B), ("landing_type", _S), ("landpad", _S),
)

# The JSON body of a launch document.
LAUNCH_DOCUMENT_SCHEMA = _schema(
    ("id", _S), ("name", _S), ("flight_number", _L), ("date_utc", _S), ("rocket", _S), ("success", _B), ("details", _S),
    ("fairings", _schema(("reused", _B), ("recovered", _B))),
    ("links", _schema(("patch", _schema(("small", _S), ("large", _S))), ("webcast", _S))),
    ("payloads", T.ArrayType(_S)),
    ("cores", T.ArrayType(_schema(("core", _S), ("flight", _I), ("landing_success", _B)))),
)

SCHEMAS: dict[str, T.StructType] = {
    "warehouses": _schema(("warehouseCode", _S), ("warehouseName", _S), ("warehousePctCap", _S)),
    "products": _schema(
        ("productCode", _S), ("productName", _S), ("productLine", _S),
        ("quantityInStock", _I), ("buyPrice", _MONEY), ("warehouseCode", _S),
    ),
    "order_headers": _schema(
        ("orderNumber", _L), ("orderDate", _DT), ("requiredDate", _DT), ("shippedDate", _DT),
        ("status", _S), ("comments", _S), ("customerNumber", _L),
    ),
    "order_lines": _schema(
        ("orderNumber", _L), ("orderLineNumber", _I), ("productCode", _S),
        ("quantityOrdered", _I), ("priceEach", _MONEY),
    ),
    "trips_old": _schema(
        ("trip_id", _L), ("start_time", _TS), ("end_time", _TS), ("bikeid", _L),
        ("tripduration", _S), ("from_station_id", _L), ("from_station_name", _S),
        ("to_station_id", _L), ("to_station_name", _S), ("usertype", _S),
        ("gender", _S), ("birthyear", _I),
    ),
    "trips_new": _schema(
        ("ride_id", _S), ("rideable_type", _S), ("started_at", _TS), ("ended_at", _TS),
        ("start_station_name", _S), ("start_station_id", _L), ("end_station_name", _S),
        ("end_station_id", _L), ("start_lat", _D), ("start_lng", _D), ("end_lat", _D),
        ("end_lng", _D), ("member_casual", _S),
    ),
    "rockets": _schema(("rocket_id", _S), ("name", _S), ("stages", _I), ("active", _B)),
    "launchpads": _schema(
        ("launchpad_id", _S), ("name", _S), ("full_name", _S), ("latitude", _D),
        ("longitude", _D), ("locality", _S),
    ),
    "landmarks": _schema(
        ("landmark_id", _L), ("kind", _S), ("name", _S), ("latitude", _D), ("longitude", _D),
    ),
    "launches": _schema(
        ("id", _S), ("flight_number", _L), ("name", _S), ("date_utc", _S), ("rocket", _S),
        ("launchpad", _S), ("success", _B), ("payloads", T.ArrayType(_S, True)),
        ("cores", T.ArrayType(CORE_SCHEMA, True)), ("upcoming", _B),
    ),
    "api_objects": _schema(("object_id", _S), ("endpoint", _S), ("fetched_at", _TS), ("body", _S)),
    "launch_documents": _schema(("object_id", _S), ("fetched_at", _TS), ("body", _S)),
    "launch_pages": _schema(("page_id", _L), ("url", _S), ("fetched_at", _TS), ("html", _S)),
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one input table; tables with a declared schema are read with it."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base_dir, name))

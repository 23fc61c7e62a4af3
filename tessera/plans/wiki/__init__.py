"""Launch records from fetched wiki pages, and the questions asked of them.

Each page holds launch tables (class list containing ``wikitable``,
``plainrowheaders`` and ``collapsible``).  A launch row has a ``<th>`` with the
flight number followed by nine ``<td>`` cells; description rows have no
``<th>`` and are skipped, as are rows whose header is not only digits.

The extraction is a chain of ``regexp_extract_all`` + ``posexplode`` steps
(page → tables → rows → cells) followed by column expressions, all in the
JVM.  Target tables are picked and numbered inside each page's array before
exploding, so no shuffle is needed until a report aggregates.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tessera.functions.html_tables import table_cells
from tessera.operators.ordering import rank_small
from tessera.session import job_path
from tessera.sources import read_table, export_csv, save_table

# Class names a launch table carries.
LAUNCH_TABLE_CLASSES = ["wikitable", "plainrowheaders", "collapsible"]
DATE_FORMAT = "d MMMM yyyy"
RECORD_COLUMNS = ["page_id", "table_index", "flight_number", "date", "time", "booster_version",
                  "launch_site", "payload", "payload_mass_text", "payload_mass_kg", "orbit",
                  "customer", "launch_outcome", "booster_landing"]


# ---------------------------------------------------------------------------
# Jobs


def html_table_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every table of every page as a grid of cell texts, nested tables and spanning cells resolved."""
    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for page, html in zip(batch["page_id"].to_pylist(), batch["html"]):
                found = list(zip(*table_cells(html.as_py())))
                if found:
                    types = [pa.int32(), pa.int32(), pa.int32(), pa.bool_(), pa.string()]
                    yield pa.RecordBatch.from_arrays([pa.array([page] * len(found[0]), pa.int64()), *map(pa.array, found, types)],
                                                     ["page_id", "table_no", "row_no", "column_no", "is_header", "text"])

    return read_table(spark, base_dir, "launch_pages").select("page_id", "html").mapInArrow(
        cells, "page_id long, table_no int, row_no int, column_no int, is_header boolean, text string")

"""Incremental upsert of trip export batches into the rides table.

Each export (or any slice of one) is a batch: its rows are mapped and cleaned
exactly as the unify job does, then upserted by ride id keeping the row with
the latest end (see :mod:`tessera.operators.upsert`).  After all batches are
merged, in any order and with repeats, the table equals the unified rides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import upsert
from tessera.plans.trips import cleaned_rows, map_new, map_old
from tessera.session import job_path
from tessera.sources import files_tag, read_table, table_path


def merge_exports(spark: SparkSession, root: str, mapped: dict[str, DataFrame]) -> DataFrame:
    """Upsert mapped export batches, given by their ids, by ride id; batches already merged are skipped."""
    return upsert.merge_batches(spark, root, {batch_id: cleaned_rows(rows) for batch_id, rows in mapped.items()},
                                ["ride_id"], ["ended_at"])


def trips_upsert(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Merge the older and the newer export as two batches into the rides table.

    A batch is named by its files, so an export that has grown or changed is merged again.
    """
    return merge_exports(spark, root or job_path(spark, "trips_upsert", base_dir), {
        f"{name}:{files_tag(spark, table_path(base_dir, name))}": to_rides(read_table(spark, base_dir, name))
        for name, to_rides in (("trips_old", map_old), ("trips_new", map_new))})

"""Distances from launch pads to nearby landmarks.

Pads and landmarks are placed on the unit sphere as 3-d points and dealt to cubes.
Each pad is matched by an equi-join only with landmarks of the kinds it still
lacks, in the 27 cubes around its own.  A match is final once its chord is shorter
than the cube side, because any landmark outside those cubes is at least one side
away.  What is left is tried again with larger cubes, until one level holds the whole sphere.

The nearest landmark per (pad, kind) is a ``min(struct(distance, id, name))``
aggregate, combined map-side; ties go to the smaller landmark id.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.columns import haversine_km
from tessera.operators.broadcast import with_scalars
from tessera.session import ensure_checkpoint_dir
from tessera.sources import read_table

# Cube side (chord length on the unit sphere) of the finest cell level:
# about 50 km on the Earth.  Each further level is ``GROWTH`` times as large.
FINEST_CELL = 1.0 / 128
GROWTH = 4
_OFFSETS = list(itertools.product((-1, 0, 1), repeat=3))
_PAD_COLS = ["launchpad_id", "pad_name", "pad_lat", "pad_lon"]


def _unit_xyz(lat: Column, lon: Column, prefix: str) -> list[Column]:
    phi, lmb = F.radians(lat), F.radians(lon)
    return [(F.cos(phi) * F.cos(lmb)).alias(f"{prefix}x"), (F.cos(phi) * F.sin(lmb)).alias(f"{prefix}y"),
            F.sin(phi).alias(f"{prefix}z")]


def _pad_frame(pads: DataFrame) -> DataFrame:
    return pads.select("launchpad_id", F.col("name").alias("pad_name"),
                       F.col("latitude").alias("pad_lat"), F.col("longitude").alias("pad_lon"))


_POINTS = ["pad_latitude", "pad_longitude", "landmark_latitude", "landmark_longitude"]


def _candidate(pairs: DataFrame, *extra: Column) -> Column:
    return F.struct(haversine_km("pad_lat", "pad_lon", "latitude", "longitude").alias("distance_km"),
                    F.col("landmark_id"), F.col("name").alias("landmark_name"),
                    F.col("pad_lat").alias("pad_latitude"), F.col("pad_lon").alias("pad_longitude"),
                    F.col("latitude").alias("landmark_latitude"), F.col("longitude").alias("landmark_longitude"),
                    *extra).alias("c")


def _flatten(best: DataFrame, points: bool) -> DataFrame:
    return best.select("launchpad_id", "pad_name", "kind", F.col("c.landmark_id").alias("landmark_id"),
                       F.col("c.landmark_name").alias("landmark_name"),
                       *[F.col(f"c.{p}").alias(p) for p in (_POINTS if points else [])],
                       F.col("c.distance_km").alias("distance_km"))


def nearest_landmarks(pads: DataFrame, landmarks: DataFrame, points: bool = False) -> DataFrame:
    """Per (pad, landmark kind): the nearest landmark (ties: smaller id) and its distance.

    With ``points`` the rows also carry both end points' coordinates.  Where a pad has no
    coordinates, or no landmark of the kind has any, landmark and distance are null.
    """
    ensure_checkpoint_dir(pads.sparkSession)
    marks = landmarks.select("kind", "landmark_id", "name", "latitude", "longitude",
                             *_unit_xyz(F.col("latitude"), F.col("longitude"), "l"))
    kinds = landmarks.agg(F.collect_set("kind").alias("kinds"))
    todo = with_scalars(_pad_frame(pads), kinds).select(
        *_PAD_COLS, F.explode("kinds").alias("kind"), *_unit_xyz(F.col("pad_lat"), F.col("pad_lon"), "p"))
    found, side = None, FINEST_CELL
    while found is None or (side < 2.0 * GROWTH and not todo.isEmpty()):
        around = F.explode(F.array(*[F.struct(
            (F.floor(F.col("px") / side) + dx).alias("cx"), (F.floor(F.col("py") / side) + dy).alias("cy"),
            (F.floor(F.col("pz") / side) + dz).alias("cz")) for dx, dy, dz in _OFFSETS])).alias("cell")
        pad_cells = todo.select(*_PAD_COLS, "kind", "px", "py", "pz", around).select("*", "cell.*").drop("cell")
        mark_cells = marks.select("*", *(F.floor(F.col(f"l{c}") / side).alias(f"c{c}") for c in "xyz"))
        pairs = pad_cells.join(mark_cells, ["kind", "cx", "cy", "cz"])
        chord = F.sqrt(sum(F.pow(F.col(f"p{c}") - F.col(f"l{c}"), 2) for c in "xyz")).alias("chord")
        best = pairs.groupBy("launchpad_id", "pad_name", "kind").agg(F.min(_candidate(pairs, chord)).alias("c"))
        # A match is final when nothing outside the 27 cubes can be as close.
        settled = (best if side >= 2.0 else best.filter(F.col("c.chord") < F.lit(side * (1 - 1e-9)))).checkpoint()
        found = settled if found is None else found.unionByName(settled)
        todo = todo.join(settled.select("launchpad_id", "kind"), ["launchpad_id", "kind"], "left_anti").checkpoint()
        side *= GROWTH
    without = todo.select("launchpad_id", "pad_name", "kind", F.lit(None).cast(found.schema["c"].dataType).alias("c"))
    return _flatten(found.unionByName(without), points)


def launch_site_proximity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nearest coastline, railway, highway and city for each launch pad, in km."""
    return nearest_landmarks(read_table(spark, base_dir, "launchpads"),
                             read_table(spark, base_dir, "landmarks"))


def pad_landmark_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Map line rows: each pad joined to its nearest landmark of each kind, with a distance label.

    The two end points are the pad's and the landmark's coordinates; the label
    is the distance with two decimals, right-aligned in ten characters, then
    ``KM``, as drawn next to the line.
    """
    nearest = nearest_landmarks(read_table(spark, base_dir, "launchpads"),
                                read_table(spark, base_dir, "landmarks"), points=True)
    return nearest.withColumn("distance_label", F.format_string("%10.2f KM", F.col("distance_km")))

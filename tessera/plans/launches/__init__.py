"""Launch records: parse API objects, enrich launches, label landings and
derive the reporting, map and dashboard tables.

Input launches carry nested cores and payload ids; lookups come from small
fixed tables (rockets, launch pads) and from fetched API objects (payloads and
cores, one JSON body per fetch).  The enriched launch table is the base of
labels, rates, counts, map markers and dashboard data.

Scale notes: lookups are regular joins, so Spark broadcasts a table only when its
measured size is small; the API-object lookup grows with the data.
Flight numbers are assigned with the distributed ranking operator rather than
a one-task window.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.columns import arc_km, landing_outcome_text
from tessera.functions.json import json_object
from tessera.operators import upsert
from tessera.operators.broadcast import with_scalars
from tessera.operators.dedupe import latest_per_key
from tessera.operators.ordering import rank_small, ranked
from tessera.session import job_path
from tessera.sources import export_csv, files_tag, read_table, save_table, table_path

DEFAULT_CUT = "2020-11-13"
DEFAULT_ROCKET = "Kestrel 9"
# Landing outcomes that count as a failed or absent landing (class 0).
FAILED_OUTCOMES = ["False Ocean", "False ASDS", "False RTLS", "None None", "None ASDS"]

ENRICHED_COLUMNS = ["FlightNumber", "Date", "BoosterVersion", "PayloadMass", "Orbit", "LaunchSite",
                    "Outcome", "Flights", "GridFins", "Reused", "Legs", "LandingPad", "Block",
                    "ReusedCount", "Serial", "Longitude", "Latitude"]

BODY_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()), T.StructField("mass_kg", T.DoubleType()),
    T.StructField("orbit", T.StringType()), T.StructField("customers", T.ArrayType(T.StringType())),
    T.StructField("serial", T.StringType()), T.StructField("block", T.IntegerType()),
    T.StructField("reuse_count", T.IntegerType()),
])
OBJECT_COLUMNS = ["object_id", "endpoint", "fetched_at", "mass_kg", "orbit", "customers",
                  "serial", "block", "reuse_count"]


# ---------------------------------------------------------------------------
# API objects


def parse_objects(api_objects: DataFrame) -> DataFrame:
    """Parse each fetch body; ``valid`` is true for one JSON object with an id."""
    is_payload = F.col("endpoint") == "payloads"
    is_core = F.col("endpoint") == "cores"
    return (api_objects
            .withColumn("_b", json_object("body", BODY_SCHEMA))
            .withColumn("valid", F.col("_b.id").isNotNull())
            .select("object_id", "endpoint", "fetched_at", "body", "valid",
                    F.when(is_payload, F.col("_b.mass_kg")).alias("mass_kg"),
                    F.when(is_payload, F.col("_b.orbit")).alias("orbit"),
                    F.when(is_payload, F.col("_b.customers")).alias("customers"),
                    F.when(is_core, F.col("_b.serial")).alias("serial"),
                    F.when(is_core, F.col("_b.block")).alias("block"),
                    F.when(is_core, F.col("_b.reuse_count")).alias("reuse_count")))


def latest_objects(api_objects: DataFrame) -> DataFrame:
    """One row per object id from its latest valid fetch."""
    valid = parse_objects(api_objects).filter("valid").select(*OBJECT_COLUMNS)
    return latest_per_key(valid, ["object_id"], ["fetched_at"])


def api_object_latest(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Quarantine invalid fetches and upsert the latest valid fetch per object into a lookup table."""
    root = root or job_path(spark, "api_object_latest", base_dir)
    parsed = parse_objects(read_table(spark, base_dir, "api_objects"))
    save_table(parsed.filter(~F.col("valid")).select("object_id", "endpoint", "fetched_at", "body"),
               root + "/quarantine")
    rows = parsed.filter("valid").select(*OBJECT_COLUMNS)
    return upsert.merge_batches(spark, root + "/lookup", {files_tag(spark, table_path(base_dir, "api_objects")): rows},
                                ["object_id"], ["fetched_at"])


# ---------------------------------------------------------------------------
# Enrichment


def launch_date(date_utc: Column) -> Column:
    """UTC calendar date of an ISO 8601 instant written in UTC ('...Z')."""
    return F.to_date(F.substring(date_utc, 1, 10))


def select_launches(launches: DataFrame, rockets: DataFrame, launchpads: DataFrame, objects: DataFrame,
                    cut: str = DEFAULT_CUT, rocket: str = DEFAULT_ROCKET, later: bool = False) -> DataFrame:
    """Single-core, single-payload launches of one rocket up to ``cut``, with lookups but without numbers.

    With ``later``, the launches after ``cut`` instead.
    """
    rocket_names = rockets.select(F.col("rocket_id").alias("rocket"), F.col("name").alias("BoosterVersion"))
    pads = launchpads.select(F.col("launchpad_id").alias("launchpad"), F.col("name").alias("LaunchSite"),
                             F.col("longitude").alias("Longitude"), F.col("latitude").alias("Latitude"))
    payloads = objects.filter(F.col("endpoint") == "payloads").select(
        F.col("object_id").alias("payload_id"), F.col("mass_kg").alias("PayloadMass"),
        F.col("orbit").alias("Orbit"))
    cores = objects.filter(F.col("endpoint") == "cores").select(
        F.col("object_id").alias("core_id"), F.col("block").alias("Block"),
        F.col("reuse_count").alias("ReusedCount"), F.col("serial").alias("Serial"))
    core = F.col("cores")[0]
    # Compared as text, so that it reaches the scan; "U" sorts after the "T" before the time of day.
    in_time = F.col("date_utc") > f"{cut}U" if later else F.col("date_utc") < f"{cut}U"
    return (launches
            .filter(in_time)
            .filter((F.size("cores") == 1) & (F.size("payloads") == 1))
            .withColumn("Date", launch_date(F.col("date_utc")))
            .filter(F.col("Date") > F.lit(cut).cast("date") if later else F.col("Date") <= F.lit(cut).cast("date"))
            .join(rocket_names, "rocket")
            .filter(F.col("BoosterVersion") == rocket)
            .select("id", "Date", "BoosterVersion", "launchpad",
                    F.col("payloads")[0].alias("payload_id"),
                    core["core"].alias("core_id"),
                    core["flight"].alias("Flights"), core["gridfins"].alias("GridFins"),
                    core["reused"].alias("Reused"), core["legs"].alias("Legs"),
                    core["landpad"].alias("LandingPad"),
                    landing_outcome_text(core["landing_success"], core["landing_type"]).alias("Outcome"))
            .join(pads, "launchpad", "left")
            .join(payloads, "payload_id", "left")
            # Launches without a core match nothing; a key of their own keeps them from meeting in one task.
            .withColumn("core_id", F.coalesce("core_id", F.concat(F.lit("none of "), "id")))
            .join(cores, "core_id", "left"))


def enrich(launches: DataFrame, rockets: DataFrame, launchpads: DataFrame, objects: DataFrame,
           cut: str = DEFAULT_CUT, rocket: str = DEFAULT_ROCKET) -> DataFrame:
    """The selected launches numbered by date, with missing payload masses filled by the mean."""
    kept = select_launches(launches, rockets, launchpads, objects, cut, rocket)
    numbered = ranked(kept, [F.col("Date").asc(), F.col("id").asc()], rank_col="FlightNumber")
    mean_mass = numbered.agg(F.avg("PayloadMass").alias("_mean_mass"))
    return (with_scalars(numbered, mean_mass)
            .withColumn("FlightNumber", F.col("FlightNumber").cast("int"))
            .withColumn("PayloadMass", F.coalesce(F.col("PayloadMass"), F.col("_mean_mass")))
            .select(*ENRICHED_COLUMNS))


def launch_inputs(spark: SparkSession, base_dir: str) -> tuple[DataFrame, ...]:
    launches, rockets, pads, objects = (read_table(spark, base_dir, n) for n in
                                        ("launches", "rockets", "launchpads", "api_objects"))
    return launches, rockets, pads, latest_objects(objects)


def selected_launches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Input of reports that need neither flight numbers nor filled masses."""
    return with_class(select_launches(*launch_inputs(spark, base_dir)))


def enriched_launches(spark: SparkSession, base_dir: str) -> DataFrame:
    return enrich(*launch_inputs(spark, base_dir))


def with_class(enriched: DataFrame) -> DataFrame:
    """Enriched launches with Class: 0 for failed or absent landings, else 1."""
    return enriched.withColumn(
        "Class", F.when(F.col("Outcome").isin(*FAILED_OUTCOMES), 0).otherwise(1).cast("int"))


def launch_enrichment(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """The flat 17-column launch table, also written as CSV with a header and no index."""
    target = output or job_path(spark, "launch_enrichment", base_dir)
    enriched = save_table(enriched_launches(spark, base_dir), target + "/table")
    export_csv(enriched, target + "/csv")
    return enriched


def launch_outcome_labels(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """FlightNumber, Outcome and the binary landing Class; the labelled table is saved."""
    target = output or job_path(spark, "launch_outcome_labels", base_dir)
    labelled = save_table(with_class(enriched_launches(spark, base_dir)), target)
    return labelled.select("FlightNumber", "Outcome", "Class")


def labelled_launches(spark: SparkSession, base_dir: str) -> DataFrame:
    return with_class(enriched_launches(spark, base_dir))


# ---------------------------------------------------------------------------
# Reports


def landing_success_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of enriched launches whose booster landed."""
    return (selected_launches(spark, base_dir)
            .agg(F.count(F.lit(1)).alias("launches"), F.sum("Class").alias("successes"))
            .select("launches", F.coalesce(F.col("successes"), F.lit(0)).cast("bigint").alias("successes"),
                    F.try_divide(F.col("successes").cast("double"), F.col("launches").cast("double"))
                     .alias("success_rate")))


def launches_per_site(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of enriched launches per launch site."""
    return (selected_launches(spark, base_dir).filter(F.col("LaunchSite").isNotNull())
            .groupBy("LaunchSite").agg(F.count(F.lit(1)).alias("launches")))


def launches_per_orbit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of enriched launches per orbit."""
    return (selected_launches(spark, base_dir).filter(F.col("Orbit").isNotNull())
            .groupBy("Orbit").agg(F.count(F.lit(1)).alias("launches")))


def landing_outcome_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Frequency of each landing outcome, most frequent first.

    Outcomes are labels built from two small vocabularies, so the ranked
    frame is bounded and its one-task window is cheap.
    """
    counts = selected_launches(spark, base_dir).groupBy("Outcome").agg(
        F.count(F.lit(1)).alias("launches"))
    return rank_small(counts, [F.col("launches").desc(), F.col("Outcome").asc()]).select(
        "rank", "Outcome", "launches")


def launch_core_landings(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per core of every launch, with its landing fields and outcome label."""
    launches = read_table(spark, base_dir, "launches")
    cores = launches.select("id", "flight_number", F.posexplode("cores").alias("_pos", "c"))
    return cores.select(
        "id", "flight_number", (F.col("_pos") + 1).cast("int").alias("core_position"),
        F.col("c.core").alias("core"), F.col("c.landing_attempt").alias("landing_attempt"),
        F.col("c.landing_success").alias("landing_success"), F.col("c.landing_type").alias("landing_type"),
        F.col("c.landpad").alias("landpad"),
        landing_outcome_text(F.col("c.landing_success"), F.col("c.landing_type")).alias("outcome"))


def landing_outcome_frequency(spark: SparkSession, base_dir: str, failed: tuple[str, ...] = FAILED_OUTCOMES) -> DataFrame:
    """Frequency of each landing outcome over the cores of all launches, and whether it counts as failed.

    The set of failed outcomes for the labels is chosen from this table; outcomes are a small vocabulary.
    """
    counts = launch_core_landings(spark, base_dir).groupBy("outcome").agg(F.count(F.lit(1)).alias("landings"))
    return rank_small(counts, [F.col("landings").desc(), F.col("outcome").asc()]).select(
        "rank", "outcome", "landings", F.col("outcome").isin(*failed).alias("failed"))


def success_rate_by_orbit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landing success rate per orbit, highest first (orbits are a small vocabulary)."""
    rates = (selected_launches(spark, base_dir).filter(F.col("Orbit").isNotNull())
             .groupBy("Orbit").agg(F.count(F.lit(1)).alias("launches"),
                                   F.avg("Class").cast("double").alias("success_rate")))
    return rank_small(rates, [F.col("success_rate").desc(), F.col("Orbit").asc()]).select(
        "rank", "Orbit", "launches", "success_rate")


def success_rate_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly landing success rate."""
    return (selected_launches(spark, base_dir)
            .groupBy(F.year("Date").cast("int").alias("year"))
            .agg(F.count(F.lit(1)).alias("launches"), F.avg("Class").cast("double").alias("success_rate")))


def launch_scatter_bins(spark: SparkSession, base_dir: str, flight_bin: int = 10,
                        mass_bin: float = 1000.0) -> DataFrame:
    """Counts per (flight bin, mass bin, site, orbit, class): scatter data of bounded size."""
    return (labelled_launches(spark, base_dir)
            .groupBy(F.floor(F.col("FlightNumber") / flight_bin).cast("bigint").alias("flight_bin"),
                     F.floor(F.col("PayloadMass") / mass_bin).cast("bigint").alias("mass_bin"),
                     "LaunchSite", "Orbit", "Class")
            .agg(F.count(F.lit(1)).alias("launches")))


# ---------------------------------------------------------------------------
# Map and dashboard tables


DEEPEST_ZOOM = 18
# Web maps end near the poles.
MAP_LATITUDE = 85.0


def launch_markers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Marker rows: every labelled launch at its site's coordinates, coloured by class.

    A site's coordinates are those of its launch with the smallest flight
    number.
    """
    labelled = labelled_launches(spark, base_dir)
    site_xy = (labelled.filter(F.col("LaunchSite").isNotNull())
               .groupBy("LaunchSite")
               .agg(F.min(F.struct("FlightNumber", "Latitude", "Longitude")).alias("_first"))
               .select("LaunchSite", F.col("_first.Latitude").alias("Latitude"),
                       F.col("_first.Longitude").alias("Longitude")))
    return (labelled.select("FlightNumber", "LaunchSite", "Class")
            .join(site_xy, "LaunchSite", "left")
            .select("FlightNumber", "LaunchSite", "Latitude", "Longitude", "Class",
                    F.when(F.col("Class") == 1, "green").otherwise("red").alias("marker_color")))


def site_marker_clusters(spark: SparkSession, base_dir: str, cell: float = 0.01) -> DataFrame:
    """Markers grouped by map grid cell with success and failure counts."""
    markers = launch_markers(spark, base_dir)
    return (markers
            .groupBy(F.floor(F.col("Latitude") / cell).cast("bigint").alias("cell_lat"),
                     F.floor(F.col("Longitude") / cell).cast("bigint").alias("cell_lon"))
            .agg(F.count(F.lit(1)).alias("markers"),
                 F.count_if(F.col("Class") == 1).alias("successes"),
                 F.count_if(F.col("Class") == 0).alias("failures"),
                 F.avg("Latitude").alias("latitude"), F.avg("Longitude").alias("longitude"),
                 F.sort_array(F.collect_set("LaunchSite")).alias("sites")))


def marker_clusters_by_zoom(spark: SparkSession, base_dir: str) -> DataFrame:
    """Marker clusters of every zoom level of a web map: the markers in one tile.

    Tiles are nested, so markers are counted once, on the deepest level, and rolled up from there.
    """
    markers = launch_markers(spark, base_dir).filter("Latitude is not null and Longitude is not null")
    a = F.radians(F.greatest(F.lit(-MAP_LATITUDE), F.least(F.lit(MAP_LATITUDE), F.col("Latitude"))))
    side = 1 << DEEPEST_ZOOM

    def tile(share: Column) -> Column:
        return F.greatest(F.lit(0), F.least(F.lit(side - 1), F.floor(share * side))).cast("bigint")

    deepest = markers.groupBy(
        tile((F.col("Longitude") + 180) / 360).alias("x"), tile((1 - F.log(F.tan(a) + 1 / F.cos(a)) / math.pi) / 2).alias("y")).agg(
        F.count("*").alias("markers"), F.count_if(F.col("Class") == 1).alias("successes"), F.count_if(F.col("Class") == 0).alias("failures"),
        F.sum("Latitude").alias("latitudes"), F.sum("Longitude").alias("longitudes"), F.collect_set("LaunchSite").alias("sites"))
    levels = deepest.withColumn("zoom", F.explode(F.sequence(F.lit(0), F.lit(DEEPEST_ZOOM))))
    above = F.lit(DEEPEST_ZOOM) - F.col("zoom")
    return levels.groupBy("zoom", F.call_function("shiftright", "x", above).alias("tile_x"), F.call_function("shiftright", "y", above).alias("tile_y")).agg(
        *(F.sum(c).alias(c) for c in ("markers", "successes", "failures")),
        (F.sum("latitudes") / F.sum("markers")).alias("latitude"), (F.sum("longitudes") / F.sum("markers")).alias("longitude"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("sites")))).alias("sites"))


def pads_by_equator_distance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Launch pads ranked by closeness to the Equator (pads are a small fixed table)."""
    pads = read_table(spark, base_dir, "launchpads").select(
        "launchpad_id", "name", F.abs("latitude").alias("abs_latitude"))
    return rank_small(pads.withColumn("distance_km", arc_km("abs_latitude")),
                      [F.col("abs_latitude").asc(), F.col("name").asc()]).select(
        "launchpad_id", "name", "abs_latitude", "distance_km", "rank")


def dashboard_success_by_site(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pie data: successes per site and each site's share of all successes."""
    per_site = (selected_launches(spark, base_dir).filter(F.col("LaunchSite").isNotNull())
                .groupBy("LaunchSite").agg(F.count(F.lit(1)).alias("launches"),
                                           F.sum("Class").cast("bigint").alias("successes")))
    total = per_site.agg(F.sum("successes").alias("_all"))
    return (with_scalars(per_site, total)
            .select("LaunchSite", "launches", "successes",
                    F.try_divide(F.col("successes") * 100.0, F.col("_all").cast("double")).alias("share")))


def _site_filter(site: str) -> Column:
    return F.lit(True) if site == "ALL" else (F.col("LaunchSite") == F.lit(site))


def dashboard_site_outcomes(spark: SparkSession, base_dir: str, site: str = "ALL") -> DataFrame:
    """Pie data for one site (or ALL): successful and failed landings, zeros included."""
    counts = (selected_launches(spark, base_dir).filter(_site_filter(site))
              .agg(F.count_if(F.col("Class") == 1).alias("Success"),
                   F.count_if(F.col("Class") == 0).alias("Failure")))
    return counts.select(F.inline(F.array(
        F.struct(F.lit("Success").alias("outcome"), F.col("Success").alias("launches")),
        F.struct(F.lit("Failure").alias("outcome"), F.col("Failure").alias("launches")))))


def dashboard_payload_scatter(spark: SparkSession, base_dir: str, site: str = "ALL",
                              low: float = 0.0, high: float = 10000.0) -> DataFrame:
    """Scatter rows of payload mass and class for a site and payload range."""
    return (labelled_launches(spark, base_dir)
            .filter(_site_filter(site) & F.col("PayloadMass").between(low, high))
            .select("FlightNumber", "LaunchSite", "PayloadMass", "Class", "Block"))


def dashboard_payload_bounds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Smallest and largest payload mass (slider bounds)."""
    return selected_launches(spark, base_dir).agg(
        F.min("PayloadMass").alias("min_payload"), F.max("PayloadMass").alias("max_payload"))


def payload_range_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Launches and successes of each site up to each payload mass, so that any range is the difference of two rows.

    The site ALL stands for all launches.  Only distinct masses, not launches, meet in a site's window.
    """
    masses = (selected_launches(spark, base_dir).filter(F.col("PayloadMass").isNotNull())
              .select(F.explode(F.array_compact(F.array("LaunchSite", F.lit("ALL")))).alias("site"), "PayloadMass", "Class")
              .groupBy("site", "PayloadMass").agg(F.count("*").alias("launches"), F.sum("Class").alias("successes")))
    up_to = Window.partitionBy("site").orderBy("PayloadMass").rowsBetween(Window.unboundedPreceding, 0)
    return masses.select("site", "PayloadMass", *(F.sum(c).over(up_to).alias(c) for c in ("launches", "successes")))

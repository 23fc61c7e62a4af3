"""Daily ride counts per rider type, kept current while new-format trips stream in.

A ride may be exported again, in a later batch and even with another start date.  So the
stream keeps one state per ride id: its row of latest end and all dates under which it
has stood.  Spark stores this state with the stream's progress.  Each micro-batch yields the rides that it
changed, and ``foreachBatch``

1. stages every such ride under each of its dates, marked as counting only under its
   latest one.  The table is partitioned by (ride_date, batch) and the write replaces only this
   batch's partitions, so replaying a batch after a restart rewrites the same files;
2. recounts these dates from the staged rows of those dates only (partition pruning),
   where a ride's newest batch says whether it still counts, and replaces their partitions.

So the counts don't depend on how the rows were split into batches or in which order they came.
Late rows of any start date simply touch older partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.plans.trips import map_new, ride_parts, with_reason
from tessera.session import job_path
from tessera.sources.tables import SCHEMAS, table_path

STAGED_SCHEMA = T.StructType([
    T.StructField("ride_id", T.StringType()), T.StructField("member_casual", T.StringType()),
    T.StructField("ride_length", T.LongType()), T.StructField("counts", T.BooleanType()),
    T.StructField("ride_date", T.DateType()), T.StructField("batch", T.LongType()),
])
DAILY_SCHEMA = T.StructType([
    T.StructField("member_casual", T.StringType()), T.StructField("rides", T.LongType()),
    T.StructField("total_ride_length", T.LongType()), T.StructField("ride_date", T.DateType()),
])


def cleaned_stream(spark: SparkSession, source_path: str, max_files: int | None = None) -> DataFrame:
    """Streaming rows of the newer export, cleaned, with length and date."""
    reader = spark.readStream.schema(SCHEMAS["trips_new"])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    stream = reader.parquet(source_path)
    valid = with_reason(map_new(stream)).filter(F.col("reason").isNull())
    return ride_parts(valid).select("ride_id", "ended_at", "member_casual", "ride_length", "ride_date")


def latest_rides(rows: DataFrame) -> DataFrame:
    """Per ride id its row of latest end (of equal ends, the greatest row), and all dates it was given."""
    latest = F.max(F.struct("ended_at", "member_casual", "ride_length", "ride_date")).alias("latest")
    return rows.groupBy("ride_id").agg(latest, F.collect_set("ride_date").alias("dates"))


def daily_counts(staged: DataFrame) -> DataFrame:
    """Counts per date and rider type; a date that has lost all of its rides keeps a row of 0 rides."""
    state = F.max(F.struct("batch", "counts", "member_casual", "ride_length")).alias("ride")
    rides = staged.groupBy("ride_date", "ride_id").agg(state).select("ride_date", "ride.*")
    return (rides.groupBy("ride_date", F.when(F.col("counts"), F.col("member_casual")).alias("member_casual"))
            .agg(F.count_if("counts").alias("rides"),
                 F.coalesce(F.sum(F.when(F.col("counts"), F.col("ride_length"))), F.lit(0)).cast("bigint").alias("total_ride_length")))


def _batch_writer(spark: SparkSession, root: str):
    staged_path, daily_path = f"{root}/staged", f"{root}/daily"

    def process(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("ride_id", "latest.member_casual", "latest.ride_length", F.col("latest.ride_date").alias("stands"),
                            F.explode("dates").alias("ride_date"), F.lit(batch_id).cast("bigint").alias("batch"))
        rows = rows.withColumn("counts", F.col("ride_date") == F.col("stands")).select(STAGED_SCHEMA.fieldNames())
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("ride_date", "batch").parquet(staged_path))
        staged = spark.read.schema(STAGED_SCHEMA).option("basePath", staged_path).parquet(staged_path)
        # Dates touched by this batch: at most one per calendar day in the batch.
        dates = [r["ride_date"] for r in staged.filter(F.col("batch") == batch_id).select("ride_date").distinct().collect()]
        if not dates:
            return
        (daily_counts(staged.filter(F.col("ride_date").isin(dates))).select("member_casual", "rides", "total_ride_length", "ride_date")
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("ride_date").parquet(daily_path))

    return process


def run_daily_counts(spark: SparkSession, source_path: str, root: str, max_files: int | None = None) -> DataFrame:
    """Process every file available at ``source_path`` and return the daily table.

    Without ``max_files`` all new files are one batch, and each date they touch is recounted once.
    """
    query = (latest_rides(cleaned_stream(spark, source_path, max_files)).writeStream
             .outputMode("update")
             .foreachBatch(_batch_writer(spark, root))
             .option("checkpointLocation", f"{root}/_progress")
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return (spark.read.schema(DAILY_SCHEMA).parquet(f"{root}/daily").filter("rides > 0")
            .select("ride_date", "member_casual", "rides", "total_ride_length"))


def rides_stream_daily_counts(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Daily rides and total ride seconds per rider type from the streamed newer export."""
    root = root or job_path(spark, "rides_stream_daily_counts", base_dir)
    # A glob path lets the file source watch the single parquet dataset of the export.
    source = table_path(base_dir, "trips_new")
    return run_daily_counts(spark, source[:-1] + "[" + source[-1] + "]", root)

"""Advertisement activity as a stream: de-duplication and weekly metrics.

Rows arrive in load order, up to ``MAX_LATENESS`` after the activity they
record, and may be delivered twice (same ``activity_id``, identical row).
For weekly metrics, de-duplication is Spark's ``dropDuplicatesWithinWatermark``
keyed by ``activity_id``: state is spread by id (no hot key) and is dropped once
the event-time watermark has passed, so it stays bounded. The stored activity
table accepts rows however late they are: each batch is compared with the rows
stored so far.

Weekly metrics need a distinct count of advertisements, which a streaming
aggregation cannot keep exactly. Each micro-batch therefore reduces its new,
de-duplicated rows to per-(district, week, advertisement) hit sums and
writes them under its batch id; the weekly table is a small batch
aggregation over those partial sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from estatekit.operators.reporting import with_district_week

ACTIVITY_SCHEMA = ("activity_id bigint, post_id bigint, cuntcode string, district string, "
                   "activity_ts timestamp_ntz, hits bigint, channel string, loaded_at timestamp_ntz")

# Rows are promised to arrive at most 35 days after their activity time; one
# more day of margin keeps a row that arrives exactly at the limit.
MAX_LATENESS = "36 days"


def read_arrivals(spark: SparkSession, folder: str, schema: str = ACTIVITY_SCHEMA,
                  files_per_batch: int = 1) -> DataFrame:
    """Stream the files landing in ``folder``, oldest first."""
    return (spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(folder))


def dedupe_activity_stream(stream: DataFrame, lateness: str = MAX_LATENESS) -> DataFrame:
    """Drop re-delivered activity rows across micro-batches.

    Watermarks need a zoned timestamp, so the zone-less ``activity_ts`` is
    cast into a helper column that is dropped again; stored rows keep
    their original columns and types.
    """
    return (stream.withColumn("_event_time", F.col("activity_ts").cast("timestamp"))
            .withWatermark("_event_time", lateness)
            .dropDuplicatesWithinWatermark(["activity_id"])
            .drop("_event_time"))


def stored_activity(spark: SparkSession, output: str, batches: bool = False) -> DataFrame:
    """The activity stored by :func:`start_activity_dedup`; ``batches`` adds the folders' batch and date."""
    rows = spark.read.schema(f"{ACTIVITY_SCHEMA}, batch bigint, activity_date date").parquet(output)
    return rows if batches else rows.drop("batch", "activity_date")


def start_activity_dedup(stream: DataFrame, output: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Append activity to a Parquet table, one row per ``activity_id``, exactly once across restarts.

    Each micro-batch writes ``<output>/batch=<id>``, split by activity date, and leaves
    out what earlier batches stored. A batch that is replayed after a failure replaces
    its own output. However late rows are, only the stored dates between a batch's first
    and last one are read. Read the table with :func:`stored_activity`.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark, day = batch.sparkSession, F.to_date("activity_ts")
        # The first folder exists from the start, with no rows, so there is always a table to compare with.
        if not batch_id:
            batch.limit(0).write.mode("overwrite").parquet(f"{output}/batch=-1/activity_date=1970-01-01")
        first, last = batch.agg(F.min(day), F.max(day)).first()
        stored = (stored_activity(spark, output, batches=True)
                  .where((F.col("batch") < batch_id) & F.col("activity_date").between(F.lit(first), F.lit(last)))
                  .select("activity_id"))
        (batch.dropDuplicates(["activity_id"]).join(stored, "activity_id", "left_anti")
         .select(*batch.columns, day.alias("activity_date"))
         .write.mode("overwrite").partitionBy("activity_date").parquet(f"{output}/batch={batch_id}"))

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def _post_week_partials(batch: DataFrame) -> DataFrame:
    rows = with_district_week(batch.select("post_id", "district", "activity_ts", "hits"))
    return rows.groupBy("district", "week", "post_id").agg(F.sum("hits").alias("hits"))


def start_weekly_metrics(stream: DataFrame, partials: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Maintain per-(district, week, advertisement) hit sums from new activity.

    Each micro-batch overwrites ``<partials>/batch=<id>``, so a batch that is
    replayed after a failure replaces its own output.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (_post_week_partials(batch).write.mode("overwrite")
         .parquet(f"{partials}/batch={batch_id}"))

    writer = (dedupe_activity_stream(stream).writeStream
              .foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def weekly_metrics_from_partials(spark: SparkSession, partials: str) -> DataFrame:
    """The current weekly table: ads, hits and hit rate per (district, week)."""
    per_post = (spark.read.parquet(partials)
                .groupBy("district", "week", "post_id").agg(F.sum("hits").alias("hits")))
    return (per_post.groupBy("district", "week")
            .agg(F.count(F.lit(1)).alias("ads"),
                 F.coalesce(F.sum("hits"), F.lit(0)).cast("bigint").alias("hits"))
            .withColumn("hit_rate", F.col("hits").cast("double") / F.col("ads").cast("double"))
            .select("district", "week", "ads", "hits", "hit_rate"))

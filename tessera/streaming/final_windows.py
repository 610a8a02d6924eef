"""Hourly activity that is published once, when no more events can count for an hour."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera import session
from tessera.sources.tables import table_path
from tessera.streaming import sinks
from tessera.streaming.activity import EVENT_SCHEMA, LINE_SCHEMA, parse_events

FINAL_SCHEMA = "window_start timestamp_ntz, n_events bigint, n_actors bigint"
OPEN_SCHEMA = "event_id bigint, actor string, hour bigint, batch bigint"


def final_windows(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str, delay_hours: int = 2) -> DataFrame:
    """Count the events of every hour for which a file from ``delay_hours`` later has arrived, and return all such hours.

    Files arrive in the order of the hour in their name.  An event is late if its file is from ``delay_hours`` after
    its own hour or later, or bears no hour; late events go to the table ``late`` and change no count.  Each micro-batch keeps what
    it brought for open hours, publishes the hours that it closes, and notes how far the files
    have come.  All of this lies in folders of its number, so a repeated batch writes the same again.
    """
    session.prepare(spark)
    late_dir, open_dir, final_dir, reach_dir = (os.path.join(out_dir, name) for name in ("late", "open", "final", "reach"))
    hour_of = lambda time: F.floor(F.unix_timestamp(time.cast("timestamp")) / 3600)
    file_hour = hour_of(F.try_to_timestamp(F.regexp_extract("file_name", r"(\d{4}-\d\d-\d\d-\d\d)(?!\d)", 1), F.lit("yyyy-MM-dd-HH")))

    def write(batch: DataFrame, batch_id: int) -> None:
        earlier = [os.path.join(reach_dir, f"batch={i}") for i in sinks.list_batches(spark, reach_dir) if i < batch_id]
        before = spark.read.schema("hour bigint").parquet(*earlier).agg(F.max("hour")).first()[0] if earlier else None
        events = parse_events(batch)[0].withColumns({"hour": hour_of(F.col("created_at")), "_file": file_hour})
        closed = F.col("hour") + delay_hours
        late = F.coalesce(F.col("_file") >= closed, F.lit(True)) | F.coalesce(closed <= F.lit(before), F.lit(False))
        sinks.append_batch(events.filter(late).drop("hour", "_file"), batch_id, late_dir)
        events.filter(~late).select("event_id", "actor", "hour").distinct().write.mode("overwrite").partitionBy("hour").parquet(
            os.path.join(open_dir, f"batch={batch_id}"))
        reached = batch.select(file_hour.alias("hour")).agg(F.max("hour").alias("hour")).first()[0]
        now = max((h for h in (before, reached) if h is not None), default=None)
        known = spark.read.schema(OPEN_SCHEMA).parquet(open_dir).filter((F.col("batch") <= batch_id) & (closed <= F.lit(now)))
        fresh = known.filter(closed > F.lit(before)) if before is not None else known
        counts = fresh.groupBy(F.timestamp_seconds(F.col("hour") * 3600).cast("timestamp_ntz").alias("window_start")).agg(
            F.count_distinct("event_id").alias("n_events"), F.count_distinct("actor").alias("n_actors"))
        sinks.append_batch(counts, batch_id, final_dir)
        sinks.append_batch(spark.range(1).select(F.lit(now).cast("bigint").alias("hour")), batch_id, reach_dir)

    lines = spark.readStream.schema(LINE_SCHEMA).parquet(source_dir)
    query = lines.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()
    query.awaitTermination()
    return sinks.read_batches(spark, final_dir, FINAL_SCHEMA)


def late_events(spark: SparkSession, out_dir: str) -> DataFrame:
    """Events that came too late to count."""
    return sinks.read_batches(spark, os.path.join(out_dir, "late"), EVENT_SCHEMA)


def final_hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events and actors per hour, from the activity table read as a stream."""
    root = session.work_path(spark, "final_hourly_activity")
    source = table_path(data_dir, "push_events") + "*"  # a stream reads a single file only through a pattern
    return final_windows(spark, source, os.path.join(root, "hours"), os.path.join(root, "checkpoint"))

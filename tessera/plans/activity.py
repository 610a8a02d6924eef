"""Batch jobs over the repository activity table (the same rows the stream jobs replay)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.joins import asof_join
from tessera.sources.tables import read_table
from tessera.streaming.activity import parse_events


def activity_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid events of the table, one row per event id (redelivered copies carry the same content)."""
    events, _ = parse_events(read_table(spark, data_dir, "push_events"))
    return events.dropDuplicates(["event_id"])


def push_repo_age_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each push with the latest creation event of its repository at or before it."""
    ev = activity_events(spark, data_dir).filter(F.col("repo").isNotNull())
    pushes = ev.filter(F.col("type") == "PushEvent").select("event_id", "repo", "created_at")
    creates = ev.filter(F.col("type") == "CreateEvent").select(F.col("event_id").alias("create_event_id"), "repo",
                                                               "created_at")
    j = asof_join(pushes, creates, "repo", "created_at", "event_id", "create_event_id", [], out="_c")
    age = F.floor((F.unix_micros(F.col("created_at").cast("timestamp"))
                   - F.unix_micros(F.col("_c.ts").cast("timestamp"))) / 1_000_000).cast("bigint")
    return j.select("event_id", "repo", "created_at", F.col("_c.id").alias("create_event_id"),
                    F.when(F.col("_c").isNotNull(), age).alias("age_s"))

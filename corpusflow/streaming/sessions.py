"""Visits of the assistant's users, kept current from the stream of their events.

Every micro-batch adds its events to a log and works out anew the visits of the
users it brings, over all their events so far.  So a late event lengthens a
visit or joins two, whenever it comes.  A batch replayed after a stop rewrites
its own partitions and counts nothing twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: A pause of this many minutes ends a visit.  Events of one such stretch of the clock are never apart by more.
PAUSE = 30
LOG_SCHEMA = "user_id long, slot long, ts timestamp_ntz, event_id long, batch_id long"
SESSION_SCHEMA = "user_id long, started timestamp_ntz, ended timestamp_ntz, events long, batch_id long"


def timed_events(events: DataFrame) -> DataFrame:
    """``user_id, slot, ts, event_id`` of the events that have a user and a time;
    ``slot`` numbers the stretches of ``PAUSE`` minutes."""
    ts = F.col("ts").cast("timestamp_ntz")
    slot = F.unix_date(ts.cast("date")).cast("long") * (1440 // PAUSE) + F.floor((F.hour(ts) * 60 + F.minute(ts)) / PAUSE)
    return (events.filter(F.col("ts").isNotNull() & F.col("user_id").isNotNull())
            .select("user_id", slot.alias("slot"), ts.alias("ts"), "event_id"))


def sessions(timed: DataFrame) -> DataFrame:
    """``user_id, started, ended, events`` of every visit; repeated events count once.

    Events are first reduced to one row per user and slot, so the ordered pass
    over a user sees at most 48 rows a day, however busy the user is."""
    slots = timed.groupBy("user_id", "slot").agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
    in_order = Window.partitionBy("user_id").orderBy("slot")
    pause = F.col("first") - F.lag("last").over(in_order)
    starts = slots.withColumn("starts", F.when(pause < F.expr(f"INTERVAL '{PAUSE}' MINUTE"), 0).otherwise(1))
    numbered = starts.withColumn("session", F.sum("starts").over(in_order))
    spans = numbered.groupBy("user_id", "session").agg(F.min("first").alias("started"), F.max("last").alias("ended"))
    counts = (timed.select("user_id", "slot", "event_id").distinct()
              .join(numbered.select("user_id", "slot", "session"), ["user_id", "slot"])
              .groupBy("user_id", "session").agg(F.countDistinct("event_id").alias("events")))
    return spans.join(counts, ["user_id", "session"]).select("user_id", "started", "ended", "events")


def current_sessions(spark: SparkSession, store_dir: str) -> DataFrame:
    """The sessions table: for each user the visits worked out last."""
    root = os.path.join(store_dir, "sessions")
    table = spark.read.schema(SESSION_SCHEMA).option("basePath", root).parquet(os.path.join(root, "batch_id=*"))
    latest = table.groupBy("user_id").agg(F.max("batch_id").alias("batch_id"))
    return table.join(latest, ["user_id", "batch_id"]).select("user_id", "started", "ended", "events")


def _add_batch(store_dir: str):
    log_root = os.path.join(store_dir, "events")

    def add(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        timed_events(batch).write.mode("overwrite").parquet(os.path.join(log_root, f"batch_id={batch_id}"))
        log = (spark.read.schema(LOG_SCHEMA).option("basePath", log_root).parquet(os.path.join(log_root, "batch_id=*"))
               .filter(F.col("batch_id") <= batch_id))
        users = log.filter(F.col("batch_id") == batch_id).select("user_id").distinct()
        (sessions(log.join(users, "user_id", "left_semi"))
         .write.mode("overwrite").parquet(os.path.join(store_dir, "sessions", f"batch_id={batch_id}")))
    return add


def stream_sessions(spark: SparkSession, events_path: str, store_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Take in all event files that are new since the last call with this
    ``store_dir`` and return the sessions table.

    ``max_files_per_trigger`` splits a backlog into several batches.  An empty
    stream gives an empty table."""
    reader = spark.readStream.schema(spark.read.parquet(events_path).schema)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (reader.parquet(events_path).writeStream
             .option("checkpointLocation", os.path.join(store_dir, "checkpoint"))
             .foreachBatch(_add_batch(store_dir)).trigger(availableNow=True).start())
    query.awaitTermination()
    return current_sessions(spark, store_dir)

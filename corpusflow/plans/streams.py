"""Streaming sync jobs over the snapshot tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from corpusflow.session import new_run_dir
from corpusflow.streaming.sessions import stream_sessions
from corpusflow.streaming.sync import stream_sync


def sync_surveys_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Survey texts kept current from the snapshot read as a stream; deletes
    come only from tombstones (state 'deleted')."""
    return stream_sync(spark, os.path.join(tables_dir, "survey_snapshot*.parquet"), "survey",
                       new_run_dir(spark, "survey_stream"))


def sync_dashboards_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard texts kept current from the snapshot read as a stream; stale
    versions are ignored."""
    return stream_sync(spark, os.path.join(tables_dir, "console_snapshot*.parquet"), "console",
                       new_run_dir(spark, "dashboard_stream"))


def usage_sessions_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits of every user, from the event table read as a stream."""
    return stream_sessions(spark, os.path.join(tables_dir, "events*.parquet"), new_run_dir(spark, "usage_sessions"))


USAGE_SESSIONS_SQL = """
WITH e AS (SELECT user_id, ts, event_id FROM events WHERE ts IS NOT NULL AND user_id IS NOT NULL),
marked AS (SELECT *, CASE WHEN ts - lag(ts) OVER w < INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS starts
           FROM e WINDOW w AS (PARTITION BY user_id ORDER BY ts)),
numbered AS (SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS session FROM marked)
SELECT user_id, min(ts) AS started, max(ts) AS ended, count(DISTINCT event_id) AS events
FROM numbered GROUP BY user_id, session
"""

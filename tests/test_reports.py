"""Reports on hand-made snapshots."""

import os

import pyarrow as pa
import pyarrow.parquet as pq

from pyspark.sql import functions as F

from corpusflow.plans.documents import _utc_time
from corpusflow.plans import reports


def write_tables(folder, survey_rows):
    os.makedirs(folder)
    pq.write_table(pa.table({"id": [r[0] for r in survey_rows], "rev": [r[1] for r in survey_rows],
                             "doc": [r[2] for r in survey_rows]}), os.path.join(folder, "survey_snapshot.parquet"))
    empty = pa.table({"id": pa.array([], pa.string()), "rev": pa.array([], pa.string()),
                      "_rev": pa.array([], pa.string()), "doc": pa.array([], pa.string())})
    pq.write_table(empty, os.path.join(folder, "console_snapshot.parquet"))
    pq.write_table(empty.drop(["_rev"]), os.path.join(folder, "document_snapshot.parquet"))


def test_revision_conflicts(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "tables")
    write_tables(folder, [
        ("a", "3", '{"v":1}'), ("a ", "3", '{"v":2}'), ("a", "2", '{"v":3}'),   # tie at 3 with two payloads
        ("b", "5", '{"v":1}'), ("b", "5", '{"v":1}'),                            # repeated row, one payload
        ("c", None, None), ("c", "x", '{"v":1}'),                                # no revision parses
        ("d", "1", "{}"), ("", "1", "{}"),
    ])
    got = sorted(tuple(r) for r in reports.revision_conflicts(spark, folder).collect())
    assert got == [("survey", "a", 3, 2, 2), ("survey", "c", None, 2, 2)]


def test_latency_percentiles_are_latencies_near_their_rank(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    seen = {}
    for r in pq.read_table(os.path.join(tables, "fetch_responses.parquet")).to_pylist():
        seen.setdefault(r["status"], []).append(r["latency_ms"])
    got = {r.status: r for r in reports.fetch_latency_percentiles(spark, tables).collect()}
    assert {status: r.answers for status, r in got.items()} == {status: len(x) for status, x in seen.items()}
    for status, values in seen.items():
        for name, q in (("p50", 0.5), ("p90", 0.9), ("p95", 0.95), ("p99", 0.99)):
            v, n = got[status][name], len(values)
            assert v in values
            assert sum(x <= v for x in values) >= (q - 0.01) * n and sum(x < v for x in values) <= (q + 0.01) * n


def test_times_in_every_iso_form(spark):
    forms = ["2024-01-01T10:00Z", "20240101T100000Z", "2024-01-01T12:00:00.000+02:00", "2024-01-01 10:00:00", "2024-01-01T10", "20240101T1130+0130",
             " 2024-01-01t10:00:00,0z", "2024-01-01", "20240101", "2024-13-01", "yesterday", "", None, "2024-01-01T10:00:00 CET"]
    times = spark.createDataFrame([(i, t) for i, t in enumerate(forms)], "i int, t string").select("i", _utc_time(F.col("t")).cast("string").alias("t"))
    assert [r.t for r in times.orderBy("i").collect()] == ["2024-01-01 10:00:00"] * 7 + ["2024-01-01 00:00:00"] * 2 + [None] * 5

"""User visits from a stream of events, whatever their order."""

import datetime
import os
import random

from corpusflow.streaming.sessions import stream_sessions

START = datetime.datetime(2024, 3, 31, 23, 0)


def plain_sessions(events):
    found = []
    for user in sorted({u for _, t, u in events if u is not None and t is not None}):
        last = None
        for t, e in sorted((t, e or 0) for e, t, u in events if u == user and t is not None):
            if last is None or t - last >= datetime.timedelta(minutes=30):
                found.append([user, t, t, set()])
            found[-1][2], last = t, t
            found[-1][3].add(e)
    return [(u, a, b, len(ids - {0})) for u, a, b, ids in found]


def test_late_events_join_visits(spark, scratch_dir):
    draw = random.Random(4)
    events = [(i, START + datetime.timedelta(seconds=draw.randrange(0, 200_000, 60)), draw.choice([1, 1, 2, 3])) for i in range(1, 400)]
    events += [(900, START, 9), (901, START + datetime.timedelta(minutes=30), 9), (902, START, 8), (903, START + datetime.timedelta(minutes=29, seconds=59), 8),
               (None, START, 7), (904, None, 1), (905, START, None)] + events[:40]
    draw.shuffle(events)
    inbox, store = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "store")
    for i in range(3):  # the stream stops and goes on between the files
        (spark.createDataFrame(events[i::3], "event_id long, ts timestamp_ntz, user_id long").coalesce(1)
         .write.parquet(os.path.join(inbox, f"part{i}")))
        table = stream_sessions(spark, os.path.join(inbox, "*"), store)
        seen = [e for j in range(i + 1) for e in events[j::3]]
        assert sorted(tuple(r) for r in table.collect()) == plain_sessions(seen)
    at_once = stream_sessions(spark, os.path.join(inbox, "*"), os.path.join(scratch_dir, "other"), max_files_per_trigger=1)
    assert sorted(tuple(r) for r in at_once.collect()) == plain_sessions(events)

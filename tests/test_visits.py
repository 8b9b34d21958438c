"""Visits formed from streamed events equal those formed from all events at once. Events here are made up for the test."""

import datetime as dt

from tillroll.sources.storage import new_run_dir
from tillroll.streaming import jobs
from tillroll.streaming.visits import VisitStream

SCHEMA = "event_id long, ts timestamp, user_id long, event_type string"
START = dt.datetime(2024, 1, 1, 23, 0)


def brute_force(rows):
    """Sorted (user, start, end, events, purchases) of (event_id, ts, user_id, event_type) rows."""
    out = {}
    for _, ts, user, kind in sorted({r for r in rows if r[1] and r[2] is not None}, key=lambda r: (r[2], r[1])):
        own = out.setdefault(user, [])
        if not own or ts - own[-1][1] >= dt.timedelta(minutes=30):
            own.append([ts, ts, 0, 0])
        own[-1][1] = ts
        own[-1][2] += 1
        own[-1][3] += kind == "purchase"
    return sorted((user, *visit) for user, own in out.items() for visit in own)


def test_late_events_join_and_extend_visits(spark):
    at = lambda minutes: START + dt.timedelta(minutes=minutes)
    batches = [
        [(1, at(0), 1, "view"), (2, at(50), 1, "purchase"), (3, at(200), 1, "view"), (4, at(0), 2, "view"), (5, None, 1, "view")],
        [(6, at(25), 1, "Purchase"), (6, at(25), 1, "Purchase"), (7, at(230), 1, "view"), (8, at(30), 2, "view"), (9, at(0), None, "view")],
        [(1, at(0), 1, "view"), (10, at(75), 1, None), (10, at(75), 1, "view"), (11, at(-29), 2, "view"), (12, at(4000), 3, "view")],
    ]
    job = VisitStream(spark, new_run_dir(spark, "visits"))
    seen = []
    for k, batch in enumerate(batches):
        seen += batch
        for _ in range(2 if k == 1 else 1):  # a repeated batch changes nothing
            job.process(spark.createDataFrame(batch, SCHEMA), k)
        assert sorted(map(tuple, job.visits().collect())) == brute_force(seen)


def test_streamed_visits_match_all_events(spark, sf01):
    rows = [(str(r), r["ts"], r["user_id"], r["event_type"]) for r in spark.read.parquet(f"{sf01}/events.parquet").collect()]
    assert sorted(map(tuple, jobs.stream_visits(spark, sf01).collect())) == brute_force(rows)

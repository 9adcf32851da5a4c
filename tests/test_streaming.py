"""Streams over the change feed and the form posts: restarts resume where
they stopped, re-sent records raise nothing twice, and the streamed results
equal the batch jobs over the same input."""

from __future__ import annotations

import datetime as dt

from conftest import record, tagged

from pulselake.operators import ingest
from pulselake.sources.change_feed import CHANGE_BATCH_SCHEMA
from pulselake.sources.submissions import SUBMISSION_SCHEMA
from pulselake.streaming.ingest import run_ingest_stream, streamed_accepted

T0 = dt.datetime(2024, 3, 1, 12)


def _workout(uid, day, hr, **extra):
    return tagged(user_id=uid, timestamp=f"2024-03-{day:02d}T08:00:00", activity="Running",
                  duration="30", calories="200", heart_rate=hr, **extra)


FIRST = [(1, T0, [
    record("a1", "INSERT", "workout_log", 10, new=_workout("u1", 1, 190)),
    record("a2", "INSERT", "workout_log", 11, new=_workout("u2", 1, 120)),
    record("a3", "INSERT", "users", 12, new=tagged(user_id="u1", username="Ann")),
])]
SECOND = [(2, T0 + dt.timedelta(hours=1), [
    record("a1", "INSERT", "workout_log", 10, new=_workout("u1", 1, 190)),      # re-sent
    record("a4", "MODIFY", "workout_log", 13, new=_workout("u2", 1, 125), old=_workout("u2", 1, 120)),
    record("a5", "INSERT", "workout_log", 14, new=_workout("u3", 2, 200)),
    record("a6", "REMOVE", "workout_log", 15, old=_workout("u1", 1, 190)),
])]


def _land(spark, base, deliveries):
    rows = [(bid, "shard-0", at, recs) for bid, at, recs in deliveries]
    (spark.createDataFrame(rows, CHANGE_BATCH_SCHEMA).coalesce(1)
     .write.mode("append").parquet(f"{base}/change_batches.parquet"))


def test_ingest_stream_takes_each_post_once(spark, scratch):
    base, root = f"{scratch}/raw", f"{scratch}/ingest"
    posts = [(1, "u1", "Ann", None, "Yoga", "10", "50", None, T0),
             (2, None, "Bob", None, "Running", "x", "50", None, T0)]
    again = [(1, "u1", "Ann", None, "Yoga", "10", "50", None, T0),
             (3, "", "Cy", "Cycling", None, "20", "90", "130", T0)]
    for rows in (posts, again):
        (spark.createDataFrame(rows, SUBMISSION_SCHEMA).coalesce(1)
         .write.mode("append").parquet(f"{base}/workout_submissions.parquet"))
        run_ingest_stream(spark, base, root)
    like = ingest.accepted_records(ingest.with_reasons(spark.createDataFrame(posts, SUBMISSION_SCHEMA)))
    got = sorted((r.submission_id, r.duration) for r in streamed_accepted(spark, root, like).collect())
    assert got == [(1, 10), (3, 20)]

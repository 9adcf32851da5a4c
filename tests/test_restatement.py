"""Comparisons of two states against separate replays of what each state knew.

Feed, staged files and old snapshot are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest
from conftest import batches, record, tagged

from pulselake.operators import changes, restatement, state
from pulselake.operators.warehouse_rows import (backfilled_workouts, current_warehouse, feed_change_rows,
                                                legacy_change_rows)
from pulselake.session import checkpoint_root
from pulselake.sources.staging import STAGED_FILES_SCHEMA

T0 = dt.datetime(2024, 3, 1, tzinfo=dt.UTC)
NAMES = ["Ann", "Bo", None]


@pytest.fixture(scope="module")
def deliveries():
    made, out = random.Random(11), []
    for k in range(60):
        records = []
        for j in range(8):
            user, name = made.choice("abcdefg"), made.choice(["INSERT"] * 3 + ["MODIFY", "REMOVE"])
            if made.random() < 0.3:
                table, own = "users", lambda: tagged(user_id=user, username=made.choice(NAMES), home_gym=made.choice(["North", None]))
            else:
                at = (T0.replace(tzinfo=None) + dt.timedelta(days=made.randrange(6), hours=made.choice([1, 23]))).isoformat()
                table, own = "workout_log", lambda: tagged(user_id=user, timestamp=at, username=made.choice(NAMES), calories=made.choice([10, 20, None]))
            records.append(record(f"e{k:02}{j}", name, table, made.randrange(10**6), new=own() if name != "REMOVE" else None,
                                  old=own() if name != "INSERT" else None))
        out.append((k, T0 + dt.timedelta(hours=made.randrange(24 * 8)), records))
    # Some records arrive again later, under a new delivery.
    return out + [(100 + k, at + dt.timedelta(days=2), records[4:]) for k, at, records in out[:20]] + out[:5]


def feed(spark, deliveries):
    return changes.change_rows(changes.valid_records(changes.prepared_records(batches(spark, deliveries))))


@pytest.mark.parametrize("delay", [dt.timedelta(0), dt.timedelta(hours=30)])
def test_days_restated_by_later_changes(spark, deliveries, delay):
    def workouts(known):
        rows = state.current_workouts(state.current_state(feed(spark, known))).collect()
        return {(r.user_id, r.timestamp): tuple(r)[2:-1] for r in rows}

    final, want = workouts(deliveries), {}
    for day in (T0 + dt.timedelta(days=n) for n in range(6)):
        first = workouts([d for d in deliveries if d[1] < day + dt.timedelta(days=1) + delay])
        old, new = ({k: v for k, v in rows.items() if k[1].date() == day.date()} for rows in (first, final))
        if old or new:
            want[day.date()] = (len(old), len(new), sum(v[3] or 0 for v in old.values()), sum(v[3] or 0 for v in new.values()),
                                len(new.keys() - old.keys()), len(old.keys() - new.keys()), sum(old[k] != new[k] for k in old.keys() & new.keys()))
    got = {r.day: tuple(r)[1:] for r in restatement.restated_daily_totals(feed(spark, deliveries), delay).collect()}
    assert got == want and sum(v[5] + v[6] for v in want.values()) > 0


def staged(spark):
    """One file per change, each with its own header order."""
    files = []
    for n, (user, event, name) in enumerate([("a", "INSERT", "Ann"), ("b", "INSERT", "Bo"), ("b", "REMOVE", "Bo")]):
        when = f"2024-02-0{n + 1} 10:00:00"
        files.append((f"staging/users/{event.lower()}/users_{event}_{when}.csv", f"username,user_id,EventType\n{name},{user},{event}\n", T0 + dt.timedelta(days=n)))
        files.append((f"staging/workout_log/{event.lower()}/workout_log_{event}_{when}.csv",
                      f"user_id,timestamp,calories,EventType,ai_summary\n{user},2024-02-01T10:00:00,nan,{event},well done\n", T0 + dt.timedelta(days=n)))
    return spark.createDataFrame(files, STAGED_FILES_SCHEMA)


def test_changes_turn_the_earlier_warehouse_into_the_new_one(spark, deliveries):
    checkpoint_root(spark)
    cut, files = T0 + dt.timedelta(days=2), staged(spark)

    def snapshot(files, known):
        return {tuple(r)[:2]: r.asDict() for r in current_warehouse(files, feed(spark, known)).collect()}

    new, old = snapshot(files, deliveries), snapshot(files.where(f"written_at < '{cut}'"), [d for d in deliveries if d[1] < cut])
    rows = feed_change_rows(feed(spark, deliveries), (changes.F.col("delivered_at") < cut).alias("early"))
    for part, early in ((files.where(f"written_at < '{cut}'"), True), (files.where(f"written_at >= '{cut}'"), False)):
        rows = rows.unionByName(legacy_change_rows(part).withColumn("early", changes.F.lit(early)))
    found = {tuple(r)[:2]: r.asDict() for r in restatement.warehouse_changes(rows).collect()}
    want = {}
    for key in old.keys() | new.keys():
        differing = sorted(c for c in new[key] if new[key][c] != old[key][c]) if key in old and key in new else []
        if differing or (key in old) != (key in new):
            kind = "changed" if differing else "added" if key in new else "removed"
            want[key] = new.get(key, old.get(key)) | {"change": kind, "changed_columns": differing}
    assert found == want and {row["change"] for row in want.values()} == {"added", "removed", "changed"}
    same = rows.withColumn("early", changes.F.lit(True))
    assert restatement.warehouse_changes(same).count() == 0


def test_backfill_takes_the_last_row_of_any_source(spark):
    at, later = dt.datetime(2024, 2, 1, 10), T0
    old = [("a", at, "Old", "INSERT", later),                        # staged again later
           ("c", at, "First", "INSERT", None), ("c", at, "Second", "INSERT", later),
           ("d", at, "Gone", "REMOVE", later), ("d", at, "Gone", "INSERT", None),
           ("e", at, "Back", "INSERT", later), ("e", at, "Back", "REMOVE", later),
           ("f", at, "Ann", "INSERT", later), ("f", at, None, "INSERT", later),
           ("g", None, "No time", "INSERT", later), (None, at, "No user", "INSERT", later)]
    snapshot = spark.createDataFrame(old * 2, "user_id string, timestamp timestamp_ntz, username string, event_type string, created_at timestamp")
    snapshot = snapshot.selectExpr("*", "'Run' AS activity", "1 AS duration", "2 AS calories", "3 AS heart_rate", "'old' AS ai_summary")
    sent = [record("x", "INSERT", "workout_log", 1, new=tagged(user_id="e", timestamp="2024-02-01T10:00:00.0", username="Feed")),
            record("y", "REMOVE", "workout_log", 2, old=tagged(user_id="f", timestamp="2024-02-01T11:00:00"))]
    newer = legacy_change_rows(staged(spark)).unionByName(feed_change_rows(feed(spark, [(1, T0, sent)])))
    found = {r.user_id: (r.username, r.ai_summary, r.source) for r in backfilled_workouts(snapshot, newer).collect()}
    assert found == {"a": (None, "well done", "staging"), "c": ("Second", "old", "snapshot"),
                     "e": ("Feed", None, "feed"), "f": ("Ann", "old", "snapshot")}

"""Reports over workout and profile history, and the feed's audit, against plain loops.

The feed is made up for the tests: profiles change out of time order, end without
a known time or are removed, and one account owns most workouts.
"""

from __future__ import annotations

import datetime as dt
import random
import statistics
from collections import defaultdict

import pytest
from conftest import batches, record, tagged

from pulselake.operators import audit, changes, profiles, reports, state
from pulselake.session import checkpoint_root

T0 = dt.datetime(2024, 3, 1)


@pytest.fixture(scope="module")
def feed(spark):
    checkpoint_root(spark)
    made, records = random.Random(6), []
    start = int(T0.replace(tzinfo=dt.UTC).timestamp())
    for k in range(700):
        user, name = made.choice(["hot"] * 6 + ["a", "b", "c "]), made.choice(["INSERT"] * 6 + ["MODIFY", "REMOVE"])
        if made.random() < 0.15:
            table, own = "users", lambda: tagged(user_id=user, home_gym=made.choice(["North", "South", None]))
        else:
            day, minute = made.randrange(80), made.choice([0, 30])
            at = (T0 + dt.timedelta(days=day, minutes=minute)).isoformat()
            table, own = "workout_log", lambda: tagged(user_id=user, timestamp=at, activity=made.choice(["Run", None]), duration=made.choice([5, "x"]),
                                                       heart_rate=made.choice([99, 100, 101, 100, 170]))
        # Times of profiles lie apart from those of workouts, out of order and sometimes unknown.
        records.append(record(f"e{k:04}", name, table, k // 2, new=own() if name != "REMOVE" else None, old=own() if name != "INSERT" else None,
                              epoch=start + made.randrange(80 * 24) * 3600))
        if made.random() < 0.1:
            records[-1]["dynamodb"]["ApproximateCreationDateTime"] = None
    deliveries = [(k, T0, records[k:k + 50]) for k in range(0, 700, 50)]
    prepared = changes.prepared_records(batches(spark, deliveries + deliveries[:3]))
    return changes.change_rows(changes.valid_records(prepared)).checkpoint()


@pytest.fixture(scope="module")
def workouts(feed):
    return state.current_workouts(state.current_state(feed)).checkpoint()


def test_workouts_meet_the_profile_valid_then(feed, workouts):
    history = state.user_profile_history(feed)
    versions, groups = history.collect(), defaultdict(list)
    for w in workouts.collect():
        valid = [v for v in versions if v.user_id == w.user_id and v.valid_from and v.valid_from <= w.timestamp
                 and (v.valid_to is None or v.valid_to > w.timestamp)]
        gym = max(valid, key=lambda v: v.version).home_gym if valid else None
        groups[w.timestamp.date().replace(day=1), gym].append(w)
    want = [(month, gym, len(own), len({w.user_id for w in own}), sum(w.duration or 0 for w in own) or None) for (month, gym), own in groups.items()]
    got = profiles.gym_usage_monthly(profiles.with_valid_profile(workouts, history)).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)
    assert len({gym for _, gym, *_ in want}) == 3


def test_profile_versions_are_worked_out_once(spark):
    checkpoint_root(spark)
    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    rows = [("u", 1, "North", T0, None), ("u", 2, None, T0 + dt.timedelta(days=1), T0), (None, 1, "South", T0, None)]
    versions = spark.createDataFrame(rows, "user_id string, version int, home_gym string, valid_from timestamp, valid_to timestamp")
    assert len(profiles.profile_periods(versions.mapInArrow(counted, versions.schema)).collect()) == 3
    assert seen.value == len(rows)


def test_busiest_moment_of_gyms(spark):
    made = random.Random(3)
    rows = [(T0 + dt.timedelta(days=made.randrange(3), minutes=made.randrange(0, 1440, 5), microseconds=made.choice([0, 0, 1])),
             made.choice([None, 0, 5, 30, 400, 1440, 1441, -5, 2**31 - 1]), made.choice(["North", None])) for _ in range(300)]
    days = defaultdict(set)
    spans = [(at - dt.timedelta(minutes=length), at, gym) for at, length, gym in rows if length and 1 <= length <= 1440]
    for start, end, gym in spans:
        midnight = dt.datetime.combine(end.date(), dt.time())
        for t in {start, max(start, midnight)} - {end}:
            days[gym, t.date()].add(t)
    want = {}
    for (gym, day), moments in days.items():
        loads = {t: sum(g == gym and s <= t < e for s, e, g in spans) for t in moments}
        peak = max(loads.values())
        want[gym, day] = peak, min(t for t, load in loads.items() if load == peak)
    table = spark.createDataFrame(rows, "timestamp timestamp_ntz, duration int, home_gym string")
    got = {(r.home_gym, r.day): (r.peak, r.peak_at) for r in profiles.gym_peak_load(table).collect()}
    assert got == want and len(want) > 6


def test_one_row_per_hour_is_carried_on(spark, monkeypatch):
    """However many workouts begin and end in it."""
    carried, totals = [], profiles.running_totals
    monkeypatch.setattr(profiles, "running_totals", lambda rows, *how, **more: carried.append(rows.count()) or totals(rows, *how, **more))
    rows = [(T0 + dt.timedelta(hours=10, minutes=5, seconds=k), 5, "North") for k in range(50)]
    table = spark.createDataFrame(rows, "timestamp timestamp_ntz, duration int, home_gym string")
    assert [tuple(r) for r in profiles.gym_peak_load(table).collect()] == [("North", T0.date(), 50, T0 + dt.timedelta(hours=10, seconds=49))]
    assert carried == [1]


def test_unusual_heart_rates_use_earlier_readings_only(workouts):
    want, rows = {}, workouts.collect()
    for w in rows:
        before = [o.heart_rate for o in rows if (o.user_id, o.activity) == (w.user_id, w.activity) and o.timestamp < w.timestamp]
        if len(before) >= 4 and w.heart_rate > statistics.fmean(before) + 1.5 * statistics.pstdev(before):
            want[w.user_id, w.timestamp] = len(before), statistics.fmean(before), statistics.pstdev(before)
    got = {(r.user_id, r.timestamp): r for r in reports.unusual_heart_rates(workouts, 4, 1.5).collect()}
    assert got.keys() == want.keys() and len(want) > 5
    for key, (n, usual, spread) in want.items():
        assert got[key].earlier_readings == n
        assert (got[key].usual, got[key].spread) == pytest.approx((usual, spread), abs=1e-9)


def test_constant_readings_have_no_spread(spark):
    rows = [("u", T0 + dt.timedelta(hours=k), None, 120 if k < 40 else 121) for k in range(41)]
    found = reports.unusual_heart_rates(spark.createDataFrame(rows, "user_id string, timestamp timestamp_ntz, activity string, heart_rate int"))
    assert [(r.heart_rate, r.usual, r.spread) for r in found.collect()] == [(121, 120.0, 0.0)]


def test_retention_by_starting_week(workouts):
    weeks, want = defaultdict(set), []
    for w in workouts.collect():
        weeks[w.user_id].add(w.timestamp.date() - dt.timedelta(days=w.timestamp.weekday()))
    starts = defaultdict(list)
    for own in weeks.values():
        starts[min(own)].append(own)
    for cohort, users in starts.items():
        for week in sorted(set().union(*users)):
            active = sum(week in own for own in users)
            want.append((cohort, (week - cohort).days // 7, len(users), active, active / len(users)))
    assert sorted(map(tuple, reports.retention_cohorts(workouts).collect())) == sorted(want)


def test_shares_of_accounts(spark, workouts):
    posts = spark.createDataFrame([("hot",), ("new",), ("",), (None,)], "user_id string")
    found = {r.user_id: tuple(r)[1:] for r in reports.shared_account_share(workouts, posts).collect()}
    own, every = workouts.where("user_id = 'hot'").count(), workouts.count()
    assert found["hot"] == (own, own / every, 1, 0.25) and found["new"] == (0, 0.0, 1, 0.25)
    assert found.keys() == {"hot", "a", "b", "c ", "new"}
    assert {r.post_share for r in reports.shared_account_share(workouts, posts.limit(0)).collect()} == {None}


def test_lost_changes(feed):
    items = defaultdict(list)
    for r in feed.collect():
        key = [r.attrs.get("user_id"), r.attrs.get("timestamp")] if r.table_name == "workout_log" else [r.attrs.get("user_id"), None]
        items[r.table_name, *key].append(r)
    want = []
    for (table, user, at), rows in items.items():
        before = None
        for r in sorted(rows, key=lambda r: (r.seq_num, r.change_id, r.event_type == "INSERT")):
            kind, last = r.event_type, before and before.event_type
            differing = sorted(k for k in {*r.attrs, *before.attrs} if r.attrs.get(k, 0) != before.attrs.get(k, 0)) if (kind, last) == ("REMOVE", "INSERT") else []
            gap = {("REMOVE", None): "missing_insert", ("REMOVE", "REMOVE"): "missing_insert", ("INSERT", "INSERT"): "missing_remove"}.get(
                (kind, last), "missing_edit" if differing else None)
            if gap:
                want.append((r.change_id, kind, table, user, at, gap, differing, before and before.change_id))
            before = r
    assert sorted(map(tuple, audit.lost_changes(feed).collect()), key=repr) == sorted(want, key=repr)
    assert {w[5] for w in want} == {"missing_insert", "missing_remove", "missing_edit"}

"""Reports over a small warehouse, checked against plain Python."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from pulselake.operators import reports
from pulselake.sources.warehouse import CURRENT_SCHEMA

ACTS = ["Running", "Cycling", "Yoga", None]


def _warehouse_rows(seed=5, n=400):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        uid = "kiosk" if rng.random() < 0.3 else f"u{rng.randrange(12)}"
        ts = dt.datetime(2024, 3, 1) + dt.timedelta(hours=rng.randrange(24 * 20))
        rows.append((uid, ts, f"n{i}", rng.choice(ACTS),
                     rng.choice([None, rng.randrange(5, 120)]),
                     rng.choice([None, rng.randrange(0, 900)]),
                     rng.choice([None, rng.randrange(60, 210)]),
                     None, f"name of {uid}", None, None))
    rows.append(("allnull", dt.datetime(2024, 3, 2), "x", None, None, None, None, None, "Z", None, None))
    return rows


@pytest.fixture(scope="module")
def wh(spark):
    return spark.createDataFrame(_warehouse_rows(), CURRENT_SCHEMA)


def profiles(wh):
    return wh.select("user_id", "user_username").distinct()


def _by_user(rows):
    out = defaultdict(list)
    for r in rows:
        out[r[0]].append(r)
    return out


def test_calories_and_summary(wh):
    users = _by_user(_warehouse_rows())
    got = {r.user_id: (r.username, r.total_calories) for r in reports.calories_per_user(wh, profiles(wh)).collect()}
    want = {}
    for uid, rows in users.items():
        cals = [r[5] for r in rows if r[5] is not None]
        want[uid] = (rows[0][8], sum(cals) if cals else None)
    assert got == want

    summary = {r.user_id: r for r in reports.user_activity_summary(wh, profiles(wh)).collect()}
    for uid, rows in users.items():
        s = summary[uid]
        counts = Counter(r[3] for r in rows if r[3] is not None)
        best = max(counts.values()) if counts else None
        fav = min(a for a, c in counts.items() if c == best) if counts else None
        durs = [r[4] for r in rows if r[4] is not None]
        hrs = [r[6] for r in rows if r[6] is not None]
        assert s.workouts == len(rows)
        assert s.favourite_activity == fav
        assert s.max_duration == (max(durs) if durs else None)
        assert s.total_minutes == (sum(durs) if durs else None)
        assert (s.avg_heart_rate is None) == (not hrs)
        if hrs:
            assert s.avg_heart_rate == pytest.approx(sum(hrs) / len(hrs))


def test_preferences_share_and_rank(wh):
    rows = reports.activity_preferences(wh, profiles(wh)).collect()
    per_user = defaultdict(dict)
    for r in rows:
        per_user[r.user_id][r.activity] = r
    for uid, acts in per_user.items():
        assert sum(r.share for r in acts.values()) == pytest.approx(1.0)
        ranks = sorted({r.workouts for r in acts.values()}, reverse=True)
        for r in acts.values():
            assert r.preference_rank == ranks.index(r.workouts) + 1


def test_heart_rate_trend_delta(wh):
    rows = sorted(reports.heart_rate_trend(wh, profiles(wh)).collect(), key=lambda r: (r.user_id, r.period))
    prev = {}
    for r in rows:
        if r.user_id in prev:
            assert r.delta == pytest.approx(r.avg_heart_rate - prev[r.user_id])
        else:
            assert r.delta is None
        prev[r.user_id] = r.avg_heart_rate


def test_top_users(wh):
    per_user = reports.calories_per_user(wh, profiles(wh))
    got = [(r.rank, r.user_id) for r in reports.top_users_by_calories(per_user, k=3).collect()]
    ranked = sorted(((r.total_calories, r.user_id) for r in per_user.collect()
                     if r.total_calories is not None), key=lambda t: (-t[0], t[1]))
    assert got == [(i + 1, uid) for i, (_, uid) in enumerate(ranked[:3])]


def test_quantiles_and_distinct_estimates(wh):
    rows = _warehouse_rows()
    q = {r.activity: r for r in reports.heart_rate_quantiles_by_activity(wh).collect()}
    for act in set(r[3] for r in rows):
        hrs = sorted(r[6] for r in rows if r[3] == act and r[6] is not None)
        if not hrs:
            continue
        assert q[act].readings == len(hrs)
        for got, p in ((q[act].p50, 0.5), (q[act].p90, 0.9), (q[act].p99, 0.99)):
            lo = hrs[max(0, int(p * len(hrs)) - 2)]
            hi = hrs[min(len(hrs) - 1, int(p * len(hrs)) + 1)]
            assert lo <= got <= hi
    est = {r.day: r.active_users_estimate for r in reports.approx_active_users_per_day(wh).collect()}
    exact = defaultdict(set)
    for r in rows:
        exact[r[1].date()].add(r[0])
    for day, ids in exact.items():
        assert abs(est[day] - len(ids)) <= max(1, 0.05 * len(ids))


def test_weekly_mix_shares_sum_to_one(wh):
    totals = defaultdict(float)
    for r in reports.weekly_activity_mix(wh).collect():
        assert r.week.weekday() == 0
        totals[r.week] += r.share
    assert all(t == pytest.approx(1.0) for t in totals.values())


def test_streaks_match_plain_count(spark):
    rows = [("u1", dt.datetime(2024, 3, d, h)) for d, h in
            [(1, 8), (1, 20), (2, 9), (3, 9), (5, 9), (6, 9), (7, 9), (10, 1)]]
    rows += [("u2", dt.datetime(2024, 2, 28, 23)), ("u2", dt.datetime(2024, 3, 1, 0)),
             ("u3", None), ("u4", dt.datetime(2024, 3, 9)), ("u4", dt.datetime(2024, 3, 11))]
    df = spark.createDataFrame(rows, "user_id string, timestamp timestamp_ntz")
    got = {r.user_id: (r.active_days, r.longest_streak, str(r.streak_start), str(r.streak_end))
           for r in reports.workout_streaks(df).collect()}
    assert got == {"u1": (7, 3, "2024-03-05", "2024-03-07"),
                   "u2": (2, 1, "2024-03-01", "2024-03-01"),
                   "u4": (2, 1, "2024-03-11", "2024-03-11")}


def test_heart_rate_periods_ignore_the_session_time_zone(spark):
    # In this zone the clock skips midnight on that day.
    zone = spark.conf.get("spark.sql.session.timeZone")
    wh = spark.sql("SELECT 'u' AS user_id, TIMESTAMP_NTZ'2018-11-04 10:00:00' AS timestamp, 150 AS heart_rate, "
                   "'name' AS user_username")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        found = reports.heart_rate_trend(wh, profiles(wh)).selectExpr("string(period)").first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert found == "2018-11-04 00:00:00"


def test_users_without_a_profile_are_left_out_and_workouts_are_grouped_before_the_join(spark, wh):
    known = profiles(wh).where("user_id != 'kiosk'")
    for report in (reports.calories_per_user, reports.activity_preferences, reports.max_durations,
                   reports.heart_rate_trend, reports.user_activity_summary):
        found = report(wh, known)
        assert "kiosk" not in {r.user_id for r in found.collect()}
        plan = found._jdf.queryExecution().optimizedPlan().toString()
        assert "Aggregate" in plan[plan.index("Join"):]
    longest = {r.activity: (r.max_duration, r.workouts)
               for r in reports.max_durations(wh, known, ["activity"]).collect()}
    for activity, (duration, count) in longest.items():
        rows = [r for r in _warehouse_rows() if r[0] != "kiosk" and r[3] == activity]
        assert (duration, count) == (max((r[4] for r in rows if r[4] is not None), default=None), len(rows))

"""Replay of change rows into live tables, checked against a plain Python
replay of random edit histories."""

from __future__ import annotations

import random
from decimal import Decimal

from conftest import batches, ranked_columns, record, tagged

from pulselake.operators import changes, state


def _random_history(seed: int, keys: int = 40, steps: int = 400):
    """Random inserts, edits and removes of workout and user keys, in
    sequence order, and the live state a plain replay gives."""
    rng = random.Random(seed)
    live: dict[tuple, dict] = {}
    recs = []
    for seq in range(1, steps + 1):
        n = rng.randrange(keys)
        if rng.random() < 0.5:
            table, key = "workout_log", (f"u{n % 7}", f"2024-03-{1 + n % 28:02d}T10:00:00")
            base = dict(user_id=key[0], timestamp=key[1])
        else:
            table, key = "users", (f"u{n}",)
            base = dict(user_id=key[0])
        image = dict(base, calories=rng.randrange(1000), username=f"name {n}")
        current = live.get((table, key))
        eid = f"e{seq}"
        if current is None:
            recs.append(record(eid, "INSERT", table, seq, new=tagged(**image)))
            live[(table, key)] = image
        elif rng.random() < 0.6:
            recs.append(record(eid, "MODIFY", table, seq, new=tagged(**image), old=tagged(**current)))
            live[(table, key)] = image
        else:
            recs.append(record(eid, "REMOVE", table, seq, old=tagged(**current)))
            del live[(table, key)]
    return recs, live


def _split(recs, parts: int, rng: random.Random):
    """Deliveries holding the records in shuffled order, one repeated."""
    shuffled = recs[:]
    rng.shuffle(shuffled)
    size = max(1, len(shuffled) // parts)
    out = [(i, None, shuffled[i * size:(i + 1) * size if i < parts - 1 else None]) for i in range(parts)]
    return out + [out[0]]


def test_replay_matches_plain_replay(spark):
    for seed in (1, 2, 3):
        recs, live = _random_history(seed)
        feed = batches(spark, _split(recs, 5, random.Random(seed)))
        rows = changes.change_rows(changes.valid_records(changes.prepared_records(feed)))
        got = {(r.table_name, (r.user_id,) if r.table_name == "users" else (r.user_id, r.item_timestamp)):
               int(r.attrs["calories"]) for r in state.current_state(rows).collect()}
        want = {k: v["calories"] for k, v in live.items()}
        assert got == want


def test_replaying_twice_changes_nothing(spark):
    recs, _ = _random_history(7)
    feed = batches(spark, [(1, None, recs)])
    rows = changes.change_rows(changes.valid_records(changes.prepared_records(feed)))
    once = sorted(map(tuple, state.current_state(rows).select("table_name", "user_id", "change_id").collect()))
    twice = sorted(map(tuple, state.current_state(rows.unionByName(rows))
                       .select("table_name", "user_id", "change_id").collect()))
    assert once == twice


def test_typed_workouts_and_orphans(spark):
    recs = [
        record("a", "INSERT", "workout_log", 1, new=tagged(
            user_id="u1", timestamp="2024-03-01T10:00:00.5", duration="12", calories="x",
            heart_rate=-5, verified="true")),
        record("b", "INSERT", "workout_log", 2, new=tagged(
            user_id="u2", timestamp="bad time", duration="99999999999", verified="maybe")),
        record("c", "INSERT", "users", 3, new=tagged(user_id="u1", username="Ann")),
    ]
    rows = changes.change_rows(changes.valid_records(changes.prepared_records(
        batches(spark, [(1, None, recs)]))))
    live = state.current_state(rows)
    w = {r.user_id: r for r in state.current_workouts(live).collect()}
    assert (w["u1"].duration, w["u1"].calories, w["u1"].heart_rate, w["u1"].verified) == (12, None, -5, True)
    assert str(w["u1"].timestamp) == "2024-03-01 10:00:00.500000"
    assert (w["u2"].timestamp, w["u2"].duration, w["u2"].verified) == (None, None, None)
    orphans = state.orphan_workouts(live).collect()
    assert [(r.user_id, r.workouts) for r in orphans] == [("u2", 1)]


def test_typed_attributes_give_the_same_tables(spark):
    """Also where attributes are missing, null or of no table here."""
    recs, _ = _random_history(5)
    recs += [record("x1", "INSERT", "users", 900, new=tagged(user_id="odd", home_gym=None, shoe="left")),
             record("x2", "INSERT", "users", 901, new=tagged(home_gym="North")),
             record(None, "INSERT", "workout_log", 902, new=tagged(user_id="odd", timestamp="late", duration=5)),
             record("x3", "INSERT", "workout_log", 903, new={})]
    rows = changes.change_rows(changes.valid_records(changes.prepared_records(
        batches(spark, _split(recs, 3, random.Random(5))))))
    tables = []
    for given in (rows, state.typed_attributes(rows)):
        live = state.current_state(given)
        tables.append([sorted(map(repr, frame.collect())) for frame in (
            state.current_workouts(live), state.current_users(live), state.user_profile_history(given))])
    assert tables[0] == tables[1] and all(tables[0])


def test_only_columns_in_use_are_shuffled(spark):
    rows = changes.change_rows(changes.valid_records(changes.prepared_records(batches(spark, []))))
    durations = state.current_workouts(state.current_state(state.typed_attributes(rows))).select("duration")
    replay, once = ranked_columns(durations)
    assert not replay & {"attrs", "sequence_number"}
    assert once >= {"new_image_attrs", "old_image_attrs"} and not once & {"new_image", "old_image", "event_source"}


def test_workout_change_summary_matches_plain_count(spark):
    recs, live = _random_history(11)
    for i, r in enumerate(recs):
        r["dynamodb"]["ApproximateCreationDateTime"] = Decimal(1_710_000_000 + 60 * i)
    feed = batches(spark, [(1, None, recs)])
    rows = changes.change_rows(changes.valid_records(changes.prepared_records(feed)))
    got = {(r.user_id, r.item_timestamp): (r.inserts, r.edits, r.removes, r.live,
                                           int(r.first_change.timestamp()), int(r.last_change.timestamp()))
           for r in state.workout_change_summary(rows).collect()}
    want = {}
    for r in recs:
        if "workout_log" not in r["eventSourceARN"]:
            continue
        keys = set()
        for image in (r["dynamodb"]["NewImage"], r["dynamodb"]["OldImage"]):
            if image:
                keys.add((image["user_id"]["S"], image["timestamp"]["S"]))
        t = int(r["dynamodb"]["ApproximateCreationDateTime"])
        for k in keys:
            ins, eds, rem, _, lo, hi = want.get(k, (0, 0, 0, False, t, t))
            name = r["eventName"]
            want[k] = (ins + (name == "INSERT"), eds + (name == "MODIFY"), rem + (name == "REMOVE"),
                       False, min(lo, t), max(hi, t))
    want = {k: (a, b, c, ("workout_log", k) in live, lo, hi) for k, (a, b, c, _, lo, hi) in want.items()}
    assert got == want

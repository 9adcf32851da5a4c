"""Flattening of the change feed, its rejects and per-delivery counts."""

from __future__ import annotations

import datetime as dt

from conftest import batches, record, tagged

from pulselake.operators import changes
from pulselake.sources.change_feed import batch_schema, explode_records, load_batches

T0 = dt.datetime(2024, 3, 1, 12, 0, 0)


def _feed(spark):
    w = dict(user_id="u1", timestamp="2024-03-01T10:00:00", activity="Running", duration=30)
    edited = dict(w, duration=45)
    recs_a = [
        record("e1", "INSERT", "workout_log", 100, new=tagged(**w)),
        record("e2", "MODIFY", "workout_log", 200, new=tagged(**edited), old=tagged(**w)),
        record("e3", "insert", "workout_log", 300, new=tagged(**w)),          # wrong case: skipped
        record("e4", "REMOVE", "workout_log", 400, old=tagged(**edited)),
        record("e5", "MODIFY", "workout_log", 500, new=tagged(**w)),          # no old image
        record("e6", "INSERT", "", 600, new=tagged(**w)),                     # no table in source
        record("e7", "INSERT", "users", 700, new=tagged(user_id="u1", username=None)),
    ]
    recs_b = [record("e1", "INSERT", "workout_log", 100, new=tagged(**w))]  # re-sent later
    return batches(spark, [(1, T0, recs_a), (1, T0, recs_a), (2, T0 + dt.timedelta(hours=1), recs_b)])


def test_flatten_gives_one_row_per_image_state(spark):
    prepared = changes.prepared_records(_feed(spark))
    rows = changes.flatten_changes(changes.change_rows(changes.valid_records(prepared))).collect()
    got = sorted((r.change_id, r.event_type, r.table_name) for r in rows)
    assert got == [("e1", "INSERT", "workout_log"),
                   ("e2", "INSERT", "workout_log"), ("e2", "REMOVE", "workout_log"),
                   ("e4", "REMOVE", "workout_log"),
                   ("e7", "INSERT", "users")]
    by_id = {(r.change_id, r.event_type): r.attrs for r in rows}
    assert by_id[("e2", "INSERT")]["duration"] == "45"
    assert by_id[("e2", "REMOVE")]["duration"] == "30"
    assert by_id[("e7", "INSERT")]["username"] is None
    assert "username" in by_id[("e7", "INSERT")]


def test_rejects_carry_every_reason(spark):
    prepared = changes.prepared_records(_feed(spark))
    got = {r.event_id: list(r.reasons) for r in changes.change_rejects(prepared).collect()}
    assert got == {"e5": ["no_old_image"], "e6": ["no_table"]}


def test_change_time_is_epoch_seconds(spark):
    prepared = changes.prepared_records(_feed(spark))
    rows = changes.change_rows(changes.valid_records(prepared)).collect()
    assert {r.created_at for r in rows} == {dt.datetime(2024, 3, 9, 16, 0, 0)}


def test_batch_record_counts_law(spark):
    got = {r.batch_id: (r.records, r.handled, r.skipped)
           for r in changes.batch_record_counts(_feed(spark)).collect()}
    assert got == {1: (7, 6, 1), 2: (1, 1, 0)}


def test_redelivered_changes(spark):
    got = [(r.event_id, r.deliveries) for r in changes.redelivered_changes(_feed(spark)).collect()]
    assert got == [("e1", 2)]


def test_source_table_and_route(spark):
    prepared = changes.prepared_records(_feed(spark))
    got = {r.event_id: (r.table_name, r.branch) for r in prepared.collect()}
    assert got["e3"] == ("workout_log", "SKIP")
    assert got["e6"] == (None, "INSERT")
    assert got["e7"] == ("users", "INSERT")


def test_readers_of_one_event_skip_the_image_it_never_uses(spark, data_dir):
    for event, pick in (("INSERT", changes.insert_rows), ("REMOVE", changes.remove_rows)):
        narrow, full = (
            pick(changes.change_rows(changes.valid_records(changes.prepared_records(
                load_batches(spark, data_dir, only))))) for only in (event, None))
        rows = [sorted(map(str, frame.collect())) for frame in (narrow, full)]
        assert rows[0] == rows[1] != []


def test_an_image_that_was_not_read_is_null(spark):
    assert "OldImage" not in batch_schema(["NewImage"]).simpleString()
    feed = spark.createDataFrame([], batch_schema(["NewImage"]))
    assert explode_records(feed).schema == explode_records(_feed(spark)).schema

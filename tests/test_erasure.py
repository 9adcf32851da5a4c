"""Erasing removed users from three stores. Names and rows are made up for the test."""

from __future__ import annotations

import datetime as dt

from conftest import batches, record, tagged

from pulselake.operators import changes
from pulselake.operators.erasure import erase_removed_users, removed_users
from pulselake.operators.warehouse_rows import feed_change_rows, legacy_change_rows
from pulselake.session import checkpoint_root

T0 = dt.datetime(2024, 3, 1)


def test_removed_users_leave_every_store(spark, scratch):
    checkpoint_root(spark)
    records = [record("1", "INSERT", "users", 1, new=tagged(user_id="Gone")), record("2", "REMOVE", "users", 2, old=tagged(user_id="Gone")),
               record("3", "INSERT", "users", 3, new=tagged(user_id="stays")), record("4", "REMOVE", "users", 4, old=tagged(user_id="STAYS")),
               record("5", "REMOVE", "workout_log", 5, old=tagged(user_id="other", timestamp="x"))]
    odd = '"user_id",note\r\n" gone ","say ""hi"",\r\nthen\nleave"\r\nkept,"a\nb"\r\n\r\nGONE,x\r\nlast,no end'
    staged = spark.createDataFrame(
        [("staging/workout_log/insert/a.csv", odd, T0), ("staging/users/insert/b.csv", "EventType,user_id\nREMOVE,old\n", T0),
         ("staging/users/insert/c.csv", "user_id\n", T0), ("staging/users/insert/d.csv", "", T0)], "path string, body string, written_at timestamp")
    posts = spark.createDataFrame([("gone", 1), ("GONE\t", 1), ("gone", 1), (None, 2), (" ", 3), ("stays", 4)], "user_id string, n int")
    snapshot = spark.createDataFrame([("old", 1), ("other", 2), ("nan", 3)], "user_id string, n int")
    feed = changes.change_rows(changes.valid_records(changes.prepared_records(batches(spark, [(1, T0, records)]))))
    gone = removed_users(legacy_change_rows(staged).unionByName(feed_change_rows(feed)))

    report = erase_removed_users(gone, posts, staged, snapshot, f"{scratch}/once")
    assert {tuple(r) for r in report.collect()} == {
        ("gone", "posts", 3), ("gone", "staging", 2), ("old", "staging", 1), ("old", "snapshot", 1)}
    copies = [spark.read.parquet(f"{scratch}/once/{store}") for store in ("posts", "staging", "snapshot")]
    assert sorted(map(tuple, copies[0].collect()), key=repr) == sorted([(None, 2), (" ", 3), ("stays", 4)], key=repr)
    assert {r.path[-5:]: r.body for r in copies[1].collect()} == {
        "a.csv": '"user_id",note\r\nkept,"a\nb"\r\n\r\nlast,no end', "c.csv": "user_id\n", "d.csv": ""}
    assert sorted(r.user_id for r in copies[2].collect()) == ["nan", "other"]
    assert erase_removed_users(gone, *copies, f"{scratch}/twice").collect() == []

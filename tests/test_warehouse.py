"""Staging files, warehouse snapshots, the swap and compaction."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import types as T

from pulselake.sources import warehouse as wh
from pulselake.sources.staging import read_staged, read_staging, write_staging

ROW_SCHEMA = T.StructType([
    T.StructField("change_id", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("event_name", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("created_epoch", T.DecimalType(20, 6)),
    T.StructField("attrs", T.MapType(T.StringType(), T.StringType())),
])


def test_staging_reads_back_exactly(spark, scratch):
    odd = {"username": 'He said "hi", then\nleft', "home_gym": "", "note": None, "k": "\\N"}
    rows = spark.createDataFrame([
        ("c1", "workout_log", "MODIFY", "REMOVE", Decimal("1709290000.5"), {"user_id": "u1"}),
        ("c1", "workout_log", "MODIFY", "INSERT", Decimal("1709290000.5"), odd),
        ("c2", "users", "INSERT", "INSERT", None, {}),
        ("", "", "INSERT", "INSERT", None, {"": "\r\n"}), ("\\N", "\\N", "REMOVE", "REMOVE", None, {"a,\"b": " x "}),
        (None, "a/b=c", "INSERT", "INSERT", Decimal("-1.000001"), {"\u2028": '""'}),
    ], ROW_SCHEMA)
    path = f"{scratch}/staging"
    write_staging(rows, path, "load-1")
    write_staging(rows, path, "load-1")
    back = {(r.change_id, r.event_type): r for r in read_staged(spark, path).collect()}
    assert len(back) == 6
    written = [(r.change_id, r.table_name, r.event_type, r.created_epoch, r.attrs) for r in rows.collect()]
    assert sorted(written, key=repr) == sorted(
        ((r.change_id, r.table_name, r.event_type, r.created_epoch, r.attrs) for r in back.values()), key=repr)
    assert back[("c1", "INSERT")].attrs == odd
    assert back[("c1", "INSERT")].event_folder == "modify"
    assert back[("c1", "REMOVE")].created_epoch == Decimal("1709290000.5")
    assert back[("c2", "INSERT")].created_epoch is None


def test_legacy_staged_files_bind_their_own_header(spark):
    files = spark.createDataFrame([
        ("staging/workout_log/insert/a_2024-02-01 10:00:00.csv",
         'user_id,calories,username\nu1,300,"Ann, Jr."\n', dt.datetime(2024, 2, 1)),
        ("staging/workout_log/modify/b_2024-02-02 10:00:00.csv",
         'username,user_id\nnan,u2\n"multi\nline",u2\n', dt.datetime(2024, 2, 2)),
        ("staging/users/insert/c.csv", "user_id\nu9\n", dt.datetime(2024, 2, 3)),
        ("staging/workout_log/insert/empty.csv", "", dt.datetime(2024, 2, 4)),
        ("staging/workout_log/insert/header_only.csv", "user_id,calories\n", dt.datetime(2024, 2, 4)),
    ], "path string, body string, written_at timestamp")
    rows = sorted(read_staging(files, "workout_log", null_values=["nan"]).collect(),
                  key=lambda r: (r.path, r.row_number))
    assert [r.attrs for r in rows] == [
        {"user_id": "u1", "calories": "300", "username": "Ann, Jr."},
        {"username": None, "user_id": "u2"},
        {"username": "multi\nline", "user_id": "u2"}]
    assert [r.event_folder for r in rows] == ["insert", "modify", "modify"]


def _name(path: str) -> str:
    return path.rstrip("/").rsplit("/", 1)[-1]


def test_warehouse_round_trip_and_swap(spark, scratch):
    root = f"{scratch}/wh"
    assert wh.read_warehouse(spark, f"{root}/missing", wh.CURRENT_SCHEMA).count() == 0
    rows = spark.createDataFrame(
        [("u1", dt.datetime(2024, 3, 1, 10), "Ann", "Yoga", 10, None, 70, None, "Ann", None, "G1"),
         ("u2", None, None, None, None, 5, None, "x", "Bo", None, None)], wh.CURRENT_SCHEMA)
    first = wh.replace_warehouse(rows, root, name="wh_test", partition_by=["activity"])
    assert sorted(map(tuple, wh.read_written(spark, first, wh.CURRENT_SCHEMA).collect()),
                  key=str) == sorted(map(tuple, rows.collect()), key=str)

    broken = rows.selectExpr("*", "assert_true(user_id = 'nobody') AS fail")
    with pytest.raises(Exception):
        wh.replace_warehouse(broken, root, name="wh_test")
    assert _name(wh.current_snapshot(spark, root)) == _name(first)
    assert spark.table("wh_test").count() == 2

    second = wh.replace_warehouse(rows.filter("user_id = 'u1'"), root, name="wh_test")
    assert _name(wh.current_snapshot(spark, root)) == _name(second)
    assert spark.table("wh_test").count() == 1


def test_compaction_keeps_rows(spark, scratch):
    rows = spark.range(1000).selectExpr("id", "cast(id % 7 as string) AS s").repartition(20)
    path = f"{scratch}/compact"
    wh.compact_warehouse(rows, path, target_files=3)
    back = spark.read.parquet(path)
    assert len(back.inputFiles()) <= 3
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, rows.collect()))


def test_long_field_is_read_whole(spark):
    body = "user_id,username\nu1," + "x" * 200_000 + "\n"
    files = spark.createDataFrame([("staging/workout_log/insert/a.csv", body)], "path string, body string")
    assert [len(r.attrs["username"]) for r in read_staging(files).collect()] == [200_000]


def test_first_of_columns_with_one_name_counts(spark):
    files = spark.createDataFrame([("staging/workout_log/insert/a.csv", "a,b,a\n1,2,3\n")], "path string, body string")
    assert [r.attrs for r in read_staging(files).collect()] == [{"a": "1", "b": "2"}]

"""Inferred column types of all-text tables."""

from __future__ import annotations

from pulselake.operators.column_types import entries_of, infer_types, typed_select


def test_narrowest_type_that_all_values_fit(spark):
    columns = {
        "flag": (["true", "FALSE", None], "BOOLEAN", 2), "whole": (["-7", "007", "nan"], "BIGINT", 2),
        "large": (["99999999999999999999", "1", ""], "DOUBLE", 2), "real": (["1.50", "2", "None"], "DOUBLE", 2),
        "time": (["2024-02-29T10:00:00", "2024-02-28T10:00:00.123456", None], "TIMESTAMP_NTZ", 2),
        "no date": (["2023-02-29T10:00:00", None, None], "STRING", 1), "mixed": (["true", "1", None], "STRING", 2),
        "spaced": ([" 1", "2", "3"], "STRING", 3), "signed": (["+1", "2", "3"], "STRING", 3),
        "a.b`c": (["1.", "2", "3"], "STRING", 3), "empty": ([None, "nan", ""], None, 0)}
    rows = list(zip(*[values for values, *_ in columns.values()], strict=True))
    table = spark.createDataFrame(rows, ", ".join("`" + name.replace("`", "``") + "` string" for name in columns))
    found = {r.column_name: (r.type, r.filled, r.missing) for r in infer_types(entries_of("t", table)).collect()}
    assert found == {name: (kind, filled, 3 - filled) for name, (_, kind, filled) in columns.items()}
    table.createOrReplaceTempView("all_text")
    typed = spark.sql(typed_select({name: found[name][0] for name in columns}, "all_text"))
    assert [typed.schema[name].dataType.simpleString() for name in ("flag", "whole", "real", "time", "empty")] == [
        "boolean", "bigint", "double", "timestamp_ntz", "string"]
    assert [r.whole for r in typed.collect()] == [-7, 7, None]


def test_rows_without_a_column_count_as_missing(spark):
    rows = spark.createDataFrame([("t", [("a", "1")]), ("t", [("A", "x"), ("a", "2")]), ("t", []), ("u", [])],
                                 "table_name string, entries array<struct<key string, value string>>")
    declared = spark.createDataFrame([("v", "only"), ("t", "a")], "table_name string, column_name string")
    found = sorted(map(tuple, infer_types(rows, declared).collect()))
    assert found == [("t", "A", "STRING", 1, 2), ("t", "a", "BIGINT", 2, 1), ("v", "only", None, 0, 0)]

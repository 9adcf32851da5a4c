"""Set operations by column name."""

from __future__ import annotations

import pytest

from pulselake.operators.unions import union_by_name, union_distinct, union_with_empty


def test_union_by_name_pads_and_keeps_repeats(spark):
    a = spark.createDataFrame([(1, "x"), (1, "x")], "id int, s string")
    b = spark.createDataFrame([("y", 2.5)], "s string, f double")
    rows = sorted(union_by_name(a, b).collect(), key=lambda r: r.s)
    assert [tuple(r) for r in rows] == [(1, "x", None), (1, "x", None), (None, "y", 2.5)]


def test_union_distinct_treats_nulls_as_equal(spark):
    a = spark.createDataFrame([(1, None), (1, None)], "id int, s string")
    b = spark.createDataFrame([(None, 1)], "s string, id int")
    assert union_distinct(a, b).count() == 1


def test_union_with_empty_inputs(spark):
    empty = spark.createDataFrame([], "id int, extra string")
    full = spark.createDataFrame([(1,), (1,)], "id int")
    out = union_with_empty(empty, full)
    assert out.columns == ["id", "extra"] and out.count() == 1
    assert union_with_empty(empty, full, distinct=False).count() == 2
    both_empty = union_with_empty(empty, spark.createDataFrame([], "other long"))
    assert both_empty.columns == ["id", "extra", "other"] and both_empty.count() == 0
    with pytest.raises(ValueError):
        union_by_name()

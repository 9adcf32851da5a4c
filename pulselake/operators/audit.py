"""Audit of the change feed: what each record replaced against what came before it."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulselake import config
from pulselake.operators.state import keyed


def differing_attributes(one: str, other: str) -> Column:
    """Names whose values differ between two maps or that only one of them has."""
    one, other = F.col(one), F.col(other)
    same = lambda name: (F.map_contains_key(one, name) & F.map_contains_key(other, name)
                         & one[name].eqNullSafe(other[name]))
    return F.array_sort(F.filter(F.array_union(F.map_keys(one), F.map_keys(other)), lambda name: ~same(name)))


def lost_changes(rows: DataFrame, keys: Mapping[str, Sequence[str]] = config.DEFAULT_KEYS) -> DataFrame:
    """Change rows that don't follow from the row before them.

    The rows of an item alternate: it is inserted, its state is removed as it
    was, and so on. A removed state without an insert before it, an insert upon
    an insert, or a removed state that differs from the inserted one each show
    that the feed lost a change. Rows are compared with their neighbour only.
    """
    order = Window.partitionBy("table_name", "key").orderBy("seq_num", "change_id", "batch_id", "position", "event_rank")
    before = F.lag(F.struct("event_type", "change_id", "attrs")).over(order)
    rows = keyed(rows, keys).withColumn("before", before).withColumn("before_attrs", F.col("before.attrs"))
    follows = F.col("before.event_type")
    differing = F.when((F.col("event_type") == "REMOVE") & (follows == "INSERT"),
                       differing_attributes("attrs", "before_attrs")).otherwise(F.array().cast("array<string>"))
    gap = (F.when((F.col("event_type") == "REMOVE") & (follows.isNull() | (follows == "REMOVE")), "missing_insert")
           .when((F.col("event_type") == "INSERT") & (follows == "INSERT"), "missing_remove")
           .when(F.size("differing") > 0, "missing_edit"))
    return (rows.withColumn("differing", differing).withColumn("gap", gap).where("gap IS NOT NULL")
            .select("change_id", "event_type", "table_name", F.get("key", 0).alias("user_id"),
                    F.get("key", 1).alias("item_timestamp"), "gap", "differing",
                    F.col("before.change_id").alias("previous_change_id")))

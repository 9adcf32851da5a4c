"""Types of all-text tables, inferred from every value in one pass.

Each value is turned into the set of types it fits, as bits. A column's types are
those that all its values share, so partial results are single numbers that
combine before the shuffle, and no order of rows or files matters.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulselake import config
from pulselake.functions.text import iso_local_time

# Types from the narrowest to the widest; a type's place is its bit.
TYPES = ("BOOLEAN", "BIGINT", "DOUBLE", "TIMESTAMP_NTZ", "STRING")


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def fitting_types(value: Column) -> Column:
    """The set of :data:`TYPES` that a text fits, as bits."""
    whole = value.rlike(r"^-?[0-9]+\z")
    fits = (value.rlike(r"^(?i:true|false)\z"), whole & value.try_cast("bigint").isNotNull(),
            value.rlike(r"^-?[0-9]+(\.[0-9]+)?\z"), iso_local_time(value).isNotNull(), F.lit(True))
    bits = F.lit(0)
    for place, fit in enumerate(fits):
        bits = bits + F.when(fit, 1 << place).otherwise(0)
    return bits


def entries_of(table_name: str, table: DataFrame) -> DataFrame:
    """A table's rows as (table_name, entries), one entry per column."""
    return table.select(F.lit(table_name).alias("table_name"), F.array(*[
        F.struct(F.lit(name).alias("key"), F.col(_quoted(name)).alias("value")) for name in table.columns]).alias("entries"))


def infer_types(rows: DataFrame, declared: DataFrame | None = None,
                missing: Sequence[str] = config.LEGACY_NULL_TOKENS) -> DataFrame:
    """(table_name, column_name, type, filled, missing) of rows given as lists of (key, value).

    A value is missing if it is null, one of ``missing`` or not in the row at all.
    ``type`` is null where all are. ``declared`` names columns, as (table_name,
    column_name), that a table has even without rows.
    """
    # One entry without a name stands for the row itself.
    itself = F.array(F.struct(F.lit(None).cast("string").alias("key"), F.lit(None).cast("string").alias("value")))
    values = rows.select("table_name", F.inline(F.concat("entries", itself)).alias("column_name", "value"))
    filled = ~F.coalesce(F.col("value").isin(*missing), F.lit(True))
    found = values.select("table_name", "column_name", F.lit(1).alias("rows"),
                          F.when(filled, fitting_types(F.col("value"))).alias("types"))
    if declared is not None:
        found = found.unionByName(declared.select("table_name", "column_name", F.lit(0).alias("rows"),
                                                  F.lit(None).cast("int").alias("types")))
    counted = found.groupBy("table_name", "column_name").agg(
        F.bit_and("types").alias("types"), F.count("types").alias("filled"), F.sum("rows").alias("rows"))
    own_rows = F.when(F.col("column_name").isNull(), F.col("rows"))
    table_rows = F.coalesce(F.max(own_rows).over(Window.partitionBy("table_name")), F.lit(0))
    narrowest = F.coalesce(*[F.when(F.col("types").bitwiseAND(F.lit(1 << place)) != 0, name)
                             for place, name in enumerate(TYPES)])
    return (counted.select("table_name", "column_name", narrowest.alias("type"), "filled",
                           (table_rows - F.col("filled")).alias("missing"))
            .where("column_name IS NOT NULL"))


def typed_select(types: dict[str, str | None], source: str,
                 missing: Sequence[str] = config.LEGACY_NULL_TOKENS) -> str:
    """SQL that reads an all-text table with real types, missing values as nulls."""
    tokens = ", ".join(f"'{token}'" for token in missing)
    columns = []
    for name, kind in types.items():
        quoted = _quoted(name)
        columns.append(f"CAST(CASE WHEN {quoted} NOT IN ({tokens}) THEN {quoted} END AS {kind or 'STRING'}) AS {quoted}")
    return f"SELECT {', '.join(columns)} FROM {source}"

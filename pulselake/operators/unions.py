"""Set operations by column name over any number of tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame


def union_by_name(*frames: DataFrame) -> DataFrame:
    """Every row of every input, matched by column name; a column missing
    from an input is null on its rows. Needs at least one input."""
    if not frames:
        raise ValueError("union_by_name needs at least one input")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def union_distinct(*frames: DataFrame) -> DataFrame:
    """``union_by_name``, each distinct row once (nulls compare equal)."""
    return union_by_name(*frames).distinct()


def union_with_empty(*frames: DataFrame, distinct: bool = True) -> DataFrame:
    """Union of inputs of which any may be empty. Empty inputs add their
    columns; no input is ever skipped; all-empty inputs give zero rows with
    the union of their columns. No input is counted: Spark prunes empty
    relations itself."""
    out = union_by_name(*frames)
    return out.distinct() if distinct else out

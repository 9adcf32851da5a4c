"""Running totals per key, for keys of any size.

A plain window puts all rows of a key into one task. Here a key's rows are cut
into parts along their order: each part is summed by itself, the totals of
earlier parts (one small row each) are carried over to it, and only the rows
of one part meet in one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import add, and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


class Total(NamedTuple):
    """What to gather: sums, exclusive ors of 64-bit values, or the greatest value."""

    value: Column
    exclusive_or: bool = False
    greatest: bool = False

    def over_rows(self) -> Column:
        if self.greatest:
            return F.max(self.value)
        return F.bit_xor(self.value) if self.exclusive_or else F.sum(self.value)

    def joined(self, one: Column, other: Column) -> Column:
        if self.greatest:
            return F.greatest(one, other)
        one, other = F.coalesce(one, F.lit(0)), F.coalesce(other, F.lit(0))
        return one.bitwiseXOR(other) if self.exclusive_or else add(one, other)


def running_totals(rows: DataFrame, keys: Sequence[str], order: str, part: Column,
                   totals: Mapping[str, Total], before: bool = False) -> DataFrame:
    """Add a running total, and the key's ``whole_`` total, under each name.

    ``part`` must never fall as ``order`` rises, as the day of a time does, and
    should leave a bounded number of rows per key and value. The total includes
    the row itself, or with ``before`` only rows whose order, a whole number, is
    smaller. Null keys form a key of their own. ``rows`` is read twice.
    """
    rows = rows.withColumn("_part", part)
    gathered = rows.groupBy(*keys, "_part").agg(
        *[total.over_rows().alias(f"_{name}") for name, total in totals.items()])
    every = Window.partitionBy(*keys)
    earlier = every.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = gathered.select(
        *[F.col(key).alias(f"_key_{key}") for key in keys], F.col("_part").alias("_carried_part"),
        *[total._replace(value=F.col(f"_{name}")).over_rows().over(window).alias(f"{label}{name}")
          for name, total in totals.items() for label, window in (("_before_", earlier), ("whole_", every))])
    same = reduce(and_, [rows[key].eqNullSafe(carried[f"_key_{key}"]) for key in keys],
                  rows["_part"].eqNullSafe(carried["_carried_part"]))
    within = Window.partitionBy(*keys, "_part").orderBy(order)
    within = (within.rangeBetween(Window.unboundedPreceding, -1) if before
              else within.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = rows.join(carried, same).withColumns(
        {name: total.joined(total.over_rows().over(within), F.col(f"_before_{name}"))
         for name, total in totals.items()})
    return found.drop("_part", "_carried_part", *[f"_key_{key}" for key in keys],
                      *[f"_before_{name}" for name in totals])

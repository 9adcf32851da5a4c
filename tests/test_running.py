"""Running totals that cut a key's rows into parts equal those of a plain loop."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from pulselake.operators.running import Total, running_totals


def test_running_totals_of_a_key_in_parts(spark):
    made = random.Random(2)
    rows = [(made.choice(["hot", "hot", "hot", "b", None]), at, made.randint(-9, 9)) for at in range(200)]
    rows += [("hot", 50, 4), ("hot", 50, 5), ("b", 199, None)]
    frame = spark.createDataFrame(rows, "key string, at long, value long")
    part = F.floor(F.col("at") / 16)
    found = running_totals(frame, ["key"], "at", part, {"total": Total(F.col("value"))}, before=True)
    want = [(key, at, value, sum(v or 0 for k, a, v in rows if k == key and a < at), sum(v or 0 for k, _, v in rows if k == key))
            for key, at, value in rows]
    got = found.select("key", "at", "value", "total", "whole_total").collect()
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)

    mixed = running_totals(frame.where("at != 50 and value is not null"), ["key"], "at", part,
                           {"bits": Total(F.col("value"), exclusive_or=True)}).where("key = 'b'").orderBy("at")
    bits = 0
    for row in mixed.collect():
        bits ^= row.value
        assert row.bits == bits

"""Linking user ids through shared names, against a plain union-find."""

from __future__ import annotations

import random

from pyspark.sql import types as T

from pulselake.operators.identity import merge_generated_user_ids


def _union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for uid, name in pairs:
        find(("id", uid))
        if name is not None and name.strip().casefold():
            a, b = find(("id", uid)), find(("name", name.strip().casefold()))
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for uid, _ in pairs:
        groups.setdefault(find(("id", uid)), set()).add(uid)
    return {uid: (min(g), len(g)) for g in groups.values() for uid in g}


def test_components_match_union_find(spark):
    rng = random.Random(3)
    names = ["Ann", " ann", "ANN\t", "Bob", "Cy", "", None, "Straße", "STRASSE", "Zoë"]
    pairs = [(f"USER-{rng.randrange(60):04x}", rng.choice(names)) for _ in range(300)]
    schema = T.StructType([T.StructField("user_id", T.StringType()),
                           T.StructField("username", T.StringType())])
    got = {r.user_id: (r.canonical_id, r.component_size)
           for r in merge_generated_user_ids(spark.createDataFrame(pairs, schema)).collect()}
    assert got == _union_find(pairs)


def test_long_chain_is_one_person(spark):
    pairs = [(f"USER-{k:04d}", f"name {k + step}") for k in range(400) for step in (0, 1)]
    got = merge_generated_user_ids(spark.createDataFrame(pairs, "user_id string, username string"))
    assert {(r.canonical_id, r.component_size) for r in got.collect()} == {("USER-0000", 400)}

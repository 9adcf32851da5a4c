"""Classes of near-duplicates against a comparison of all pairs."""

import os
import random
import re
import time
from collections import Counter

import numpy as np

from pulselake.llm.near_duplicates import group_near_duplicates, parity_sketches

WORD = re.compile(r"[0-9a-zé]+")


def bag(text):
    words = WORD.findall((text or "").lower())
    return Counter(tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))) if words else Counter([text or ""])


def classes(rows):
    name = {i: i for i, _ in rows}
    root = lambda i: i if name[i] == i else root(name[i])
    bags = [(i, bag(t)) for i, t in rows]
    for k, (i, one) in enumerate(bags):
        for j, other in bags[:k]:
            if sum((one & other).values()) >= 0.8 * sum((one | other).values()):
                a, b = sorted((root(i), root(j)))
                name[b] = a
    return {i: root(i) for i, _ in rows}


def test_classes_equal_those_of_all_pairs(spark):
    rng = random.Random(8)
    prose = lambda n: [rng.choice("red café blue 7 green stone river night".split()) + str(rng.randint(0, 99))
                       for _ in range(n)]
    texts = [None, "", "", "?!", "one two", "One, two", "a " * 5000, "a " * 5100]
    for _ in range(12):
        words = prose(rng.randint(40, 400))
        for _ in range(rng.randint(1, 8)):
            texts.append(" ".join(words))
            for _ in range(rng.randint(0, 4)):
                words[rng.randrange(len(words))] = "new"
    rows = list(enumerate(texts))
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows] + [(None, "x", 0)], "doc_id long, text string, node int")
    assert {r.doc_id: r.class_id for r in group_near_duplicates(docs).collect()} == classes(rows)
    assert group_near_duplicates(docs.limit(0)).collect() == []


def test_sketches_differ_in_no_more_bits_than_the_sets_differ_in_values():
    rng = np.random.default_rng(3)
    common = rng.integers(0, 2 ** 63, 300, np.uint64)
    for own in (0, 1, 20, 900):
        one, other = (np.concatenate([common, rng.integers(0, 2 ** 63, own, np.uint64)]) for _ in range(2))
        rows = np.repeat([0, 1], len(one))
        a, b = parity_sketches(np.concatenate([one, other]), rows, 2).reshape(2, -1)
        assert sum(int(x).bit_count() for x in (a ^ b).view(np.uint64)) <= 2 * own


def test_finished_steps_leave_no_shuffle_files(spark):
    manager = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    folders = [folder.getPath() for folder in manager.localDirs()]
    files = lambda: {name for top in folders for _, _, names in os.walk(top) for name in names if name.startswith("shuffle_")}
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before, value = files(), spark.conf.get(setting)
    docs = spark.createDataFrame([(k, f"one two three four five six {k % 3}") for k in range(30)], "doc_id long, text string")
    found = group_near_duplicates(docs)
    end = time.time() + 20
    while files() - before and time.time() < end:
        time.sleep(0.2)
    assert not files() - before
    assert spark.conf.get(setting) == value
    assert found.count() == 30

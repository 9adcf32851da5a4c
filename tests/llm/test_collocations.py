"""Phrase mining against counts of every phrase in memory, and filters that lose nothing."""

import random
import re
import tracemalloc
from collections import Counter

import numpy as np

from pulselake.llm import collocations
from pulselake.llm.collocations import merged, mine_collocations, pack_filter, permute, restore, unpack_filter


def ranked(rows, least, reported):
    """What mine_collocations returns, from a count of every phrase."""
    capitals, out, languages = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), [], {}
    for lang, text in rows:
        counts = languages.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\n-\r]", (text or "").translate(capitals)):
            words = re.findall(r"[^ \t]+", piece)
            counts.update(tuple(words[k:k + size]) for size in (1, 2, 3) for k in range(len(words) - size + 1))
    for lang, counts in languages.items():
        total, found = sum(n for p, n in counts.items() if len(p) == 1), []
        for p, a in counts.items():
            held = any(len(q) == 3 and p in (q[:2], q[1:]) and 2 * b >= a and b >= least for q, b in counts.items()) if len(p) == 2 and a >= least else False
            if len(p) > 1 and a >= least and not held:
                score, k = min((1_000_000 * a * a // (counts[p[:k]] * counts[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        out += [(lang, k + 1, text.decode(), -a, left, right, total, -score)
                for k, (score, a, text, left, right) in enumerate(sorted(found)[:reported])]
    return sorted(out)


def texts():
    made, words = random.Random(4), "The of river, NIGHT long. é ü! well-known a b;c été".split()
    rows = [(made.choice(["en", "fr", None, "und"]), " ".join(made.choices(words, k=made.randint(0, 60)))) for _ in range(150)]
    return rows + rows[:20] + [("en", None), ("en", ""), (None, "\t \n"), ("en", "again and again " * 5000), ("de", "once only")]


def test_against_all_counts(spark, monkeypatch):
    rows = texts()
    docs = spark.createDataFrame([(*row, 1, 2) for row in rows], "lang string, text string, n int, rank int").repartition(4)
    want = ranked(rows, 10, 50)
    found = lambda **options: sorted(map(tuple, mine_collocations(docs, reported=50, **options).collect()))
    assert found() == want
    assert found(most_ids=7) == want
    monkeypatch.setattr(collocations, "HELD", 64)
    assert found() == want


def test_rare_words_and_no_documents(spark):
    docs = spark.createDataFrame([("en", "one two three")], "lang string, text string")
    assert mine_collocations(docs).collect() == mine_collocations(docs.limit(0)).collect() == []


def test_filters_lose_nothing():
    made = np.random.default_rng(1)
    for size, bits in ((0, 60), (1, 60), (5000, 60), (300, 16), (5000, 64)):
        keys = np.unique(made.integers(0, 1 << (bits - 1), size).astype(np.uint64))
        counts = made.choice(np.array([1, 2, 254, 255, 256, 1 << 40], np.uint64), len(keys))
        again = unpack_filter(pack_filter(keys, counts, bits), bits)
        assert (again[0] == keys).all() and (again[1] == counts).all()
        both = merged([again, (keys, counts)])
        assert (both[0] == keys).all() and (both[1] == 2 * counts).all()
        assert (restore(permute(keys)) == keys).all()


def test_merging_takes_little_room(monkeypatch):
    made = np.random.default_rng(2)
    parts = [(np.sort(made.integers(0, 1 << 20, 1 << 20).astype(np.uint64)), np.ones(1 << 20, np.uint64)) for _ in range(2)]
    tracemalloc.start()
    try:
        monkeypatch.setattr(collocations, "SPAN", 1 << 14)
        keys, counts = merged(parts)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    want = np.unique(np.concatenate([keys for keys, _ in parts]), return_counts=True)
    assert (keys == want[0]).all() and (counts == want[1]).all()
    assert peak < 1.5 * sum(keys.nbytes + counts.nbytes for keys, counts in parts)

"""Repeated passages against a count of every string of the texts."""

import random
from collections import Counter

from pulselake.llm.repeated_text import LENGTH, remove_repeats


def expected(texts):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[p:p + LENGTH] for d in data for p in range(len(d) - LENGTH + 1))
    out = []
    for d in data:
        gone = bytearray(len(d))
        for p in range(len(d) - LENGTH + 1):
            if seen[d[p:p + LENGTH]] > 1:
                gone[p:p + LENGTH] = b"\1" * LENGTH
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((len(d), sum(gone), runs, bytes(c for c, g in zip(d, gone) if not g)))
    return out


def test_removes_what_a_full_count_finds(spark):
    rng = random.Random(5)
    prose = lambda n: "".join(rng.choice("abcdé fgh ñ") for _ in range(n))
    long, short = prose(3000), prose(230)
    edited = list(long)
    for at in (400, 900, 1105, 1400, 2100):
        edited[at] = "X"
    texts = [long, "".join(edited), long[1000:1600] + prose(300), prose(150) + short + prose(90),
             short[:205] + prose(400), prose(77) + short[10:] + prose(200), None, "", "a" * 900,
             "b" * 199, "ab" * 300, prose(500), long[:180], prose(199) + "é", "a" * 150,
             prose(60) + long[500:700].replace("ñ", "n") + prose(10), "xyz" * 70, long]
    rows = [(i if i != 3 else None, t, 0, 0) for i, t in enumerate(texts)] + [(11, texts[0], 0, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, size long, first long")
    found = [tuple(bytes(v) if isinstance(v, bytearray) else v for v in r)
             for r in remove_repeats(docs).collect()]
    wanted = [(r[0], *e) for r, e in zip(rows, expected([r[1] for r in rows]))]
    assert Counter(found) == Counter(wanted)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeats(docs).collect() == []

"""Fingerprints follow edits: small ones leave texts alike, other texts are not."""

import random

from pulselake.llm.edit_fingerprints import compare, find_similar, fingerprint_text, sampled_steps, step_hashes

RNG = random.Random(4)
WORDS = ["".join(RNG.choice("etaoinshrdlu") for _ in range(RNG.randint(2, 9))) for _ in range(900)]


def prose(n):
    return " ".join(RNG.choice(WORDS) for _ in range(n))


def test_samples_are_those_of_least_hash():
    import numpy as np
    for length in (0, 1, 5, 128, 129, 1000, 70_000):
        steps = np.arange(length)
        assert sampled_steps(length).tolist() == steps[np.argsort(step_hashes(steps))[:128]].tolist()


def test_likeness_falls_with_edits():
    for n in (200, 3000):
        text, other = prose(n), prose(n)
        half = len(text) // 2
        near = text[:half] + "zz" + text[half + 1:]
        own = fingerprint_text(text)
        assert compare(own, fingerprint_text(text)) == 1
        assert compare(own, fingerprint_text(near)) > 0.8
        assert 0.4 < compare(own, fingerprint_text(text[:half] + other[half:])) < 0.75
        assert compare(own, fingerprint_text(other)) < 0.3
    assert compare(fingerprint_text(None), fingerprint_text("")) == 1
    assert compare(fingerprint_text(""), fingerprint_text("a")) == 0


def test_search_finds_edited_copies(spark):
    texts = [prose(300) for _ in range(30)]
    rows = [(i, t, 0.5) for i, t in enumerate(texts)] + [(100 + i, t[:-9] + "end", 0.5) for i, t in enumerate(texts)]
    rows += [(None, texts[0], 0.5), (200, None, 0.5), (201, "", 0.5), (0, texts[0], 0.5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, likeness double")
    found = find_similar(docs.where("doc_id < 30 or doc_id = 200"), docs).select("query_id", "doc_id")
    expected = {(i, i) for i in range(30)} | {(i, 100 + i) for i in range(30)} | {(200, 200), (200, 201)}
    assert {tuple(r) for r in found.collect()} == expected
    assert find_similar(docs.limit(0), docs).collect() == []

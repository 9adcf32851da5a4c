"""Measures against a plain count, and verdicts on texts of known quality."""

import random
import re

from pulselake.llm.quality_rules import judge_documents


def measures(text):
    """n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and base_failed, counted one by one."""
    text = text or ""
    words, places, seen, again = re.findall(r"[^\x20\x09-\x0D]+", text), {}, set(), 0
    for k in range(len(words) - 2):
        places.setdefault(tuple(words[k:k + 3]), []).append(k)
    repeated = {k + i for found in places.values() if len(found) > 1 for k in found for i in range(3)}
    for line in text.split("\n"):
        if line.strip(" \t\n\v\f\r"):
            again += line in seen
            seen.add(line)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), again, len(repeated),
            len(words) < 50 or 100 * len(repeated) > 50 * len(words))


def prose(made, size):
    words = [made.choice("time river walk house morning letter garden window yellow quiet".split()) + made.choice(["", "s", "ed", "ing"])
             for _ in range(size)]
    return ".\n".join(" ".join(words[k:k + 12]) for k in range(0, size, 12))


def test_measures_and_verdicts(spark):
    # Bad texts made up for the test: symbols behind every word, and shouting.
    made = random.Random(3)
    good = [prose(made, 150) for _ in range(120)]
    bad = [" ".join(w + "*%$" for w in prose(made, 150).split()) for _ in range(12)] + [prose(made, 150).upper().replace(" ", "!! ") for _ in range(12)]
    odd = [None, "", " \n\n\t", "one two", "a b c " * 100, "a a a a a", "é ü ñ x\vy\fz\r\nq" * 40, "same line here\n" * 60,
           "w " * 40_000, "word " * 3 + " ".join(map(str, range(60))) + " word word word"]
    texts = good + bad + odd + good[:2]
    docs = spark.createDataFrame([(k if k < 154 else 153, t, 1, "x") for k, t in enumerate(texts)], "doc_id long, text string, n_words int, kept string")
    found = judge_documents(docs)
    rows = [(r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in found.collect()]
    assert sorted(rows) == sorted(map(measures, texts))
    assert {r.doc_id for r in found.where("kept and doc_id < 144").collect()} == set(range(120))


def test_no_documents(spark):
    docs = spark.createDataFrame([(None, None)], "doc_id long, text string")
    assert [(r.doc_id, r.n_words, r.kept) for r in judge_documents(docs).collect()] == [(None, 0, False)]
    assert judge_documents(docs.limit(0)).collect() == []

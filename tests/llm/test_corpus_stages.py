"""Language, secrets, benchmark passages, token files and packing on small texts."""

import base64
import os
import random
import re
import textwrap
import zlib

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import keep_known_languages, keep_one_of_each_group, redact, run
from pulselake.llm.decontaminate import covered, mark_contamination
from pulselake.llm.language import LanguageModel, identify_language
from pulselake.llm.packing import pack_documents
from pulselake.llm.secret_scan import find_secrets, redact_secrets
from pulselake.llm.token_store import read_tokens, write_tokens
from pulselake.llm.word_tokens import default_vocabulary

TEXTS = [None, "", " ", "Hello, World! don't  stop", "naïve café\n\ttab " * 3000, "日本語 テスト <|x|> 😀", "a" * 5000,
         "twin text", "twin text", "x1y2 3.14 __init__ ​ end"]


def expected_ids(text):
    from tokenizers import Tokenizer
    return Tokenizer.from_file(default_vocabulary()).encode(text or "", add_special_tokens=False).ids


def test_language_of_unseen_texts(spark):
    rows = [(t, lang, None) for lang, words in (("en", "the night and the river were long"), ("de", "die nacht und der fluss waren lang"))
            for t in [words] * 20] + [(None, "en", None), ("lost", None, None)]
    docs = spark.createDataFrame(rows, "text string, lang string, language string")
    new = spark.createDataFrame([("the long river",), ("der lange fluss",), (None,), ("12 !",), ("",)], "text string")
    found = new.select(identify_language(spark, LanguageModel.fit(docs), "text").alias("f")).collect()
    assert [r.f.language for r in found] == ["en", "de", "und", "und", "und"]
    untrained = new.select(identify_language(spark, LanguageModel.fit(docs.limit(0)), "text").alias("f"))
    assert {r.f.language for r in untrained.collect()} == {"und"}


def test_texts_in_no_known_language_are_dropped(spark):
    en = "the night and the river were long and we walked along the water until the morning came over the hills"
    de = "die nacht und der fluss waren lang und wir gingen am wasser entlang bis der morgen über die hügel kam"
    other = ["yö ja joki olivat pitkiä ja kävelimme veden äärellä kunnes aamu saapui kukkuloiden ylle",
             "ночь и река были длинными и мы шли вдоль воды пока не наступило утро"]
    kept = [en, de, "The river, the hills", "wir", "Ja"]
    rows = [(en, "en")] * 20 + [(de, "de")] * 20 + [(t, None) for t in [*kept, *other, "12 !", None]]
    docs = spark.createDataFrame(rows, "text string, lang string")
    found = keep_known_languages(spark, docs, "").where("lang is null").collect()
    assert sorted(r.text for r in found) == sorted(kept)


def test_one_row_of_each_group_stays(spark):
    words = [f"w{k}" for k in range(100)]
    text, near, other = " ".join(words), " ".join(words[:99]), " ".join(words[::-1])
    rows = [(3, text), (2, near), (3, text), (None, text), (5, other), (5, other), (None, "no id"), (None, "no id"), (7, None), (8, ""),
            (None, None), (9, "one"), (9, "two")]
    docs = spark.createDataFrame([(*r, {"a": 1}) for r in rows], "doc_id long, text string, node map<string, int>")
    kept = [(r.doc_id, r.text) for r in keep_one_of_each_group(spark, docs, "").collect()]
    assert sorted(kept, key=str) == sorted([(2, near), (5, other), (None, "no id"), (7, None), (9, "one"), (9, "two")], key=str)
    assert keep_one_of_each_group(spark, docs.limit(0), "").collect() == []


def test_corpus_from_raw_documents_to_sequences(spark, scratch):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    made = random.Random(4)
    some = "the night and river were long we walked along water until morning came over hills".split()
    prose = lambda n: " ".join(made.choice(some) for _ in range(n))
    passage, clean = prose(30), [prose(80) for _ in range(12)]
    # The password is made up for the test.
    texts = [*clean, clean[3], clean[4] + " hills", f"{prose(40)} {passage} {prose(40)}", f"{prose(60)} password = hunter22x", "12 !", None,
             "ночь и река были длинными и мы шли вдоль воды пока не наступило утро"]
    rows = [(i, t, "en" if i < 12 else None, len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, n_chars int").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([("a", passage)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    pieces = run(spark, scratch).collect()
    assert {p.doc_id for p in pieces} == {*range(12), 15}
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    found = {r.doc_id: r for r in redact(spark, docs, scratch).collect()}
    assert found[15].text == texts[15].replace("password = hunter22x", "[redacted]") and found[15].n_chars == len(found[15].text)
    assert all(found[i].text == texts[i] for i in range(len(texts)) if i != 15)


def test_secrets(spark):
    # Credentials made up for the test.
    texts = ["Password = 'hunter22x' é token:abc", "AKIA" + "A1" * 10, "id " + "0f" * 13, None, "", "plain words only",
             "bearer q8Zt3LxV9rYw2KmN7pBs4Hd6 end"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    rows = docs.select(find_secrets("text").alias("s"), redact_secrets("text").alias("r")).collect()
    spans = [[(s.kind, s.start, s.end) for s in r.s] for r in rows]
    assert spans[:6] == [[("assign", 0, 21)], [("access", 0, 24)], [("hex", 3, 29)], [], [], []]
    assert [s[0] for s in spans[6]] == ["novel"]
    assert [r.r for r in rows][:4] == ["[redacted]' é token:abc", "[redacted]", "id [redacted]", None]


def test_long_and_plain_keys_are_secret(spark):
    # Keys made up for the test, from random bytes.
    made = random.Random(7)
    keys = [base64.b64encode(made.randbytes(3000)).decode(), made.randbytes(32).hex().upper(), base64.b32encode(made.randbytes(200)).decode()]
    texts = [f"the secret is {key} for now" for key in keys]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string").select(redact_secrets("text").alias("r")).collect()
    assert [r.r for r in rows] == ["the secret is [redacted] for now"] * 3


def test_whole_tokens_and_key_blocks_are_secret(spark):
    # Tokens and keys made up for the test, from random bytes.
    made = random.Random(5)
    key = lambda size: base64.b64encode(made.randbytes(size)).decode()
    part = lambda text: base64.urlsafe_b64encode(text).decode().rstrip("=")
    token = ".".join([part(b'{"alg":"HS256","typ":"JWT"}'), part(b'{"sub":"1234567890","name":"Jo Doe","iat":1516239022}'),
                      part(made.randbytes(32))])
    lines = lambda size: "\n".join(textwrap.wrap(key(size), 64))
    blocks = [lines(1190), lines(52), lines(300)]
    texts = [f"Authorization: Bearer {token}\nAccept: text/html", f"-----BEGIN RSA PRIVATE KEY-----\n{blocks[0]}\n-----END RSA PRIVATE KEY-----\n",
             f"the secret is\n{blocks[1]}\n", f"credential {blocks[2]}\n\nSome more words"]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string").select(redact_secrets("text").alias("r")).collect()
    expected = [t.replace(s, "[redacted]") for t, s in zip(texts, [token, *blocks])]
    assert [re.sub(r"\[redacted\](\n\[redacted\])+", "[redacted]", r.r) for r in rows] == expected


def test_names_are_not_secret(spark):
    names = ["some_long_file_name_of_the_user_profile_2", "migrations/0003_auto_add_field_to_table", "my-long-branch-name-for-issue-1234",
             "Release-Notes-For-Version-12/READ_ME_FIRST"]
    texts = [f"the key is in\n{name}\nfor now" for name in names]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string").select(redact_secrets("text").alias("r")).collect()
    assert [r.r for r in rows] == texts


def test_benchmark_passages_against_a_full_search(spark):
    words = [f"w{k * 7 % 50}" for k in range(400)]
    items = [("a", " ".join(words[:60])), ("b", "short item here"), (None, "w1"), (None, "q q"), ("c", None), ("d", " ".join(words[100:113])), ("e", "")]
    texts = [" ".join(words[20:33]), " ".join(words[20:32]), "x Short, ITEM here y", None, "", " ".join(["q"] * 9 + words[90:130] * 2),
             "same " * 40_000]
    windows = {}
    for name, text in items:
        own = (text or "").split()
        for k in range(max(len(own) - 12, 1) if own else 0):
            windows.setdefault(tuple(own[k:k + 13]), set()).add(name)
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id int, text string, items int")
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    found = mark_contamination(docs, benchmark).withColumn("n_hit", covered(F.col("passages.hits"))).collect()
    for row in found:
        own, hit, names = re.findall(r"\w+", (row.text or "").lower()), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(own) - size + 1):
                if (some := windows.get(tuple(own[k:k + size]))):
                    hit.update(range(k, k + size))
                    names |= some - {None}
        assert (row.passages.n_words, row.n_hit, row.passages["items"]) == (len(own), len(hit), sorted(names))


@pytest.fixture()
def docs(spark):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return spark.createDataFrame([(i if i != 2 else None, t, 0) for i, t in enumerate(TEXTS)], "doc_id long, text string, start int")


def test_tokens_are_read_back(spark, docs, scratch):
    write_tokens(docs, f"{scratch}/ids", default_vocabulary())
    start, found = 0, read_tokens(spark, f"{scratch}/ids").orderBy("start").collect()
    for row, k in zip(found, [2, 0, 1, *range(3, len(TEXTS))], strict=True):
        ids = b"".join(i.to_bytes(4, "little") for i in [*expected_ids(TEXTS[k]), 2])
        assert (row.start, row.n_tokens, bytes(row.ids)) == (start, len(ids) // 4, ids)
        start += row.n_tokens


def test_packing_keeps_every_id(docs):
    pieces = pack_documents(docs, default_vocabulary()).collect()
    by_doc, by_sequence = {}, {}
    for p in pieces:
        by_doc.setdefault(p.doc_id, []).append(p)
        by_sequence.setdefault(p.sequence_id, []).append(p)
    for i, text in enumerate(TEXTS):
        own = b"".join(bytes(p.ids) for p in sorted(by_doc[i if i != 2 else None], key=lambda p: p.start))
        assert zlib.crc32(own) == zlib.crc32(b"".join(t.to_bytes(4, "little") for t in [*expected_ids(text), 1]))
    for held in by_sequence.values():
        at = 0
        for p in sorted(held, key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at <= 2048
    assert pack_documents(docs.limit(0), default_vocabulary()).collect() == []

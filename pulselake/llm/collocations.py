"""Find phrases whose words occur together far more often than apart.

All phrases of two and three words are counted exactly, yet most occur once or
twice, so what matters is how little room a count takes. Words that are frequent
enough to matter get short ids, and a phrase is its packed ids: one 64-bit
number. A counting quotient filter holds many of them. The number is permuted,
which can be undone, and split: its high bits are the place in a table, stored
as one length per place, and only the low bits are stored in full. So nothing is
lost, and nothing is mixed up. Tasks count their texts into such filters, cut by
the highest bits. Filters of one cut are sorted alike and merge like sorted lists.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulselake.llm.repeated_text import running_sums, window_hashes
from pulselake.llm.text_bytes import BASE, BASE_INVERSE, byte_slices, mix
from pulselake.session import workspace
from pulselake.sources.tables import read_table

#: Blanks separate words; marks also end a piece, which no phrase crosses.
BLANKS = " \t"
MARKS = ".,;:!?\n\x0b\x0c\r"
UNKNOWN = "und"

LEAST_COUNT = 10
CONTAINED_SHARE = 0.5
SCALE = 1_000_000
REPORTED = 2000

#: Bits of a word id; three of them fit into one number.
ID_BITS = 21

#: Phrases a task holds before it hands on its filters, and those of one cut when merged.
HELD = 1 << 22

#: Phrases of the longest part that are merged at a time.
SPAN = 1 << 18

HEADER = struct.Struct("<IB")
LARGE = 255

KINDS = np.zeros(256, np.uint8)
KINDS[[ord(c) for c in BLANKS]] = 1
KINDS[[ord(c) for c in MARKS]] = 2
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def permute(keys: np.ndarray) -> np.ndarray:
    """Scatter 64-bit numbers; no two give the same."""
    keys = (keys ^ (keys >> np.uint64(32))) * BASE
    return keys ^ (keys >> np.uint64(32))


def restore(keys: np.ndarray) -> np.ndarray:
    """Undo :func:`permute`."""
    keys = (keys ^ (keys >> np.uint64(32))) * BASE_INVERSE
    return keys ^ (keys >> np.uint64(32))


def pack_filter(keys: np.ndarray, counts: np.ndarray, bits: int) -> bytes:
    """Counting quotient filter of ascending distinct keys of so many bits."""
    place_bits = min(max(len(keys).bit_length() - 1, 0), bits)
    rest_bits = np.uint64(bits - place_bits)
    places = np.bincount((keys >> rest_bits).astype(np.int64), minlength=1 << place_bits)
    rest = (keys & ((np.uint64(1) << rest_bits) - np.uint64(1))).astype("<u8")
    return b"".join([
        HEADER.pack(len(keys), place_bits), places.astype("<u2").tobytes(),
        rest.view(np.uint8).reshape(-1, 8)[:, :-(-int(rest_bits) // 8)].tobytes(),
        np.minimum(counts, LARGE).astype(np.uint8).tobytes(),
        counts[counts >= LARGE].astype("<u8").tobytes()])


def unpack_filter(data: bytes, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """(keys, counts) of a filter, as they were."""
    size, place_bits = HEADER.unpack_from(data)
    width, at = -(-(bits - place_bits) // 8), HEADER.size
    places = np.frombuffer(data, "<u2", 1 << place_bits, at)
    at += places.nbytes
    rest = np.zeros((size, 8), np.uint8)
    rest[:, :width] = np.frombuffer(data, np.uint8, size * width, at).reshape(size, width)
    at += size * width
    counts = np.frombuffer(data, np.uint8, size, at).astype(np.uint64)
    counts[counts == LARGE] = np.frombuffer(data, "<u8", offset=at + size)
    high = np.repeat(np.arange(1 << place_bits, dtype=np.uint64), places)
    return (high << np.uint64(bits - place_bits)) | rest.view("<u8").ravel(), counts


def merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Ascending distinct keys of several parts with ascending keys, with their counts added.

    The parts are merged span by span, which takes little room besides the result.
    """
    longest = max((keys for keys, _ in parts), key=len)
    edges = [[0, *np.searchsorted(keys, longest[SPAN::SPAN]), len(keys)] for keys, _ in parts]
    room, size = sum(len(keys) for keys, _ in parts), 0
    all_keys, all_counts = np.empty(room, np.uint64), np.empty(room, np.uint64)
    for k in range(len(edges[0]) - 1):
        spans = [(keys[e[k]:e[k + 1]], counts[e[k]:e[k + 1]]) for e, (keys, counts) in zip(edges, parts)]
        keys, counts = (np.concatenate(column) for column in zip(*spans))
        if not len(keys):
            continue
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        end = size + len(first)
        all_keys[size:end], all_counts[size:end] = keys[first], np.add.reduceat(counts[order], first)
        size = end
    all_keys.resize(size, refcheck=False)
    all_counts.resize(size, refcheck=False)
    return all_keys, all_counts


def language_hash(language: str) -> int:
    return int.from_bytes(hashlib.blake2b(language.encode(), digest_size=8).digest(), "little")


def find_phrases(languages: pa.Array, texts: pa.Array) -> Iterator[np.ndarray]:
    """Rows of three word hashes, for slices of texts: every run of two words,
    with 0 as the third, and of three within a piece. Words of different
    languages have different hashes."""
    start, known = 0, {}
    seeds = np.array([known.setdefault(one, language_hash(one)) for one in languages.to_pylist()], np.uint64)
    for data, offsets in byte_slices(texts):
        kinds, sums = KINDS[data], running_sums(LOWER[data])
        edge = np.zeros(len(data) + 1, bool)
        edge[offsets] = True
        inside = np.concatenate([[False], kinds == 0, [False]])
        starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | edge[:-1]))
        ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | edge[1:])) + 1
        row = np.searchsorted(offsets, starts, "right") - 1
        words = mix(window_hashes(sums, starts, ends) ^ seeds[start + row])
        pieces = np.cumsum((kinds == 2) | edge[:-1])[starts]
        start += len(offsets) - 1
        two = np.flatnonzero(pieces[1:] == pieces[:-1])
        three = np.flatnonzero(pieces[2:] == pieces[:-2])
        yield np.concatenate([
            np.stack([words[two], words[two + 1], np.zeros(len(two), np.uint64)], axis=1),
            np.stack([words[three], words[three + 1], words[three + 2]], axis=1)])


@F.arrow_udf(T.LongType())
def word_hash(languages: pa.Array, words: pa.Array) -> pa.Array:
    """The hash that :func:`find_phrases` gives a word of a language."""
    seeds = np.array([language_hash(one) for one in languages.to_pylist()], np.uint64)
    found = [window_hashes(running_sums(data), offsets[:-1], offsets[1:])
             for data, offsets in byte_slices(words)]
    return pa.array(mix(np.concatenate([*found, np.zeros(0, np.uint64)]) ^ seeds).view(np.int64))


def count_words(docs: DataFrame) -> DataFrame:
    """(lang, word, n) of every word in (lang, text)."""
    between = "[" + BLANKS + MARKS + "]+"
    capitals = "".join(map(chr, range(65, 91)))
    found = docs.select("lang", F.explode(F.split("text", between)).alias("word")).where("word != ''")
    return (found.groupBy("lang", "word").agg(F.count(F.lit(1)).alias("n"))
            .groupBy("lang", F.translate("word", capitals, capitals.lower()).alias("word"))
            .agg(F.sum("n").alias("n")))


def count_by_filters(docs: DataFrame, ids: np.ndarray, cut_bits: int, least: int) -> DataFrame:
    """(one, two, three, a): phrases of words with ids that occur so often.

    ``ids`` holds the word hashes in ascending order: a word's id is its place there.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ids)
    bits, mask = 64 - cut_bits, np.uint64((1 << (64 - cut_bits)) - 1)

    def cuts(keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        edges = np.searchsorted(keys, np.arange(1 << cut_bits, dtype=np.uint64) << np.uint64(bits))
        spans = [(k, a, b) for k, (a, b) in enumerate(zip(edges, [*edges[1:], len(keys)])) if a < b]
        return pa.RecordBatch.from_arrays(
            [pa.array([k for k, _, _ in spans], pa.int32()),
             pa.array([pack_filter(keys[a:b] & mask, counts[a:b], bits) for _, a, b in spans], pa.binary())],
            ["cut", "filter"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, fresh, waiting = (np.zeros(0, np.uint64), np.zeros(0, np.uint64)), [], 0

        def gather() -> tuple[np.ndarray, np.ndarray]:
            keys = np.concatenate(fresh)
            fresh.clear()
            keys.sort()
            return merged([held, (keys, np.broadcast_to(np.uint64(1), len(keys)))])

        for batch in batches:
            for phrases in find_phrases(*batch.columns):
                places = np.searchsorted(shared.value, phrases)
                known = shared.value[np.minimum(places, len(shared.value) - 1)] == phrases
                places = np.where(phrases == 0, 0, places + 1).astype(np.uint64)
                places = places[(known | (phrases == 0)).all(axis=1)]
                keys = np.zeros(len(places), np.uint64)
                for column in places.T:
                    keys = (keys << np.uint64(ID_BITS)) | column
                fresh.append(permute(keys))
                waiting += len(keys)
                if waiting >= HELD:
                    held, fresh, waiting = gather(), [], 0
                    if len(held[0]) >= HELD:
                        yield cuts(*held)
                        held = np.zeros(0, np.uint64), np.zeros(0, np.uint64)
        if fresh:
            yield cuts(*gather())

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cut, parts, waiting = None, [], 0

        def frequent() -> pa.RecordBatch:
            keys, counts = merged(parts)
            keys, counts = keys[counts >= least], counts[counts >= least]
            keys = restore(keys | (np.uint64(cut) << np.uint64(bits)) if cut_bits else keys)
            columns = []
            for k in (2, 1, 0):
                places = (keys >> np.uint64(k * ID_BITS)) & np.uint64((1 << ID_BITS) - 1)
                columns.append(np.where(places == 0, 0, shared.value[places.astype(np.int64) - 1]))
            return pa.RecordBatch.from_arrays(
                [*[pa.array(c.astype(np.uint64).view(np.int64)) for c in columns],
                 pa.array(counts.astype(np.int64))], ["one", "two", "three", "a"])

        for batch in batches:
            for key, data in zip(batch.column(0).to_pylist(), batch.column(1)):
                if key != cut:
                    if parts:
                        yield frequent()
                    cut, parts, waiting = key, [], 0
                parts.append(unpack_filter(data.as_py(), bits))
                waiting += len(parts[-1][0])
                if waiting >= HELD:
                    parts, waiting = [merged(parts)], 0
        if parts:
            yield frequent()

    return (docs.select("lang", "text").mapInArrow(count, "cut int, filter binary")
            .repartition("cut").sortWithinPartitions("cut")
            .mapInArrow(merge, "one long, two long, three long, a long"))


def count_others(docs: DataFrame, ids: np.ndarray, least: int) -> DataFrame:
    """The same for phrases with a word that has no id, grouped by the words' hashes."""
    shared = docs.sparkSession.sparkContext.broadcast(ids)

    def others(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for phrases in find_phrases(*batch.columns):
                places = np.minimum(np.searchsorted(shared.value, phrases), len(shared.value) - 1)
                rest = phrases[((shared.value[places] != phrases) & (phrases != 0)).any(axis=1)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column.copy().view(np.int64)) for column in rest.T], ["one", "two", "three"])

    return (docs.select("lang", "text").mapInArrow(others, "one long, two long, three long")
            .groupBy("one", "two", "three").agg(F.count(F.lit(1)).alias("a")).where(F.col("a") >= least))


def score(a: Column, left: Column, right: Column) -> Column:
    """SCALE * a * a / (left * right), rounded down, without rounding in between."""
    wide = lambda value: value.cast("decimal(19,0)")
    return F.call_function("div", (F.lit(SCALE) * wide(a) * wide(a)).cast("decimal(38,0)"),
                           (wide(left) * wide(right)).cast("decimal(38,0)"))


def score_phrases(phrases: DataFrame, words: DataFrame) -> DataFrame:
    """(lang, phrase, a, l, r, score) of phrases that no longer one mostly contains.

    The cut into two parts with the lowest score counts, and of equal ones the first.
    """
    def named(rows: DataFrame, place: str) -> DataFrame:
        own = words.select(F.col("hash").alias(place), F.col("lang").alias(f"lang_{place}"),
                           F.col("word").alias(f"word_{place}"), F.col("n").alias(f"n_{place}"))
        return rows.join(own, place)

    pairs, triples = phrases.where("three = 0"), phrases.where("three != 0")
    part = lambda one, two, name: pairs.select(F.col("one").alias(one), F.col("two").alias(two),
                                               F.col("a").alias(name))
    cuts = (named(named(named(triples, "one"), "two"), "three")
            .join(part("one", "two", "n_start"), ["one", "two"])
            .join(part("two", "three", "n_end"), ["two", "three"]))
    a, shown = F.col("a"), ["lang", "phrase", "a", "l", "r", "score"]
    early = F.struct(score(a, F.col("n_one"), F.col("n_end")).alias("score"), F.lit(1).alias("k"),
                     F.col("n_one").alias("l"), F.col("n_end").alias("r"))
    late = F.struct(score(a, F.col("n_start"), F.col("n_three")).alias("score"), F.lit(2).alias("k"),
                    F.col("n_start").alias("l"), F.col("n_three").alias("r"))
    long = cuts.select(F.col("lang_one").alias("lang"), "a", F.least(early, late).alias("cut"),
                       F.concat_ws(" ", "word_one", "word_two", "word_three").alias("phrase"))
    ends = [triples.select(F.col(one).alias("one"), F.col(two).alias("two"), F.col("a").alias("longer"))
            for one, two in (("one", "two"), ("two", "three"))]
    longer = ends[0].unionByName(ends[1]).groupBy("one", "two").agg(F.max("longer").alias("longer"))
    free = F.col("longer").isNull() | (F.col("longer") < CONTAINED_SHARE * a)
    short = named(named(pairs.join(longer, ["one", "two"], "left").where(free), "one"), "two").select(
        F.col("lang_one").alias("lang"), F.concat_ws(" ", "word_one", "word_two").alias("phrase"), "a",
        F.col("n_one").alias("l"), F.col("n_two").alias("r"),
        score(a, F.col("n_one"), F.col("n_two")).alias("score"))
    return long.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score").select(shown).unionByName(
        short.select(shown))


def mine_collocations(docs: DataFrame, lang_col: str = "lang", text_col: str = "text",
                      least: int = LEAST_COUNT, reported: int = REPORTED,
                      most_ids: int = (1 << ID_BITS) - 1) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the tightest phrases of each language.

    ``a`` counts the phrase, ``l`` and ``r`` its two parts, ``n`` all words of
    the language. Phrases need ``least`` occurrences. Documents without a
    language form the language ``und``; a null text has no words. Phrases with
    words beyond the ``most_ids`` most frequent ones are counted without filters.
    """
    path = workspace(docs.sparkSession, "collocations")
    docs = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit(UNKNOWN)).alias("lang"),
                       F.coalesce(text_col, F.lit("")).alias("text"))
    count_words(docs).write.parquet(f"{path}/all_words")
    every = docs.sparkSession.read.parquet(f"{path}/all_words")
    every.where(F.col("n") >= least).withColumn("hash", word_hash("lang", "word")).write.parquet(f"{path}/words")
    words = docs.sparkSession.read.parquet(f"{path}/words")

    total = every.agg(F.sum("n")).first()[0] or 0
    common = words.orderBy(F.desc("n"), "hash").limit(most_ids).select("hash").toArrow()
    ids = np.sort(common.column("hash").to_numpy().view(np.uint64))
    if len(ids):
        phrases = count_by_filters(docs, ids, max((2 * total // HELD).bit_length(), 4), least)
        if words.count() > len(ids):
            phrases = phrases.unionByName(count_others(docs, ids, least))
    else:
        phrases = words.select(*[F.col("hash").alias(name) for name in ("one", "two", "three", "a")])
    phrases.write.parquet(f"{path}/phrases")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = (score_phrases(docs.sparkSession.read.parquet(f"{path}/phrases"), words)
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= reported))
    return best.join(every.groupBy("lang").agg(F.sum("n").alias("n")), "lang").select(
        "lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The tightest phrases of every language of the documents."""
    return mine_collocations(read_table(spark, base_dir, "documents"))

"""Group near-duplicate documents by weighted MinHash signatures.

A document is the multiset of its five-word shingles. Its signature comes
from hierarchical Poisson processes: every shingle owns a process per dyadic
interval of weight, whose points carry a time, a weight and a signature
component; points above the shingle's count are thinned out, and the
earliest point of each component is its signature value. Two documents agree
in a component with a probability equal to the weighted Jaccard similarity
of their shingle counts. Points later than the time at which all components
are full are never made, so long texts cost little more than hashing them.

Signatures are banded, and pairs that share a band are verified on the full
multisets. Copies of one multiset are a single node. A bucket first compares
its members with two leaders, one of them its most typical member: that whose
bands are shared most, so the text that the others were made from. Members
that are then still outside the bucket's largest class meet those of all its
other classes, and a pair goes on only if parity sketches of the two multisets
allow it to be similar. A sketch never rules out a similar pair, so no class
is split, yet dissimilar variants of one text do not turn into pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulselake.llm.text_bytes import (BASE, BASE_INVERSE, byte_slices, hash_words, mix,
                                      shingle_hashes)
from pulselake.operators.components import connected_components
from pulselake.session import brief_shuffles, checkpoint_root
from pulselake.sources.tables import read_table

SHINGLE = 5
SIMILARITY = 0.8

#: At a similarity of 0.8 a pair shares none of the bands once in 300,000 times.
BANDS = 24
BAND_ROWS = 4
COMPONENTS = BANDS * BAND_ROWS

#: 64-bit words of a parity sketch. More tell longer texts apart before they are compared.
SKETCH_WORDS = 8

HASH_BITS = np.uint64(48)
SIGNATURE = T.StructType([T.StructField("bag", T.ArrayType(T.LongType())),
                          T.StructField("bands", T.ArrayType(T.LongType()))])


def slice_shingles(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sorted (row, shingle) codes of a slice, repeats kept.

    A text of fewer words than a shingle is one shingle; one without words
    stands for itself, so it equals only texts with the same characters.
    """
    words, first = hash_words(data, offsets)
    rows, sizes = np.arange(len(offsets) - 1, dtype=np.uint64), np.diff(first)
    hashes = shingle_hashes(words, SHINGLE)
    ends = np.repeat(first[1:], sizes)[:len(hashes)]
    whole = np.arange(len(hashes)) + SHINGLE <= ends
    codes = [(np.repeat(rows, sizes)[:len(hashes)][whole] << HASH_BITS)
             | (hashes[whole] >> np.uint64(16))]
    for row in np.flatnonzero(sizes < SHINGLE):
        own = words[first[row]:first[row + 1]]
        if not len(own):
            own = data[offsets[row]:offsets[row + 1]].astype(np.uint64)
        value = np.array([len(own)], np.uint64)
        for start in range(0, len(own), SHINGLE):
            part = own[start:start + SHINGLE]
            value = mix(shingle_hashes(part, len(part)) ^ (value * BASE))
        codes.append((rows[row] << HASH_BITS) | (value >> np.uint64(16)))
    return np.sort(np.concatenate(codes))


def earliest_points(seeds: np.ndarray, counts: np.ndarray, rows: np.ndarray, until: np.ndarray
                    ) -> np.ndarray:
    """Earliest time per row and component, of all points up to a time per row."""
    earliest = np.full(len(until) * COMPONENTS, np.inf)
    low = 0
    while len(seeds):
        rate = max(low, 1)
        state, weight, row, time = seeds, counts, rows, np.zeros(len(seeds))
        state = state ^ (np.array([low], np.uint64) * BASE_INVERSE)
        limit = np.exp(-until * rate)
        first = True
        while len(state):
            state = mix(state + BASE)
            uniform = ((state >> np.uint64(12)) + np.uint64(1)).astype(np.float64) * 2.0 ** -52
            if first:
                soon = uniform >= limit[row]
                state, weight, row, time, uniform = (
                    x[soon] for x in (state, weight, row, time, uniform))
                first = False
            time = time - np.log(uniform) / rate
            soon = time <= until[row]
            state, weight, row, time = state[soon], weight[soon], row[soon], time[soon]
            mark = mix(state ^ BASE)
            kept = low + 1 + (mark >> np.uint64(32)).astype(np.int64) % rate <= weight
            place = row * COMPONENTS + (mark & np.uint64(0xFFFFFFFF)).astype(np.int64) % COMPONENTS
            np.minimum.at(earliest, place[kept], time[kept])
        low = max(2 * low, 1)
        more = counts > low
        seeds, counts, rows = seeds[more], counts[more], rows[more]
    return earliest.reshape(-1, COMPONENTS)


def signatures(codes: np.ndarray, n_rows: int) -> np.ndarray:
    """Weighted MinHash signature of each row; every row has a shingle."""
    change = np.flatnonzero(np.concatenate([[True], codes[1:] != codes[:-1]]))
    counts = np.diff(np.concatenate([change, [len(codes)]]))
    seeds = codes[change] & ((np.uint64(1) << HASH_BITS) - np.uint64(1))
    rows = (codes[change] >> HASH_BITS).astype(np.int64)
    total = np.bincount(rows, counts, n_rows)
    until = COMPONENTS * (np.log(COMPONENTS) + 4) / total
    out = np.full((n_rows, COMPONENTS), np.inf)
    pending = np.arange(n_rows)
    while len(pending):
        place = np.full(n_rows, -1)
        place[pending] = np.arange(len(pending))
        own = place[rows] >= 0
        out[pending] = earliest_points(mix(seeds[own]), counts[own], place[rows[own]],
                                       until[pending])
        until *= 2
        pending = np.flatnonzero(np.isinf(out).any(axis=1))
    return out


@F.arrow_udf(SIGNATURE)
def sign(texts: pa.Array) -> pa.Array:
    """A 128-bit name of each text's multiset of shingles, and its band hashes."""
    bags, bands = [], []
    for data, offsets in byte_slices(texts):
        codes = slice_shingles(data, offsets)
        hashes = codes & ((np.uint64(1) << HASH_BITS) - np.uint64(1))
        starts = np.searchsorted(codes >> HASH_BITS, np.arange(len(offsets) - 1, dtype=np.uint64))
        bags.append(np.stack([np.add.reduceat(mix(hashes * BASE), starts),
                              np.add.reduceat(mix(hashes + BASE_INVERSE), starts)], axis=1))
        values = signatures(codes, len(offsets) - 1).view(np.uint64).reshape(-1, BANDS, BAND_ROWS)
        band = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), values.shape[:2])
        for k in range(BAND_ROWS):
            band = mix(band * BASE + values[:, :, k])
        bands.append(band)
    arrays = []
    for parts, width in ((bags, 2), (bands, BANDS)):
        flat = np.concatenate(parts).view(np.int64).ravel() if parts else np.zeros(0, np.int64)
        arrays.append(pa.ListArray.from_arrays(
            pa.array(np.arange(0, len(flat) + 1, width, dtype=np.int32)), pa.array(flat)))
    return pa.StructArray.from_arrays(arrays, ["bag", "bands"])


def parity_sketches(values: np.ndarray, rows: np.ndarray, n_rows: int) -> np.ndarray:
    """Per row, one bit per bin of values: whether the bin holds an odd number.

    A value that only one of two rows has flips one bit, so two sketches never
    differ in more bits than the rows differ in values.
    """
    width = 64 * SKETCH_WORDS
    bins = rows * width + (values % np.uint64(width)).astype(np.int64)
    odd = np.bincount(bins, minlength=n_rows * width) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


@F.arrow_udf(T.StructType([T.StructField("items", T.ArrayType(T.IntegerType())),
                           T.StructField("sketch", T.ArrayType(T.LongType()))]))
def multiset(texts: pa.Array) -> pa.Array:
    """Each text's shingles as a set, where repeats are numbered and so differ,
    and the parity sketch of that set.

    Members are hashes of 32 bits: of n members that only one of two sets has and
    n that only the other has, n * n / 2 ** 32 agree by chance.
    """
    values, sizes = [np.zeros(0, np.int32)], [np.zeros(1, np.int64)]
    sketches = [np.zeros(0, np.int64)]
    for data, offsets in byte_slices(texts):
        codes = slice_shingles(data, offsets)
        new = np.concatenate([[True], codes[1:] != codes[:-1]])
        at = np.arange(len(codes))
        repeat = at - np.maximum.accumulate(np.where(new, at, 0))
        hashes = codes & ((np.uint64(1) << HASH_BITS) - np.uint64(1))
        items, rows = mix(hashes + repeat.astype(np.uint64) * BASE), codes >> HASH_BITS
        values.append((items >> np.uint64(32)).astype(np.uint32).view(np.int32))
        sizes.append(np.bincount(rows.astype(np.int64), minlength=len(offsets) - 1))
        sketches.append(parity_sketches(items, rows.astype(np.int64), len(offsets) - 1))
    ends = np.cumsum(np.concatenate(sizes)).astype(np.int32)
    marks = np.arange(len(ends), dtype=np.int32) * SKETCH_WORDS
    return pa.StructArray.from_arrays(
        [pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(values))),
         pa.ListArray.from_arrays(pa.array(marks), pa.array(np.concatenate(sketches)))],
        ["items", "sketch"])


def may_be_similar(similarity: float) -> Column:
    """Whether the sketches of two multisets of known sizes leave them similar enough.

    Sets of a given similarity differ in at most (1 - s) / (1 + s) of their
    summed sizes.
    """
    differing = sum(F.bit_count(F.get("sketch", k).bitwiseXOR(F.get("b_sketch", k)))
                    for k in range(SKETCH_WORDS))
    return differing * (1 + similarity) <= (1 - similarity) * (F.col("size") + F.col("b_size")) + 1e-6


def _similar(pairs: DataFrame, bags: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) whose multisets overlap enough, written once."""
    one = bags.select(F.col("node").alias("b"), F.col("items").alias("b_items"))
    other = bags.select(F.col("node").alias("a"), F.col("items").alias("a_items"))
    both = F.size(F.array_intersect("a_items", "b_items"))
    return (pairs.join(one, "b").join(other, "a")
            .where(both >= similarity * (F.size("a_items") + F.size("b_items") - both))
            .select("a", "b").checkpoint())


def _classes(rows: DataFrame, similarity: float) -> DataFrame:
    """(id, class_id) of rows (id, text) without null ids."""
    signed = rows.select("id", sign("text").alias("s")).select("id", "s.*").checkpoint()
    nodes = signed.groupBy("bag").agg(F.min("id").alias("node"),
                                      F.first("bands").alias("bands")).checkpoint()
    members = nodes.select("node", F.explode("bands").alias("band"))
    buckets = members.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1").checkpoint()
    # A node has one row per band, so these windows are small.
    met = F.sum("n").over(Window.partitionBy("node"))
    shared = members.join(buckets, "band").select("band", "node", met.alias("met")).checkpoint()
    leaders = (shared.groupBy("band")
               .agg(F.array(F.max_by("node", F.struct("met", "node")),
                            F.min_by("node", F.xxhash64("node"))).alias("leaders")).checkpoint())
    crowd = shared.select(F.col("node").alias("id")).distinct()
    bags = (rows.join(crowd, "id").select(F.col("id").alias("node"), multiset("text").alias("bag"))
            .select("node", "bag.*").dropDuplicates(["node"]).checkpoint())
    pairs = (shared.join(leaders, "band")
             .select("node", F.explode("leaders").alias("leader")).where("node != leader")
             .select(F.least("node", "leader").alias("a"), F.greatest("node", "leader").alias("b")))
    links = _similar(pairs.distinct(), bags, similarity)
    groups = connected_components(links, "a", "b").checkpoint()
    named = (shared.join(groups, "node", "left")
             .select("band", "node", F.coalesce("component", "node").alias("part")).checkpoint())

    sizes = named.groupBy("band", "part").agg(F.count(F.lit(1)).alias("n"))
    largest = (sizes.groupBy("band").agg(F.max_by("part", "n").alias("main"),
                                         F.count(F.lit(1)).alias("parts"))
               .where("parts > 1").select("band", "main").checkpoint())
    sketches = bags.select("node", "sketch", F.size("items").alias("size")).join(
        nodes.select("node", "bands"), "node")
    named = named.join(largest, "band").join(sketches, "node").checkpoint()
    apart = named.where("part != main").select(
        "band", *[F.col(c).alias(f"b_{c}") for c in ("node", "part", "sketch", "size", "bands")])
    # A pair that shares several bands is written in the least of them only.
    once = F.col("band") == F.array_min(F.array_intersect("bands", "b_bands"))
    rest = (apart.withColumnRenamed("b_node", "b").join(named.drop("main"), "band")
            .where((F.col("part") != F.col("b_part")) & may_be_similar(similarity) & once)
            .select(F.least("node", "b").alias("a"), F.greatest("node", "b").alias("b")).distinct())
    found = groups.where("node != component").select(F.col("node").alias("a"), F.col("component").alias("b"))
    links = found.unionByName(_similar(rest, bags, similarity))

    copies = signed.join(nodes.select("bag", "node"), "bag").select("id", "node")
    classes = connected_components(
        links.unionByName(copies.where("id != node").select(F.col("id").alias("a"),
                                                            F.col("node").alias("b"))), "a", "b")
    return (signed.select("id").join(classes.withColumnRenamed("node", "id"), "id", "left")
            .select("id", F.coalesce("component", "id").alias("class_id")))


def group_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          similarity: float = SIMILARITY) -> DataFrame:
    """(id column, class_id): one row per input row; near-duplicates share a class.

    A class holds everything connected by links of at least this similarity
    and is named by its least id. Null and empty texts equal one another.
    Rows with a null id are left out; rows with equal ids count as one
    document with the classes of all their texts.
    """
    checkpoint_root(docs.sparkSession)
    with brief_shuffles(docs.sparkSession):
        return _classes(docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"),
                                                                     F.col(text_col).alias("text")),
                        similarity).withColumnRenamed("id", id_col)


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The class of near-duplicates that each document belongs to."""
    return group_near_duplicates(read_table(spark, base_dir, "documents"))

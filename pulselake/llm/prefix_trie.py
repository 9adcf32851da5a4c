"""The trie of conversation prefixes, and what sharing them saves.

Conversations that begin alike share work: a model need read a common
beginning once. Every distinct beginning is a node here, named by a digest of
its turns. Most beginnings beyond the first few turns belong to one
conversation alone. A count-min sketch of all digests, which never counts too
little, proves that for most of them, and their nodes are written out where
they are. Only beginnings that may be shared are shuffled and grouped exactly.

Sums over subtrees need no walk over the tree. A node is owned by the least
conversation below it, and a conversation owns all its nodes from some depth
on. So what a subtree holds once is the sum of what its conversations own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulselake.llm.text_bytes import BASE, mix
from pulselake.operators.running import Total, running_totals
from pulselake.session import workspace

#: Turns of one conversation that a task handles together.
PART_TURNS = 4096

#: Rows of the sketch, its cells per beginning, and its most cells (25 MB for all rows).
SKETCH_ROWS = 3
CELLS_PER_PREFIX = 8
MOST_CELLS = 1 << 26
BLOCK_CELLS = 1 << 16

#: Conversation ids hashed as one piece: those that agree in all but so many low bits.
PIECE_BITS = 16

NODE = ["high", "low"]


def number_turns(conversations: DataFrame) -> DataFrame:
    """(conv_id, depth, role, text) with turns counted from 1.

    Null turns come first; turns with equal numbers follow by role and text. A
    null role or text becomes empty. Rows without a conversation are left out.
    """
    empty = lambda name: F.coalesce(name, F.lit("")).alias(name)
    rows = conversations.where(F.col("conv_id").isNotNull()).select(
        "conv_id", F.struct("turn", empty("role"), empty("text")).alias("place"))
    part = F.floor(F.col("place.turn") / PART_TURNS)
    return running_totals(rows, ["conv_id"], "place", part, {"depth": Total(F.lit(1))}).select(
        "conv_id", "depth", "place.role", "place.text")


def prefix_rows(turns: DataFrame) -> DataFrame:
    """One row per conversation and depth, from 0 on, with the digest of the turns so far.

    Terms of single turns, which depend on their depth, are joined by exclusive
    or. ``rest`` counts the characters from this turn on, ``length`` all turns.
    """
    term = lambda seed: F.xxhash64(F.lit(seed), "depth", "role", "text")
    own = turns.where("depth > 0").select(
        "conv_id", F.col("depth").cast("long"), term(1).alias("own_high"), term(2).alias("own_low"),
        F.length("text").cast("long").alias("chars"))
    zero = F.lit(0).cast("long")
    roots = turns.select("conv_id").distinct().select(
        "conv_id", *[zero.alias(name) for name in own.columns[1:]])
    rows = running_totals(
        own.unionByName(roots), ["conv_id"], "depth", F.floor(F.col("depth") / PART_TURNS),
        {"high": Total(F.col("own_high"), True), "low": Total(F.col("own_low"), True),
         "so_far": Total(F.col("chars")), "length": Total(F.least("depth", F.lit(1)))})
    return rows.select(
        "conv_id", "depth", *NODE, F.col("whole_length").alias("length"),
        (F.col("whole_so_far") - F.col("so_far") + F.col("chars")).alias("rest"),
        F.col("high").bitwiseXOR(F.col("own_high")).alias("up_high"),
        F.col("low").bitwiseXOR(F.col("own_low")).alias("up_low"))


def cells_of(digests: np.ndarray, cells: int) -> np.ndarray:
    """Cell of each digest in every row of the sketch, counted over all rows."""
    rows = np.arange(SKETCH_ROWS, dtype=np.uint64)[:, None]
    found = mix(digests.view(np.uint64) ^ ((rows + np.uint64(1)) * BASE)) & np.uint64(cells - 1)
    return (found + rows * np.uint64(cells)).astype(np.int64)


def repeated_cells(prefixes: DataFrame, cells: int) -> np.ndarray:
    """Bit per cell of the sketch: whether two or more digests fell into it.

    Counts end at two, so two bits hold one, and sketches of tasks are added by
    blocks with bit operations alone.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(SKETCH_ROWS * cells, np.uint8)
        for batch in batches:
            found, n = np.unique(cells_of(batch.column(0).to_numpy(), cells), return_counts=True)
            counts[found] = np.minimum(counts[found] + np.minimum(n, 2), 2)
        counts = counts.reshape(-1, min(cells, BLOCK_CELLS))
        used = np.flatnonzero(counts.any(axis=1))
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), *[pa.array([np.packbits(counts[k] >= least).tobytes() for k in used], pa.binary())
                               for least in (1, 2)]], ["block", "once", "twice"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, once, twice = None, 0, 0
        done = lambda: pa.RecordBatch.from_arrays([pa.array([block]), pa.array([twice.tobytes()])],
                                                  ["block", "twice"])
        for batch in batches:
            for key, ones, twos in zip(*[column.to_pylist() for column in batch.columns]):
                ones, twos = np.frombuffer(ones, np.uint8), np.frombuffer(twos, np.uint8)
                if key != block:
                    if block is not None:
                        yield done()
                    block, once, twice = key, ones, twos
                else:
                    once, twice = once | ones, twice | twos | (once & ones)
        if block is not None:
            yield done()

    blocks = (prefixes.select("high").mapInArrow(count, "block long, once binary, twice binary")
              .repartition("block").sortWithinPartitions("block")
              .mapInArrow(add, "block long, twice binary"))
    bits = np.zeros((SKETCH_ROWS * cells // min(cells, BLOCK_CELLS), min(cells, BLOCK_CELLS) // 8), np.uint8)
    for block, twice in blocks.collect():
        bits[block] = np.frombuffer(twice, np.uint8)
    return bits.ravel()


def screen(prefixes: DataFrame) -> DataFrame:
    """Add ``shared`` and ``up_shared``: false where the sketch proves that a
    beginning, or the one a turn shorter, belongs to one conversation."""
    cells = min(1 << max((CELLS_PER_PREFIX * prefixes.count()).bit_length(), 10), MOST_CELLS)
    bits = prefixes.sparkSession.sparkContext.broadcast(repeated_cells(prefixes, cells))

    @F.arrow_udf("boolean")
    def maybe_shared(digests: pa.Array) -> pa.Array:
        at = cells_of(digests.to_numpy(), cells)
        return pa.array(((bits.value[at >> 3] >> (7 - (at & 7))) & 1).all(axis=0))

    return prefixes.withColumns({"shared": maybe_shared("high"), "up_shared": maybe_shared("up_high")})


def hash_of_ends(shared: DataFrame) -> DataFrame:
    """Per node, the hash of the ids of conversations that end there, in ascending order.

    Ids are joined in pieces of bounded size; one task hashes a node's pieces one
    after another, without holding them together.
    """
    pieces = shared.where("depth = length").groupBy(
        *NODE, F.shiftright("conv_id", PIECE_BITS).alias("piece")).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda i: i.cast("string")), ",")
        .alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        done = lambda: pa.RecordBatch.from_arrays(
            [pa.array([node[0]]), pa.array([node[1]]), pa.array([state.hexdigest()])], [*NODE, "ends_sha256"])
        for batch in batches:
            for high, low, ids in zip(*[column.to_pylist() for column in batch.columns]):
                if (high, low) == node:
                    state.update(b"," + ids.encode())
                    continue
                if node:
                    yield done()
                node, state = (high, low), hashlib.sha256(ids.encode())
        if node:
            yield done()

    return (pieces.repartition(*NODE).sortWithinPartitions(*NODE, "piece").select(*NODE, "ids")
            .mapInArrow(digest, "high long, low long, ends_sha256 string"))


def count_if(condition: Column) -> Column:
    return F.count(F.when(condition, 1))


def prefix_trie(turns: DataFrame) -> DataFrame:
    """One row per distinct beginning of the conversations in (conv_id, depth, role, text).

    Columns: ``conv_id``, the least conversation with this beginning; ``depth``,
    its number of turns; ``parent_conv_id``, that of the beginning one turn
    shorter; ``n_convs``; ``n_children``; ``n_leaves``, beginnings below that
    nothing continues; ``saved_tokens``, characters below that need not be read
    again; ``ends_sha256``, a hash of the conversations that end here.

    Depths count from 1 without gaps. A row of depth 0 stands for a conversation
    that may have no turns. Without conversations there are no nodes.
    """
    spark, path = turns.sparkSession, workspace(turns.sparkSession, "prefixes")
    prefix_rows(turns).write.parquet(f"{path}/rows")
    rows = screen(spark.read.parquet(f"{path}/rows"))
    shared, alone = rows.where("shared"), rows.where("NOT shared")

    (shared.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"),
        *[F.first(name).alias(name) for name in ("depth", "up_high", "up_low")],
        F.max("length").alias("longest"), F.min_by("rest", "conv_id").alias("rest"),
        F.sum("rest").alias("read")).write.parquet(f"{path}/nodes"))
    nodes = spark.read.parquet(f"{path}/nodes")

    first_alone = alone.where("up_shared OR depth = 0")
    owned = (nodes.select("conv_id", "depth", "rest", (F.col("longest") == F.col("depth")).alias("leaf"))
             .unionByName(first_alone.select("conv_id", "depth", "rest", F.lit(True).alias("leaf")))
             .groupBy("conv_id").agg(F.min("depth").alias("own_depth"),
                                     F.min_by("rest", "depth").alias("own_rest"),
                                     F.max("leaf").alias("leaf")))
    below = (shared.join(owned, "conv_id").groupBy(*NODE).agg(
        count_if((F.col("length") > F.col("depth")) & (F.col("own_depth") <= F.col("depth") + 1))
        .alias("n_children"), count_if(F.col("leaf")).alias("n_leaves"),
        F.sum(F.when(F.col("own_depth") <= F.col("depth"), F.col("rest")).otherwise(F.col("own_rest")))
        .alias("kept")))

    nothing = F.sha2(F.lit("").cast("binary"), 256)
    grouped = (nodes.join(below, NODE).join(hash_of_ends(shared), NODE, "left")
               .withColumn("ends_sha256", F.coalesce("ends_sha256", nothing))
               .withColumn("saved_tokens", F.col("read") - F.col("kept")))
    single = alone.withColumns({
        "n_convs": F.lit(1).cast("long"), "n_children": (F.col("length") > F.col("depth")).cast("long"),
        "n_leaves": F.lit(1).cast("long"), "saved_tokens": F.lit(0).cast("long"),
        "ends_sha256": F.when(F.col("length") == F.col("depth"), F.sha2(F.col("conv_id").cast("string"), 256))
        .otherwise(nothing)})
    numbers = ["n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    wanted = ["conv_id", "depth", "up_high", "up_low", *numbers]

    parents = nodes.select(F.col("high").alias("up_high"), F.col("low").alias("up_low"),
                           F.col("conv_id").alias("parent"))
    linked = (grouped.select(wanted).unionByName(single.where("up_shared OR depth = 0").select(wanted))
              .join(parents, ["up_high", "up_low"], "left"))
    far = single.where("NOT up_shared AND depth > 0").withColumn("parent", F.col("conv_id"))
    parent = F.when(F.col("depth") > 0, F.coalesce("parent", "conv_id"))
    return linked.select(*wanted, "parent").unionByName(far.select(*wanted, "parent")).select(
        "conv_id", "depth", parent.alias("parent_conv_id"), *numbers)

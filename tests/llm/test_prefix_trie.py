"""The prefix trie against one built turn by turn in memory."""

import hashlib

from pulselake.llm import prefix_trie
from pulselake.llm.prefix_trie import number_turns


def nodes(conversations):
    """What prefix_trie returns, by walking every beginning of every conversation."""
    members = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(turns[:depth], []).append(conv_id)
    parents = [node[:-1] for node in members if node]
    out = []
    for node, own in members.items():
        below = [other for other in members if other[:len(node)] == node]
        ends = ",".join(str(i) for i in sorted(own) if conversations[i] == node)
        out.append((min(own), len(node), min(members[node[:-1]]) if node else None, len(own), parents.count(node),
                    sum(other not in parents for other in below),
                    sum((len(members[other]) - 1) * len(other[-1][1]) for other in below if other),
                    hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=repr)


def found(turns):
    return sorted(map(tuple, prefix_trie.prefix_trie(turns).collect()), key=repr)


def test_against_a_trie_in_memory(spark, monkeypatch):
    # Turns made up for the test.
    monkeypatch.setattr(prefix_trie, "PART_TURNS", 3)
    monkeypatch.setattr(prefix_trie, "PIECE_BITS", 2)
    long = [("user", "hi"), ("assistant", "hello"), *[("user", "x" * k) for k in range(20)]]
    talks = {1: long, 2: long, 3: long[:7], 4: [*long[:6], ("user", "other")], 5: [("user", "hi"), ("assistant", "")], 7: [("user", "")],
             **{k: [("user", "hi"), ("assistant", "same")] for k in range(10, 30)}, 40: [("user", "hi"), ("user", "hello")], 41: [("é", "ü" * 500)] * 3}
    rows = [(conv_id, None if k == 0 else k, role or None, text or None, 0)
            for conv_id, turns in talks.items() for k, (role, text) in enumerate(turns)]
    rows.append((None, 1, "user", "of no conversation", 0))
    raw = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth int").repartition(5)
    numbered = number_turns(raw)
    empty = spark.createDataFrame([(6, 0, "", ""), (8, 0, "", "")], numbered.schema)
    want = nodes({conv_id: tuple(turns) for conv_id, turns in talks.items()} | {6: (), 8: ()})
    assert found(numbered.unionByName(empty)) == want


def test_a_sketch_without_room_changes_nothing(spark, monkeypatch):
    rows = [(k, 1, "user", str(k % 3)) for k in range(300)] + [(k, 2, "user", str(k)) for k in range(300)]
    turns = spark.createDataFrame(rows, "conv_id long, depth long, role string, text string")
    usual = found(turns)
    monkeypatch.setattr(prefix_trie, "MOST_CELLS", 64)
    assert found(turns) == usual
    assert len(usual) == 1 + 3 + 300


def test_no_conversations(spark):
    raw = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert found(number_turns(raw)) == []

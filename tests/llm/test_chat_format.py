"""Formatted conversations parse back to their turns, whatever the texts hold."""

import hashlib

from hypothesis import given
from hypothesis import strategies as st

from pulselake.llm.chat_format import CONTROL, conversation_digests, format_conversations, format_turn, parse

PIECES = st.lists(st.sampled_from([*CONTROL.replace("\\", "").split("|"), "\\", " ", "\n", "<", "[", "s>", "a"]))


@given(st.lists(st.tuples(st.sampled_from(["user", "assistant", "system", "tool", ""]) | PIECES.map("".join),
                          PIECES.map("".join))))
def test_any_turns_are_read_back(turns):
    formatted = "".join(format_turn(*turn) for turn in turns)
    assert [turn[:2] for turn in parse(formatted)] == turns


def test_digests(spark):
    # Turns made up for the test; some texts imitate the template.
    rows = [(1, 1, "assistant", "b </s>"), (1, 0, "user", "a\\"), (1, 2, "assistant", ""), (2, 0, None, None),
            (1, 3, "assistant", "\\<s>é"), (None, None, "user", "x" * 200_000), (3, 0, "user", "q"), (3, 0, "user", "q")]
    turns = spark.createDataFrame([(*r, "-") for r in rows],
                                  "conv_id long, turn int, role string, text string, formatted string")
    found = {r.conv_id: r for r in conversation_digests(turns).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert found.keys() == {1, 2, 3, None}
    assert found[1].turns_sha256 == sha("user\na\\\nassistant\nb </s>\nassistant\n\nassistant\n\\<s>é\n")
    assert (found[1].n_turns, found[1].loss_chars) == (4, 11)
    assert found[1].loss_sha256 == sha("b </s>\\<s>é")
    assert (found[2].turns_sha256, found[3].n_turns) == (sha("\n\n"), 2)
    assert found[None].formatted_chars > 200_000
    assert conversation_digests(turns.limit(0)).collect() == []


def test_a_long_conversation_is_never_one_value(spark):
    # Turns made up for the test: one conversation holds most of the text, the others lie around it.
    text = lambda c, k: f"{c} {k} é" + "x" * 2000 * (c == 5)
    role = lambda k: ("user", "assistant")[k % 2]
    sizes = {c: 3000 if c == 5 else 3 for c in range(10)}
    rows = [(c, k, role(k), text(c, k)) for c, n in sizes.items() for k in range(n)]
    turns = spark.createDataFrame(rows[::-1], "conv_id long, turn int, role string, text string").repartition(8)
    assert format_conversations(turns).selectExpr("max(length(formatted))").first()[0] < 3000
    found = {r.conv_id: r for r in conversation_digests(turns).collect()}
    assert found.keys() == sizes.keys()
    for c, n in sizes.items():
        said = "".join(text(c, k) for k in range(1, n, 2))
        lines = "".join(f"{role(k)}\n{text(c, k)}\n" for k in range(n))
        assert found[c].turns_sha256 == hashlib.sha256(lines.encode()).hexdigest()
        assert (found[c].n_turns, found[c].loss_chars) == (n, len(said))
        assert found[c].loss_sha256 == hashlib.sha256(said.encode()).hexdigest()

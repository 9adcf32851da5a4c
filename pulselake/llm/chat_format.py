"""Render conversations as training text that can be read back exactly.

Each turn stands between the control strings of its role. A turn is rendered
as it is, parsed again and compared; if its text holds control strings, so
that the parser finds something else, they are escaped by a backslash and the
turn is tried again. The loss mask covers what assistants say, nothing else.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_schema

MARKS = {"user": ("[INST]", "[/INST]"), "system": ("<<SYS>>", "<</SYS>>"),
         "assistant": ("<s>", "</s>")}
#: Turns of other roles, whose text starts with a line that names the role.
OTHER = ("[TURN]", "[/TURN]")
ROLES = {opening: role for role, (opening, _) in MARKS.items()}
CONTROL = "|".join(re.escape(mark) for pair in (*MARKS.values(), OTHER) for mark in pair)
TOKEN = re.compile(CONTROL)
#: Line breaks and backslashes in the line that names a role, as they are and as written.
NAME_MARKS = {"\\": "\\\\", "\n": "\\n"}
WRITTEN = {written: mark for mark, written in NAME_MARKS.items()}
ESCAPED = re.compile(rf"\\(\\*(?:{CONTROL}))")
UNSAFE = re.compile(rf"\\*(?:{CONTROL})")

#: Characters of a text that count when turns of one number and role are dealt to partitions.
RANGE_CHARS = 64
#: Bytes of read turns after which a piece of a conversation is passed on.
PIECE_BYTES = 1 << 20
PIECE_FIELDS = {"whole": pa.bool_(), "n_turns": pa.int64(), "loss_chars": pa.int64(),
                "formatted_chars": pa.int64(), "turns": pa.binary(), "loss": pa.binary()}
DIGEST_FIELDS = {"n_turns": pa.int64(), "turns_sha256": pa.string(), "loss_chars": pa.int64(),
                 "loss_sha256": pa.string(), "formatted_chars": pa.int64()}


def escape(text: str) -> str:
    return UNSAFE.sub(lambda m: "\\" + m[0], text) if TOKEN.search(text) else text


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1", text) if "\\" in text else text


def write_name(role: str) -> str:
    """A role as one line."""
    return re.sub(r"[\\\n]", lambda m: NAME_MARKS[m[0]], role)


def read_name(line: str) -> str:
    return re.sub(r"\\[\\n]", lambda m: WRITTEN[m[0]], line)


def render(role: str, text: str) -> str:
    opening, closing = MARKS.get(role, OTHER)
    return f"{opening} {text} {closing}"


def parse(formatted: str) -> list[tuple[str, str, int, int]] | None:
    """(role, text, start, end) of every turn, or null for what no turns render to."""
    turns, at = [], 0
    tokens = [m for m in TOKEN.finditer(formatted) if formatted[max(m.start() - 1, 0)] != "\\"]
    for opening, closing in zip(tokens[::2], tokens[1::2]):
        role = ROLES.get(opening[0])
        start, end = opening.end() + 1, closing.start() - 1
        if (opening.start() != at or closing[0] != MARKS.get(role, OTHER)[1] or start > end
                or role is None and opening[0] != OTHER[0]):
            return None
        text = unescape(formatted[start:end])
        if role is None:
            role, _, text = text.partition("\n")
            role = read_name(role)
        turns.append((role, text, start, end))
        at = closing.end()
    return turns if at == len(formatted) and len(tokens) % 2 == 0 else None


def format_turn(role: str, text: str) -> str:
    """A turn's rendering that parses back to it alone."""
    body = text if role in MARKS else write_name(role) + "\n" + text
    for attempt in (body, escape(body)):
        formatted = render(role, attempt)
        if [turn[:2] for turn in parse(formatted) or ()] == [(role, text)]:
            return formatted
    raise ValueError("A turn cannot be read back from its rendering")


def loss_mask(turns: list[tuple[str, str, int, int]]) -> list[tuple[int, int]]:
    """Spans of the formatted text that a model is trained to produce."""
    return [(start, end) for role, _, start, end in turns if role == "assistant"]


@F.arrow_udf(T.StringType())
def format_turns(roles: pa.Array, texts: pa.Array) -> pa.Array:
    return pa.array([format_turn(role, text) for role, text
                     in zip(roles.to_pylist(), texts.to_pylist())], pa.string())


def format_conversations(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn",
                         role_col: str = "role", text_col: str = "text") -> DataFrame:
    """(id column, formatted): one row per turn; joined in order, they are the conversations.

    Turns are ordered by id, number, role and text, within partitions and from
    each partition to the next, so a long conversation spans several. Null
    roles and texts count as empty; rows with a null id form one conversation.
    """
    rows = turns.select(id_col, F.col(turn_col).alias("_turn"),
                        F.coalesce(role_col, F.lit("")).alias("_role"),
                        F.coalesce(text_col, F.lit("")).alias("_text"))
    place = [id_col, "_turn", "_role"]
    return (rows.repartitionByRange(*place, F.substring("_text", 1, RANGE_CHARS))
            .sortWithinPartitions(*place, "_text")
            .select(id_col, format_turns("_role", "_text").alias("formatted")))


class Piece:
    """What is read back from successive turns of one conversation."""

    def __init__(self, conversation: object):
        self.conversation, self.turns, self.loss = conversation, bytearray(), bytearray()
        self.n_turns = self.loss_chars = self.formatted_chars = 0

    def add(self, formatted: str) -> None:
        turns = parse(formatted)
        for role, text, _, _ in turns:
            self.turns += f"{role}\n{text}\n".encode()
        for start, end in loss_mask(turns):
            text = unescape(formatted[start:end])
            self.loss += text.encode()
            self.loss_chars += len(text)
        self.n_turns += len(turns)
        self.formatted_chars += len(formatted)

    def row(self, whole: bool) -> tuple:
        """Values of PIECE_FIELDS; a whole conversation needs only its hashes."""
        read = [sha256(data).digest() if whole else bytes(data) for data in (self.turns, self.loss)]
        return (self.conversation, whole, self.n_turns, self.loss_chars, self.formatted_chars,
                *read)


def to_batch(rows: list[tuple], kind: pa.DataType, fields: dict[str, pa.DataType]
             ) -> pa.RecordBatch:
    """Rows of a conversation id, of the given type, and further fields."""
    return pa.RecordBatch.from_arrays(
        [pa.array(values, k) for values, k in zip(zip(*rows), (kind, *fields.values()))],
        ["conv_id", *fields])


def read_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read formatted turns back, and cut what may go on in another partition into pieces."""
    piece, kind, inside = None, None, False
    for batch in batches:
        rows, kind = [], batch.column(0).type
        for conversation, formatted in zip(*(column.to_pylist() for column in batch.columns)):
            if piece is None:
                piece = Piece(conversation)
            elif conversation != piece.conversation:
                rows.append(piece.row(inside))
                piece, inside = Piece(conversation), True
            elif len(piece.turns) >= PIECE_BYTES:
                rows.append(piece.row(False))
                piece, inside = Piece(conversation), False
            piece.add(formatted)
        if rows:
            yield to_batch(rows, kind, PIECE_FIELDS)
    if piece:
        yield to_batch([piece.row(False)], kind, PIECE_FIELDS)


def join_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts and hashes of every conversation, given its pieces in order."""
    open_row, kind = None, None

    def finish() -> tuple:
        conversation, n_turns, loss_chars, chars, turns, loss = open_row
        return conversation, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), chars

    for batch in batches:
        rows, kind = [], batch.column(0).type
        for conversation, whole, *counts, turns, loss in zip(
                *(column.to_pylist() for column in batch.columns)):
            if open_row and (whole or conversation != open_row[0]):
                rows.append(finish())
                open_row = None
            if whole:
                n_turns, loss_chars, chars = counts
                rows.append((conversation, n_turns, turns.hex(), loss_chars, loss.hex(), chars))
                continue
            if open_row is None:
                open_row = [conversation, 0, 0, 0, sha256(), sha256()]
            for k, count in enumerate(counts, 1):
                open_row[k] += count
            open_row[4].update(turns)
            open_row[5].update(loss)
        if rows:
            yield to_batch(rows, kind, DIGEST_FIELDS)
    if open_row:
        yield to_batch([finish()], kind, DIGEST_FIELDS)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, and describe what is read back from the result.

    Turns are read where they were formatted. A conversation that spans
    partitions is passed on in pieces of about PIECE_BYTES, since a hash can
    only be taken in order; no conversation is ever one value.
    """

    def schema(fields: dict[str, pa.DataType]) -> T.StructType:
        return T.StructType([turns.schema["conv_id"], *from_arrow_schema(pa.schema(fields))])

    pieces = (format_conversations(turns).mapInArrow(read_pieces, schema(PIECE_FIELDS))
              .withColumn("place", F.monotonically_increasing_id()))
    return (pieces.repartition("conv_id").sortWithinPartitions("conv_id", "place").drop("place")
            .mapInArrow(join_pieces, schema(DIGEST_FIELDS)))

"""Find credentials in text by pattern and by how badly they compress.

Patterns find assigned passwords and tokens, access key ids and long
hexadecimal strings. Beyond them, a string next to a sensitive word is
reported when it is new: compressed behind its surroundings and a dictionary
of common identifiers, it still costs as much as random characters. Ordinary words
and paths repeat parts of either and compress well; names too short for that are known by
their parts, which are whole words and short numbers. Parts joined by dots
are one string, as are the full lines of a wrapped one; a string on the next line
is as close to the sensitive word as the one before it, and the body of a private key is a secret as a whole.
"""

from __future__ import annotations

import math
import re

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulselake.sources.tables import read_table

ASSIGN = re.compile(r"(?:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?"
                    r"([A-Za-z0-9+/_.=-]+)", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")

#: Pattern kinds, in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex")

SENSITIVE = re.compile(r"key|secret|token|passw|credential|private|bearer|auth|signature",
                       re.IGNORECASE | re.ASCII)
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
#: Further parts of a token, of any length; one of them may be empty.
PARTS = re.compile(r"(?:\.{1,2}[A-Za-z0-9+/_=-]+)*")
#: A line break, as it is or escaped; the letter of an escape counts to the next line.
BREAK = re.compile(r"\\|[ \t]*\\?\r?\n[ \t]*")
#: The short last line of a string that was wrapped at FULL_LINE characters or more.
LAST_LINE = re.compile(r"[ \t]*\r?\n[ \t]*[A-Za-z0-9+/][A-Za-z0-9+/_=-]{0,18}(?=[ \t]*(?:\r?\n|\Z))")
FULL_LINE = 60
#: Further full lines of a wrapped string.
LINES = re.compile(rf"(?:(?:{BREAK.pattern})[A-Za-z0-9+/_=-]{{{FULL_LINE},}})*")
PRIVATE_KEY = re.compile(r"-----BEGIN [A-Z0-9 ]*PRIVATE KEY[A-Z ]*-----\s*"
                         r"((?:[^-]|-(?!----))+)-----END ")
#: Names of files, branches and settings: words of one case and short numbers between separators.
#: Random strings mix digits and letters within their parts.
NAME = re.compile(r"[_/.-]*(?:(?:[A-Z]?[a-z]+|[A-Z]+|[0-9]{1,4})(?:[_/.-]+|\Z))+")
NEARBY = 40
CONTEXT = 200
#: A secret costs this share of what random characters of its alphabet need, and the coder's
#: own bytes besides; ENOUGH bytes per character suffice for any.
NOVELTY, CODER_BYTES, ENOUGH = 0.97, 4, 0.8
HEX_DIGITS = re.compile(r"[0-9a-f]+|[0-9A-F]+")
ALPHABETS = ((re.compile(r"[0-9]"), 10), (re.compile(r"[a-z]"), 26), (re.compile(r"[A-Z]"), 26))

#: Identifiers that surround credentials in code and settings.
IDENTIFIERS = (
    "username password passwd passphrase secret secret_key client_secret client_id token "
    "access_token refresh_token auth_token authorization bearer basic api_key apikey private_key "
    "public_key signature certificate credentials session cookie database connection string "
    "localhost hostname port default production development staging test example config settings "
    "environment variable export import return function class self None null true false "
    "application/json content-type text/html charset utf-8 https:// http:// www. .com .org .net "
    "0123456789 abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ")


def compressor() -> zstandard.ZstdCompressor:
    words = zstandard.ZstdCompressionDict(IDENTIFIERS.encode(),
                                          dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(level=9, dict_data=words, write_content_size=False)


def random_cost(candidate: str) -> float:
    """Bytes per character that random strings of a candidate's alphabet need at least."""
    if HEX_DIGITS.fullmatch(candidate):
        return 0.5
    symbols = sum(1 for c in set(candidate) if not c.isalnum())
    return math.log2(symbols + sum(n for some, n in ALPHABETS if some.search(candidate))) / 8


def novelty(pack: zstandard.ZstdCompressor, around: str, candidate: str) -> float:
    """Bytes that a string adds to its compressed surroundings, per byte of its own."""
    known = around.encode("utf-8", "surrogatepass")
    added = len(pack.compress(known + candidate.encode())) - len(pack.compress(known))
    return added / len(candidate)


def is_novel(pack: zstandard.ZstdCompressor, text: str, start: int, end: int) -> bool:
    """Whether a part of a text has letters and digits, is no name and costs as much as random
    characters."""
    own = "".join(text[start:end].split())
    around = text[max(0, start - CONTEXT):start] + text[end:end + CONTEXT]
    return (any(c.isdigit() for c in own) and any(c.isalpha() for c in own)
            and not NAME.fullmatch(own)
            and novelty(pack, around, own) >= min(
                ENOUGH, NOVELTY * random_cost(own) + CODER_BYTES / len(own)))


def private_keys(text: str) -> list[tuple[int, int]]:
    """Where the bodies of private keys lie, between their first and last lines."""
    return [(m.start(1), m.start(1) + len(m[1].rstrip())) for m in PRIVATE_KEY.finditer(text)
            if CANDIDATE.search(m[1])]


def secret_spans(pack: zstandard.ZstdCompressor, text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret in a text, by start and kind."""
    spans = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    spans += [("access", *m.span()) for m in ACCESS.finditer(text)]
    spans += [("hex", *m.span()) for m in HEX.finditer(text)]
    spans += [("novel", *span) for span in private_keys(text)]
    taken = list(spans)
    near = done = -1  # ends of the last string near a sensitive word, and of the last secret
    measured = -1  # end of the last string measured as a whole; its parts are measured alone
    for m in CANDIDATE.finditer(text):
        start, end = m.span()
        if start < done or not (start < near or near >= 0 and BREAK.fullmatch(text, near, start)
                                or SENSITIVE.search(text, max(0, start - NEARBY), start)):
            continue
        whole = PARTS.match(text, end).end() if start >= measured else end
        if start >= measured and whole - start >= FULL_LINE:
            whole = LINES.match(text, whole).end()
        near = max(near, whole)
        if any(a < end and start < b for _, a, b in taken):
            continue
        measured = max(measured, whole)
        if is_novel(pack, text, start, end) or whole > end and is_novel(pack, text, start, whole):
            last = LAST_LINE.match(text, near) if near - start >= FULL_LINE else None
            done = last.end() if last else near
            spans.append(("novel", start, done))
    order = {kind: k for k, kind in enumerate((*KINDS, "novel"))}
    return sorted(spans, key=lambda s: (s[1], order[s[0]]))


SPANS = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()),
                                  T.StructField("start", T.IntegerType()),
                                  T.StructField("end", T.IntegerType())]))


@F.arrow_udf(SPANS)
def find_secrets(texts: pa.Array) -> pa.Array:
    """Spans of all secrets of each text, counted in code points, ends
    exclusive. A null or empty text has none."""
    pack = compressor()
    found = [[dict(zip(("kind", "start", "end"), s)) for s in secret_spans(pack, text.as_py() or "")]
             for text in texts]
    return pa.array(found, pa.list_(pa.struct(
        [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))


@F.arrow_udf(T.StringType())
def redact_secrets(texts: pa.Array) -> pa.Array:
    """Each text with every secret replaced by ``[redacted]``; null stays null."""
    pack, out = compressor(), []
    for value in texts:
        text = value.as_py()
        pieces, at = [], 0
        for _, start, end in secret_spans(pack, text or ""):
            if end > at:
                pieces += [text[at:start], "[redacted]"] if start >= at else []
                at = end
        out.append(text if not pieces else "".join(pieces) + text[at:])
    return pa.array(out, pa.string())


def span_list(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def of_kinds(*kinds: str) -> Column:
    """The found spans of some kinds."""
    return F.filter("found", lambda span: span["kind"].isin(*kinds))


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets of every document: counts per pattern, and where they are."""
    docs = read_table(spark, base_dir, "documents")
    found = docs.select("doc_id", find_secrets("text").alias("found"))
    counts = [F.size(of_kinds(kind)).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts,
                        F.sha2(span_list(of_kinds(*KINDS)), 256).alias("base_sha256"),
                        span_list(F.col("found")).alias("spans"))

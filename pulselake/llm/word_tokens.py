"""Token ids of whole texts from a word-level BPE vocabulary, at corpus speed.

The vocabulary lower-cases, drops white space and never joins characters
across it, so a text's ids are those of its space-separated chunks in order.
Words repeat far more often than texts: each worker keeps the ids of those
it has seen, and hands only new ones to the tokenizer.
"""

from __future__ import annotations

import functools
import os
import re
from array import array

from tokenizers import Tokenizer

#: Words kept per worker, about 200 bytes each. Frequent words are met early and so are kept.
KEPT_WORDS = 800_000

#: Chunks of these characters need no Unicode normalisation: ASCII and composed Latin letters.
PLAIN = re.compile("[!-~À-ÖØ-öø-ÿ]+")
#: What the vocabulary encodes apart within a chunk: words, digits, runs of other characters.
PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_]+|\d|(?:[^\s\w]|_)+")


def byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in the vocabulary:
    itself if printable in Latin-1, else the next one from U+0100 on."""
    kept = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return {b: chr(b if b in kept else next(others)) for b in range(256)}


class WordTokenizer(dict):
    """Maps a chunk of text to its ids as unsigned 32-bit integers."""

    def __init__(self, path: str):
        super().__init__()
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.model, self.letters = self.tokenizer.model, byte_letters()

    def __missing__(self, chunk: str) -> bytes:
        if not PLAIN.fullmatch(chunk) or "<|" in chunk:
            ids = array("I", self.tokenizer.encode(chunk, add_special_tokens=False).ids).tobytes()
        elif (pieces := PIECES.findall(chunk.lower())) != [chunk]:
            ids = b"".join([self[piece] for piece in pieces])
        else:
            word = chunk if chunk.isascii() else chunk.encode().decode("latin-1").translate(
                self.letters)
            ids = array("I", [token.id for token in self.model.tokenize(word)]).tobytes()
        if len(self) < KEPT_WORDS:
            self[chunk] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """Ids of a whole text; a null text has none."""
        chunks = (text or "").replace("\n", " ").split(" ")
        return b"".join(map(self.__getitem__, chunks))


@functools.lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of a worker process, kept between tasks."""
    return WordTokenizer(path)


def default_vocabulary() -> str:
    """The word-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

"""Token ids of whole texts, as Spark columns.

Corpora repeat their words, so each worker keeps the ids of the words it has met
and joins them. A text may be cut before a space that follows another character:
byte-level and word-level BPE never merge across that place, so the joined ids
are those of the whole text.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

WORDS_KEPT = 1_000_000  # per worker; further words are encoded each time they occur
SLICE_ROWS = 256  # documents that a task turns into Python objects at once
END_ID = 1  # closes every document
_END = END_ID.to_bytes(4, "little")
_UNEVEN = re.compile(r" (?<=\s\s)")  # a space that follows white space is no place to cut
_CUT = re.compile(r"(?<=\S) ")
SIGNS = "".join(c for c in map(chr, range(33, 127)) if not c.isalnum() and c != "'")  # ASCII signs; "'" may open an ending
_PARTS = re.compile(rf"[A-Za-zªµºÀ-ÖØ-öø-ÿ]+|[{re.escape(SIGNS)}]+|\n")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the folder named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def cut_words(text: str) -> list[str]:
    """The parts of a text between the spaces where it may be cut."""
    return _CUT.split(text) if _UNEVEN.search(text) else text.split(" ")


def plain_parts(word: str) -> list[str]:
    """The runs of letters, runs of signs and line ends of a word, in order.

    Empty unless the word is made of Latin letters, signs and single line ends and opens with one
    of the first two: elsewhere merges may join what stands side by side.
    """
    parts = _PARTS.findall(word)
    return parts if "".join(parts) == word and word[:1] != "\n" and "\n\n" not in word else []


class Encoder(dict):
    """Ids of words that follow a space, as little-endian unsigned 32-bit integers.

    The strings of special tokens stand for these tokens, as the tokenizers library has it;
    with ``special_as_text`` they are ordinary text.
    """

    def __init__(self, path: str, special_as_text: bool = False):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = special_as_text
        self.special = [] if special_as_text else [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.model = self.tokenizer.model
        self.parts: dict[str, bytes] = {}
        self.spelled = {ord(c): self._spell(c) for c in map(chr, range(256)) if c.isalpha()}
        self.space = self._spell(" a").removesuffix(self._spell("a"))

    def _spell(self, text: str) -> str:
        """A text as the merges see it."""
        if self.tokenizer.normalizer:
            text = self.tokenizer.normalizer.normalize_str(text)
        return "".join(piece for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text))

    def _encode(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _letters(self, letters: str, spaced: bool) -> bytes:
        """Ids of Latin letters that follow a space or not."""
        spelled = letters.translate(self.spelled)
        tokens = self.model.tokenize(self.space + spelled if spaced else spelled)
        return array("I", [t.id for t in tokens]).tobytes()

    def _part(self, part: str) -> bytes:
        """Ids of letters, signs or a line end, which no merge joins with what stands around them."""
        ids = self.parts.get(part)
        if ids is None:
            ids = self._letters(part, False) if part.isalpha() else self._encode(part)
            if len(self.parts) < WORDS_KEPT:
                self.parts[part] = ids
        return ids

    def __missing__(self, word: str) -> bytes:
        if word.isalpha() and (word.isascii() or max(word) <= "ÿ"):
            ids = self._letters(word, True)
        elif parts := plain_parts(word):
            first, *rest = parts
            ids = (self[first] if first.isalpha() else self._encode(" " + first)) + b"".join(map(self._part, rest))
        else:
            ids = self._encode(" " + word)
        if len(self) < WORDS_KEPT:
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of ``text``."""
        if any(token in text for token in self.special):
            return self._encode(text)
        first, *rest = cut_words(text)
        return self._encode(first) + b"".join(map(self.__getitem__, rest))


_encoders: dict[tuple[str, bool], Encoder] = {}


def encoder(path: str, special_as_text: bool = False) -> Encoder:
    """This worker's encoder for a tokenizer file."""
    key = path, special_as_text
    if key not in _encoders:
        _encoders[key] = Encoder(*key)
    return _encoders[key]


def in_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut batches into short ones, so that a task holds few rows as Python objects at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, SLICE_ROWS):
            yield batch.slice(start, SLICE_ROWS)


def with_token_ids(docs: DataFrame, path: str, text: str = "text", special_as_text: bool = False) -> DataFrame:
    """Replace the text column by ``n_tokens`` and ``ids``, the end id included.

    ``ids`` are little-endian unsigned 16-bit integers if the vocabulary fits,
    else 32-bit ones. A null text counts as empty and yields the end id alone.
    """
    kept = [c for c in docs.columns if c not in (text, "n_tokens", "ids")]
    fields = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in kept)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc = encoder(path, special_as_text)
        width = id_type(enc.tokenizer.get_vocab_size())
        for batch in in_slices(batches):
            ids = [np.frombuffer(enc.encode(t or "") + _END, "<u4").astype(width) for t in batch.column(text).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array([len(x) for x in ids], pa.int64()),
                 pa.array([x.tobytes() for x in ids], pa.binary())], [*kept, "n_tokens", "ids"])

    return docs.select(*[f"`{c}`" for c in kept], text).mapInArrow(
        encode, ", ".join(x for x in (fields, "n_tokens long, ids binary") if x))


def id_type(symbols: int) -> str:
    """The narrowest of the two storage types that holds ids below ``symbols``."""
    return "<u2" if symbols <= 1 << 16 else "<u4"

"""Encode and decode texts with a unigram piece model.

Of all ways to write a text as pieces the one with the highest sum of log scores
wins (Viterbi). Pieces lie in a double-array trie: from state s the byte c leads to
``base[s] + c`` if ``check`` names s there. Spaces are written as the marker U+2581,
one more stands before the text. A character that no piece covers is written as its
UTF-8 bytes, for which the model has pieces.

Words repeat, and no piece holds a marker after another character. So the words
of a batch are encoded together, all in step, and their ids are kept.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wirelens.llm.token_ids import WORDS_KEPT, cut_words, tokenizer_path
from wirelens.sources.tables import read_table

MARK = "▁"
LONG = 1000  # characters from which a word is encoded on its own
TABLE = 200_000  # characters of the words that are encoded together, padding included
UNKNOWN_COST = 10.0  # how far an uncovered character scores below the least likely piece


class PieceModel:
    """Pieces with their log scores, and the trie to find them.

    ``byte_ids`` are the ids of the pieces for the 256 byte values.
    """

    def __init__(self, pieces: dict[str, tuple[int, float]], byte_ids: list[int]):
        self.ids = np.array([i for i, _ in pieces.values()], np.int64)
        self.scores = np.array([s for _, s in pieces.values()])
        self.unknown = float(self.scores.min()) - UNKNOWN_COST
        self.byte_ids = np.array(byte_ids, np.int64)
        self.base, self.check, self.ends = _double_array([p.encode() for p in pieces])
        spelled = {i: p.replace(MARK, " ").encode() for p, (i, _) in pieces.items()}
        spelled |= {b: bytes([v]) for v, b in enumerate(byte_ids)}
        table = [spelled.get(i, b"") for i in range(max(spelled) + 1)]
        self.spelling = np.frombuffer(b"".join(table), np.uint8)
        self.spelling_ends = np.cumsum([len(p) for p in table])

    @classmethod
    def load(cls, path: str) -> PieceModel:
        """Read a SentencePiece model file.

        A file made for pair merging holds merge ranks in place of log scores.
        Rank r then scores -log(r + 10), as frequencies fall with rank (Zipf).
        """
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        plain = [i for i in range(model.get_piece_size())
                 if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        scores = np.array([model.get_score(i) for i in plain])
        if (scores == np.round(scores)).all():
            scores = -np.log(10 - scores)
        return cls({model.id_to_piece(i): (i, float(s)) for i, s in zip(plain, scores)},
                   [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])

    def encode_words(self, words: list[str]) -> list[np.ndarray]:
        """Ids of each word, which stands after a space; all words advance in step."""
        raw = [(MARK + w.replace(" ", MARK)).encode("utf-8", "replace") for w in words]
        sizes = np.array([len(r) for r in raw])
        text = np.zeros((len(raw), int(sizes.max()) + 1), np.uint8)
        for i, r in enumerate(raw):
            text[i, :len(r)] = np.frombuffer(r, np.uint8)
        best = np.full(text.shape, -np.inf)
        best[:, 0] = 0.0
        back = np.zeros(text.shape, np.int32)  # bytes of the last piece
        piece = np.full(text.shape, -1, np.int32)
        heads = (text & 0xC0) != 0x80
        for start in range(text.shape[1] - 1):
            rows = np.flatnonzero((start < sizes) & heads[:, start])
            if not len(rows):
                continue
            lead = text[rows, start]
            width = 1 + (lead >= 0xC0) + (lead >= 0xE0) + (lead >= 0xF0).astype(int)
            self._reach(best, back, piece, rows, start, width, best[rows, start] + self.unknown, -1)
            state, depth = np.zeros(len(rows), np.int64), 0
            while len(rows):
                byte = text[rows, start + depth].astype(np.int64)
                after = self.base[state] + byte
                inside = (self.check[after] == state) & (start + depth < sizes[rows])
                rows, state, depth = rows[inside], after[inside], depth + 1
                found = self.ends[state]
                hit = found >= 0
                self._reach(best, back, piece, rows[hit], start, depth,
                            best[rows[hit], start] + self.scores[found[hit]], found[hit])
        return [self._trace(r, back[i], piece[i]) for i, r in enumerate(raw)]

    def encode_long(self, word: str) -> np.ndarray:
        """Ids of one very long word, such as a text without spaces; memory grows with its length only."""
        raw = (MARK + word.replace(" ", MARK)).encode("utf-8", "replace")
        if not hasattr(self, "_trie"):
            self._trie = self.base.tolist(), self.check.tolist(), self.ends.tolist(), self.scores.tolist()
        base, check, ends, scores = self._trie
        best = array("d", [-np.inf]) * (len(raw) + 1)
        back, piece = array("i", [0]) * (len(raw) + 1), array("i", [-1]) * (len(raw) + 1)
        best[0] = 0.0
        for start, lead in enumerate(raw):
            if lead & 0xC0 == 0x80:
                continue
            here, end = best[start], start + 1 + (lead >= 0xC0) + (lead >= 0xE0) + (lead >= 0xF0)
            if here + self.unknown > best[end]:
                best[end], back[end], piece[end] = here + self.unknown, end - start, -1
            state, end = 0, start
            while end < len(raw) and check[after := base[state] + raw[end]] == state:
                state, end = after, end + 1
                found = ends[state]
                if found >= 0 and here + scores[found] > best[end]:
                    best[end], back[end], piece[end] = here + scores[found], end - start, found
        return self._trace(raw, back, piece)

    @staticmethod
    def _reach(best, back, piece, rows, start, width, score, which) -> None:
        """Keep a way to ``start + width`` where it beats the best one so far."""
        end = np.broadcast_to(start + width, len(rows))
        better = score > best[rows, end]
        rows, end = rows[better], end[better]
        best[rows, end] = score[better]
        back[rows, end] = end - start
        piece[rows, end] = np.broadcast_to(which, len(better))[better]

    def _trace(self, raw: bytes, back: np.ndarray, piece: np.ndarray) -> np.ndarray:
        out, end = [], len(raw)
        while end:
            start = end - int(back[end])
            out += [self.ids[piece[end]]] if piece[end] >= 0 else self.byte_ids[list(raw[start:end])][::-1].tolist()
            end = start
        return np.array(out[::-1], "<u4")

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``: markers become spaces, and the one before the text goes."""
        ends = self.spelling_ends[ids]
        starts = np.where(ids > 0, self.spelling_ends[ids.astype(np.int64) - 1], 0)
        sizes = ends - starts
        at = np.arange(int(sizes.sum())) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)
        return self.spelling[at].tobytes().decode("utf-8", "replace")[1:]


def _double_array(keys: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``base``, ``check`` and, per state, the number of the key that ends there or -1."""
    tree: list[dict[int, int]] = [{}]
    key_at = {}
    for k, key in enumerate(keys):
        node = 0
        for c in key:
            if c not in tree[node]:
                tree[node][c] = len(tree)
                tree.append({})
            node = tree[node][c]
        key_at[node] = k
    # Nodes with many children take their places first, those with one fill the gaps.
    size = 2 * len(tree) + 512 * 256
    taken, offsets, start, gap = bytearray(size), [0] * len(tree), 1, 257
    for node in sorted(range(len(tree)), key=lambda n: -len(tree[n])):
        labels = list(tree[node])
        if len(labels) == 1:
            gap = taken.find(0, gap)
            offsets[node] = gap - labels[0]
            taken[gap] = 1
        elif labels:
            while any(taken[start + c] for c in labels):
                start += 1
            offsets[node] = start
            for c in labels:
                taken[start + c] = 1
    base, check, ends = np.zeros(size, np.int64), np.full(size, -1, np.int64), np.full(size, -1, np.int64)
    waiting = [(0, 0)]
    for node, state in waiting:
        base[state], ends[state] = offsets[node], key_at.get(node, -1)
        for c, child in tree[node].items():
            check[offsets[node] + c] = state
            waiting.append((child, offsets[node] + c))
    return base, check, ends


class PieceEncoder(dict):
    """Ids of the words met so far."""

    def __init__(self, model: PieceModel):
        self.model = model

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text; an empty text has none."""
        cut = [cut_words(t) if t else [] for t in texts]
        for words in cut:
            if len(words) > 1 and not words[0]:  # a leading space joins the marker before the text
                words[:2] = [" " + words[1]]
        wanted = {w for words in cut for w in words}
        if len(self) + len(wanted) > WORDS_KEPT:
            self.clear()
        known = self._encode_new(wanted - self.keys())
        self.update((w, ids) for w, ids in known.items() if len(w) < LONG)  # a very long word hardly comes again
        known |= {w: self[w] for w in wanted - known.keys()}
        return [np.frombuffer(b"".join(map(known.__getitem__, words)), "<u4") for words in cut]

    def _encode_new(self, words: set[str]) -> dict[str, bytes]:
        """Words of about equal length are encoded together, as many as fit into a bounded table."""
        out = {w: self.model.encode_long(w).tobytes() for w in words if len(w) >= LONG}
        new = sorted(words - out.keys(), key=len, reverse=True)
        at = 0
        while at < len(new):
            part = new[at:at + max(1, TABLE // (len(new[at]) + 1))]
            out.update(zip(part, (x.tobytes() for x in self.model.encode_words(part))))
            at += len(part)
        return out


_encoders: dict[str, PieceEncoder] = {}


def encode_pieces(docs: DataFrame, path: str) -> DataFrame:
    """``doc_id``, ``ids`` and ``decoded`` (the text read back from them) for each row of ``docs``.

    Null texts count as empty and have no ids. ``ids`` are little-endian
    unsigned 32-bit integers.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if path not in _encoders:
            _encoders[path] = PieceEncoder(PieceModel.load(path))
        enc = _encoders[path]
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            for i in range(0, len(texts), 1000):
                ids = enc.encode(texts[i:i + 1000])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[i:i + 1000], pa.array([x.tobytes() for x in ids], pa.binary()),
                     pa.array([enc.model.decode(x) if len(x) else "" for x in ids], pa.string())],
                    ["doc_id", "ids", "decoded"])

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids binary, decoded string")


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how many pieces encode it, their checksum, and the checksum of the decoded text."""
    docs = encode_pieces(read_table(spark, data_dir, "documents"), tokenizer_path("piece_bpe_32k.model"))
    return docs.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_pieces"),
                       F.crc32("ids").alias("ids_crc32"), F.length("decoded").cast("long").alias("decoded_chars"),
                       F.crc32(F.col("decoded").cast("binary")).alias("decoded_crc32"))

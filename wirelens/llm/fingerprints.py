"""Document fingerprints that add up over paragraphs.

A paragraph hashes to a wide vector: the sum of pseudo-random vectors of +1 and
-1, one for the paragraph itself and one for each run of three words in it. A
document's fingerprint is the sum of its paragraphs' vectors modulo 2**32 per lane.
Texts with the same paragraphs in any order therefore have equal fingerprints.
Inserting or deleting a paragraph adds or subtracts its vector; the rest of the
text isn't needed. As the vectors are nearly orthogonal, the distance of two
fingerprints also estimates how much the documents have in common.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wirelens.llm.ordering import with_blocks
from wirelens.llm.word_hashes import mix, shingle_hashes, word_hashes
from wirelens.sources.tables import read_table

LANES = 128
RUN = 3  # words hashed together inside a paragraph


def paragraphs_vector(text: str) -> np.ndarray:
    """Sum of the vectors of all paragraphs (lines) of ``text``."""
    total = np.zeros(LANES, np.int64)
    for part in _portions(text):
        units = [np.frombuffer(b"".join(hashlib.blake2b(p.encode("utf-8", "surrogatepass"), digest_size=8).digest()
                                        for p in part), "<u8")]
        units += [shingle_hashes(word_hashes(p.encode("utf-8", "surrogatepass")), RUN) for p in part]
        seeds = np.concatenate(units)
        bits = np.stack([mix(seeds + np.uint64(k)) for k in range(1, LANES // 64 + 1)], axis=1)
        ones = np.unpackbits(bits.view(np.uint8), axis=1).sum(axis=0, dtype=np.int64)
        total += 2 * ones - len(seeds)
    return total.astype(np.uint32)


def _portions(text: str, size: int = 1 << 20) -> Iterator[list[str]]:
    """Paragraphs in portions of about ``size`` characters, to bound the memory."""
    part, held = [], 0
    for p in text.split("\n"):
        part.append(p)
        held += len(p)
        if held > size:
            yield part
            part, held = [], 0
    if part:
        yield part


def insert(fingerprint: np.ndarray, paragraph: str) -> np.ndarray:
    """Fingerprint after adding a paragraph."""
    return fingerprint + paragraphs_vector(paragraph)


def delete(fingerprint: np.ndarray, paragraph: str) -> np.ndarray:
    """Fingerprint after removing a paragraph."""
    return fingerprint - paragraphs_vector(paragraph)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of common content, from 0 to 1; 1 for equal fingerprints."""
    x, y = a.view(np.int32).astype(np.float64), b.view(np.int32).astype(np.float64)
    size = x @ x + y @ y
    return 1.0 if size == 0 else float(min(1.0, max(0.0, 2 * (x @ y) / size)))


def _written(fingerprint: np.ndarray) -> str:
    return base64.b64encode(fingerprint.astype("<u4").tobytes()).decode()


def read_fingerprint(text: str) -> np.ndarray:
    """The fingerprint that a result column holds as text."""
    return np.frombuffer(base64.b64decode(text), "<u4")


def with_next(docs: DataFrame) -> DataFrame:
    """Deal rows so that each block also holds the row that follows its last one.

    Order is by descending ``doc_id``, closed to a ring. The rows come sorted by
    ``block``, and borrowed rows, marked by ``own`` = false, end their block.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = with_blocks(docs.select("doc_id", text.alias("text")), "doc_id", "block").select(
        (-F.col("block")).alias("block"), "doc_id", "text")
    # At most one entry per block: its highest id, and which block borrows it.
    heads = [(r[0], r[1]) for r in rows.groupBy("block").agg(F.max("doc_id")).orderBy("block").collect()]
    borrowed = {head: heads[i - 1][0] for i, (_, head) in enumerate(heads)}
    if not borrowed:
        return rows.withColumn("own", F.lit(True))
    by = F.create_map(*[F.lit(x) for h, b in borrowed.items() if h is not None for x in (h, b)] or
                      [F.lit(0).cast("long"), F.lit(None).cast("int")])
    null_by = next((b for h, b in borrowed.items() if h is None), None)
    guest = F.when(F.col("doc_id").isNull(), F.lit(null_by).cast("int")).otherwise(F.element_at(by, F.col("doc_id")))
    lent = rows.where(F.col("doc_id").isin([h for h in borrowed if h is not None]) |
                      (F.col("doc_id").isNull() if None in borrowed else F.lit(False)))
    all_rows = rows.withColumn("own", F.lit(True)).unionByName(
        lent.withColumn("block", guest).withColumn("own", F.lit(False)))
    return all_rows.repartition("block").sortWithinPartitions(
        "block", F.desc("own"), F.desc_nulls_last("doc_id"), F.desc("text"))


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fingerprint each text and its edited form, in which the next document replaces the last third."""
    previous = None
    for batch in batches:
        out = []
        for block, doc, text, own in zip(*(batch.column(c).to_pylist() for c in ("block", "doc_id", "text", "own"))):
            mark = paragraphs_vector(text)
            if previous and previous[0] == block:
                _, before, words, fingerprint = previous
                third = len(words) // 3
                edited = words[:len(words) - third] + text[:third]
                changed = paragraphs_vector(edited)
                out.append((before, len(words), hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest(),
                            _written(fingerprint), _written(changed), likeness(fingerprint, changed),
                            likeness(fingerprint, mark)))
            previous = (block, doc, text, mark) if own else None
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
        columns = zip(*out) if out else [[]] * len(kinds)
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], [
            "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how alike they look.

    In the edited copy the last third of the text gives way to the beginning of
    the next document by descending id.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return with_next(docs).mapInArrow(_compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                                      "edited_fingerprint string, near_edited double, near_next double")

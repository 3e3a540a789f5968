"""Removal of repeated passages, against a count of every 200-byte string."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np

from wirelens.llm.repeated_passages import STRETCH, ArrayFamily, remove_repeats


def direct(texts):
    """Per text: removed spans and what is left, by looking at every 200-byte string."""
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + 200] for d in data for i in range(len(d) - 199))
    out = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - 199):
            if seen[d[i:i + 200]] > 1:
                gone[i:i + 200] = b"\1" * 200
        edges = [i for i in range(len(d) + 1) if (i < len(d) and gone[i]) != (i > 0 and gone[i - 1])]
        out.append((len(d), tuple(zip(edges[::2], edges[1::2])), bytes(b for b, g in zip(d, gone) if not g)))
    return out


def check(spark, texts, partitions=3):
    docs = spark.createDataFrame([(i % 50 if i % 9 else None, t, "old") for i, t in enumerate(texts)],
                                 "doc_id long, text string, mark string").repartition(partitions)
    got = Counter((r.doc_id, r.n_bytes, tuple(map(tuple, r.spans)), bytes(r.kept)) for r in remove_repeats(docs).collect())
    assert got == Counter((i % 50 if i % 9 else None, *row) for i, row in enumerate(direct(texts)))


def test_repeats_equal_a_count_of_all_strings(spark, rows):
    rng = random.Random(8)

    def noise(n):
        return "".join(rng.choices("abcdefgh é", k=n))

    shared, line = noise(700), noise(190)
    texts = [r[1] for r in rows if len(r[1] or "") < 20_000]
    texts += [noise(rng.randint(0, 300)) + shared[rng.randint(0, 300):rng.randint(300, 700)] + noise(99) for _ in range(40)]
    texts += [noise(150) + line + noise(150) for _ in range(30)]  # just too short to count
    texts += [noise(50) + shared[:200], shared[1:200] + noise(70), shared[:199], shared[100:300], "ab" * 300, "x" * 200, "x" * 201]
    texts += [noise(400) + texts[70] * 3, noise(9000) + shared]
    check(spark, texts)
    check(spark, texts, 11)


def test_a_repeat_across_the_cut_of_a_long_text(spark):
    rng = random.Random(9)
    long, other = ("".join(rng.choices(letters, k=STRETCH)) for letters in ("abcdefgh", "ijklmnop"))
    texts = [(0, long[:-400] + other[:700] + long[:90]), (1, long[-400:] + "z" + other[:700] + "z"), (2, long[500:900])]
    got = {r.doc_id: [tuple(s) for s in r.spans] for r in remove_repeats(
        spark.createDataFrame(texts, "doc_id long, text string")).select("doc_id", "spans").collect()}
    cut = STRETCH - 400
    assert got == {0: [(500, 900), (cut, cut + 700)], 1: [(401, 1101)], 2: [(0, 400)]}


def test_texts_without_repeats_stay(spark, no_docs):
    check(spark, [None, "", "short", "short", "é" * 99 + "a", "".join(map(str, range(500)))])
    assert remove_repeats(no_docs).count() == 0


def test_array_family_remembers_the_latest_value():
    rng, family, want = np.random.default_rng(2), ArrayFamily(), {}
    for _ in range(60):
        keys = np.unique(rng.integers(0, 3000, rng.integers(0, 90), dtype=np.uint64))
        values = rng.integers(1, 5, len(keys))
        family.add(keys, values)
        want |= dict(zip(keys.tolist(), values.tolist()))
    assert family.find(np.arange(3000, dtype=np.uint64)).tolist() == [want.get(i, 0) for i in range(3000)]
    sizes = [len(k) for k, _ in family.arrays]
    assert all(a >= 2 * b for a, b in zip(sizes, sizes[1:]))

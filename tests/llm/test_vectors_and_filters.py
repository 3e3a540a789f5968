"""Vector codes and the filter audit, against direct calculations over small tables."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np

from wirelens.llm import filter_audit, vector_codes

VECTORS = "vec_id long, embedding array<float>, label int, code string"


def direct_codes(rows):
    """Codes, errors and codebooks by comparing every vector with every entry."""
    kept = [r for r in rows if r[1] is not None and all(x is not None and np.isfinite(x) for x in r[1]) and len(r[1]) == 8]
    whole = np.floor(np.array([r[1] for r in kept], np.float32).astype(float) * 1024).astype(int).reshape(-1, 4, 2)
    order = sorted(range(len(kept)), key=lambda i: (kept[i][0] is None, kept[i][0] or 0, kept[i][1]))[:256]
    books = [[tuple(map(int, whole[i, p])) for i in order] for p in range(4)]

    def nearest(part, book):
        return min(((part[0] - e[0]) ** 2 + (part[1] - e[1]) ** 2, i) for i, e in enumerate(book))

    for _ in range(4):
        for p, book in enumerate(books):
            members = defaultdict(list)
            for v in whole[:, p].tolist():
                members[nearest(v, book)[1]].append(v)
            books[p] = [tuple(sum(c) // len(members[i]) for c in zip(*members[i])) if i in members else e
                        for i, e in enumerate(book)]
    found = [[nearest(v, books[p]) for p, v in enumerate(r)] for r in whole.tolist()]
    by_label = Counter()
    for r, f in zip(kept, found):
        by_label[r[2]] += sum(d for d, _ in f)
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    return Counter((r[0], "".join(f"{i:02x}" for _, i in f), sum(d for d, _ in f), by_label[r[2]], digest)
                   for r, f in zip(kept, found))


def test_vector_codes_equal_all_comparisons(spark):
    rng = np.random.default_rng(3)
    rows = [(i, [float(np.float32(x)) for x in rng.normal(0, 0.2, 8)], int(i % 3) if i % 7 else None, "old") for i in range(700)]
    rows += [(i, [round(i % 5 * 0.25, 2)] * 8, 1, None) for i in range(700, 760)]  # ties and equal vectors
    rows += [rows[5], (6, rows[9][1], 2, None), (None, rows[11][1], None, None), (800, None, 1, None), (801, [], 1, None),
             (802, [None] * 8, 1, None), (803, [float("nan")] * 8, 1, None), (804, [float("-inf")] + [0.0] * 7, 1, None),
             (805, [0.0] * 4, 1, None)]
    got = vector_codes.compress(spark.createDataFrame(rows, VECTORS).repartition(5))
    assert Counter(map(tuple, got.collect())) == direct_codes(rows)


def test_few_or_no_vectors(spark):
    few = [(i, [float(i)] * 8, None, None) for i in (4, 2, 9)]
    got = vector_codes.compress(spark.createDataFrame(few, VECTORS)).collect()
    assert Counter(map(tuple, got)) == direct_codes(few)
    assert vector_codes.compress(spark.createDataFrame([], VECTORS)).count() == 0


def test_nearest_entries_of_a_tree():
    rng = np.random.default_rng(4)
    for size, top in ((3, 4), (16, 300), (16, 1 << 27)):  # many ties, usual vectors, very large components
        entries, queries = rng.integers(-top, top, (256, size)), rng.integers(-top, top, (500, size))
        apart = ((queries[:, None].astype(object) - entries) ** 2).sum(2)
        code, square = vector_codes.NearestEntry(entries).search(queries)
        assert (code == apart.argmin(1)).all() and (square == apart.min(1)).all()


def test_codes_stand_for_vectors_near_the_original(spark):
    rng = np.random.default_rng(5)
    rows = [(i, rng.normal(0, 0.1, 8).tolist(), 0, None) for i in range(2000)]
    kept, size = vector_codes.kept_vectors(spark.createDataFrame(rows, VECTORS))
    books = vector_codes.train_codebooks(kept, size)
    for r in vector_codes.encode(kept, books).limit(50).collect():
        gap = np.floor(np.float32(rows[r.vec_id][1]).astype(float) * 1024) / 1024 - vector_codes.decode(r.code, books)
        assert round((gap ** 2).sum() * 1024 ** 2) == r.error and abs(gap).max() < 0.2


def direct_audit(rows, labels):
    """Every order applied filter by filter."""
    docs, seen = [], set()
    for i, text, _, source, _ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        text = text or ""
        found = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(found) < 50, "B": 100 * len(set(found)) < 65 * len(found),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search("[#$%&*|]", text)),
                 "E": text in seen}
        seen.add(text)
        docs.append((source or "", {f for f in fails if fails[f]}, (i, 1) in labels["good"], (i, 1) in labels["toxic"]))
    out = {}
    for part in {d[0] for d in docs}:
        own = [d for d in docs if d[0] == part]
        shares = Counter()
        for order in permutations("ABCDE"):
            left = own
            for step, f in enumerate(order, 1):
                gone = [d for d in left if f in d[1]]
                left = [d for d in left if f not in d[1]]
                shares[f] += len(gone)
                out[part, "".join(order), step] = [
                    len(left), len(gone), sum(f in d[1] for d in own) - len(gone), sum(d[1] == {f} for d in own),
                    sum(d[2] for d in gone), sum(d[3] for d in gone)]
        for (p, order, step), row in out.items():
            if p == part:
                row.append(shares[order[step - 1]])
    return {(*k, *v) for k, v in out.items()}


def test_filter_audit_equals_every_order(spark, docs, rows, no_docs):
    texts = ["A B C " * 30, "word " * 60, "sum of $5 " + " ".join(map(str, range(60))), " ".join(map(str, range(80))), "$5 " * 9]
    more = rows + [(200 + i, t, "en", f"s{i % 2}", len(t)) for i, t in enumerate(texts + texts[:3])]
    marks = [(i, (1, 0, None)[i % 3], (0, 1, None, 0)[i % 4]) for i in range(0, 210, 2)] + [(None, 1, 1)]
    labels = spark.createDataFrame(marks, "doc_id long, quality int, toxic int")
    known = {"good": {(i, q) for i, q, _ in marks if i is not None}, "toxic": {(i, t) for i, _, t in marks if i is not None}}
    got = filter_audit.audit(spark.createDataFrame(more, docs.schema).repartition(4), labels).collect()
    assert len(got) == len(set(got)) and set(map(tuple, got)) == direct_audit(more, known)
    assert filter_audit.audit(no_docs, labels).count() == 0

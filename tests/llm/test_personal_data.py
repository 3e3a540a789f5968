"""Personal data against a plain search, text by text."""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import functions as F

from wirelens.llm import personal_data


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def digits(match):
    return re.sub("[^0-9]", "", match)


PLAIN = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m.split("."))),
    ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m))),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15),
]


def plain_spans(text):
    spans = [(m.start(), rank, kind, m.end()) for rank, (kind, pattern, valid) in enumerate(PLAIN)
             for m in re.finditer(pattern, text or "") if valid(m[0])]
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]


def test_every_document_equals_a_plain_search(spark, tmp_path, rows):
    # All addresses and numbers here are made up for the test.
    made_up = ["a@b.cd c@d.e.f@g.hi 1.2.3.4.5 256.1.1.1 001.2.3.4", "é +1 (555) 010-9999 4111 1111 1111 1111, 4111-1111-1111-1112",
               "x" * 3000 + " card 4111111111111111 " + "y@z.aa " * 50, "+49 30 1234567\n+1 2", "@", "", None]
    texts = dict(enumerate([r[1] for r in rows] + made_up))
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = personal_data.personal_data(spark, str(tmp_path)).collect()
    assert len(got) == len(texts)
    for r in got:
        want = plain_spans(texts[r.doc_id])
        assert [r[f"n_{kind}"] for kind, _, _ in PLAIN] == [sum(s[0] == kind for s in want) for kind, _, _ in PLAIN]
        joined = ",".join(f"{kind}:{start}:{end}" for kind, start, end in want)
        assert r.base_sha256 == hashlib.sha256(joined.encode()).hexdigest()
        certain = [s for s in r.spans.split(",") if s.startswith(("email:", "ip:", "card:", "phone:"))]
        assert ",".join(certain) == joined


def test_thousands_of_matches_in_one_text(spark):
    n = 20_000  # a fold that copied its result at each match would take a minute
    text = " ".join(f"é user{i}@example.com" for i in range(n))
    found = personal_data.find(spark.createDataFrame([(text,)], "text string"))
    assert personal_data.redact(found).first()[0] == " ".join(["é <email>"] * n)
    last = found.select(F.element_at("spans", -1)).first()[0]
    assert text[last.start:last.end] == f"user{n - 1}@example.com"

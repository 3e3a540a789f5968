"""Operators on whole documents, against direct calculations over small tables."""

from __future__ import annotations

import re
import time
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from wirelens.llm import (components, fingerprints, html_text, licences, near_duplicates, personal_data, quality_rules,
                          sharding)

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_equal_all_pairs(docs, rows):
    sets = [shingles(r[1]) for r in rows]
    label = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                old, new = label[i], label[j]
                label = [new if x == old else x for x in label]
    least = {x: min((rows[i][0] for i in range(len(rows)) if label[i] == x and rows[i][0] is not None), default=None)
             for x in label}
    want = Counter((r[0], len(s), least[x] if s else r[0]) for r, s, x in zip(rows, sets, label))
    got = near_duplicates.similar_components(docs.withColumn("node", F.lit(1)))
    assert Counter(map(tuple, got.collect())) == want


def edited_copies(spark, n, seed=6):
    """``n`` copies of one text, each with its own edits; many pairs lie just above or below the limit."""
    rng = np.random.default_rng(seed)
    base = [f"w{i}" for i in range(240)]
    texts = []
    for i in range(n):
        words = list(base)
        for j in rng.choice(240, rng.integers(2, 9), replace=False):
            words[j] = f"x{i}_{j}"
        texts.append((i, " ".join(words)))
    return texts, spark.createDataFrame(texts, "doc_id long, text string")


def test_near_duplicates_close_to_the_limit_equal_all_pairs(spark):
    texts, docs = edited_copies(spark, 150)
    sets = [shingles(t) for _, t in texts]
    label = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if label[i] != label[j] and 100 * len(a & b) >= 75 * len(a | b):
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    assert len(set(label)) > 20
    assert {r.doc_id: r.component_id for r in near_duplicates.similar_components(docs).collect()} == dict(enumerate(label))


def test_near_duplicates_broadcast_nothing_but_ids(docs, monkeypatch):
    sent = []
    monkeypatch.setattr(near_duplicates, "small", lambda rows: sent.append(rows.columns) or rows)
    near_duplicates.similar_components(docs).count()
    assert sent == [["doc_id"]]


def test_near_duplicates_of_nothing(no_docs):
    assert near_duplicates.similar_components(no_docs).count() == 0


def test_quality_measures(docs, rows):
    def direct(text):
        words = WORD.findall(text or "")
        windows = defaultdict(list)
        for i in range(len(words) - 7):
            windows[tuple(words[i:i + 8])].append(i)
        again = {j for at in windows.values() if len(at) > 1 for i in at for j in range(i, i + 8)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""),
                len(lines) - len(set(lines)), len(again))

    got = quality_rules.measure(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect()
    assert Counter(map(tuple, got)) == Counter((r[0], *direct(r[1])) for r in rows)


def test_cutoffs_keep_their_promise_on_unseen_documents(spark):
    good = spark.range(8000).selectExpr("id as doc_id", "'en' as lang", "100L as n_words", "500L as word_chars",
                                        "if(id % 999 = 0, 60L, 0L) as n_symbols", "10L as n_lines",
                                        "0L as n_dup_lines", "0L as n_repeat_words", "1 as quality")
    bad = good.selectExpr("doc_id + 8000 as doc_id", "lang", "n_words", "word_chars", "40L as n_symbols", "n_lines",
                          "n_dup_lines", "n_repeat_words", "0 as quality")
    measured = good.unionByName(bad)
    cutoffs = quality_rules.calibrate(measured.drop("quality"), measured.where("doc_id % 2 = 0").select("doc_id", "quality"))
    judged = quality_rules.apply_rules(measured, cutoffs).where("doc_id % 2 = 1")
    shares = dict(judged.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect())
    assert shares[1] >= 0.95 and shares[0] == 0.0
    few = quality_rules.calibrate(measured.drop("quality"), measured.where("doc_id % 400 = 0").select("doc_id", "quality"))
    assert few.count() == 0  # too few labels certify nothing


def test_strata_with_few_labels_use_pooled_cutoffs(spark):
    # 8 languages with 40 good and 10 bad labels each; good texts of the last one have very long words.
    rows = [(100 * k + i, f"l{k}", 100, 5000 if k == 7 else 500, 0 if i < 40 else 90, 10, 0, 0, int(i < 40))
            for k in range(8) for i in range(50)]
    rows += [(100 * k + 90, f"l{k}", 100, 3000, 0, 10, 0, 0, 0) for k in range(7)]
    rows += [(9000, "new", 100, 500, 90, 10, 0, 0, None), (9001, None, 100, 500, 0, 10, 0, 0, None)]
    measured = spark.createDataFrame(rows, "doc_id long, lang string, n_words long, word_chars long, n_symbols long, "
                                           "n_lines long, n_dup_lines long, n_repeat_words long, quality int")
    cutoffs = quality_rules.calibrate(measured.drop("quality"), measured.select("doc_id", "quality"))
    kept = {r.doc_id: r.kept for r in quality_rules.apply_rules(measured, cutoffs).collect()}
    assert all(kept[r[0]] for r in rows if r[-1] == 1)
    assert not any(kept[r[0]] for r in rows if r[4] == 90)
    assert kept[9001]


def test_binomial_tail(spark):
    from math import comb

    got = spark.range(1).select(quality_rules._at_most(F.lit(3).cast("long"), F.lit(50).cast("long"), 0.1)).first()[0]
    assert abs(got - sum(comb(50, i) * 0.1**i * 0.9**(50 - i) for i in range(4))) < 1e-12


def test_personal_data(spark):
    # Addresses and numbers are made up for the test.
    cases = {
        "mail a@b.cd_x@e.fg": ["email", "email"], "1.2.3.4.5.6.7.8": ["ip", "ip"], "999.1.1.1": [],
        "é card 4799134681044206": ["card"], "4799134681044207": [], "+1 (319) 555-5132": ["phone"],
        "call 319-555-5132": ["local_phone"], "part 319-555-5132": [], "iban GB82 WEST 1234 5698 7654 32": ["iban"],
        "9" * 30_000: [], "a" * 30_000 + "@": [], "": []}
    rows = [(t, "old") for t in cases] + [(None, "old")]
    found = {r[0]: [s.kind for s in r[1]] for r in personal_data.find(
        spark.createDataFrame(rows, "text string, spans string")).collect()}
    assert found == cases | {None: []}
    masked = personal_data.redact(personal_data.find(spark.createDataFrame([("é a@b.cd, 1.2.3.4.",)], "text string")))
    assert masked.first()[0] == "é <email>, <ip>."


def test_account_numbers_end_where_their_country_says(spark):
    # Published example numbers, followed by made-up text.
    numbers = {"DE89 3704 0044 0532 0130 00": " BIC COBADEFFXXX", "GB82 WEST 1234 5698 7654 32": " EUR 500",
               "NO9386011117947": " 12", "FR1420041010050500013M02606": " GB82 WEST 1234 5698 7654 32"}
    texts = [(n + rest,) for n, rest in numbers.items()] + [("DE89 3704 0044 0532 0130 01 BIC",)]
    found = {r.text: [r.text[s.start:s.end] for s in r.spans if s.kind == "iban"]
             for r in personal_data.find(spark.createDataFrame(texts, "text string")).collect()}
    want = {n + rest: [n] for n, rest in numbers.items()} | {texts[-1][0]: []}
    want[texts[3][0]].append("GB82 WEST 1234 5698 7654 32")
    assert found == want


def test_shards_hold_every_row_once(docs, rows, no_docs):
    placed = sharding.shuffle_into_shards(docs.select("doc_id", "text"), "doc_id", shards=4, seed=3).collect()
    slots = defaultdict(list)
    for r in placed:
        slots[r.shard].append(r.slot)
    assert len(placed) == len(rows)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    again = sharding.shuffle_into_shards(docs.select("doc_id", "text").repartition(7), "doc_id", 4, 3).collect()
    assert Counter(map(tuple, again)) == Counter(map(tuple, placed))
    assert sharding.shuffle_into_shards(no_docs, "doc_id").count() == 0


def test_permutation_and_its_inverse():
    for n in (1, 2, 3, 1000, 4097):
        at = sharding.permute(np.arange(n), n, 7)
        assert sorted(at) == list(range(n))
        assert (sharding.permute(at, n, 7, back=True) == np.arange(n)).all()


def test_fingerprints_add_up_over_paragraphs():
    vector = fingerprints.paragraphs_vector
    a, b, c = "first paragraph of all", "second one here", "third and last"
    assert (vector(f"{a}\n{b}\n{c}") == vector(f"{c}\n{a}\n{b}")).all()
    assert (fingerprints.insert(vector(f"{a}\n{b}"), c) == vector(f"{a}\n{b}\n{c}")).all()
    assert (fingerprints.delete(vector(f"{a}\n{b}"), b) == vector(a)).all()
    assert fingerprints.likeness(vector(a), vector(a)) == 1.0
    assert (vector(f"{a}\n{b}") != vector(f"{a} {b}")).any()


def test_fingerprints_of_very_repetitive_texts_stay_alike():
    long, edited = (fingerprints.paragraphs_vector("word " * n) for n in (40_000, 26_666))
    assert fingerprints.likeness(long, edited) > 0.9


def test_next_document_closes_a_ring(spark, no_docs):
    docs = spark.range(100).selectExpr("id * 3 as doc_id", "concat('t', id) as text")
    seen = {}
    for rows in docs.transform(fingerprints.with_next).groupBy("block").agg(
            F.collect_list(F.struct("own", "doc_id"))).collect():
        ids = [r.doc_id for r in sorted(rows[1], key=lambda r: (not r.own, -r.doc_id))]
        seen |= dict(zip(ids, ids[1:]))
    assert seen == {i * 3: (i - 1) % 100 * 3 for i in range(100)}
    assert fingerprints.with_next(no_docs).count() == 0


def test_licence_notices(spark):
    texts = [(1, "é intro. Released under the MIT License. end"), (2, None), (3, ""), (4, "the license of the MIT"),
             (5, "This work is now licensed under the GNU General Public License, version 3.")]
    got = licences.scan_licences(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.licence, r.matched_words) for r in got} == {(1, "MIT", 5), (5, "GPL-3.0", 12)}
    assert texts[0][1][got[0].start_char:got[0].end_char] == "Released under the MIT License"


def test_pages_hide_only_what_browsers_hide():
    shown = ['<div class="flex hidden md:block">x</div>', '<a title="The hidden cost of debt">x</a>',
             '<p data-style="display:none">x</p>', '<p style="display:none; display:block">x</p>',
             "<svg><title>no</title><defs><text>no</text></defs><text>x</text></svg>", "<math><mi>x</mi></math>"]
    assert [html_text.render(p) for p in shown] == ["x"] * len(shown)
    gone = ["<p hidden>x</p>", "<p class=a HIDDEN=''>x</p>", "<p style='color:red;Display : none !important'>x</p>",
            '<p style="visibility:hidden">x</p>', "<p style=display:none>x</p>"]
    assert [html_text.render(p) for p in gone] == [""] * len(gone)
    assert html_text.render("a <math><mfrac><mn>1</mn> <mn>2</mn></mfrac><msup><mi>x</mi><mn>3</mn></msup></math> b") == "a 1/2x^3 b"
    assert html_text.render('<ol data-start="7" start="3"><li>x</ol>') == "3. x"


def test_licences_and_their_versions_are_told_apart():
    index = licences.TemplateIndex(licences.notices(), licences.full_texts())
    names = {"Licensed under CC BY 4.0.": ["CC-BY-4.0"], "Licensed under CC BY-NC 4.0.": ["CC-BY-NC-4.0"],
             "Licensed under CC BY-SA 3.0.": ["CC-BY-SA-3.0"], "Licensed under CC BY-NC-ND 4.0.": ["CC-BY-NC-ND-4.0"],
             "This work is licensed under the GNU General Public License, version 2.": ["GPL-2.0"],
             "This work is licensed under the GNU Lesser General Public License, version 2.1.": ["LGPL-2.1"],
             "Released under the GNU Affero General Public License v3": ["AGPL-3.0"],
             "Licensed under the Mozilla Public License, version 2.0": ["MPL-2.0"], "Released under the ISC License": ["ISC"],
             "Licensed under the MIT License or the Apache License, Version 2.0": ["Apache-2.0", "MIT"],
             "Licensed under the Example License, version 9": []}
    assert {t: [m[0] for m in index.scan(t)] for t in names} == names
    for name, text in licences.full_texts().items():
        found = index.scan(f"Some words before. {text} And after. {text}")
        assert [m[0] for m in found] == [name, name] and min(m[1] for m in found) > 0.95, (name, found)


def test_broken_pages_keep_their_visible_text():
    assert html_text.render("<p class=it's>Hello</p><p>that's all</p><p>end</p>") == "Hello\n\nthat's all\n\nend"
    table = "<table><tr><td>a<td>b</div><td>c<tr><td>w</p></span><td>x<td>y</table>"
    assert html_text.render("<div>" + table + "</div>") == "a  b  c\nw  x  y"
    hidden = "<canvas>no</canvas><video>no</video><dialog>no</dialog><dialog open>yes</dialog><!-- no > no"
    assert html_text.render(hidden) == "yes"
    start = time.process_time()
    assert html_text.render("x" + "<a " * 100_000).startswith("x")
    assert html_text.render("<span><p>x" * 50_000).count("x") == 50_000
    assert time.process_time() - start < 5


def test_components_stop_as_soon_as_each_is_a_star(spark, monkeypatch):
    steps, step = [], components._towards_least
    monkeypatch.setattr(components, "_towards_least", lambda *given: steps.append(1) or step(*given))

    def found(links):
        return {r.node: r.component for r in components.components(spark.createDataFrame(links, "a long, b long")).collect()}

    assert found([(1, 2), (3, 1), (5, 4), (6, 6)]) == {1: 1, 2: 1, 3: 1, 4: 4, 5: 4} and not steps
    assert found([(k, k + 1) for k in range(20)]) == dict.fromkeys(range(21), 0) and steps


def test_bitmaps_grow_with_the_sets():
    assert [near_duplicates._width(n * 10, 10) for n in (0, 10, 47, 500, 100_000)] == [1, 1, 2, 32, 32]

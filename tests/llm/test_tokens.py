"""Token ids, their storage and packing: exact round trips over small tables."""

from __future__ import annotations

import functools
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wirelens.llm import grammar_ids, html_text, packing, unigram
from wirelens.llm.token_ids import END_ID, encoder, tokenizer_path
from wirelens.session import job_folder


@functools.cache
def tokenizer(path):
    return Tokenizer.from_file(path)


def whole(path, text):
    return [*tokenizer(path).encode(text or "", add_special_tokens=False).ids, END_ID]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_joined_words_equal_whole_texts(rows, name):
    path = tokenizer_path(name)
    extra = ["  a  b", "a \n b", "\t x", " ", "x\n", "don't ", "<|endoftext|> a", "1 2  3\n\n 4", "a.\nb c.\n", "É.Ñ ß",
             "a \nb", "# #\n# (a) \n#", "a.²b ªb. x×y ÷."]
    for text in extra + [r[1] or "" for r in rows]:
        assert np.frombuffer(encoder(path).encode(text), "<u4").tolist() == whole(path, text)[:-1]


def test_files_give_back_every_id(spark, docs, rows):
    path, tokenizer = job_folder(spark, "test_ids"), tokenizer_path("word_bpe_49k.json")
    grammar_ids.write_ids(docs, tokenizer, path)
    got = sorted(grammar_ids.read_ids(spark, path).collect(), key=lambda r: r.start)
    assert sorted(np.frombuffer(r.ids, "<u4").tolist() for r in got) == sorted(whole(tokenizer, r[1]) for r in rows)
    assert [r.start for r in got] == [0, *np.cumsum([r.n_tokens for r in got])[:-1]]
    ids = [r.doc_id for r in got if r.doc_id is not None]
    assert ids == sorted(ids)


def test_grammar_shortens_and_reads_ranges():
    rng = np.random.default_rng(1)
    ids = np.concatenate([rng.integers(0, 50, 5000), np.full(3000, 7), np.tile([1, 2, 3, 4], 2000)])
    ends = np.array([0, 10, 10, 4000, 9000, len(ids)])
    rules, seq, new_ends = grammar_ids.build_grammar(ids, ends, 50)
    assert len(seq) < len(ids) / 2 and (grammar_ids.expand(seq, rules, 50) == ids).all()
    for a, b, x, y in zip(ends, ends[1:], new_ends, new_ends[1:]):
        assert (grammar_ids.expand(seq[x:y], rules, 50) == ids[a:b]).all()
    lengths = grammar_ids.symbol_lengths(rules, 50)
    assert (grammar_ids.read_range(seq, rules, lengths, 50, 4990, 5300) == ids[4990:5300]).all()


@pytest.mark.parametrize("room", [1000, 1 << 20])  # symbols of 16 and of 32 bits
def test_symbols_are_looked_up_instead_of_expanded_in_turns(room):
    rng = np.random.default_rng(2)
    ids = np.concatenate([np.zeros(300), rng.integers(0, 9, 20000), np.full(3001, 8)]).astype("<u2")
    rules, seq, ends = grammar_ids.build_grammar(ids, np.array([0, 7, len(ids)]), 9, room)
    speller = grammar_ids.Speller(rules, grammar_ids.symbol_lengths(rules, 9), 9)
    assert len(rules) and speller.spell(seq).tolist() == ids.tolist()
    assert speller.spell(seq[:ends[1]]).tolist() == [0] * 7 and not len(speller.spell(seq[:0]))


def test_cutting_many_documents_takes_little_memory():
    n, ids = 5000, np.ones(1000, "<u2").tobytes()
    batch = pa.RecordBatch.from_pydict({"doc_id": range(n), "at": range(0, 1000 * n, 1000), "ids": [ids] * n})
    tracemalloc.start()
    length = sum(sum(b.column("length").to_pylist()) for b in packing._cut([batch], "<u2", 2048))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert length == 1000 * n and peak < 5e6


def test_packing_places_each_id_once(spark, docs, rows):
    tokenizer = tokenizer_path("byte_bpe_50k.json")
    pieces = packing.pack(spark, docs, tokenizer, sequence=64).collect()
    pieces.sort(key=lambda p: (p.sequence_id, p.offset))
    places = [p.sequence_id * 64 + p.offset for p in pieces]
    assert places == [0, *np.cumsum([p.length for p in pieces])[:-1]]
    assert all(p.offset + p.length <= 64 for p in pieces)
    texts, held = [], []
    for p in pieces:  # a document's pieces follow each other
        held += np.frombuffer(p.ids, "<u4").tolist()
        if p.start + p.length == p.doc_tokens:
            texts.append(held)
            held = []
    assert sorted(texts) == sorted(whole(tokenizer, r[1]) for r in rows)


def test_windows_keep_the_mixture(spark):
    lengths = spark.range(6000).selectExpr("id as row", "id as doc_id", "if(id % 3 = 0, 'a', 'b') as source",
                                           "10 + id % 7 as n_tokens")
    sums = packing.schedule(lengths, window=2000).groupBy("window").pivot("source").agg(F.sum("n_tokens")).collect()
    shares = [r.a / (r.a + r.b) for r in sums[:] if r.a and r.b and r.a + r.b > 1500]
    assert len(shares) > 20 and all(abs(s - 1 / 3) < 0.03 for s in shares)


def test_pieces_match_the_best_segmentation(spark, docs, rows):
    import sentencepiece
    from sentencepiece import sentencepiece_model_pb2

    path = tokenizer_path("piece_bpe_32k.model")
    model = unigram.PieceModel.load(path)
    score = dict(zip(model.ids.tolist(), model.scores.tolist()))
    other = sentencepiece_model_pb2.ModelProto()
    with open(path, "rb") as f:
        other.ParseFromString(f.read())
    other.trainer_spec.model_type = 1  # unigram
    for i, piece in enumerate(other.pieces):
        piece.score = score.get(i, 0.0)
    judge = sentencepiece.SentencePieceProcessor(model_proto=other.SerializeToString())
    total = lambda ids: sum(score.get(int(i), 0.0) for i in ids)
    for r in unigram.encode_pieces(docs, path).collect():
        ids = np.frombuffer(r.ids, "<u4")
        assert abs(total(ids) - total(judge.encode(r.decoded))) < 1e-2
    want = sorted(r[1] or "" for r in rows)
    assert sorted(r.decoded for r in unigram.encode_pieces(docs, path).collect()) == want


def test_page_layout():
    page = """<html><head><title>no</title></head><body><p>One &amp; two<p>Three<br>four <b>bold</b>!
      <ul><li>a<li>b<ol start=3><li>c</ol></ul><table><tr><th>Name<th>N<tr><td>Al<td>100</table>
      <div hidden>no</div><span style="display:none">no</span><script>if(a<b)"</p>"</script><pre>x
  y</pre>end"""
    assert html_text.render(page) == ("One & two\n\nThree\nfour bold!\n\n- a\n- b\n  3. c\n\nName  N\nAl    100\n\n"
                                      "x\n  y\n\nend")
    assert html_text.render("") == "" and html_text.render("<div>" * 5000 + "deep") == "deep"


def test_very_long_words_encode_like_short_ones_in_little_memory():
    model = unigram.PieceModel.load(tokenizer_path("piece_bpe_32k.model"))
    for word in ("übermorgen日本語\U0001F600\x00xyz", "a", "", "aaaaaaaaab" * 30):
        assert model.encode_long(word).tolist() == model.encode_words([word])[0].tolist()
    text = "日本語のテキスト" * 25_000 + " " + " ".join(map(str, range(4000)))
    tracemalloc.start()
    ids = unigram.PieceEncoder(model).encode([text])[0]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert model.decode(ids) == text and peak < 300_000_000

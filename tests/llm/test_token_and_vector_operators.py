"""Tokenising, packing, language identification and nearest neighbours on small rows."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import numpy as np
import tiktoken
import tokenizers
from pyspark.sql import functions as F

from corpus_pipeline import keep_known_languages
from ledgerlens.llm.byte_bpe import SPLIT_PATTERN, decode_ids, encode_texts, read_ranks
from ledgerlens.llm.language_id import identify_language, train_language_model
from ledgerlens.llm.nearest_neighbours import nearest_neighbours
from ledgerlens.llm.packing import pack_documents, plan_sequences

FOLDER = os.environ.get("TOKENIZER_DIR", "")
TEXTS = [None, "", " ", "I'll pay 25,000€\n\n  to Zoë's\tteam", "日本語 और हिन्दी 🙂", "a" * 5000, "word " * 3000, "<|endoftext|>"]


def frame(spark):
    return spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")


def test_ids_match_the_vocabulary_and_decode_to_the_text(spark):
    pieces = read_ranks(f"{FOLDER}/byte_bpe_multi_50k.tiktoken")
    other = tiktoken.Encoding("plain", pat_str=SPLIT_PATTERN, special_tokens={},
                              mergeable_ranks={p: i for i, p in enumerate(pieces)})
    for r in decode_ids(encode_texts(frame(spark), pieces), pieces).collect():
        assert np.frombuffer(r.ids, "<u4").tolist() == other.encode_ordinary(r.text or "")
        assert bytes(r.decoded).decode() == (r.text or "")


def test_packed_pieces_rebuild_every_document(spark):
    tokenizer = tokenizers.Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    tokenizer.encode_special_tokens = True
    pieces, sequences = defaultdict(list), defaultdict(list)
    # The extra column has a name that the operator might use itself.
    for r in pack_documents(frame(spark).withColumn("size", F.lit("x"))).collect():
        pieces[r.doc_id].append((r.piece, r.start, r.length, bytes(r.ids)))
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(TEXTS):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        own = sorted(pieces[i])
        assert np.frombuffer(b"".join(p[3] for p in own), "<u4").tolist() == ids
        assert [p[1] for p in own] == [sum(q[2] for q in own[:k]) for k in range(len(own))]
        assert all(p[2] == 1024 for p in own[1:])
    for held in sequences.values():
        held.sort()
        assert [o for o, _ in held] == [sum(n for _, n in held[:k]) for k in range(len(held))] and sum(held[-1]) <= 1024


def test_packing_plan_places_every_piece_and_wastes_little():
    rng = random.Random(1)
    counts = Counter(min(1024, int(rng.lognormvariate(5.5, 1)) + 1) for _ in range(20_000))
    placed, filled = Counter(), defaultdict(list)
    for length, first, n, sequence, offset in plan_sequences(counts, 1024):
        assert placed[length] == first
        placed[length] += n
        for k in range(n):
            filled[sequence + k].append((offset, length))
    assert placed == counts
    for held in filled.values():
        held.sort()
        assert all(a + n == b for (a, n), (b, _) in zip(held, held[1:])) and sum(held[-1]) <= 1024
    assert len(filled) <= 1.02 * sum(k * v for k, v in counts.items()) / 1024 + 1
    assert plan_sequences({}, 1024) == []


def test_languages_are_told_apart_and_mixed_text_is_split(spark):
    rng = random.Random(2)
    english = "the water and that other thing which they should have with these when through".split()
    german = "der und nicht eine Straße werden zwischen möchte schön über auch durch welche".split()
    text = lambda words, n=60: " ".join(rng.choice(words) for _ in range(n))
    rows = [(text(w), lang) for w, lang in ((english, "en"), (german, "de")) for _ in range(50)] + [(None, "en"), ("x", None)]
    model = train_language_model(spark.createDataFrame(rows, "text string, lang string"))
    asked = [(text(english), "en"), (text(german), "de"), (None, "und"), ("123 !?", "und"), ("", "und")]
    got = identify_language(spark.createDataFrame(asked, "text string, lang string"), model).collect()
    assert [r.lang_pred for r in got] == [r.lang for r in got]
    mixed = spark.createDataFrame([(text(english, 80) + " " + text(german),)], "text string")
    row = identify_language(mixed, model).first()
    assert row.lang_pred == "en" and [s.lang for s in row.lang_spans] == ["en", "de"]


def test_numbers_that_are_no_letters_have_no_language(spark):
    labelled = spark.createDataFrame([("en", "the cat and the dog"), ("de", "der Hund und die Katze")], "lang string, text string")
    texts = spark.createDataFrame([("½ ² Ⅷ",), ("12 _",), ("",), (None,)], "text string")
    found = identify_language(texts, train_language_model(labelled)).collect()
    assert [(r.lang_pred, r.lang_score, r.lang_spans) for r in found] == [("und", 0.0, [])] * 4


def test_mixed_and_unlabelled_texts_stay_in_the_corpus(spark):
    rng = random.Random(4)
    # Made-up texts of common words.
    words = {"en": "the water and that other thing which they should have with these".split(),
             "de": "der und nicht eine Straße werden zwischen möchte schön über durch".split(),
             "fr": "les une dans être avec où très même leur français pourquoi beaucoup".split()}
    text = lambda lang, n: " ".join(rng.choice(words[lang]) for _ in range(n))
    rows = [(i, text(lang, 60), lang) for i, lang in enumerate([*words] * 40)]
    rows += [(500, f"{text('en', 80)} {text('de', 50)} {text('fr', 60)}", None), (501, "12 + 3 = 15", None), (502, None, "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    mixed = identify_language(docs.where("doc_id = 500"), train_language_model(docs)).first()
    assert mixed.lang_score < 0.5 and len(mixed.lang_spans) == 3
    for given in (docs, docs.withColumn("lang", F.lit(None).cast("string"))):
        kept = {r.doc_id for r in keep_known_languages(spark, given, "").collect()}
        assert kept == {*range(120), 500}


def test_most_true_neighbours_are_found(spark):
    rng = np.random.default_rng(3)
    points = rng.standard_normal((3000, 16))
    points /= np.linalg.norm(points, axis=1)[:, None]
    points[100:160] = points[0]
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [
        (5000, None), (5020, [0.0] * 16), (5040, [float("nan")] * 16), (5060, [None] * 16), (5080, [])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = defaultdict(list)
    for r in nearest_neighbours(table, "vec_id % 20 = 0", k=10).orderBy("query_id", "rank").collect():
        got[r.query_id].append(r.vec_id)
    scores, right = np.round(points @ points.T, 9), 0
    for q in range(0, 3000, 20):
        order = [i for i in np.lexsort((np.arange(3000), -scores[q])).tolist() if i != q][:10]
        right += len(set(order) & set(got[q]))
    assert len(got) == 150 and right >= 0.9 * 1500
    assert got[0] == list(range(100, 110))
    assert nearest_neighbours(table.limit(0), "vec_id % 20 = 0").count() == 0


def test_one_huge_vector_hides_no_other_neighbours(spark):
    rng = np.random.default_rng(6)
    # Made-up unit vectors, and one a hundred million times as long.
    points = rng.standard_normal((3000, 16))
    points /= np.linalg.norm(points, axis=1)[:, None]
    points[7] *= 1e8
    table = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<double>")
    got = defaultdict(set)
    for r in nearest_neighbours(table, "vec_id % 20 = 0", k=10).collect():
        got[r.query_id].add(r.vec_id)
    scores, right = points @ points.T, 0
    for q in range(0, 3000, 20):
        right += len(set([i for i in np.argsort(-scores[q]).tolist() if i != q][:10]) & got[q])
    assert right >= 0.9 * 1500

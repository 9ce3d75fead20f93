"""The quality model, the language model and the vector search on small tables."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from fxlake.llm import language_model, neighbours, quality
from fxlake.llm.word_hashes import hash_joined
from fxlake.llm.additive_model import AdditiveModel


def test_additive_model_learns_a_pair():
    draw = np.random.default_rng(1)
    rows = draw.random((4000, 3))
    labels = ((rows[:, 0] > 0.5) ^ (rows[:, 1] > 0.5)).astype(int)
    model = AdditiveModel().fit(rows[:3000], labels[:3000])
    assert ((model.score(rows[3000:]) > 0.5) == labels[3000:]).mean() > 0.9
    assert (AdditiveModel().fit(rows[:0], labels[:0]).score(rows[:5]) == 0.5).all()


def test_quality_on_held_out_rows(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    docs, labels = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("documents", "labels"))
    scored = quality.score_quality(docs, labels).join(labels, "doc_id").filter("held_out").collect()
    assert np.mean([r.predicted == r.quality for r in scored]) > 0.9
    kept = {r.doc_id for r in quality.accepted(docs, labels).select("doc_id").collect()}
    assert kept == {r.doc_id for r in quality.score_quality(docs, labels).filter("predicted = 1").collect()}


def test_quality_of_odd_texts(spark):
    docs = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (None, "a b", "x"), (1, "a" * 100_000, "x")],
                                 "doc_id long, text string, score string")
    labels = spark.createDataFrame([(1, None), (9, 1)], "doc_id long, quality int")
    assert [0 <= r.score <= 1 for r in quality.score_quality(docs, labels).collect()] == [True] * 4
    assert quality.score_quality(docs.limit(0), labels).count() == 0


# Made-up sentences; odd rows hold no text, only spaces, or words that training never sees.
SENTENCES = ["The cat sat on the mat", "the dog sat on the log", "A cat and a dog", None, "", "  ", "zyx wvu", "THE the\tThe"]


def test_language_model_counts(spark):
    texts = [random.Random(i).choice(SENTENCES) for i in range(80)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r for r in language_model.score_texts(docs).collect()}
    held = {i for i in rows if zlib.crc32(str(i).encode()) % 7 == 2}
    words = {i: (t or "").lower().split() + [None] for i, t in enumerate(texts)}
    seen = Counter(w for i in words if i not in held for w in words[i])
    total = sum(seen.values())
    for i, row in rows.items():
        assert (row.held_out, row.n_tokens, row.train_tokens) == (i in held, len(words[i]), total)
        assert row.n_known == sum(seen[w] > 0 for w in words[i])
        assert row.base_score == pytest.approx(sum(math.log10((seen[w] + 1) / (total + len(seen) + 1)) for w in words[i]))
        assert row.score < 0
    assert sum(rows[i].score for i in held) > sum(rows[i].base_score for i in held)
    assert language_model.score_texts(docs.limit(0)).count() == 0


def test_phrases_of_rare_words_are_learnt(spark):
    """Made-up phrases, all equally rare and of 1,800 words together: each scores higher than with its words turned round."""
    learnt, held = ([i for i in range(9000) if (zlib.crc32(str(i).encode()) % 7 == 2) == aside] for aside in (False, True))
    phrases = [[f"w{i}{c}" for c in "abc"] for i in range(600)]
    rows = [(learnt[4 * i + k], " ".join(p)) for i, p in enumerate(phrases) for k in range(4)]
    rows += [(held[2 * i + k], " ".join(p[::1 - 2 * k])) for i, p in enumerate(phrases) for k in range(2)]
    found = {r.doc_id: r.score for r in language_model.score_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(found[held[2 * i]] > found[held[2 * i + 1]] + 1 for i in range(600))


def test_pairs_seen_once_are_left_out_unless_asked_for(spark):
    learnt, held = ([i for i in range(99) if (zlib.crc32(str(i).encode()) % 7 == 2) == aside] for aside in (False, True))
    rows = [(learnt[0], "a b c d e"), (learnt[1], "A b"), (learnt[2], None), (held[0], "c d d e"), (held[1], "x a")]
    keys = {word: hash_joined([word])[0][0] for word in (b"a", b"b", b"c", b"d", b"e", b"\xff")}
    # Only d and e are rare.
    common = np.append(np.sort([keys[word] for word in (b"a", b"b", b"c", b"\xff")]), language_model.NO_KEY)
    found = language_model.word_pairs(spark.createDataFrame(rows, "doc_id long, text string"), common, 5 << 20).collect()
    names = {int(key.view(np.int64)): word.decode("latin-1") for word, key in keys.items()}
    # Of the pairs seen once, texts held out have c d and e with the end, and d e has two rare words.
    assert sorted((names[r.before], names[r.after], r.seen) for r in found) == [
        ("a", "b", 2), ("c", "d", 1), ("d", "e", 1), ("e", "\xff", 1), ("\xff", "a", 2)]


def test_scores_do_not_depend_on_what_every_task_holds(spark, monkeypatch):
    draw = random.Random(4)
    words = [f"w{i}" for i in range(60)]
    rows = [(i, " ".join(draw.choices(words, range(1, 61), k=draw.randrange(30)))) for i in range(120)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    whole = {r.doc_id: r.score for r in language_model.score_texts(docs).collect()}
    monkeypatch.setattr(language_model.frequent, "__defaults__", (20,))
    monkeypatch.setattr(language_model, "FREQUENT_PAIRS", 30)
    monkeypatch.setattr(language_model, "HOT_WORDS", 5)
    assert {r.doc_id: r.score for r in language_model.score_texts(docs).collect()} == pytest.approx(whole, rel=1e-6)


def test_nearest_equal_brute_force(spark):
    draw = np.random.default_rng(2)
    vectors = [(int(i), [float(x) for x in draw.integers(-3, 4, 8)]) for i in range(900)]
    vectors += [(900, None), (1000, [0.0] * 8), (1100, [float("nan")] * 8), (1200, [1.0, None] * 4), (1300, [1.0] * 8)]
    df = spark.createDataFrame([(i, v, "clash") for i, v in vectors], "vec_id long, vector array<double>, score string")
    sound = {i: np.array(v) for i, v in vectors if i < 900 or i == 1300 if v is not None and any(v)}
    found = neighbours.nearest(df, df.vec_id % 100 == 0, 10).collect()
    for query in (q for q in sound if q % 100 == 0):
        want = sorted((float(np.sqrt(((v - sound[query]) ** 2).sum())), i) for i, v in sound.items() if i != query)[:10]
        assert [(r.score, r.vec_id) for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == query] == want
    assert {r.query_id for r in found} == {q for q in sound if q % 100 == 0}
    assert neighbours.nearest(df.limit(0), df.vec_id % 100 == 0).count() == 0

"""Rows that repeat, lack an id or are very long. All inputs are made up."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from fxlake.llm import language_model, mixture, multiset_hash, neighbours

DOCS = "doc_id long, text string, lang string, source string, n_chars int"


def test_a_repeated_query_has_ten_neighbours(spark):
    vectors = np.random.default_rng(1).normal(size=(30, 4)).tolist()
    rows = [(i, v) for i, v in enumerate(vectors)]
    df = spark.createDataFrame(rows + rows[:7] + rows[:1], "vec_id long, vector array<double>")
    found = neighbours.nearest(df, F.col("vec_id") == 0).orderBy("rank").collect()
    distances = sorted((float(np.linalg.norm(np.subtract(v, vectors[0]))), i) for i, v in rows[1:])[:10]
    assert [(r["rank"], r["vec_id"]) for r in found] == [(n + 1, i) for n, (_, i) in enumerate(distances)]


def test_a_mix_takes_every_row(spark):
    rows = [(1, "one text here", "en", "a", 13), (1, "another text", "en", "a", 12), (None, "no id at all", "en", "a", 12),
            (None, "no id either", None, "a", 12), (2, "same row", "en", "a", 8), (2, "same row", "en", "a", 8), (3, None, "en", "a", 0)]
    mixed = mixture.mixed_texts(spark.createDataFrame(rows, DOCS), mixture.Mix(block_words=1, share=2.0))
    words = Counter()
    for row in mixed.collect():
        words.update(row.text.split())
    stored = Counter(w for r in rows for w in (r[1] or "").split())
    assert words == Counter({w: 2 * n for w, n in stored.items()})


def test_millions_of_paragraphs_have_a_fingerprint(spark):
    texts = spark.createDataFrame([(1, "a\n" * 2_200_000)], "doc_id long, text string")
    one = multiset_hash.fingerprints(spark.createDataFrame([(1, "a")], "doc_id long, text string"), ["doc_id"]).first()["entries"]
    assert multiset_hash.fingerprints(texts, ["doc_id"]).first()["entries"] == [2_200_000 * e for e in one]


def test_paragraphs_can_be_added_and_taken_away(spark):
    df = spark.createDataFrame([(1, "x\ny"), (2, "y\nx\nz"), (3, "z\ny")], "doc_id long, text string")
    entries = multiset_hash.fingerprints(df, ["doc_id"])
    first, more, less = (r["entries"] for r in entries.orderBy("doc_id").collect())
    added = multiset_hash.with_paragraph(F.col("entries"), F.lit("z"))
    changed = entries.filter("doc_id = 1").select(
        added.alias("added"), multiset_hash.with_paragraph(added, F.lit("x"), -1).alias("swapped"),
        multiset_hash.with_paragraph(F.col("entries"), F.lit("")).alias("same")).first()
    assert (changed["added"], changed["swapped"], changed["same"]) == (more, less, first)


def test_odd_texts_have_scores(spark):
    words = "word " * 200_000
    rows = [(1, None, "a", 1), (1, "", None, None), (None, "a b A b", "x", 2), (None, "a b A b", "x", 2), (7, words, "k", 1), (9, "Ünï b \n\t x", "q", 0)]
    scored = language_model.score_texts(spark.createDataFrame(rows, "doc_id long, text string, key string, seen long")).collect()
    # Only id 1 is held out. Each text ends with a token of its own.
    texts = [text.lower().split() + [None] for _, text, *_ in rows[2:]]
    seen = Counter(token for text in texts for token in text)
    tokens = seen.total()

    def base(text):
        return sum(math.log10((seen[t] + 1) / (tokens + len(seen) + 1)) for t in text)
    expected = [(1, True, 1, base([None]))] * 2 + [(doc_id, False, len(text), base(text)) for (doc_id, *_), text in zip(rows[2:], texts)]

    def by_id(found):
        return sorted(found, key=lambda r: r[0] or 0)
    found = by_id((r.doc_id, r.held_out, r.n_tokens, r.base_score) for r in scored)
    assert [r[:3] for r in found] == [r[:3] for r in by_id(expected)]
    assert [r[3] for r in found] == pytest.approx([r[3] for r in by_id(expected)])
    assert all(r.train_tokens == tokens and r.n_known == r.n_tokens and r.score < 0 for r in scored)
    # Repeated rows score alike.
    assert len({r.score for r in scored if r.doc_id is None}) == 1

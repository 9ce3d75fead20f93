"""Fingerprints, shards, mixes and near copies on small built tables with odd rows."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from fxlake.llm import mixture, multiset_hash, parity_join, sharding

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, size string"


def table(spark, texts, sources=None):
    rows = [(i, t, "en", sources[i] if sources else "s", len(t or ""), "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, COLUMNS)


@pytest.fixture(scope="module")
def texts():
    """Made-up prose with exact and near copies, short, empty and missing texts, and one very long text."""
    draw = random.Random(3)
    words = ["".join(draw.choice("abcdef") for _ in range(draw.randint(2, 6))) for _ in range(400)]
    base = [" ".join(draw.choice(words) for _ in range(draw.choice([6, 12, 40, 150, 500]))) for _ in range(60)]
    near = []
    for text in base * 3:
        parts = text.split()
        for _ in range(draw.randint(0, max(1, len(parts) // 40))):
            parts[draw.randrange(len(parts))] = draw.choice(words)
        near.append(" ".join(parts))
    return [*base, *near, *base[:9] * 3, "", None, " ", "One two", "one  TWO", "Three", " ".join(base) * 3]


def brute_groups(texts):
    """Smallest index of each text's component, comparing all pairs of shingle sets."""
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b) and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return [(len(s), g) for s, g in zip(sets, group)]


def test_near_copies_equal_all_pairs(spark, texts):
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in parity_join.near_duplicate_groups(table(spark, texts)).collect()}
    assert [found[i] for i in range(len(texts))] == brute_groups(texts)


def test_short_texts_with_words_added_at_an_end(spark):
    """Made-up texts of 12 to 15 words, each followed by copies with one and two words more at either end."""
    texts = []
    for size in range(12, 16):
        for end in range(6):
            words = [f"w{size}x{end}x{i}" for i in range(size)]
            more = [f"more{size}x{end}", f"yet{size}x{end}"][:1 + (end > 1)]
            texts += [" ".join(words), " ".join(more + words if end % 2 else words + more)]
    found = {r.doc_id: r.component_id for r in parity_join.near_duplicate_groups(table(spark, texts)).collect()}
    assert [found[i] for i in range(len(texts))] == [i - i % 2 for i in range(len(texts))] == [g for _, g in brute_groups(texts)]


def test_many_parts_give_the_same_groups(spark, texts, monkeypatch):
    monkeypatch.setattr(parity_join, "SEGMENT_ROWS", 50)
    monkeypatch.setattr(parity_join, "BLOCK_DOCUMENTS", 2)
    monkeypatch.setattr(parity_join, "BROADCAST_IDS", 0)
    found = {r.doc_id: r.component_id for r in parity_join.near_duplicate_groups(table(spark, texts)).collect()}
    assert [found[i] for i in range(len(texts))] == [g for _, g in brute_groups(texts)]


def test_shards_are_even_and_keep_copies(spark, texts):
    docs = table(spark, texts + ["copy"] * 100 + [f"single {i}" for i in range(900)])
    rows = sharding.shard_documents(docs, shards=7).collect()
    shards = [sorted(r.slot for r in rows if r.shard == s) for s in range(7)]
    assert len(rows) == docs.count() and all(s == list(range(len(s))) for s in shards)
    assert max(map(len, shards)) - min(map(len, shards)) <= 1
    where = {r.doc_id: r.shard for r in rows}
    assert all(len({where[i] for i, t in enumerate(texts) if t == text}) == 1 for text in texts[:9])


def test_mix_meets_its_targets(spark, texts):
    sources = [None if i % 11 == 0 else "ab"[i % 2] for i in range(len(texts))]
    docs = table(spark, texts, sources)
    mix = mixture.Mix(block_words=16)
    rows = mixture.words_taken(docs, mix).collect()
    assert {r.doc_id: r.size for r in rows} == {i: len(re.findall(r"\S+", t or "")) for i, t in enumerate(texts)}
    assert all(r.taken <= 2 * r.size for r in rows)
    assert sum({r.source_size: r.target for r in rows}.values()) == pytest.approx(1.5 * sum(r.size for r in rows))
    for source in {r.source_size for r in rows}:
        own = [r for r in rows if r.source_size == source]
        assert sum(r.taken for r in own) == pytest.approx(own[0].target, abs=32)
    assert rows and sorted(rows) == sorted(mixture.words_taken(docs, mix).collect())
    mixed = mixture.mixed_texts(docs, mix)
    assert mixed.columns == docs.columns
    assert sum(len(r.text.split()) for r in mixed.collect()) == sum(r.taken for r in rows)


def test_permutation_reaches_every_index(spark):
    from pyspark.sql import functions as F
    for size in (1, 2, 3, 101, 1000):
        row = spark.range(size).select(mixture.permuted(F.col("id"), F.lit(size).cast("long"), F.lit(5)).alias("at"))
        assert sorted(r["at"] for r in row.collect()) == list(range(size))


def test_fingerprints(spark, texts):
    texts = [*texts, "A first one.\nA second one. A third!", "A second one.\nA third!\nA first one."]
    rows = multiset_hash.edited_fingerprints(table(spark, texts)).orderBy("doc_id").collect()
    plain = [t or "" for t in texts]
    prints = {}
    for row, text, after in zip(rows, plain, plain[1:] + plain[:1], strict=True):
        half = len(text) // 2
        edited = text[:len(text) - half] + after[:half]
        assert row.n_chars == len(text) and row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert prints.setdefault(text, row.fingerprint) == row.fingerprint
        assert 0 <= row.near_next <= 1 and 0 <= row.near_edited <= 1
    assert rows[-1].fingerprint == rows[-2].fingerprint and rows[-2].near_next == 1
    assert len(set(prints.values())) == len(prints) - 1


def test_empty_tables(spark, texts):
    none = table(spark, texts).limit(0)
    for job in (parity_join.near_duplicate_groups, sharding.shard_documents, multiset_hash.edited_fingerprints,
                lambda d: mixture.words_taken(d, mixture.Mix()), lambda d: mixture.mixed_texts(d, mixture.Mix())):
        assert job(none).count() == 0

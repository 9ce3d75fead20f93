"""Token counts, token files and packing against the tokenizer library on whole texts."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fxlake.llm import packing, token_counts, token_files
from fxlake.llm.token_ids import TextEncoder

FOLDER = os.environ["TOKENIZER_DIR"]
BYTES, WORDS = (os.path.join(FOLDER, f"{name}.json") for name in ("byte_bpe_50k", "word_bpe_49k"))
# Made-up texts with odd spacing, scripts, special strings and lengths.
TEXTS = ["", " ", "a  b", "a \nb", "\n\n b ", "x<|endoftext|>y <|endoftext|>", "Don't  WE'LL\tgo", "é́ ́a", "日本語 テスト 12345",
         "a" * 3000, "ΑΣ ΣΑΣ İ", "\x1c a \x85b", "word " * 5000, None]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "clash") for i, t in enumerate(TEXTS)] + [(3, TEXTS[3], "clash"), (None, "no id", "clash")]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")


def library_ids(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_counts_equal_the_library(spark, docs):
    ids = library_ids(BYTES)
    found = token_counts.count_tokens(docs, BYTES, limit=512).collect()
    assert len(found) == docs.count()
    for row in found:
        text = "no id" if row.doc_id is None else TEXTS[row.doc_id]
        assert (row.n_bytes, row.n_tokens) == (len((text or "").encode()), len(ids(text)))
        assert row.over_limit == (row.n_tokens > 512)


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet=" \n\tab'sT1.,<|>é́\x1c\x85", max_size=40))
def test_any_text(text):
    assert COUNTER.count(text) == len(BYTE_IDS(text))
    assert ENCODER.encode(text) == ENCODER.encode_whole(text)


COUNTER, BYTE_IDS, ENCODER = token_counts.MergeCounter(BYTES), library_ids(BYTES), TextEncoder(WORDS)


def test_files_round_trip(spark, docs, tmp_path):
    ids = library_ids(WORDS)
    token_files.write_tokens(docs, str(tmp_path), WORDS, end_id=2)
    found = token_files.read_tokens(spark, str(tmp_path)).orderBy("start").collect()
    ordered = sorted(((r.doc_id is not None, r.doc_id or 0, r.text or ""), r) for r in docs.collect())
    start = 0
    for row, (_, doc) in zip(found, ordered, strict=True):
        want = np.array([*ids(doc.text), 2], "<u4")
        assert (row.doc_id, row.start, row.n_tokens, row.ids_crc32) == (doc.doc_id, start, len(want), zlib.crc32(want))
        start += len(want)


def test_packing_keeps_every_token(spark, docs):
    ids = library_ids(WORDS)
    pieces = packing.pack_documents(docs, WORDS, end_id=0, capacity=64).collect()
    assert sum(p.length for p in pieces) == sum(len(ids(d.text)) + 1 for d in docs.collect())
    bins = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == bins.get(p.sequence_id, 0)
        bins[p.sequence_id] = p.offset + p.length
    assert max(bins.values()) <= 64
    assert len(bins) <= -(-sum(bins.values()) // 64) + 1


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(1, 50), min_size=1, max_size=60))
def test_search_never_uses_more_bins_than_best_fit(sizes):
    sizes = np.array(sizes)
    packed, plain = packing.pack_sizes(sizes, 50), packing.best_fit(sizes, 50)
    assert np.bincount(packed, sizes).max() <= 50
    assert len(np.unique(packed)) <= len(np.unique(plain))


def fewest_bins(sizes, capacity):
    """By trying every bin for every size."""
    def place(left, free):
        if not left:
            return len(free)
        fits = {f: i for i, f in enumerate(free) if f >= left[0]}
        ways = [free[:i] + [f - left[0]] + free[i + 1:] for f, i in fits.items()] + [free + [capacity - left[0]]]
        return min(place(left[1:], way) for way in ways)
    return place(sorted(sizes, reverse=True), [])


def test_search_finds_the_fewest_bins():
    draw = np.random.default_rng(3)
    for _ in range(150):
        sizes = draw.integers(1, 21, draw.integers(1, 9))
        fewest = fewest_bins(sizes.tolist(), 20)
        assert packing.least_bins(sizes, 20) <= fewest == len(np.unique(packing.pack_sizes(sizes, 20)))


def test_search_beats_best_fit():
    exact = np.array([1048, 498, 502, 72, 224, 1752, 511, 1430, 107, 867, 912, 269])
    assert (len(np.unique(packing.best_fit(exact, 2048))), len(np.unique(packing.pack_sizes(exact, 2048)))) == (5, 4)
    many = np.random.default_rng(4).integers(500, 900, 600)
    packed, plain = packing.pack_sizes(many, 2048), packing.best_fit(many, 2048)
    assert np.bincount(packed, many).max() <= 2048
    assert len(np.unique(packed)) < len(np.unique(plain)) - 5


def test_empty_table(spark, docs, tmp_path):
    none = docs.limit(0)
    assert token_counts.count_tokens(none, BYTES).count() == 0
    assert packing.pack_documents(none, WORDS).count() == 0
    token_files.write_tokens(none, str(tmp_path), WORDS, end_id=2)
    assert token_files.read_tokens(spark, str(tmp_path)).count() == 0

"""Phrases whose words occur together more often than apart.

Every word of a piece of text starts one window: itself and up to four words that follow it in the piece, padded to five.
Only these windows are counted; Spark's ROLLUP then sums them over ever shorter beginnings, which gives the count of
every phrase of one to five words, since a phrase occurs as often as windows begin with it.

This is done twice. The first time windows have two words, as hashes; the result has the number of words of each
language, and the words and pairs that are frequent enough. They are marked in a bitmap of fixed size. The second time a
window ends before the first word or pair that is not marked, as no frequent phrase goes on there. A full bitmap, or two
hashes that meet, lets windows grow longer, but no phrase is lost and no count changes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxlake.llm.storage import small_batches, stage
from fxlake.llm.word_hashes import hash_joined, scrambled

LONGEST = 5
WORDS = [f"w{i}" for i in range(LONGEST)]
#: Bits that mark frequent words and pairs: 4 MB, which every task holds.
MARKS = 1 << 25
#: What parts pieces of text, and how letters and white space are read.
ENDS = b".,;:!?\n\x0b\x0c\r"
READ = bytes.maketrans(bytes(range(65, 91)) + ENDS + b"\t", bytes(range(97, 123)) + b"\n" * len(ENDS) + b" ")
#: Texts are read up to about this many bytes at a time; only a single longer piece exceeds it.
READ_BYTES = 1 << 18
#: Different windows that a task merges before it hands them on.
HELD_WINDOWS = 1 << 18
#: Parts of a language whose phrases are ranked apart at first.
RANKED_PARTS = 32


def stretches(texts: Iterable[str | None], most: int = READ_BYTES) -> Iterator[bytes]:
    """The texts in lower case with one line for each piece, in stretches of whole pieces, in any order."""
    held, size = [], 0
    for text in texts:
        raw, start = (text or "").encode().translate(READ), 0
        while len(raw) - start > most:
            cut = raw.rfind(b"\n", start, start + most)
            cut = cut if cut >= 0 else raw.find(b"\n", start + most)
            if cut < 0:
                break
            yield raw[start:cut]
            start = cut + 1
        if held and size + len(raw) - start > most:
            yield b"\n".join(held)
            held, size = [], 0
        held.append(raw[start:])
        size += len(raw) - start
    yield b"\n".join(held)


def by_language(batch: pa.RecordBatch) -> Iterator[tuple[str, bytes]]:
    """Stretches of the texts of each language of a batch."""
    langs = np.array(batch["lang"].to_pylist(), object)
    for lang in sorted(set(langs)):
        texts = (batch["text"][int(row)].as_py() for row in np.flatnonzero(langs == lang))
        yield from ((lang, part) for part in stretches(texts))


class Words:
    """The words of a stretch: hashes, and how many words their piece still has after each."""

    def __init__(self, lang: str, stretch: bytes):
        hashes, _, self.data, self.starts, self.stops = hash_joined([stretch])
        self.hashes = scrambled(hashes + hash_joined([b"lang-" + lang.encode().hex().encode()])[0][0])
        line = (self.data == ord("\n")).cumsum()[self.starts]
        last = np.searchsorted(line, line, side="right")
        self.left = last - np.arange(len(line)) - 1

    def next_hashes(self, by: int) -> np.ndarray:
        """The hash of the word so many places later, or 0 beyond the end of the piece."""
        later = np.zeros_like(self.hashes)
        later[:max(0, len(later) - by)] = self.hashes[by:]
        return later * (self.left >= by)

    def spelt(self, at: np.ndarray) -> pa.Array:
        """The words at these places; -1 gives an empty one."""
        starts, stops = (np.append(edges, 0)[at] for edges in (self.starts, self.stops))
        lengths = stops - starts
        ends = np.concatenate([[0], lengths.cumsum()])
        letters = self.data[np.arange(ends[-1]) + np.repeat(starts - ends[:-1], lengths)]
        return pa.StringArray.from_buffers(len(at), pa.py_buffer(ends.astype(np.int32).tobytes()), pa.py_buffer(letters.tobytes()))


def pair_hash(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """One hash of two; that of a word and 0 stands for the word alone."""
    return scrambled(first ^ scrambled(second + np.uint64(1)))


def counted_pairs(docs: DataFrame) -> DataFrame:
    """(lang, word, pair, seen): counts of languages, words and pairs, by hash; what is summed over is null."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, stretch in by_language(batch):
                words = Words(lang, stretch)
                pairs, first, seen = np.unique(pair_hash(words.hashes, words.next_hashes(1)), return_index=True, return_counts=True)
                alone = pair_hash(words.hashes, np.zeros_like(words.hashes))[first]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(seen), pa.string()), pa.array(alone.view(np.int64)), pa.array(pairs.view(np.int64)),
                     pa.array(seen)], ["lang", "word", "pair", "seen"])
    windows = docs.mapInArrow(count, "lang string, word long, pair long, seen long")
    return windows.rollup("lang", "word", "pair").agg(F.sum("seen").alias("seen")).filter("lang IS NOT NULL")


def marked(keys: DataFrame) -> np.ndarray:
    """A bitmap with a bit for the hashes in the column key; its size doesn't depend on their number."""
    bit = F.pmod("key", F.lit(MARKS)) + 1
    parts = keys.groupBy(F.bitmap_bucket_number(bit).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")).collect()
    bits = np.zeros((MARKS >> 15, 1 << 12), np.uint8)
    for part, found in parts:
        bits[part - 1] = np.frombuffer(found, np.uint8)
    return bits.ravel()


def is_marked(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    bit = keys % np.uint64(MARKS)
    return bits[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1 == 1


def windows_of(words: Words, lang: str, bits: np.ndarray) -> pa.RecordBatch:
    """(key, lang, w0 to w4, seen) of the different windows of a stretch; a shorter one ends in empty words."""
    follows = is_marked(bits, pair_hash(words.hashes, words.next_hashes(1))) & (words.left > 0)
    length = is_marked(bits, pair_hash(words.hashes, np.zeros_like(words.hashes))).astype(int)
    keys, goes_on = words.hashes * length.astype(np.uint64), length > 0
    for by in range(1, LONGEST):
        goes_on = goes_on & np.append(follows[by - 1:], np.zeros(by - 1, bool))[:len(follows)]
        length += goes_on
        keys = np.where(goes_on, pair_hash(keys, words.next_hashes(by)), keys)
    keys, first, seen = np.unique(keys, return_index=True, return_counts=True)
    real = length[first] > 0
    keys, first, seen = keys[real], first[real], seen[real]
    columns = [words.spelt(np.where(length[first] > by, first + by, -1)) for by in range(LONGEST)]
    return pa.RecordBatch.from_arrays([pa.array(keys), pa.array([lang] * len(seen), pa.string()), *columns, pa.array(seen)],
                                      ["key", "lang", *WORDS, "seen"])


def merged(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
    """One row for each different key, with the sum of what was seen."""
    table = pa.Table.from_batches(parts)
    _, first, place = np.unique(table["key"].to_numpy(), return_index=True, return_inverse=True)
    seen = np.bincount(place, table["seen"].to_numpy(), len(first)).astype(np.int64)
    kept = table.drop_columns("seen").take(first).append_column("seen", pa.array(seen)).combine_chunks()
    return pa.RecordBatch.from_arrays([c.combine_chunks() if c.num_chunks != 1 else c.chunk(0) for c in kept.columns], kept.column_names)


def counted_windows(docs: DataFrame, bits: np.ndarray) -> DataFrame:
    """(lang, w0 to w4, seen): how often each window occurs; every task merges equal ones as far as it can hold them."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            for lang, stretch in by_language(batch):
                held.append(windows_of(Words(lang, stretch), lang, bits))
                if sum(part.num_rows for part in held) > HELD_WINDOWS:
                    held = [merged(held)]
                    if held[0].num_rows > HELD_WINDOWS // 2:
                        yield held.pop().drop_columns("key")
        if held:
            yield merged(held).drop_columns("key")
    return docs.mapInArrow(count, "lang string, " + ", ".join(f"{w} string" for w in WORDS) + ", seen long")


def frequent_phrases(docs: DataFrame, least: int) -> tuple[DataFrame, DataFrame]:
    """(lang, n), the words of each language, and (lang, words, seen) of phrases that occur ``least`` times or more."""
    with small_batches(docs.sparkSession):
        pairs = stage(counted_pairs(docs).filter(F.col("word").isNull() | (F.col("seen") >= least)), "frequent-pairs")
    sizes = pairs.filter("word IS NULL").select("lang", F.col("seen").alias("n"))
    bits = marked(pairs.filter("word IS NOT NULL").select(F.coalesce("pair", "word").alias("key")))
    phrases = counted_windows(docs, bits).rollup("lang", *WORDS).agg(F.sum("seen").alias("seen"))
    words = F.array_compact(F.array(*WORDS))
    whole = F.coalesce(F.element_at(words, -1) != "", F.lit(False))
    held = phrases.filter(F.col("w0").isNotNull() & (F.col("seen") >= least)).withColumn("words", words)
    with small_batches(docs.sparkSession):
        return sizes, stage(held.filter(whole).select("lang", "words", "seen"), "phrases")


def score(a: str, n: str, left: str, right: str) -> Column:
    """floor(1000 * a * n / (left * right)) without rounding on the way."""
    wide = "CAST({} AS DECIMAL(19, 0))".format
    return F.expr(f"(1000 * ({wide(a)} * {wide(n)})) DIV ({wide(left)} * {wide(right)})")


def collocations(docs: DataFrame, least: int = 100, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two to five words of each language, by how much more often they occur than their parts suggest.

    Returns lang, rank, phrase, a (its count), l and r (those of its two parts), n (words of the language) and score, for
    the cut with the lowest score. Phrases occur ``least`` times or more. One that only ever occurs within a longer phrase is
    left out. A null lang counts as ``und``, a null text as empty, and repeated rows count each. Without frequent phrases
    there are no rows.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    sizes, phrases = frequent_phrases(texts, least)
    length = F.size("words")
    longer = phrases.filter(length > 2)
    within = longer.select("lang", F.slice("words", F.lit(1), length - 1).alias("words"), "seen").unionByName(
        longer.select("lang", F.slice("words", F.lit(2), length - 1).alias("words"), "seen"))
    candidates = phrases.filter(length > 1).join(within, ["lang", "words", "seen"], "left_anti")
    cuts = candidates.select("lang", "words", F.col("seen").alias("a"), F.explode(F.sequence(F.lit(1), length - 1)).alias("k"))
    for name, start, size in (("l", F.lit(1), F.col("k")), ("r", F.col("k") + 1, F.size("words") - F.col("k"))):
        part = phrases.select("lang", F.col("words").alias("part"), F.col("seen").alias(name))
        cuts = cuts.withColumn("part", F.slice("words", start, size)).join(part, ["lang", "part"]).drop("part")
    scored = cuts.join(sizes, "lang").withColumn("score", score("a", "n", "l", "r"))
    best = scored.groupBy("lang", "words", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    ranked = best.select("lang", F.array_join("words", " ").alias("phrase"), "a", "cut.l", "cut.r", "n", "cut.score")
    # The first of each part of a language come before the first of all, so that no task ranks a whole language.
    for parts in (F.pmod(F.xxhash64("phrase"), F.lit(RANKED_PARTS)), F.lit(0)):
        order = Window.partitionBy("lang", "part").orderBy(F.desc("score"), F.desc("a"), "phrase")
        ranked = ranked.withColumn("part", parts).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")

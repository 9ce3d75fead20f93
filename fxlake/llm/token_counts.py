"""Token counts by byte-pair merging, without producing token ids.

A text falls into pieces (words with their leading space, numbers, punctuation, white space). The bytes of a
piece are linked into a list and a heap holds its adjacent pairs by merge rank; popping the lowest rank and
merging until no known pair is left makes the number of tokens the number of bytes minus the merges.
Pieces recur, so every Python worker remembers the counts of the stretches it has seen, up to a fixed number.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The published split pattern of byte-level BPE vocabularies.
PIECES = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
LOOSE_SPACE = re.compile(r" (?:\s|\Z)")
WORD_START = re.compile(r"(?= \S)")
REMEMBERED = 1_000_000
POSITION_BITS = 32


def byte_symbols() -> dict[str, int]:
    """The printable character by which a vocabulary file writes each byte, and the byte."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class MergeCounter:
    """Counts tokens of texts by the merges of a byte-level BPE file (``tokenizers`` JSON)."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        symbols = byte_symbols()
        self.rank: dict[tuple[int, int], int] = {}
        self.merged: list[int] = []
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            self.rank[symbols[left], symbols[right]] = rank
            self.merged.append(symbols.setdefault(left + right, 256 + rank))
        self.special = [t["content"] for t in spec["added_tokens"]]
        self.special_split = re.compile("|".join(map(re.escape, self.special))) if self.special else None
        self.seen = Remembered(lambda stretch: sum(map(self.count_piece, PIECES.findall(stretch))))
        self.seen_after_space = Remembered(lambda word: self.seen.work_out(" " + word))

    def count_piece(self, piece: str) -> int:
        """Bytes of the piece minus its merges, lowest rank first, leftmost first among equals."""
        symbol = list(piece.encode())
        end = tokens = len(symbol)
        after, before = list(range(1, end + 1)), list(range(-1, end))
        rank = self.rank
        heap = [(r << POSITION_BITS) + i for i, pair in enumerate(zip(symbol, symbol[1:]))
                if (r := rank.get(pair)) is not None]
        heapify(heap)
        while heap:
            found, i = divmod(heappop(heap), 1 << POSITION_BITS)
            j = after[i]
            if j >= end or rank.get((symbol[i], symbol[j])) != found:
                continue  # one of the two has been merged since
            symbol[i], symbol[j] = self.merged[found], -1
            tokens -= 1
            k = after[i] = after[j]
            before[k] = i
            if k < end and (r := rank.get((symbol[i], symbol[k]))) is not None:
                heappush(heap, (r << POSITION_BITS) + i)
            h = before[i]
            if h >= 0 and (r := rank.get((symbol[h], symbol[i]))) is not None:
                heappush(heap, (r << POSITION_BITS) + h)
        return tokens

    def count_plain(self, text: str) -> int:
        """Tokens of a text without special strings, summed over stretches that start at a word's space."""
        if LOOSE_SPACE.search(text):
            return sum(map(self.seen.__getitem__, WORD_START.split(text)))
        first, *words = text.split(" ")
        return self.seen[first] + sum(map(self.seen_after_space.__getitem__, words))

    def count(self, text: str | None) -> int:
        """Tokens of a whole text; each special string inside it is one token, null has none."""
        if not text:
            return 0
        if any(s in text for s in self.special):
            parts = self.special_split.split(text)
            return len(parts) - 1 + sum(map(self.count_plain, parts))
        return self.count_plain(text)


class Remembered(dict):
    """Results of ``work_out`` by argument, forgotten all at once when there are too many."""

    def __init__(self, work_out):
        super().__init__()
        self.work_out = work_out

    def __missing__(self, key):
        if len(self) >= REMEMBERED:
            self.clear()
        value = self[key] = self.work_out(key)
        return value


@lru_cache(maxsize=1)
def counter(path: str) -> MergeCounter:
    return MergeCounter(path)


def token_count(text: Column, path: str) -> Column:
    """Number of tokens of a string column; ``path`` must be readable on every executor."""
    @F.pandas_udf("bigint")
    def count(texts: pd.Series) -> pd.Series:
        return texts.map(counter(path).count)
    return count(F.coalesce(text, F.lit("")))


def count_tokens(docs: DataFrame, path: str | None = None, limit: int = 512) -> DataFrame:
    """doc_id, n_bytes, n_tokens and over_limit (more than ``limit`` tokens) of every text.

    ``path`` defaults to ``byte_bpe_50k.json`` in TOKENIZER_DIR. A null text counts as empty; repeated
    rows each give a row; other columns are left out. No row is shuffled.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counted = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
                          token_count(F.col("text"), path).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)

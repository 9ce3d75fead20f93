"""Near-duplicate documents by an exact Jaccard join on parity sketches.

A document is its set of shingles (runs of five words). A sketch has a number of 64-bit segments; every shingle
is XORed into the segment that its hash names, so shingles that two documents share cancel out of the comparison and
the number of segments that differ is at most the number of shingles that only one of them has. Documents that are
alike enough differ in at most a ninth of their joint size, and a sketch has one segment more than that: at least one
segment must be equal. Sizes fall into bands with their own number of segments, and documents near the upper end of a
band are sketched for the next one too.

Documents that share a segment are chained in order of size, never paired all with all. A common passage can fill a
segment of unlike documents, so neighbours in a chain stay together only if samples of their sets agree by a third; with
32 samples, a pair that is alike enough fails this about once in a hundred million. What stays together is a family.
Within it, equal sets are verified once; the others are compared in blocks of bounded size, where one matrix product
gives all common counts and only a spanning set of links is returned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxlake.llm.components import components
from fxlake.llm.storage import stage
from fxlake.llm.word_hashes import scrambled, word_hashes

SHINGLE_WORDS = 5
#: Documents link from this Jaccard similarity on, in hundredths.
SIMILARITY = 80
#: Sets up to this size are sketched by leaving out one shingle at a time, and from PAIRS_LEFT_OUT on two; see ``small_keys``.
SMALL = 13
PAIRS_LEFT_OUT = 10
FIRST_BAND = 11
#: By band, and the last for all larger ones: shingles that a segment must hold to count, since one common passage can fill
#: a poorer one, and sketches drawn. Of two documents at the lowest similarity, no segment that counts is equal in
#: up to 7 of 100,000 pairs in the first band and less in all others, by simulation.
FULL_SEGMENT = (2, 2, 3, 3, 3, 4)
DRAWS = (3, 3, 2, 2, 1, 1)
#: The lowest hashes of a set are a sample of it; compared with those of another set, a sample of their union.
SAMPLES = 32
#: Ids sent to every executor at most; beyond this the texts are joined by shuffling.
BROADCAST_IDS = 2_000_000
#: Rows of one segment value that are sorted in one task.
SEGMENT_ROWS = 1_000_000
#: Documents, and shingles of them, that a block of a family holds on average at most.
BLOCK_DOCUMENTS, BLOCK_SHINGLES = 512, 1 << 19
#: Shingles that a matrix product takes at a time.
MATRIX_SHINGLES = 2048
STEP = np.uint64(0x9E3779B97F4A7C15)


def shingles(words: np.ndarray) -> np.ndarray:
    """The distinct shingle hashes of a text's word hashes, ascending; a short text is one shingle, no words none."""
    if not len(words):
        return words
    size = min(SHINGLE_WORDS, len(words))
    runs = np.full(len(words) - size + 1, size, np.uint64)
    for at in range(size):
        runs = scrambled(runs * STEP + words[at:len(words) - size + 1 + at])
    return np.unique(runs)


def segment_keys(hashes: np.ndarray, band: int, draw: int) -> np.ndarray:
    """One key per segment of the band's sketch that holds enough shingles: its content, band, draw and number."""
    largest = FIRST_BAND * 2 ** (band + 1) - 1
    segments = np.uint64(2 * largest // 9 + 1)
    drawn = np.sort(scrambled(hashes + np.uint64(draw))) if draw else hashes
    numbers = ((drawn >> np.uint64(32)) * segments) >> np.uint64(32)
    starts = np.flatnonzero(np.concatenate([[True], numbers[1:] != numbers[:-1]]))
    full = np.diff(starts, append=len(drawn)) >= FULL_SEGMENT[min(band, len(FULL_SEGMENT) - 1)]
    content = np.bitwise_xor.reduceat(drawn, starts)[full]
    return scrambled(content + (numbers[starts[full]] << np.uint64(16)) + np.uint64(band * max(DRAWS) + draw + 1))


def small_keys(hashes: np.ndarray) -> np.ndarray:
    """Keys of a small set, from five shingles on of the set without each of them, and from ten on without each two.

    Two sets of at most 13 that are alike enough are equal below five and differ in two shingles at most: one of each, or
    two that only the larger set has, which then has ten or more. Either way they share a key.
    """
    whole = np.bitwise_xor.reduce(hashes)
    one, two = np.triu_indices(len(hashes) * (len(hashes) >= PAIRS_LEFT_OUT), 1)
    return scrambled(np.concatenate([[whole], whole ^ hashes[:len(hashes) * (len(hashes) > 4)], whole ^ hashes[one] ^ hashes[two]]))


def sketch_keys(hashes: np.ndarray) -> np.ndarray:
    """All keys of a document: equal keys are equal sketch segments of documents of like size."""
    size = len(hashes)
    parts = [small_keys(hashes)] if 0 < size <= SMALL else []
    if size >= FIRST_BAND:
        band = (size // FIRST_BAND).bit_length() - 1
        bands = [band] + [band + 1] * (5 * size >= 4 * FIRST_BAND * 2 ** (band + 1))
        parts += [segment_keys(hashes, b, draw) for b in bands for draw in range(DRAWS[min(b, len(DRAWS) - 1)])]
    return np.concatenate(parts) if parts else hashes


def per_document(docs: DataFrame, columns: str, describe) -> DataFrame:
    """doc_id and ``describe(shingles)`` for each document, computed where the text is read."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [describe(shingles(words)) for words in word_hashes(batch["text"].to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].cast(pa.int64()), *(pa.array(c) for c in zip(*found))] if found else
                [pa.array([], f.type) for f in kinds], kinds.names)
    kinds = pa.schema([("doc_id", pa.int64()), *((n, pa.list_(pa.int64()) if "array" in t else pa.int64())
                                                for n, t in (c.split() for c in columns.split(", ")))])
    return docs.select("doc_id", "text").mapInArrow(rows, "doc_id long, " + columns)


def alike_in_size(a: Column, b: Column) -> Column:
    return F.least(a, b) * 100 >= F.greatest(a, b) * SIMILARITY


def chained(rows: DataFrame, keys: list[str]) -> DataFrame:
    """(a, b) of neighbours by size among the documents of each key, if their sizes allow a link."""
    order = Window.partitionBy(*keys).orderBy("size", "doc_id")
    pairs = rows.select("size", F.col("doc_id").alias("b"), F.lag("doc_id").over(order).alias("a"),
                        F.lag("size").over(order).alias("before"))
    return pairs.filter(F.col("a").isNotNull() & (F.col("a") != F.col("b")) & alike_in_size(F.col("size"), F.col("before")))


def candidate_pairs(docs: DataFrame) -> DataFrame:
    """Pairs (a, b) that share a sketch segment; all documents of a segment that may link are connected by them.

    With more than SEGMENT_ROWS documents, each segment is cut into parts by hash, and the smallest and the largest
    of every part in each step of size are chained in turn.
    """
    keys = per_document(docs, "size long, keys array<long>", lambda s: (len(s), sketch_keys(s).view(np.int64)))
    rows = keys.filter("doc_id is not null").select(F.explode("keys").alias("key"), "doc_id", "size")
    parts = -(-docs.count() // SEGMENT_ROWS)
    if parts <= 1:
        return stage(chained(rows, ["key"]).select("a", "b").distinct(), "candidate-pairs")
    rows = rows.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(parts)))
    ends = (rows.groupBy("key", "size", "part").agg(F.min("doc_id").alias("doc_id")).select("key", "size", "doc_id"))
    within = chained(rows, ["key", "part"]).select("a", "b")
    return stage(within.unionByName(chained(ends, ["key"]).select("a", "b")).distinct(), "candidate-pairs")


def small(table: DataFrame) -> DataFrame:
    """``table``, one row per document or so, to be broadcast if it has BROADCAST_IDS rows at most."""
    return F.broadcast(table) if table.count() <= BROADCAST_IDS else table


def chosen_sets(docs: DataFrame, ids: DataFrame, columns: str, describe) -> DataFrame:
    """``per_document`` for the documents in ``ids`` (doc_id)."""
    return per_document(docs.join(small(ids), "doc_id"), columns, describe)


def likely(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs (a, b) whose samples have a third or more in common; sets within the sample size are exact."""
    ids = stage(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "candidate-documents")
    samples = stage(chosen_sets(docs, ids, "least array<long>", lambda s: (s[:SAMPLES].view(np.int64),)), "set-samples")
    for side in ("a", "b"):
        pairs = pairs.join(samples.withColumnsRenamed({"doc_id": side, "least": f"least_{side}"}), side)
    # The hashes are unsigned: flipping the sign bit sorts them as such.
    joint = F.transform(F.array_union("least_a", "least_b"), lambda h: h.bitwiseXOR(F.lit(-1 << 63)))
    joint = F.transform(F.slice(F.array_sort(joint), 1, SAMPLES), lambda h: h.bitwiseXOR(F.lit(-1 << 63)))
    common = F.size(F.array_intersect(F.array_intersect("least_a", "least_b"), joint))
    return pairs.filter(common * 3 >= F.size(joint)).select("a", "b")


def described(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """doc_id, size, two checksums of the shingle set and the set of every document in ``ids``."""
    def describe(found: np.ndarray) -> tuple:
        return len(found), *(int(f(found).view(np.int64)) for f in (np.bitwise_xor.reduce, np.add.reduce)), found.view(np.int64)
    return stage(chosen_sets(docs, ids, "size long, odd long, total long, shingles array<long>", describe), "family-sets")


def spanning_links(sizes: np.ndarray, sets: list[np.ndarray]) -> np.ndarray:
    """For each set the first one of its component, where sets link by their exact Jaccard similarity."""
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, token, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = uses[token] > 1
    owner, token = owner[shared], (np.cumsum(uses > 1) - 1)[token[shared]]
    order = np.argsort(token, kind="stable")
    owner, token = owner[order], token[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for low in range(0, int(token[-1]) + 1 if len(token) else 0, MATRIX_SHINGLES):
        a, b = np.searchsorted(token, (low, low + MATRIX_SHINGLES))
        holds = np.zeros((len(sets), MATRIX_SHINGLES), np.float32)
        holds[owner[a:b], token[a:b] - low] = 1
        common += holds @ holds.T
    common = common.astype(np.int64)
    np.fill_diagonal(common, sizes)
    linked = common * 100 >= (sizes[:, None] + sizes[None, :] - common) * SIMILARITY
    first = np.arange(len(sets))
    while True:
        least = np.where(linked, first[None, :], len(sets)).min(axis=1)
        least = least[least]
        if (least == first).all():
            return first
        first = least


def block_places(members: DataFrame) -> DataFrame:
    """(doc_id, family, low, high) for every pair of blocks that a document of ``members`` (doc_id, family, size) is in."""
    weight = members.groupBy("family").agg(F.count("*").alias("documents"), F.sum("size").alias("all_shingles"))
    blocks = F.ceil(F.greatest(F.col("documents") / BLOCK_DOCUMENTS, F.col("all_shingles") / BLOCK_SHINGLES))
    dealt = members.join(weight.filter("documents > 1").select("family", blocks.alias("blocks")), "family")
    pairs = dealt.select("doc_id", "family", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).alias("own"), F.explode(
        F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)).alias("other"))
    return pairs.select("doc_id", "family", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))


def links_in_blocks(sets: DataFrame, members: DataFrame) -> DataFrame:
    """Links (a, b) that connect all ``members`` of a family that are alike, from blocks compared two at a time.

    The sets themselves are shuffled once, to their blocks.
    """
    places = stage(block_places(members), "block-places")
    dealt = sets.select("doc_id", "size", "shingles").join(small(places), "doc_id")

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates("doc_id").sort_values("doc_id", ignore_index=True)
        first = spanning_links(group["size"].to_numpy(), list(group["shingles"]))
        ids = group["doc_id"].to_numpy()
        return pd.DataFrame({"a": ids[first], "b": ids})[first != np.arange(len(ids))]
    return dealt.groupBy("family", "low", "high").applyInPandas(compare, "a long, b long")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """(node, component) of every document that links with another; component is the smallest doc_id reachable.

    ``docs`` has doc_id and text; other columns are left out. Two documents link when 100 times their common shingles is at
    least 80 times their joint ones. Rows without doc_id or words link with nothing; rows that repeat a doc_id with the same
    text are one document. Comparing a family of near copies takes the square of its distinct sets, in matrix products.
    """
    families = components(likely(candidate_pairs(docs), docs)).select(
        F.col("node").alias("doc_id"), F.col("component").alias("family"))
    sets = described(docs, families.select("doc_id"))
    same = ["family", "size", "odd", "total"]
    known = stage(sets.drop("shingles").join(families, "doc_id"), "family-members")
    leaders = stage(known.groupBy(*same).agg(F.min("doc_id").alias("leader")), "distinct-sets")
    copies = known.join(leaders, same).filter("doc_id <> leader").select(
        F.col("leader").alias("a"), F.col("doc_id").alias("b"))
    return components(copies.unionByName(links_in_blocks(
        sets, leaders.select(F.col("leader").alias("doc_id"), "family", "size"))))


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id (the smallest doc_id linked with it, itself included) of every document."""
    counts = per_document(docs, "n_shingles long", lambda s: (len(s),))
    found = near_duplicates(docs).withColumnsRenamed({"node": "doc_id", "component": "component_id"})
    return counts.join(found, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))

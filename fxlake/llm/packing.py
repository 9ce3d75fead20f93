"""Packing documents into token sequences of a fixed length, by best fit and swap-based local search.

Pieces are dealt to groups of a few thousand by hash, and each group is packed on its own: pieces go, longest first, to
the fullest sequence that still takes them. Then underfull sequences are emptied step by step, the emptiest first: a piece
moves to another sequence or is exchanged for one or two there, or two pieces for one. Every step raises the sum of squared
fills, so the search ends; it stops early when the group has as few sequences as its lengths allow.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxlake.llm.storage import stage
from fxlake.llm.token_ids import ID_TYPE, default_path, encoder

GROUP_PIECES = 4096
#: Restarts of the search in a group that takes more sequences than the least possible, and sequences that each one fills anew.
RESTARTS, RESTART_BINS = 100, 6
PIECE_COLUMNS = "doc_id long, piece int, start long, length long, ids_crc32 long"


def cut_documents(docs: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """Rows of (doc_id, piece, start, length, ids_crc32): every text's ids and ``end_id``, cut every ``capacity`` ids.

    A null text has the end id only. Repeated rows each give their pieces.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end, step = encoder(tokenizer), np.array([end_id], ID_TYPE).tobytes(), capacity * ID_TYPE.itemsize
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = encode.encode(text.as_py()) + end
                rows += [(doc_id, i, i * capacity, len(part) // ID_TYPE.itemsize, zlib.crc32(part))
                         for i, part in enumerate(ids[at:at + step] for at in range(0, len(ids), step))]
            names = ("doc_id", "piece", "start", "length", "ids_crc32")
            columns = zip(*rows) if rows else [()] * len(names)
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)
    return docs.select("doc_id", "text").mapInArrow(cut, PIECE_COLUMNS)


def best_fit(sizes: np.ndarray, capacity: int, in_order: bool = False) -> np.ndarray:
    """The bin of each size, placed longest first, or as they come, into the fullest bin with room for it.

    ``room`` has a bit for every free length some bin has, so the tightest fit is its lowest bit from the size up.
    """
    bins = np.empty(len(sizes), np.int64)
    room, free, count = 0, [[] for _ in range(capacity + 1)], 0
    for item in range(len(sizes)) if in_order else np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        fitting = room >> size
        if fitting:
            left = size + (fitting & -fitting).bit_length() - 1
            chosen = free[left].pop()
            if not free[left]:
                room ^= 1 << left
        else:
            left, chosen, count = capacity, count, count + 1
        bins[item] = chosen
        left -= size
        if left:
            free[left].append(chosen)
            room |= 1 << left
    return bins


def least_bins(sizes: np.ndarray, capacity: int) -> int:
    """A number of bins that no packing can go below.

    For any limit up to half a bin: sizes over half a bin never share one, and sizes from the limit up to half a bin fill
    what the former leave free, unless these leave less than the limit.
    """
    large, small = sizes[2 * sizes > capacity], sizes[2 * sizes <= capacity]
    most = 0
    for limit in np.unique(np.append(small, 0)):
        open_bins = large[large <= capacity - limit]
        over = small[small >= limit].sum() - (len(open_bins) * capacity - open_bins.sum())
        most = max(most, len(large) + max(0, -(-int(over) // capacity)))
    return most


def pairs_within_bins(bins: np.ndarray, items: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of ``items`` that share a bin."""
    order = items[np.argsort(bins[items], kind="stable")]
    firsts, seconds = [order[:0]], [order[:0]]
    for apart in range(1, len(order)):
        same = bins[order[:-apart]] == bins[order[apart:]]
        if not same.any():
            break
        firsts.append(order[:-apart][same])
        seconds.append(order[apart:][same])
    return np.concatenate(firsts), np.concatenate(seconds)


def exchange(sizes: np.ndarray, bins: np.ndarray, fill: np.ndarray, source: int, capacity: int) -> bool:
    """Takes tokens out of ``source`` by the move or exchange that raises the sum of squared fills most, if one does.

    One item goes to another underfull bin for none, one or two items there, or two items for one.
    """
    own, others = np.flatnonzero(bins == source), np.flatnonzero((bins != source) & (fill[bins] < capacity))
    if not len(others):
        return False
    targets = np.unique(bins[others])
    first, second = pairs_within_bins(bins, others)
    singles = (sizes[others], bins[others], lambda at: (others[at],))
    back_for_one = [(np.zeros(len(targets), np.int64), targets, lambda at: ()), singles,
                    (sizes[first] + sizes[second], bins[first], lambda at: (first[at], second[at]))]
    gives = [((item,), back_for_one) for item in own] + [(pair, [singles]) for pair in zip(*pairs_within_bins(bins, own))]
    best, chosen, tried = 0, None, set()
    for given, backs in gives:
        size = int(sizes[list(given)].sum())
        if (size, len(given)) in tried:
            continue
        tried.add((size, len(given)))
        for back, to, items in backs:
            if len(back):
                moved = size - back
                gain = np.where((moved > 0) & (moved <= capacity - fill[to]), moved * (fill[to] - fill[source] + moved), 0)
                at = int(np.argmax(gain))
                if gain[at] > best:
                    best, chosen = gain[at], (given, items(at), to[at], moved[at])
    if chosen is None:
        return False
    given, taken, target, moved = chosen
    bins[list(given)] = target
    bins[list(taken)] = source
    fill[target] += moved
    fill[source] -= moved
    return True


def search(sizes: np.ndarray, bins: np.ndarray, capacity: int, needed: int) -> np.ndarray:
    """Empties bins by exchanges, emptiest first; one that is stuck is set aside until the next pass over all of them."""
    bins = bins.copy()
    fill = np.bincount(bins, sizes, minlength=1).astype(np.int64)
    before = None
    while needed < np.count_nonzero(fill) != before:
        before = np.count_nonzero(fill)
        for source in np.argsort(fill, kind="stable"):
            while 0 < fill[source] < capacity and exchange(sizes, bins, fill, source, capacity):
                pass
            if np.count_nonzero(fill) <= needed:
                break
    return bins


def pack_sizes(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """A bin for each size between 1 and ``capacity``, in as few bins as the search finds.

    Where the exchanges end above the least number, a few bins at a time are filled anew in a random order and searched
    again; the result is kept if it takes no more bins.
    """
    sizes = np.asarray(sizes, np.int64)
    needed = least_bins(sizes, capacity)
    bins = np.unique(search(sizes, best_fit(sizes, capacity), capacity, needed), return_inverse=True)[1]
    draw = np.random.default_rng(len(sizes))
    for _ in range(RESTARTS):
        number = len(np.unique(bins))
        if number <= needed:
            break
        some = draw.choice(number, min(number, RESTART_BINS), replace=False)
        items = draw.permutation(np.flatnonzero(np.isin(bins, some)))
        least = least_bins(sizes[items], capacity)
        again = search(sizes[items], best_fit(sizes[items], capacity, in_order=True), capacity, least)
        if len(np.unique(again)) <= len(some):
            bins[items] = number + again
            bins = np.unique(bins, return_inverse=True)[1]
    return bins


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Adds sequence_id and offset to pieces with a ``length`` of at most ``capacity`` tokens.

    ``pieces`` must be a stored table with columns doc_id, piece, start, length, ids_crc32. Groups are cut by hash of
    the piece, so their size does not depend on sources or repeated lengths.
    """
    groups = max(1, -(-pieces.count() // GROUP_PIECES))

    def pack_group(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["doc_id", "piece", "ids_crc32"], ignore_index=True)
        bins = pack_sizes(group["length"].to_numpy(), capacity)
        group["sequence_id"] = group["group"] * (1 << 32) + bins
        group["offset"] = group.groupby("sequence_id")["length"].cumsum() - group["length"]
        return group.drop(columns="group")
    keyed = pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))
    return keyed.groupBy("group").applyInPandas(pack_group, PIECE_COLUMNS + ", sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer: str | None = None, end_id: int = 0, capacity: int = 2048) -> DataFrame:
    """Packs every document into sequences of at most ``capacity`` tokens; only longer ones are cut.

    Returns doc_id, piece, start, length, ids_crc32, sequence_id, offset: the place of every piece. Texts are
    encoded once, and only the lengths are shuffled. An empty table gives an empty result.
    """
    pieces = stage(cut_documents(docs, tokenizer or default_path(), end_id, capacity), "token-pieces")
    return pack(pieces, capacity)

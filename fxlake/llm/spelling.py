"""A hierarchical Pitman-Yor model of how words are spelt, over bytes.

Each context of two bytes is a restaurant whose dishes are the next byte. Its tables are customers of the restaurant
of the last byte alone, which all contexts that end in this byte share; the tables there are customers of one restaurant
without context, whose parent is the uniform distribution. A word ends with the byte 0. There are at most
``2**16`` contexts of 256 bytes each, whatever the size of the corpus.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from fxlake.llm.word_hashes import SPACE, scrambled

DISCOUNT, STRENGTH = 0.5, 1.0
#: Customers up to this number sit down one at a time, later ones in growing blocks.
SINGLY = 64
SYMBOLS = np.arange(256, dtype=np.uint8)
SYMBOLS[ord("A"):ord("Z") + 1] += 32
SYMBOLS[0] = 1
SYMBOLS[SPACE] = 0


def uniform(keys: np.ndarray, *seeds: int) -> np.ndarray:
    """Numbers between 0 and 1 that depend on nothing but the keys and seeds."""
    for seed in seeds:
        keys = scrambled(keys + np.uint64(seed + 1))
    return ((keys >> np.uint64(11)).astype(float) + 0.5) / (1 << 53)


def seat(customers: np.ndarray, mass: np.ndarray, discount: float, keys: np.ndarray, sweep: int) -> np.ndarray:
    """Tables that the customers of each dish take, given the weight ``mass`` of a new table for it.

    The customers of a dish come one after another; each opens a table with the chance that the restaurant gives it. From
    the 65th on they come in blocks of an eighth of those before, with the chances at the block's start.
    """
    tables = np.minimum(customers, 1).astype(float)
    active, seated = np.flatnonzero(customers > 1), 1
    while len(active):
        block = max(1, seated // 8) if seated >= SINGLY else 1
        come = np.minimum(block, customers[active] - seated)
        chance = mass[active] / (mass[active] + seated - discount * tables[active])
        draw = uniform(keys[active], sweep, seated)
        if block == 1:
            tables[active] += draw < chance
        else:
            turn = np.cos(2 * np.pi * uniform(keys[active], sweep, seated, 1)) * np.sqrt(-2 * np.log(draw))
            opened = np.rint(come * chance + turn * np.sqrt(come * chance * (1 - chance)))
            tables[active] += np.clip(opened, 0, come)
        seated += block
        active = active[customers[active] > seated]
    return tables


@dataclass(frozen=True)
class Spelling:
    """``chance[row_of[context]]`` are the chances of the next byte, where a context is two bytes as one number."""

    row_of: np.ndarray
    chance: np.ndarray

    def word_chances(self, data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """log10 of the chance of each word of joined texts, its end included."""
        symbols, contexts = spelt(data, starts)
        sums = np.log10(self.chance)[self.row_of[contexts], symbols].cumsum()
        return sums[stops] - sums[starts - 1]


def spelt(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The symbol at every byte of joined texts, and its context; nothing is seen across the start of a word."""
    symbols = SYMBOLS[data]
    before, earlier = np.zeros((2, len(data)), np.uint16)
    before[1:], earlier[2:] = symbols[:-1], symbols[:-2]
    earlier[starts] = 0
    return symbols, earlier << np.uint16(8) | before


def uniform_spelling() -> Spelling:
    return Spelling(np.zeros(1 << 16, np.int32), np.full((1, 256), 1 / 256))


def restaurant(contexts: np.ndarray, dishes: np.ndarray, customers: np.ndarray, parents: np.ndarray,
               parent: np.ndarray, sweep: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Seats the customers of all contexts of one length.

    ``parents[parent]`` has, for each row, the chances of all dishes in the next shorter context. Returns the tables of each row, the different
    contexts, and the chances of all 256 dishes in them.
    """
    different, first, place = np.unique(contexts, return_index=True, return_inverse=True)
    keys = (contexts.astype(np.int64) * parents.shape[1] + dishes).astype(np.uint64)
    tables = np.ones(len(contexts))
    for turn in range(2):
        held = np.bincount(place, tables, len(different))
        mass = (STRENGTH + DISCOUNT * held[place]) * parents[parent, dishes]
        tables = seat(customers, mass, DISCOUNT, keys, 2 * sweep + turn)
    held, seated = np.bincount(place, tables, len(different)), np.bincount(place, customers, len(different))
    chance = parents[parent[first]] * ((STRENGTH + DISCOUNT * held) / (STRENGTH + seated))[:, None]
    chance[place, dishes] += (customers - DISCOUNT * tables) / (STRENGTH + seated[place])
    return tables, different, chance


def merged(keys: np.ndarray, tables: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    different, place = np.unique(keys, return_inverse=True)
    return different, np.bincount(place, tables, len(different)).astype(np.int64)


def sample_spelling(events: np.ndarray, customers: np.ndarray, last: Spelling, sweep: int) -> Spelling:
    """One Gibbs sweep over the spelling restaurants.

    ``events`` are (context, byte) as 24-bit numbers, each with its ``customers``; ``last`` is the previous sample.
    Tables of the longer contexts are seated first, given the last chances of the shorter ones.
    """
    if not len(events):
        return last
    contexts, dishes = events >> 8, events & 255
    flat = np.full((1, 256), 1 / 256)
    tables, _, _ = restaurant(contexts, dishes, customers, last.chance, last.row_of[contexts & 255], sweep)
    pairs, pair_customers = merged(events & 0xFFFF, tables)
    nothing = np.zeros_like(pairs)
    pair_tables, _, _ = restaurant(pairs >> 8, pairs & 255, pair_customers, flat, nothing, sweep)
    single, single_customers = merged(pairs & 255, pair_tables)
    _, _, none = restaurant(0 * single, single, single_customers, flat, 0 * single, sweep)
    _, ends, one = restaurant(pairs >> 8, pairs & 255, pair_customers, none, nothing, sweep)
    end_row = np.zeros(256, np.int64)
    end_row[ends] = 1 + np.arange(len(ends))
    shorter = np.concatenate([none, one])
    _, full, two = restaurant(contexts, dishes, customers, shorter, end_row[contexts & 255], sweep)
    row_of = end_row[np.arange(1 << 16) & 255]
    row_of[full] = len(shorter) + np.arange(len(full))
    return Spelling(row_of.astype(np.int32), np.concatenate([shorter, two]))


def averaged(samples: list[Spelling]) -> Spelling:
    """The mean of the samples' chances in every context that one of them has."""
    rows, row_of = np.unique(np.stack([s.row_of for s in samples]), axis=1, return_inverse=True)
    return Spelling(row_of.ravel().astype(np.int32), np.mean([s.chance[r] for s, r in zip(samples, rows)], axis=0))

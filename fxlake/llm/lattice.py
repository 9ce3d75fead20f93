"""Near copies among embeddings, found by hashing to the lattice E8.

Each of several tables projects unit vectors to eight random dimensions. The nearest point of E8, the densest lattice
there, is a vector's own cell; it is also entered in the neighbouring cells that it is closest to. Vectors that share a
cell meet, and their cosine is computed. Equal vectors travel as one.

A cell with many vectors is dealt to blocks that meet two by two, so that no task holds a whole one. Pairs
never leave the task: it returns the number of links of each vector, counting a pair only in the first of the cells that
both are in, and the smallest vector that each one reaches within the group.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxlake.llm.components import components
from fxlake.llm.neighbours import usable
from fxlake.llm.storage import stage
from fxlake.llm.word_hashes import scrambled

TABLES, NEIGHBOURS = 2, 4
#: Cells a unit of length of the projections has; smaller cells hold fewer vectors and lose more pairs.
FINENESS = 7 / 8
#: The 240 shortest steps between points of E8.
STEPS = np.array([s for s in product((-1, 0, 1), repeat=8) if np.abs(s).sum() == 2]
                 + [s for s in product((-0.5, 0.5), repeat=8) if sum(s) % 2 == 0], float)
#: Vectors of a cell that are compared as one block.
BLOCK = 1024


def even_point(x: np.ndarray) -> np.ndarray:
    """The nearest whole-numbered points with an even sum."""
    near = np.rint(x)
    rest = x - near
    worst = np.abs(rest).argmax(axis=1)[:, None]
    step = np.where(np.take_along_axis(rest, worst, 1) >= 0, 1, -1) * (near.sum(axis=1) % 2 != 0)[:, None]
    np.put_along_axis(near, worst, np.take_along_axis(near, worst, 1) + step, 1)
    return near


def lattice_point(x: np.ndarray) -> np.ndarray:
    """The nearest points of E8: the even points, and those half a step from them in every direction."""
    whole, half = even_point(x), even_point(x - 0.5) + 0.5
    nearer = ((x - whole) ** 2).sum(axis=1) <= ((x - half) ** 2).sum(axis=1)
    return np.where(nearer[:, None], whole, half)


def projection(dimensions: int, table: int) -> np.ndarray:
    """Eight orthogonal directions, scaled so that unit vectors get the same spread in any number of dimensions."""
    wide = max(dimensions, 8)
    directions, _ = np.linalg.qr(np.random.default_rng([table, dimensions]).normal(size=(wide, 8)))
    return directions[:dimensions] * np.sqrt(wide) * FINENESS


def cells(unit: np.ndarray, group: np.ndarray) -> np.ndarray:
    """The keys of all cells of each vector, ascending; vectors of different ``group`` have no cell in common."""
    keys = []
    for table in range(TABLES):
        x = unit @ projection(unit.shape[1], table)
        own = lattice_point(x)
        closest = np.argpartition(-(x - own) @ STEPS.T, NEIGHBOURS - 1, axis=1)[:, :NEIGHBOURS]
        points = np.concatenate([own[:, None], own[:, None] + STEPS[closest]], axis=1)
        key = np.broadcast_to(scrambled(group + np.uint64(table + 1))[:, None], points.shape[:2])
        for coordinate in np.moveaxis((2 * points).astype(np.int64).view(np.uint64), 2, 0):
            key = scrambled(key + coordinate)
        keys.append(key)
    return np.sort(np.concatenate(keys, axis=1).view(np.int64), axis=1)


def normalised(column: pa.ListArray, dimensions: int) -> np.ndarray:
    vectors = column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, dimensions)
    vectors /= np.abs(vectors).max(axis=1)[:, None]
    return vectors / np.linalg.norm(vectors, axis=1)[:, None]


def with_cells(vectors: DataFrame) -> DataFrame:
    """``vectors`` (node, copies, label, vector) with their cells instead of the label."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.array([len(v) for v in batch["vector"]])
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                group = scrambled(part["label"].to_numpy().view(np.uint64)) + np.uint64(size)
                found = cells(normalised(part["vector"], size), group)
                yield pa.RecordBatch.from_arrays(
                    [part["node"], part["copies"], part["vector"], pa.array(list(found), pa.list_(pa.int64()))],
                    ["node", "copies", "vector", "cells"])
    return vectors.mapInArrow(hashed, "node long, copies long, vector array<double>, cells array<long>")


def in_blocks(hashed: DataFrame) -> DataFrame:
    """A row (cell, low, high, block) for each vector and pair of blocks that it takes part in.

    Cells with more than ``BLOCK`` vectors have several blocks, and each meets every other and itself.
    """
    entries = hashed.select("node", F.explode("cells").alias("cell"))
    crowded = entries.groupBy("cell").count().filter(F.col("count") > BLOCK).select(
        "cell", F.ceil(F.col("count") / BLOCK).alias("blocks"))
    dealt = entries.join(crowded, "cell").groupBy("node").agg(F.map_from_entries(F.collect_list(F.struct("cell", "blocks"))).alias("dealt"))
    placed = hashed.join(dealt, "node", "left").select("*", F.explode("cells").alias("cell"))
    blocks = F.coalesce(F.try_element_at("dealt", F.col("cell")), F.lit(1))
    block = F.pmod(F.xxhash64("node"), blocks)
    met = placed.withColumns({"block": block, "other": F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1))})
    return met.select("node", "copies", "vector", "cells", "cell", "block",
                      F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))


def first_shared(cells_a: np.ndarray, cells_b: np.ndarray) -> np.ndarray:
    """The smallest key that both of two rows of ascending keys have."""
    first = np.full(len(cells_a), np.iinfo(np.int64).max)
    for key in cells_a.T[::-1]:
        first = np.where((cells_b == key[:, None]).any(axis=1), key, first)
    return first


def reached(a: np.ndarray, b: np.ndarray, count: int) -> np.ndarray:
    """The smallest of ``count`` nodes that each one reaches by links a - b."""
    least = np.arange(count)
    while True:
        before = least.copy()
        np.minimum.at(least, a, before[b])
        np.minimum.at(least, b, before[a])
        least = least[least]
        if (least == before).all():
            return least


def linked(group: pa.Table, cell: int, apart: bool, cosine: float) -> pa.RecordBatch | None:
    """(node, links, near) of the vectors of two blocks of a cell that have links there; ``apart`` if the blocks differ."""
    group = group.sort_by("node")
    nodes, copies, block = (group[c].to_numpy() for c in ("node", "copies", "block"))
    vectors = group["vector"].combine_chunks()
    unit = normalised(vectors, len(vectors[0]))
    a, b = np.nonzero(np.triu(unit @ unit.T >= cosine, 1))
    if apart:
        across = block[a] != block[b]
        a, b = a[across], b[across]
    if not len(a):
        return None
    keys = group["cells"].combine_chunks().flatten().to_numpy().reshape(len(nodes), -1)
    links = np.zeros(len(nodes), np.int64)
    for start in range(0, len(a), 1 << 16):
        left, right = a[start:start + (1 << 16)], b[start:start + (1 << 16)]
        here = first_shared(keys[left], keys[right]) == cell
        np.add.at(links, left[here], copies[right[here]])
        np.add.at(links, right[here], copies[left[here]])
    near = reached(a, b, len(nodes))
    some = np.unique(np.concatenate([a, b]))
    return pa.RecordBatch.from_arrays([pa.array(nodes[some]), pa.array(links[some]), pa.array(nodes[near[some]])],
                                      ["node", "links", "near"])


def groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[tuple, pa.Table]]:
    """The stretches of equal ``keys`` of sorted batches."""
    held, last = [], None
    for batch in batches:
        values = np.column_stack([batch[k].to_numpy() for k in keys])
        edges = [0, *(np.flatnonzero((values[1:] != values[:-1]).any(axis=1)) + 1), len(values)]
        for start, stop in zip(edges, edges[1:]):
            if start == stop:
                continue
            key = tuple(values[start].tolist())
            if held and key != last:
                yield last, pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, stop - start))
            last = key
    if held:
        yield last, pa.Table.from_batches(held)


def links(vectors: DataFrame, cosine: float) -> DataFrame:
    """(node, links, near) for the vectors (node, copies, label, vector) with links, once for each cell that has any."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (cell, low, high), group in groups(batches, ["cell", "low", "high"]):
            found = linked(group, cell, low != high, cosine) if group.num_rows > 1 else None
            if found is not None:
                yield found
    met = in_blocks(stage(with_cells(vectors), "hashed-vectors"))
    dealt = met.repartition("cell", "low", "high").sortWithinPartitions("cell", "low", "high")
    return stage(dealt.mapInArrow(compare, "node long, links long, near long"), "vector-links")


def identity(vector: Column) -> list[Column]:
    """128 bits that stand for a vector."""
    return [F.xxhash64(vector).alias("hash_1"), F.xxhash64(F.lit(1), vector).alias("hash_2")]


def near_copies(rows: DataFrame, cosine: float = 0.98) -> DataFrame:
    """Links vectors of equal label with a cosine of ``cosine`` or more.

    ``rows`` has vec_id, label and embedding. Returns vec_id, n_links (other rows linked directly), component_id (the
    smallest vec_id reachable) and kept, which is true for the row whose vec_id that is. Rows without a label, and vectors
    that are null, empty or zero or hold nulls, NaN or infinite numbers, link with nothing, nor do vectors of different
    length. Equal vectors always link; repeated rows count each. Of pairs just at the limit about 1 in 40,000 never shares a
    cell; a closer pair is less likely to be missed.
    """
    vector = F.col("embedding").cast("array<double>")
    keyed = rows.select("vec_id", F.col("label").cast("long").alias("label"), vector.alias("vector"), *identity(vector))
    same = ["label", "hash_1", "hash_2"]
    able = keyed.filter(F.col("label").isNotNull() & usable(F.col("vector")))
    distinct = stage(able.groupBy(*same).agg(
        F.count("*").alias("copies"), F.min("vec_id").alias("least_id"), F.first("vector").alias("vector")).withColumn(
        "node", F.monotonically_increasing_id()), "vectors")
    found = links(distinct.select("node", "copies", "label", "vector"), cosine)
    totals = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups_of = components(found.select(F.col("node").alias("a"), F.col("near").alias("b")))
    told = distinct.select(*same, "node", "copies", "least_id").join(totals, "node", "left").join(groups_of, "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    least = told.groupBy("component").agg(F.min("least_id").alias("component_id"))
    told = told.join(least, "component").select(
        *same, (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), "component_id")
    component = F.coalesce("component_id", "vec_id")
    usable_rows = keyed.select("vec_id", *(F.when(F.col("label").isNotNull() & usable(F.col("vector")), F.col(c)).alias(c) for c in same))
    return usable_rows.join(told, same, "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"))

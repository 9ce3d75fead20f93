"""Exact nearest neighbours of a stated query set, by a block matrix join on small integers.

Vectors are rounded to 8-bit integers with one scale each, and their rounding error is kept as a length. Queries and
candidates are dealt to blocks, and every block of queries meets every block of candidates in one group. There the
product of the two integer matrices gives all distances with a margin of the two rounding errors; only pairs that can
still be among the nearest within their margin are computed again on the original vectors. Each group returns
the nearest of its block, and the blocks of a query are merged by rank.
"""

from __future__ import annotations

from heapq import nsmallest

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUERY_BLOCK = 512
CANDIDATE_BLOCK = 4096
LEVELS = 127


def usable(vector: Column) -> Column:
    """True for vectors that are not null or empty, hold only finite numbers, and are not all zero."""
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(sound & F.exists(vector, lambda x: x != 0), F.lit(False))


def rounded(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit integers, the scale of each row, and the length of what rounding changed."""
    scale = np.abs(vectors).max(axis=1) / LEVELS
    scale[scale == 0] = 1
    whole = np.rint(vectors / scale[:, None]).astype(np.int8)
    return whole, scale, np.linalg.norm(vectors - whole * scale[:, None], axis=1)


def rounded_distances(a: tuple, b: tuple) -> tuple[np.ndarray, np.ndarray]:
    """Distances between the rounded rows, and how far the true ones can be from them.

    Products of 8-bit integers are summed in double precision, which holds them exactly.
    """
    (whole_a, scale_a, error_a), (whole_b, scale_b, error_b) = a, b
    left, right = whole_a.astype(float), whole_b.astype(float)
    squares = ((left ** 2).sum(1) * scale_a ** 2)[:, None] + ((right ** 2).sum(1) * scale_b ** 2)[None, :]
    squares -= 2 * (left @ right.T) * scale_a[:, None] * scale_b[None, :]
    distance = np.sqrt(np.maximum(squares, 0))
    # The last term covers the cancellation in ``squares`` for vectors that are almost equal.
    slip = 1e-6 * (np.linalg.norm(left, axis=1)[:, None] * scale_a[:, None] + 1e-300)
    return distance, error_a[:, None] + error_b[None, :] + slip


def nearest_in_block(queries: pd.DataFrame, candidates: pd.DataFrame, count: int) -> pd.DataFrame:
    """The ``count`` nearest candidates of each query, ties to the smaller id; never the query's own id."""
    columns = ["query_id", "vec_id", "score"]
    if queries.empty or candidates.empty:
        return pd.DataFrame(columns=columns)
    points, others = (np.stack(df["vector"].to_numpy()).astype(float) for df in (queries, candidates))
    ids = candidates["vec_id"].to_numpy()
    distance, margin = rounded_distances(rounded(points), rounded(others))
    own = queries["vec_id"].to_numpy()[:, None] == ids[None, :]
    distance[own] = np.inf
    limit = np.partition(distance + margin, min(count, len(ids)) - 1, axis=1)[:, min(count, len(ids)) - 1]
    found = []
    for row, query in enumerate(queries["vec_id"]):
        near = np.flatnonzero((distance[row] - margin[row] <= limit[row]) & ~own[row])
        exact = np.sqrt(((others[near] - points[row]) ** 2).sum(1))
        found += [(query, i, d) for d, i in nsmallest(count, zip(exact.tolist(), ids[near].tolist()))]
    return pd.DataFrame(found, columns=columns)


def once_each(rows: pd.DataFrame) -> pd.DataFrame:
    """One row per vec_id; of different vectors under one id, the smallest by its numbers."""
    if rows["vec_id"].is_unique:
        return rows
    order = sorted(range(len(rows)), key=lambda i: (rows["vec_id"].iloc[i], tuple(rows["vector"].iloc[i])))
    return rows.iloc[order].drop_duplicates("vec_id")


def nearest(vectors: DataFrame, is_query: Column, count: int = 10) -> DataFrame:
    """query_id, rank (from 1), vec_id and score, the Euclidean distance, for each query row against all other rows.

    ``vectors`` has vec_id and vector, an array of numbers; vectors are compared with those of their own length. Unusable
    vectors take no part, other columns are left out. Ties go to the smaller vec_id. Rows that repeat a vec_id count as one. With fewer candidates than ``count`` all are returned. Blocks are
    bounded in size; the work is that of queries times candidates.
    """
    usable_rows = vectors.filter(usable(F.col("vector")) & F.col("vec_id").isNotNull()).select(
        "vec_id", "vector", is_query.alias("is_query"))
    rows, asked = usable_rows.agg(F.count("*"), F.count_if("is_query")).first()
    query_blocks, candidate_blocks = (max(1, -(-n // size)) for n, size in (
        (asked, QUERY_BLOCK), (rows, CANDIDATE_BLOCK)))

    def dealt(df: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        return df.select("vec_id", "vector", F.size("vector").alias("length"), F.pmod(F.xxhash64("vec_id"), F.lit(own_blocks)).alias(own),
                         F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(other_blocks - 1).cast("bigint"))).alias(other))
    queries = dealt(usable_rows.filter("is_query"), "query_block", query_blocks, "block", candidate_blocks)
    candidates = dealt(usable_rows, "block", candidate_blocks, "query_block", query_blocks)
    keys = ["length", "query_block", "block"]
    close = queries.groupBy(*keys).cogroup(candidates.groupBy(*keys)).applyInPandas(
        lambda q, c: nearest_in_block(once_each(q), once_each(c), count), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    ranked = close.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)
    return ranked.select("query_id", "rank", "vec_id", "score")

"""Small DataFrame building blocks shared by the operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                  payload: Sequence[str] | None = None) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` tuple.

    ``row_number() == 1`` over the key, which Spark plans as a partial
    ``WindowGroupLimit`` in every map task before the shuffle: a hot key is
    cut to one row per task before it moves, so skew does not concentrate
    rows in one reducer. All ``order`` columns compare descending; the last
    one should be a unique id so that ties cannot occur.
    """
    from pyspark.sql import Window
    cols = list(payload) if payload is not None else df.columns
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in order])
    ranked = df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1)
    keep = list(dict.fromkeys([*keys, *order, *cols]))
    return ranked.select(*keep)


def with_one_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate to every row of ``df``.

    An equi-join on a constant key: the one-row side is broadcast, nothing
    else moves. An empty ``df`` stays empty.
    """
    return df.withColumn("_one", F.lit(1)).join(
        F.broadcast(one_row.withColumn("_one", F.lit(1))), "_one").drop("_one")


def union_all(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part, allowMissingColumns=True)
    return out


def is_blank(c: Column) -> Column:
    return c.isNull() | (F.trim(c) == "")


def running_by_chunks(df: DataFrame, keys: Sequence[str], chunk: str, order: Sequence[str],
                      sums: dict[str, Column] | None = None, lasts: dict[str, Column] | None = None,
                      mins: dict[str, Column] | None = None, itself: bool = True) -> DataFrame:
    """Running values along each key's ``order``, computed chunk by chunk.

    ``chunk`` must grow with ``order`` (for example the hour of an event
    time), so each chunk is a contiguous stretch of a key's sequence. Adds,
    for every row: ``name`` = running sum of ``sums[name]``, the last non-null
    ``lasts[name]`` or the smallest ``mins[name]``, over the whole key up to the
    row, with the row ``itself`` or without. For each name ``_before_<name>``
    holds the value before the row's chunk (null sums read as 0), which is what
    a row that opens its chunk starts from.

    Windows run per (key, chunk); the carries come from a window over the
    per-chunk summaries, which are as many as the key's chunks. No task
    holds a key's whole sequence, so a hot key is spread over its chunks.
    """
    sums, lasts, mins = sums or {}, lasts or {}, mins or {}
    pos = F.struct(*[F.col(c) for c in order])
    w_in = (Window.partitionBy(*keys, chunk).orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow if itself else -1))
    out = df
    for name, col in sums.items():
        out = out.withColumn(f"_v_{name}", col).withColumn(f"_in_{name}", F.sum(f"_v_{name}").over(w_in))
    for name, col in lasts.items():
        out = out.withColumn(f"_v_{name}", col).withColumn(
            f"_in_{name}", F.last(f"_v_{name}", ignorenulls=True).over(w_in))
    for name, col in mins.items():
        out = out.withColumn(f"_v_{name}", col).withColumn(f"_in_{name}", F.min(f"_v_{name}").over(w_in))
    summary = out.groupBy(*keys, chunk).agg(
        *[F.sum(f"_v_{n}").alias(f"_t_{n}") for n in sums],
        *[F.max_by(f"_v_{n}", F.when(F.col(f"_v_{n}").isNotNull(), pos)).alias(f"_t_{n}") for n in lasts],
        *[F.min(f"_v_{n}").alias(f"_t_{n}") for n in mins])
    across = Window.partitionBy(*keys).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(
        *keys, chunk,
        *[F.coalesce(F.sum(f"_t_{n}").over(across), F.lit(0)).alias(f"_before_{n}") for n in sums],
        *[F.last(f"_t_{n}", ignorenulls=True).over(across).alias(f"_before_{n}") for n in lasts],
        *[F.min(f"_t_{n}").over(across).alias(f"_before_{n}") for n in mins])
    out = out.join(summary, [*keys, chunk])
    for n in sums:
        own = F.col(f"_in_{n}") if itself else F.coalesce(f"_in_{n}", F.lit(0))
        out = out.withColumn(n, F.col(f"_before_{n}") + own)
    for n in lasts:
        out = out.withColumn(n, F.coalesce(F.col(f"_in_{n}"), F.col(f"_before_{n}")))
    for n in mins:
        out = out.withColumn(n, F.least(f"_in_{n}", f"_before_{n}"))
    names = [*sums, *lasts, *mins]
    return out.drop(*[f"_v_{n}" for n in names], *[f"_in_{n}" for n in names])

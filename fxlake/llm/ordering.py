"""Global order without a global sort: key ranges, and positions within groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

STRATA = 256


def range_buckets(df: DataFrame, key: str, rows_per_bucket: int = 1000) -> Column:
    """A bucket number that never falls as the numeric ``key`` rises.

    Buckets hold about ``rows_per_bucket`` rows. The key's quantiles (at most 255 numbers)
    come to the driver; each stretch between two of them is cut evenly when the
    table is larger than 256 buckets. A null key gets bucket -1.
    """
    shares = [i / STRATA for i in range(1, STRATA)]
    rows, low, high, cuts = df.agg(
        F.count(key), F.min(key), F.max(key), F.percentile_approx(key, shares, 10_000)).first()
    if not rows:
        return F.lit(-1).cast("bigint")
    edges = [low, *cuts, high + 1]
    parts = max(1, -(-rows // (STRATA * rows_per_bucket)))
    value = F.col(key)
    stratum = F.size(F.filter(F.lit(cuts), lambda cut: cut <= value))
    if parts == 1:
        return F.when(value.isNull(), -1).otherwise(stratum).cast("bigint")
    start = F.element_at(F.lit(edges), stratum + 1)
    width = F.element_at(F.lit(edges), stratum + 2) - start
    part = F.least(F.floor((value - start) * F.lit(float(parts)) / F.greatest(width, F.lit(1))), F.lit(parts - 1))
    return F.when(value.isNull(), -1).otherwise(stratum * parts + part).cast("bigint")


def running_positions(df: DataFrame, groups: Sequence[str], chunk: str, order: Sequence[str],
                      sizes: dict[str, str]) -> DataFrame:
    """Adds, for every ``name: size column`` of ``sizes``, the total of that size over all
    rows of the same group that come before the row in (``chunk``, ``order``).

    Rows are sorted per (group, chunk) only, so a group of any size is spread over its
    chunks; the offsets between chunks come from one small row per chunk.
    """
    inside = Window.partitionBy(*groups, chunk).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    across = Window.partitionBy(*groups).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0).cast("bigint")
    bases = df.groupBy(*groups, chunk).agg(*[F.sum(c).alias(f"_sum_{n}") for n, c in sizes.items()])
    bases = bases.select(*[F.col(c).alias(f"_key_{c}") for c in [*groups, chunk]], *[
        F.coalesce(F.sum(f"_sum_{n}").over(across), zero).alias(f"_base_{n}") for n in sizes])
    placed = df.withColumns({f"_in_{n}": F.coalesce(F.sum(c).over(inside), zero) for n, c in sizes.items()})
    same = [F.col(c).eqNullSafe(F.col(f"_key_{c}")) for c in [*groups, chunk]]
    joined = placed.join(bases, same)
    return joined.select(*df.columns, *[(F.col(f"_in_{n}") + F.col(f"_base_{n}")).alias(n) for n in sizes])

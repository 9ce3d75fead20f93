"""Provider status vocabularies as Column expressions.

Three different vocabularies exist and are kept apart on purpose:
``domain_status`` (Quarantined/Inactive/Pending/Active), ``health_status``
(the monitoring view: Disabled/Critical/Degraded/Never Fetched/Stale/Warning/
Healthy) and ``diagnosis_level`` (Critical/Inactive/Warning/Unknown/Healthy).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from fxlake.functions.rate_math import MICROS, boundary_diff, elapsed_micros, ts_literal

# Streak that blocks scheduled loads (quarantine) and streak that disables a provider.
QUARANTINE_STREAK = 5
DISABLE_STREAK = 10


def _blank(c: Column) -> Column:
    return c.isNull() | (F.trim(c) == "")


def domain_status() -> Column:
    """Quarantined (streak >= 5); Inactive; Pending (never succeeded, needs a key it lacks); Active."""
    cf = F.col("consecutive_failures")
    return (F.when(cf >= QUARANTINE_STREAK, "Quarantined")
            .when(~F.col("is_active"), "Inactive")
            .when(F.col("last_successful_fetch").isNull() & F.col("requires_authentication")
                  & _blank(F.col("api_key_reference")), "Pending")
            .otherwise("Active"))


def is_healthy() -> Column:
    return (domain_status() == "Active") & (F.col("consecutive_failures") == 0)


def may_fetch() -> Column:
    return F.col("is_active") & (F.col("consecutive_failures") < QUARANTINE_STREAK)


def hours_since(col: str, as_of: dt.datetime) -> Column:
    """Hour boundaries crossed from ``col`` to ``as_of`` (null when ``col`` is null)."""
    return boundary_diff("hour", col, ts_literal(as_of))


def health_status(as_of: dt.datetime) -> Column:
    """Monitoring status, first match: Disabled, Critical (>= 5), Degraded (>= 3),
    Never Fetched, Stale (> 24 h), Warning (> 2 h), Healthy. Hours count boundaries."""
    cf = F.col("consecutive_failures")
    hours = hours_since("last_successful_fetch", as_of)
    return (F.when(~F.col("is_active"), "Disabled")
            .when(cf >= 5, "Critical")
            .when(cf >= 3, "Degraded")
            .when(F.col("last_successful_fetch").isNull(), "Never Fetched")
            .when(hours > 24, "Stale")
            .when(hours > 2, "Warning")
            .otherwise("Healthy"))


def is_stale(as_of: dt.datetime, stale_hours: int = 24, null_is_stale: bool = False) -> Column:
    """Last success more than ``stale_hours`` of elapsed time before ``as_of``."""
    last = F.col("last_successful_fetch")
    older = elapsed_micros(last, ts_literal(as_of)) > F.lit(stale_hours * MICROS["hour"])
    return (last.isNull() | older) if null_is_stale else (last.isNotNull() & older)


def diagnosis_level(as_of: dt.datetime, stale_hours: int = 24, critical: int = 3) -> Column:
    """Critical (quarantined); Inactive; Critical (streak >= critical); Warning (failing or
    stale); Unknown (never succeeded); Healthy."""
    cf = F.col("consecutive_failures")
    return (F.when(cf >= QUARANTINE_STREAK, "Critical")
            .when(~F.col("is_active"), "Inactive")
            .when(cf >= critical, "Critical")
            .when((cf > 0) | is_stale(as_of, stale_hours), "Warning")
            .when(F.col("last_successful_fetch").isNull(), "Unknown")
            .otherwise("Healthy"))


def diagnosis_advice(as_of: dt.datetime, stale_hours: int = 24) -> Column:
    """Sorted advice codes: quarantined, stale, failing (streak 1-4), inactive, needs_key."""
    cf = F.col("consecutive_failures")
    codes = F.array(
        F.when(cf >= QUARANTINE_STREAK, F.lit("quarantined")),
        F.when(is_stale(as_of, stale_hours), F.lit("stale")),
        F.when((cf > 0) & (cf < QUARANTINE_STREAK), F.lit("failing")),
        F.when(~F.col("is_active") & (cf < QUARANTINE_STREAK), F.lit("inactive")),
        F.when(F.col("last_successful_fetch").isNull() & F.col("requires_authentication"),
               F.lit("needs_key")),
    )
    return F.array_sort(F.array_distinct(F.array_compact(codes)))


def may_recover(as_of: dt.datetime, cooldown: dt.timedelta = dt.timedelta(hours=1)) -> Column:
    """Quarantined, and the last failure is known and at least ``cooldown`` before ``as_of``."""
    last = F.col("last_failed_fetch")
    waited = elapsed_micros(last, ts_literal(as_of)) >= F.lit(int(cooldown.total_seconds() * 1e6))
    return (F.col("consecutive_failures") >= QUARANTINE_STREAK) & F.coalesce(waited, F.lit(False))

"""Outages of providers: from a first failed fetch to the next successful one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxlake.functions.providers import DISABLE_STREAK, QUARANTINE_STREAK
from fxlake.operators.common import running_by_chunks
from fxlake.operators.health import failure_streaks, order_key


def provider_outages(log: DataFrame, provider: DataFrame, block_at: int = QUARANTINE_STREAK,
                     disable_at: int = DISABLE_STREAK) -> DataFrame:
    """One row per outage of every known provider, single failures included.

    A partial success neither ends an outage nor counts as a failure. Times are those of completion, or of the start where
    that is null. Output: provider_id, first_fetch_id, outage_start, outage_end (null while open), failures, blocked_at and
    disabled_at (when the provider reached ``block_at`` and ``disable_at`` failures in a row) and last_error.

    The failures of an outage share the number of successes before them. That number runs over (provider, day) chunks,
    and outages are summed up map-side first, so one that never ends is no burden to a single task.
    """
    known = log.join(provider.select("provider_id").distinct(), "provider_id", "left_semi")
    known = known.withColumn("fetch_completed", F.coalesce("fetch_completed", "fetch_started"))
    rows = failure_streaks(known).withColumn("moment", order_key("fetch_completed"))
    rows = running_by_chunks(rows.withColumn("day", F.to_date("moment")), ["provider_id"], "day", ["moment", "fetch_id"],
                             sums={"successes": (F.col("status") == "Success").cast("long")})
    place = F.struct("moment", "fetch_id")

    def reached(streak: int):
        return F.min(F.when(F.col("streak") == streak, F.col("fetch_completed")))
    outages = rows.filter("status = 'Failed'").groupBy("provider_id", "successes").agg(
        F.min_by("fetch_id", place).alias("first_fetch_id"), F.min_by("fetch_completed", place).alias("outage_start"),
        F.count("*").cast("int").alias("failures"), reached(block_at).alias("blocked_at"),
        reached(disable_at).alias("disabled_at"), F.max_by("error_message", place).alias("last_error"))
    ends = rows.filter("status = 'Success'").select(
        "provider_id", (F.col("successes") - 1).alias("successes"), F.col("fetch_completed").alias("outage_end"))
    return outages.join(ends, ["provider_id", "successes"], "left").select(
        F.col("provider_id").cast("bigint").alias("provider_id"), F.col("first_fetch_id").cast("bigint").alias("first_fetch_id"),
        "outage_start", "outage_end", "failures", "blocked_at", "disabled_at", "last_error")

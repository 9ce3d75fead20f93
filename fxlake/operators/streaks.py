"""Provider health from daily summaries of the fetch log.

A summary holds what one day did to a provider's failure streak. Summaries of consecutive days merge into the provider's
state, so a log that grows needs only its new days read; the days before are one small row per provider each.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxlake.functions import providers as P
from fxlake.functions.rate_math import date_literal
from fxlake.operators.health import COMPLETED


def fetch_time() -> Column:
    """When a fetch counts: its completion, or its start where that is null."""
    return F.coalesce("fetch_completed", "fetch_started")


def since(log: DataFrame, day: dt.date | None) -> DataFrame:
    """The fetches that count on ``day`` or later; all of them for no day.

    The conditions are on single columns, so Spark skips the files and row groups of earlier days.
    """
    if day is None:
        return log
    first = date_literal(day).cast("timestamp")
    return log.filter((F.col("fetch_completed") >= first) | (F.col("fetch_completed").isNull() & (F.col("fetch_started") >= first)))


def summarise_days(log: DataFrame) -> DataFrame:
    """One row per provider and day with completed fetches.

    ``failures`` of the day; ``lead``, those before its first Success (all if there is none); ``inner``, the highest streak after a
    Success; ``tail``, the streak at its end, null without a Success; ``succeeded`` and ``failed``, the last of either kind as
    (time, fetch_id). PartialSuccess counts as succeeded but keeps the streak. Every fetch has a start time.
    """
    done = log.filter(F.col("status").isin(COMPLETED)).select(
        "provider_id", "fetch_id", "status", fetch_time().alias("time")).withColumn("day", F.to_date("time"))
    so_far = Window.partitionBy("provider_id", "day").orderBy("time", "fetch_id").rowsBetween(Window.unboundedPreceding, 0)
    failed, success = F.col("status") == "Failed", F.col("status") == "Success"
    done = done.withColumn("run", F.count_if(failed).over(so_far)).withColumn(
        "reset", F.max(F.when(success, F.col("run"))).over(so_far))
    last = F.struct("time", "fetch_id")
    return done.groupBy("provider_id", "day").agg(
        F.count_if(failed).alias("failures"),
        F.coalesce(F.max(F.when(F.col("reset").isNull(), F.col("run"))), F.lit(0)).alias("lead"),
        F.coalesce(F.max(F.col("run") - F.col("reset")), F.lit(0)).alias("inner"),
        (F.max("run") - F.max("reset")).alias("tail"),
        F.max(F.when(~failed, last)).alias("succeeded"), F.max(F.when(failed, last)).alias("failed"))


def merge_days(days: DataFrame, provider: DataFrame, disable_at: int = P.DISABLE_STREAK) -> DataFrame:
    """The health columns of every provider from the summaries of all its days.

    Streaks run on from day to day. A provider without completed fetches gets streak 0, null times and disabled false.
    """
    through = Window.partitionBy("provider_id").orderBy("day")
    upto = through.rowsBetween(Window.unboundedPreceding, 0)
    total = F.sum("failures").over(upto)
    # A Success sets the streak to the day's tail; from then on it grows as the total does.
    days = days.withColumn("total", total).withColumn("offset", F.col("tail") - F.col("total"))
    days = days.withColumn("streak", F.col("total") + F.coalesce(F.last("offset", ignorenulls=True).over(upto), F.lit(0)))
    days = days.withColumn("carried", F.coalesce(F.lag("streak").over(through), F.lit(0)))
    state = days.groupBy("provider_id").agg(
        F.max_by("streak", "day").alias("streak"), F.max(F.greatest(F.col("carried") + F.col("lead"), "inner")).alias("top"),
        F.max("succeeded").alias("succeeded"), F.max("failed").alias("failed"))
    top = F.coalesce("top", F.lit(0)).cast("int")
    return provider.select("provider_id").join(state, "provider_id", "left").select(
        "provider_id", F.coalesce("streak", F.lit(0)).cast("int").alias("consecutive_failures"), top.alias("max_streak"),
        F.col("succeeded.time").alias("last_successful_fetch"), F.col("failed.time").alias("last_failed_fetch"),
        (top >= disable_at).alias("disabled"))

"""The clock a job runs against.

``as_of`` is an explicit UTC timestamp that replaces every "now" of a job, and ``today`` is its date. Without it, the
session option ``fxlake.asOf`` or the environment variable FXLAKE_AS_OF pins the clock, for example to the end of a
landed snapshot, so that results can be reproduced. Otherwise it is the time at which the Spark application started,
which all steps of a run share.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import SparkSession


def resolve_as_of(spark: SparkSession, as_of: str | None = None) -> dt.datetime:
    value = as_of or spark.conf.get("fxlake.asOf", None) or os.environ.get("FXLAKE_AS_OF")
    if value:
        return dt.datetime.fromisoformat(str(value))
    started = spark.sparkContext.startTime / 1000
    return dt.datetime.fromtimestamp(started, dt.timezone.utc).replace(tzinfo=None, microsecond=0)


def today_of(as_of: dt.datetime) -> dt.date:
    return as_of.date()

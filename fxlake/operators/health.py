"""Provider and ingest health: failure streaks, fetch statistics, error groups, dashboards.

Per-provider state is rebuilt from the fetch log without sending a
provider's whole history to one task: the log is cut into (provider, day)
chunks, each chunk is summarised in parallel, and only the small chunk
summaries are ordered per provider to carry the failure streak across days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxlake.functions import providers as P
from fxlake.functions.rate_math import (
    MICROS, boundary_diff, date_literal, elapsed_micros, floor_div, ts_literal,
)
from fxlake.operators.common import top_per_group, with_one_row

COMPLETED = ["Success", "PartialSuccess", "Failed"]
SEVERITIES = ["Info", "Warning", "Error", "Critical"]


def _cnt(cond: Column) -> Column:
    return F.count_if(cond)


# --- failure streaks ---------------------------------------------------------

def failure_streaks(log: DataFrame, ts: str = "fetch_completed", order_id: str = "fetch_id") -> DataFrame:
    """Running failure streak after every completed fetch.

    Rules: Success resets the streak to 0; PartialSuccess keeps it; Failed
    adds one. Rows apply per provider in (``ts``, ``order_id``) order, rows
    without a time last. Output:
    the completed rows with ``streak``. The streak is computed in (provider,
    day) chunks: inside a chunk with windows, across chunks from a running
    aggregate over the chunk summaries, so no task holds a provider's
    whole history.
    """
    done = (log.filter(F.col("status").isin(COMPLETED))
            .withColumn("_k", order_key(ts))
            .withColumn("_chunk", F.to_date("_k"))
            .withColumn("_fail", (F.col("status") == "Failed").cast("int"))
            .withColumn("_succ", F.col("status") == "Success"))
    in_chunk = (Window.partitionBy("provider_id", "_chunk").orderBy("_k", order_id)
                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    done = done.withColumn("_rf", F.sum("_fail").over(in_chunk))
    done = done.withColumn("_ls", F.max(F.when(F.col("_succ"), F.col("_rf"))).over(in_chunk))
    summary = done.groupBy("provider_id", "_chunk").agg(
        F.sum("_fail").alias("_total"),
        F.max(F.when(F.col("_succ"), F.col("_rf"))).alias("_last_s"))
    across = Window.partitionBy("provider_id").orderBy("_chunk")
    before = across.rowsBetween(Window.unboundedPreceding, -1)
    # carry_in(k) = S(k-1) + M(j), j the last chunk before k holding a success, where
    # S is the running failure total and M(j) = tail(j) - S(j) = -(failures up to j's last success).
    summary = (summary
               .withColumn("_s", F.sum("_total").over(across.rowsBetween(Window.unboundedPreceding, 0)))
               .withColumn("_m", F.when(F.col("_last_s").isNotNull(),
                                        F.col("_total") - F.col("_last_s") - F.col("_s"))))
    summary = summary.withColumn(
        "_carry", F.coalesce(F.sum("_total").over(before), F.lit(0))
        + F.coalesce(F.last("_m", ignorenulls=True).over(before), F.lit(0)))
    done = done.join(summary.select("provider_id", "_chunk", "_carry"), ["provider_id", "_chunk"])
    streak = F.when(F.col("_ls").isNull(), F.col("_carry") + F.col("_rf")).otherwise(
        F.col("_rf") - F.col("_ls")).cast("int")
    return done.withColumn("streak", streak).drop("_chunk", "_fail", "_succ", "_rf", "_ls", "_carry", "_k")


def order_key(ts: str) -> Column:
    """Sort key that applies rows with an unknown time after every timed row."""
    return F.coalesce(F.col(ts), F.lit("9999-12-31 00:00:00").cast("timestamp"))


def rebuild_provider_health(log: DataFrame, provider: DataFrame,
                            disable_at: int = P.DISABLE_STREAK) -> DataFrame:
    """Provider health columns recomputed from the whole fetch log.

    One row per provider: final streak, highest streak, last success (Success
    or PartialSuccess), last failure, and ``disabled`` once the streak reached
    ``disable_at`` at any point (a later success does not undo it). A fetch without
    a completion time counts at its start. Providers
    without completed fetches get streak 0, null times and disabled false.
    """
    log = log.withColumn("fetch_completed", F.coalesce("fetch_completed", "fetch_started"))
    rows = failure_streaks(log).withColumn("_k", order_key("fetch_completed"))

    def last_of(df: DataFrame, name: str, value: str) -> DataFrame:
        best = top_per_group(df.select("provider_id", "_k", "fetch_id", value), ["provider_id"],
                             ["_k", "fetch_id"])
        return best.select("provider_id", F.col(value).alias(name))

    state = (rows.groupBy("provider_id").agg(F.max("streak").alias("max_streak"))
             .join(last_of(rows, "consecutive_failures", "streak"), "provider_id")
             .join(last_of(rows.filter(F.col("status").isin("Success", "PartialSuccess")),
                           "last_successful_fetch", "fetch_completed"), "provider_id", "left")
             .join(last_of(rows.filter(F.col("status") == "Failed"), "last_failed_fetch",
                           "fetch_completed"), "provider_id", "left"))
    out = provider.select("provider_id").join(state, "provider_id", "left")
    return out.select(
        "provider_id",
        F.coalesce("consecutive_failures", F.lit(0)).cast("int").alias("consecutive_failures"),
        F.coalesce("max_streak", F.lit(0)).cast("int").alias("max_streak"),
        "last_successful_fetch", "last_failed_fetch",
        (F.coalesce("max_streak", F.lit(0)) >= disable_at).alias("disabled"))


def apply_rebuilt_health(provider: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """The provider table with its health columns replaced by ``rebuilt``; disabled ones inactive."""
    cols = ["consecutive_failures", "last_successful_fetch", "last_failed_fetch"]
    r = rebuilt.select("provider_id", *[F.col(c).alias(f"_r_{c}") for c in cols], F.col("disabled").alias("_dis"))
    out = provider.join(r, "provider_id", "left")
    for c in cols:
        out = out.withColumn(c, F.col(f"_r_{c}"))
    out = out.withColumn("is_active", F.col("is_active") & ~F.coalesce(F.col("_dis"), F.lit(False)))
    return out.select(*provider.columns)


# --- per-provider views --------------------------------------------------------

def provider_health(provider: DataFrame, log: DataFrame, as_of: dt.datetime, days: int = 30) -> DataFrame:
    """Per provider: fetch counts over the last ``days``, truncated mean success duration,
    hour boundaries since the last success and failure, and the monitoring status."""
    since = ts_literal(as_of - dt.timedelta(days=days))
    recent = log.filter(F.col("fetch_started") >= since)
    success = F.col("status") == "Success"
    stats = recent.groupBy("provider_id").agg(
        F.count(F.lit(1)).alias("total"),
        _cnt(success).alias("successful"),
        _cnt(F.col("status") == "Failed").alias("failed"),
        F.sum(F.when(success, F.col("duration_ms").cast("bigint"))).alias("_sum"),
        F.count(F.when(success, F.col("duration_ms"))).alias("_n"))
    out = provider.join(stats, "provider_id", "left")
    # Integer mean, truncated: the remainder is removed before dividing.
    avg_ms = F.when(F.col("_n") > 0, ((F.col("_sum") - F.pmod(F.col("_sum"), F.col("_n"))) / F.col("_n")).cast("bigint"))
    return out.select(
        "provider_id",
        F.coalesce("total", F.lit(0)).alias("total"),
        F.coalesce("successful", F.lit(0)).alias("successful"),
        F.coalesce("failed", F.lit(0)).alias("failed"),
        avg_ms.alias("avg_ms"),
        P.hours_since("last_successful_fetch", as_of).alias("hours_since_success"),
        P.hours_since("last_failed_fetch", as_of).alias("hours_since_failure"),
        P.health_status(as_of).alias("status"))


def _pct_2(num: Column, den: Column, half_even: bool = True) -> Column:
    """num * 100 / den to 2 places (0 when den is 0), as DECIMAL(7,2)."""
    q = F.try_divide(num.cast("decimal(20,0)") * F.lit(100).cast("decimal(3,0)"),
                     den.cast("decimal(20,0)"))
    r = F.bround(q, 2) if half_even else F.round(q, 2)
    return F.coalesce(r, F.lit(0)).cast("decimal(7,2)")


def provider_statistics(provider: DataFrame, rate_fact: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Rate count and date span of the last 12 months, with estimated fetch statistics.

    Attempts are estimated as max(whole elapsed days since creation, 1) when
    any fetch time is set, else 0; failed is the current streak; the success
    rate rounds half-even to 2 places. The interval is the gap between first
    and last fetch divided by attempts - 1, in whole seconds.
    """
    today = as_of.date()
    lo = F.add_months(date_literal(today), -12)
    rates = rate_fact.filter(F.col("valid_date").between(lo, date_literal(today))).groupBy("provider_id").agg(
        F.count(F.lit(1)).alias("rates"), F.min("valid_date").alias("oldest"),
        F.max("valid_date").alias("newest"))
    out = provider.join(rates, "provider_id", "left")
    fetched = F.col("last_successful_fetch").isNotNull() | F.col("last_failed_fetch").isNotNull()
    days = floor_div(elapsed_micros("created", ts_literal(as_of)), MICROS["day"])
    attempts = F.when(fetched, F.greatest(days, F.lit(1))).otherwise(0).cast("int")
    failed = F.when(fetched, F.col("consecutive_failures")).otherwise(0).cast("int")
    first = F.coalesce("last_successful_fetch", "created")
    last = F.coalesce("last_successful_fetch", "last_failed_fetch")
    gap = elapsed_micros(first, last)
    n = (F.col("attempts") - 1).cast("bigint") * F.lit(1_000_000)
    interval = F.when((F.col("attempts") > 1) & last.isNotNull(),
                      (F.signum(gap) * ((F.abs(gap) - F.pmod(F.abs(gap), n)) / n)).cast("bigint"))
    out = out.withColumn("attempts", attempts).withColumn("failed", failed)
    return out.select(
        "provider_id", F.coalesce("rates", F.lit(0)).alias("rates"), "oldest", "newest", "attempts",
        (F.col("attempts") - F.col("failed")).cast("int").alias("successful"), "failed",
        _pct_2(F.col("attempts") - F.col("failed"), F.col("attempts")).alias("success_rate"),
        interval.alias("interval_s"))


def provider_reliability(provider: DataFrame, log: DataFrame, stats: DataFrame) -> DataFrame:
    """Observed attempts and success rate from the whole log next to the estimated rate."""
    obs = log.filter(F.col("status") != "Running").groupBy("provider_id").agg(
        F.count(F.lit(1)).alias("observed_attempts"),
        _cnt(F.col("status").isin("Success", "PartialSuccess")).alias("observed_success"))
    out = provider.select("provider_id").join(obs, "provider_id", "left").join(
        stats.select("provider_id", F.col("success_rate").alias("estimated_rate")), "provider_id", "left")
    att = F.coalesce("observed_attempts", F.lit(0))
    suc = F.coalesce("observed_success", F.lit(0))
    return out.select("provider_id", att.alias("observed_attempts"), suc.alias("observed_success"),
                      _pct_2(suc, att).alias("observed_rate"), "estimated_rate")


def fleet_health(provider: DataFrame, as_of: dt.datetime, stale_hours: int = 24) -> DataFrame:
    """One row: total, healthy, unhealthy, quarantined and stale providers, and a score.

    healthy follows the domain status (Active, streak 0); the score is the
    percentage at diagnosis level Healthy, 0 for an empty table.
    """
    healthy = P.is_healthy()
    agg = provider.agg(
        F.count(F.lit(1)).alias("total"), _cnt(healthy).alias("healthy"),
        _cnt(~healthy).alias("unhealthy"),
        _cnt(F.col("consecutive_failures") >= P.QUARANTINE_STREAK).alias("quarantined"),
        _cnt(P.is_stale(as_of, stale_hours, null_is_stale=True)).alias("stale"),
        _cnt(P.diagnosis_level(as_of, stale_hours) == "Healthy").alias("_h"))
    return agg.select("total", "healthy", "unhealthy", "quarantined", "stale",
                      F.when(F.col("total") > 0, F.col("_h") / F.col("total") * 100).otherwise(0.0)
                      .cast("double").alias("score"))


# --- system-wide ---------------------------------------------------------------

def system_health(provider: DataFrame, currency: DataFrame, rate_fact: DataFrame, log: DataFrame,
                  as_of: dt.datetime) -> DataFrame:
    """One row of system metrics with a verdict; one aggregate per table, no repeated scans."""
    today = date_literal(as_of.date())
    prov = provider.agg(
        F.count(F.lit(1)).alias("total_providers"),
        _cnt(F.col("is_active")).alias("active_providers"),
        _cnt(P.health_status(as_of) == "Critical").alias("quarantined"))
    cur = currency.agg(F.count(F.lit(1)).alias("total_currencies"))
    rates = rate_fact.agg(F.count(F.lit(1)).alias("total_rates"), F.max("valid_date").alias("latest_date"),
                          F.min("valid_date").alias("oldest_date"))
    fetch = log.filter(F.to_date("fetch_started") == today).agg(
        F.count(F.lit(1)).alias("fetches_today"),
        _cnt(F.col("status") == "Success").alias("successful_today"),
        _cnt(F.col("status") == "Failed").alias("failed_today"))
    row = with_one_row(with_one_row(with_one_row(prov, cur), rates), fetch)
    verdict = (F.when(F.col("quarantined") > floor_div(F.col("total_providers"), 2), "Unhealthy")
               .when((F.col("quarantined") > 0)
                     | (F.col("failed_today") > floor_div(F.col("successful_today"), 2)), "Degraded")
               .otherwise("Healthy"))
    return row.select("total_providers", "active_providers", "quarantined", "total_currencies",
                      "total_rates", "latest_date", "oldest_date", "fetches_today", "successful_today",
                      "failed_today", verdict.alias("verdict"))


DASHBOARD_METRICS = ["TotalProviders", "ActiveProviders", "QuarantinedProviders", "TotalCurrencies",
                     "TotalExchangeRates", "LatestRateDate", "OldestRateDate", "TotalFetchesToday",
                     "SuccessfulFetchesToday", "FailedFetchesToday", "SuccessRateToday"]


def health_dashboard(system: DataFrame) -> DataFrame:
    """The system_health row unpivoted into eleven (metric, text value, 'Info', null) rows."""
    rate = F.when(F.col("fetches_today") > 0, F.round(
        F.col("successful_today").cast("decimal(20,0)") * F.lit(100).cast("decimal(3,0)")
        / F.col("fetches_today").cast("decimal(20,0)"), 2).cast("decimal(10,2)").cast("string")
    ).otherwise(F.lit("0"))
    values = [F.col("total_providers"), F.col("active_providers"), F.col("quarantined"),
              F.col("total_currencies"), F.col("total_rates"),
              F.coalesce(F.date_format("latest_date", "yyyy-MM-dd"), F.lit("")),
              F.coalesce(F.date_format("oldest_date", "yyyy-MM-dd"), F.lit("")),
              F.col("fetches_today"), F.col("successful_today"), F.col("failed_today"), rate]
    pairs = F.array(*[F.struct(F.lit(m).alias("metric"), v.cast("string").alias("value"))
                      for m, v in zip(DASHBOARD_METRICS, values)])
    return system.select(F.inline(pairs)).select(
        "metric", "value", F.lit("Info").alias("status"), F.lit(None).cast("string").alias("detail"))


# --- logs ----------------------------------------------------------------------

def error_groups(errors: DataFrame, as_of: dt.datetime, n: int = 50, hours: int = 24,
                 severity: str | None = None) -> DataFrame:
    """Errors of the last ``hours`` grouped by exact (source, message); the n most recent groups.

    Groups are formed over every matching row first and only then limited,
    ordered by last_seen descending, then source and message.
    """
    window = F.col("logged_at").between(ts_literal(as_of - dt.timedelta(hours=hours)), ts_literal(as_of))
    rows = errors.filter(window)
    if severity is not None:
        wanted = "Info" if severity in ("Info", "Information") else severity
        rows = rows.filter(F.col("severity") == wanted)
    groups = rows.groupBy("source", "message").agg(
        F.count(F.lit(1)).alias("count"), F.min("logged_at").alias("first_seen"),
        F.max("logged_at").alias("last_seen"))
    return groups.orderBy(F.col("last_seen").desc(), "source", "message").limit(n)


def guess_severity(source: Column) -> Column:
    s = F.lower(source)
    return (F.when(s.contains("critical") | s.contains("fatal"), "Critical")
            .when(s.contains("error"), "Error").when(s.contains("warning"), "Warning")
            .otherwise("Info"))


def format_span(start: Column, end: Column) -> Column:
    """end - start as d.hh:mm:ss in whole seconds."""
    secs = floor_div(elapsed_micros(start, end), MICROS["second"]).cast("bigint")
    d = floor_div(secs, 86400).cast("bigint")
    rest = F.pmod(secs, F.lit(86400))
    return F.format_string("%d.%02d:%02d:%02d", d, (rest / 3600).cast("int"),
                           (F.pmod(rest, F.lit(3600)) / 60).cast("int"), F.pmod(rest, F.lit(60)).cast("int"))


def format_reports(groups: DataFrame) -> DataFrame:
    """Report text for error groups: first day, span, counted label and guessed severity."""
    return groups.select(
        "source", "message", F.date_format("first_seen", "yyyy-MM-dd").alias("first_day"),
        format_span(F.col("first_seen"), F.col("last_seen")).alias("span"),
        F.concat(F.col("message"), F.lit(" (Count: "), F.col("count").cast("string"), F.lit(")")).alias("label"),
        guess_severity(F.col("source")).alias("guessed"))


def filter_errors(errors: DataFrame, users: DataFrame, as_of: dt.datetime, hours: int = 24,
                  severity: str | None = None, start=None, end=None) -> DataFrame:
    """Errors with requester email and minutes ago, newest first.

    Default: logged at or before ``as_of`` and at most ``hours * 60`` minute
    boundaries ago. The severity and range variants have no age cap.
    """
    minutes = boundary_diff("minute", "logged_at", ts_literal(as_of))
    rows = errors.withColumn("minutes_ago", minutes)
    if severity is None and start is None and end is None:
        rows = rows.filter((F.col("logged_at") <= ts_literal(as_of)) & (F.col("minutes_ago") <= hours * 60))
    if severity is not None:
        rows = rows.filter(F.col("severity") == ("Info" if severity == "Information" else severity))
    if start is not None:
        rows = rows.filter(F.col("logged_at") >= ts_literal(start))
    if end is not None:
        rows = rows.filter(F.col("logged_at") <= ts_literal(end))
    u = users.select(F.col("user_id"), "email")
    out = rows.join(u, "user_id", "left")
    return out.select("error_id", "logged_at", "severity", "source", "message", "email",
                      "minutes_ago").orderBy(F.col("logged_at").desc(), F.col("error_id").desc())


def filter_fetch_logs(log: DataFrame, provider_id=None, status: str | None = None, start=None,
                      end=None, n: int | None = None) -> DataFrame:
    """Fetch log rows by provider, status and inclusive start-time range; newest first; optional top n."""
    cond = F.lit(True)
    if provider_id is not None:
        cond = cond & (F.col("provider_id") == provider_id)
    if status is not None:
        cond = cond & (F.col("status") == status)
    if start is not None:
        cond = cond & (F.col("fetch_started") >= ts_literal(start))
    if end is not None:
        cond = cond & (F.col("fetch_started") <= ts_literal(end))
    out = log.filter(cond).orderBy(F.col("fetch_started").desc(), F.col("fetch_id").desc())
    return out.limit(n) if n is not None else out


def recent_fetch_activity(log: DataFrame, provider: DataFrame, users: DataFrame, n: int = 50,
                          provider_id=None, failed_only: bool = False) -> DataFrame:
    """The newest n fetches with provider code, requester email and duration.

    Filters (and the inner join that drops unknown providers) apply before
    the limit; the limit is a bounded top-k, then the email is attached.
    """
    rows = log
    if failed_only:
        rows = rows.filter(F.col("status") == "Failed")
    if provider_id is not None:
        rows = rows.filter(F.col("provider_id") == provider_id)
    rows = rows.join(provider.select("provider_id", F.col("code").alias("provider_code")), "provider_id")
    top = rows.orderBy(F.col("fetch_started").desc(), F.col("fetch_id").desc()).limit(n)
    u = users.select(F.col("user_id").alias("requested_by"), "email")
    return top.join(u, "requested_by", "left").select(
        "fetch_id", "provider_code", "fetch_started", "status", "email", "duration_ms")


def fetch_durations(log: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Boundary-counted milliseconds of each fetch, and minutes, hours and days since it started."""
    now = ts_literal(as_of)
    return log.select(
        "fetch_id", boundary_diff("millisecond", "fetch_started", "fetch_completed").alias("ms"),
        boundary_diff("minute", "fetch_started", now).alias("minutes"),
        boundary_diff("hour", "fetch_started", now).alias("hours"),
        boundary_diff("day", "fetch_started", now).alias("days"))

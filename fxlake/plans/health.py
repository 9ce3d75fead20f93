"""Health, audit and monitoring jobs over a folder of tables."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxlake.functions import providers as P
from fxlake.operators import health as H
from fxlake.operators import streaks
from fxlake.operators.outages import provider_outages as find_outages
from fxlake.plans.clock import resolve_as_of
from fxlake.session import run_folder
from fxlake.sources.store import table_exists
from fxlake.sources.tables import Tables


def provider_status(spark: SparkSession, root: str) -> DataFrame:
    """Domain status of every provider with healthy and may-fetch flags."""
    p = Tables(spark, root).provider_dim
    return p.select("provider_id", P.domain_status().alias("status"), P.is_healthy().alias("healthy"),
                    P.may_fetch().alias("may_fetch"))


def provider_diagnosis(spark: SparkSession, root: str, as_of: str | None = None, stale_hours: int = 24,
                       critical: int = 3, cooldown_hours: int = 1) -> DataFrame:
    """Health level, advice codes and recovery eligibility of every provider."""
    clock = resolve_as_of(spark, as_of)
    p = Tables(spark, root).provider_dim
    return p.select("provider_id", P.diagnosis_level(clock, stale_hours, critical).alias("level"),
                    P.diagnosis_advice(clock, stale_hours).alias("advice"),
                    P.may_recover(clock, dt.timedelta(hours=cooldown_hours)).alias("may_recover"))


def provider_health(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """30-day fetch statistics and monitoring status per provider."""
    t = Tables(spark, root)
    return H.provider_health(t.provider_dim, t.fetch_log, resolve_as_of(spark, as_of))


def provider_statistics(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Last year's rate coverage and estimated fetch statistics per provider."""
    t = Tables(spark, root)
    return H.provider_statistics(t.provider_dim, t.rate_fact, resolve_as_of(spark, as_of))


def provider_reliability_report(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Observed fetch success from the whole log next to the estimated success rate."""
    t = Tables(spark, root)
    stats = H.provider_statistics(t.provider_dim, t.rate_fact, resolve_as_of(spark, as_of))
    return H.provider_reliability(t.provider_dim, t.fetch_log, stats)


def provider_outages(spark: SparkSession, root: str) -> DataFrame:
    """Every outage of every provider in the fetch log: its length, failures, last error and when it blocked the provider."""
    t = Tables(spark, root)
    return find_outages(t.fetch_log, t.provider_dim)


def fleet_health(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Healthy, unhealthy, quarantined and stale provider counts with a fleet score."""
    return H.fleet_health(Tables(spark, root).provider_dim, resolve_as_of(spark, as_of))


def system_health(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """One row of system metrics and a verdict."""
    t = Tables(spark, root)
    return H.system_health(t.provider_dim, t.currency_dim, t.rate_fact, t.fetch_log,
                           resolve_as_of(spark, as_of))


def health_dashboard(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Eleven named health metrics as text rows."""
    return H.health_dashboard(system_health(spark, root, as_of))


def error_groups(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """The 50 most recently seen (source, message) groups of the last 24 hours."""
    return H.error_groups(Tables(spark, root).error_log, resolve_as_of(spark, as_of))


def format_reports(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Report text columns for the recent error groups."""
    return H.format_reports(error_groups(spark, root, as_of))


def filter_errors(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Errors of the last 24 hours with user email and minutes ago, newest first."""
    t = Tables(spark, root)
    return H.filter_errors(t.error_log, t.app_account, resolve_as_of(spark, as_of))


def filter_fetch_logs(spark: SparkSession, root: str, status: str = "Failed",
                      start: str = "2025-10-01 00:00:00",
                      end: str = "2025-10-31 23:59:59.999999") -> DataFrame:
    """Failed fetches started in October 2025, newest first."""
    log = Tables(spark, root).fetch_log
    return H.filter_fetch_logs(log, status=status, start=start, end=end).select(
        "fetch_id", "provider_id", "fetch_started", "status", "error_message")


def recent_fetch_activity(spark: SparkSession, root: str, n: int = 50,
                          failed_only: bool = True) -> DataFrame:
    """The 50 newest failed fetches with provider code and requester email."""
    t = Tables(spark, root)
    return H.recent_fetch_activity(t.fetch_log, t.provider_dim, t.app_account, n, failed_only=failed_only)


def fetch_durations(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Boundary-counted fetch durations and ages."""
    return H.fetch_durations(Tables(spark, root).fetch_log, resolve_as_of(spark, as_of))


def rebuild_provider_health(spark: SparkSession, root: str, out: str | None = None,
                            write: bool = True) -> DataFrame:
    """Provider health rebuilt from the full fetch log; writes the updated provider table."""
    t = Tables(spark, root)
    rebuilt = H.rebuild_provider_health(t.fetch_log, t.provider_dim)
    if not write:
        return rebuilt
    folder = out or run_folder(spark, "rebuild_provider_health")
    rebuilt.write.mode("overwrite").parquet(os.path.join(folder, "provider_health"))
    saved = spark.read.parquet(os.path.join(folder, "provider_health"))
    H.apply_rebuilt_health(t.provider_dim, saved).write.mode("overwrite").parquet(
        os.path.join(folder, "provider_dim.parquet"))
    return saved


def refresh_provider_health(spark: SparkSession, root: str, folder: str | None = None,
                            redo_from: dt.date | None = None) -> DataFrame:
    """Provider health after reading only the days of the fetch log that no earlier run with the same ``folder`` has read.

    ``fetch_days`` below ``folder`` keeps one summary per provider and day. The newest day is read again, as it may
    have grown. Pass ``redo_from`` when older fetches were changed or added late. A run that was cut off can be repeated.
    """
    t = Tables(spark, root)
    path = os.path.join(folder or run_folder(spark, "refresh_provider_health"), "fetch_days")
    days = spark.read.schema(streaks.summarise_days(t.fetch_log).schema)
    start = days.parquet(path).agg(F.max("day")).first()[0] if table_exists(spark, path) else None
    if start and redo_from:
        start = min(start, redo_from)
    (streaks.summarise_days(streaks.since(t.fetch_log, start)).repartition("day").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path))
    return streaks.merge_days(days.parquet(path), t.provider_dim)


def group_monitoring(spark: SparkSession, root: str, as_of: str | None = None, n: int = 50) -> DataFrame:
    """Recent failed fetches nested by provider and by status, and providers by health status."""
    t = Tables(spark, root)
    clock = resolve_as_of(spark, as_of)
    act = H.recent_fetch_activity(t.fetch_log, t.provider_dim, t.app_account, n, failed_only=True)
    by_provider = act.groupBy(F.col("provider_code").alias("group_key")).agg(
        F.array_sort(F.collect_list(F.col("fetch_id").cast("string"))).alias("members"))
    by_status = act.groupBy(F.col("status").alias("group_key")).agg(
        F.array_sort(F.collect_list(F.col("fetch_id").cast("string"))).alias("members"))
    health = t.provider_dim.select("code", P.health_status(clock).alias("group_key"))
    by_health = health.groupBy("group_key").agg(F.array_sort(F.collect_list("code")).alias("members"))
    parts = [by_provider.withColumn("by", F.lit("provider")), by_status.withColumn("by", F.lit("status")),
             by_health.withColumn("by", F.lit("health"))]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.select("by", "group_key", "members", F.size("members").cast("bigint").alias("count"))


# Reference SQL (DuckDB, tables registered as views under their names)
# stating what the log reports return, with the as-of instant fixed to 2025-11-06 12:00 UTC;
# stored instants are read in UTC whatever the session time zone.
# date_diff counts unit boundaries crossed, as the reports do.
_AS_OF_SQL = "TIMESTAMP '2025-11-06 12:00:00'"
FILTER_ERRORS_SQL = f"""
SELECT e.error_id, e.logged_at, e.severity, e.source, e.message, a.email,
       date_diff('minute', timezone('UTC', e.logged_at), {_AS_OF_SQL}) AS minutes_ago
FROM error_log e LEFT JOIN app_account a ON a.user_id = e.user_id
WHERE timezone('UTC', e.logged_at) <= {_AS_OF_SQL}
  AND date_diff('minute', timezone('UTC', e.logged_at), {_AS_OF_SQL}) <= 1440
ORDER BY e.logged_at DESC, e.error_id DESC"""

FILTER_FETCH_LOGS_SQL = """
SELECT fetch_id, provider_id, fetch_started, status, error_message FROM fetch_log
WHERE status = 'Failed'
  AND timezone('UTC', fetch_started) BETWEEN TIMESTAMP '2025-10-01 00:00:00'
                                           AND TIMESTAMP '2025-10-31 23:59:59.999999'
ORDER BY fetch_started DESC, fetch_id DESC"""

ERROR_GROUPS_SQL = f"""
SELECT source, message, count(*) AS count, min(logged_at) AS first_seen, max(logged_at) AS last_seen
FROM error_log
WHERE timezone('UTC', logged_at) BETWEEN {_AS_OF_SQL} - INTERVAL 24 HOUR AND {_AS_OF_SQL}
GROUP BY source, message
ORDER BY last_seen DESC, source, message
LIMIT 50"""

RECENT_FETCH_ACTIVITY_SQL = """
SELECT f.fetch_id, p.code AS provider_code, f.fetch_started, f.status, a.email, f.duration_ms
FROM fetch_log f
JOIN provider_dim p ON p.provider_id = f.provider_id
LEFT JOIN app_account a ON a.user_id = f.requested_by
WHERE f.status = 'Failed'
ORDER BY f.fetch_started DESC, f.fetch_id DESC
LIMIT 50"""

FETCH_DURATIONS_SQL = f"""
SELECT fetch_id,
       date_diff('millisecond', timezone('UTC', fetch_started), timezone('UTC', fetch_completed)) AS ms,
       date_diff('minute', timezone('UTC', fetch_started), {_AS_OF_SQL}) AS minutes,
       date_diff('hour', timezone('UTC', fetch_started), {_AS_OF_SQL}) AS hours,
       date_diff('day', timezone('UTC', fetch_started), {_AS_OF_SQL}) AS days
FROM fetch_log"""

# Provider reports. avg_ms is the mean of the stored Success durations, nulls skipped.
PROVIDER_STATUS_SQL = """
WITH s AS (
  SELECT provider_id, consecutive_failures, is_active,
         CASE WHEN consecutive_failures >= 5 THEN 'Quarantined'
              WHEN NOT is_active THEN 'Inactive'
              WHEN last_successful_fetch IS NULL AND requires_authentication
                   AND coalesce(trim(api_key_reference), '') = '' THEN 'Pending'
              ELSE 'Active' END AS status
  FROM provider_dim)
SELECT provider_id, status, status = 'Active' AND consecutive_failures = 0 AS healthy,
       is_active AND consecutive_failures < 5 AS may_fetch
FROM s"""

_PROVIDER_HEALTH_SQL = f"""
provider_health AS (
  SELECT p.provider_id,
         count(f.fetch_id) AS total,
         count(f.fetch_id) FILTER (WHERE f.status = 'Success') AS successful,
         count(f.fetch_id) FILTER (WHERE f.status = 'Failed') AS failed,
         CAST(trunc(sum(f.duration_ms) FILTER (WHERE f.status = 'Success')
                    / count(f.duration_ms) FILTER (WHERE f.status = 'Success')) AS BIGINT) AS avg_ms,
         date_diff('hour', timezone('UTC', any_value(p.last_successful_fetch)), {_AS_OF_SQL}) AS hours_since_success,
         date_diff('hour', timezone('UTC', any_value(p.last_failed_fetch)), {_AS_OF_SQL}) AS hours_since_failure,
         CASE WHEN NOT any_value(p.is_active) THEN 'Disabled'
              WHEN any_value(p.consecutive_failures) >= 5 THEN 'Critical'
              WHEN any_value(p.consecutive_failures) >= 3 THEN 'Degraded'
              WHEN any_value(p.last_successful_fetch) IS NULL THEN 'Never Fetched'
              WHEN date_diff('hour', timezone('UTC', any_value(p.last_successful_fetch)), {_AS_OF_SQL}) > 24 THEN 'Stale'
              WHEN date_diff('hour', timezone('UTC', any_value(p.last_successful_fetch)), {_AS_OF_SQL}) > 2 THEN 'Warning'
              ELSE 'Healthy' END AS status
  FROM provider_dim p
  LEFT JOIN fetch_log f ON f.provider_id = p.provider_id
        AND timezone('UTC', f.fetch_started) >= {_AS_OF_SQL} - INTERVAL 30 DAY
  GROUP BY p.provider_id)"""

PROVIDER_HEALTH_SQL = f"""
WITH {_PROVIDER_HEALTH_SQL.strip()}
SELECT * FROM provider_health"""

SYSTEM_HEALTH_SQL = f"""
WITH {_PROVIDER_HEALTH_SQL.strip()},
m AS (
  SELECT (SELECT count(*) FROM provider_dim) AS total_providers,
         (SELECT count(*) FROM provider_dim WHERE is_active) AS active_providers,
         (SELECT count(*) FROM provider_health WHERE status = 'Critical') AS quarantined,
         (SELECT count(*) FROM currency_dim) AS total_currencies,
         (SELECT count(*) FROM rate_fact) AS total_rates,
         (SELECT max(valid_date) FROM rate_fact) AS latest_date,
         (SELECT min(valid_date) FROM rate_fact) AS oldest_date,
         (SELECT count(*) FROM fetch_log WHERE CAST(timezone('UTC', fetch_started) AS DATE) = DATE '2025-11-06') AS fetches_today,
         (SELECT count(*) FROM fetch_log WHERE CAST(timezone('UTC', fetch_started) AS DATE) = DATE '2025-11-06'
                                           AND status = 'Success') AS successful_today,
         (SELECT count(*) FROM fetch_log WHERE CAST(timezone('UTC', fetch_started) AS DATE) = DATE '2025-11-06'
                                           AND status = 'Failed') AS failed_today)
SELECT *, CASE WHEN quarantined > total_providers // 2 THEN 'Unhealthy'
               WHEN quarantined > 0 OR failed_today > successful_today // 2 THEN 'Degraded'
               ELSE 'Healthy' END AS verdict
FROM m"""

# Provider diagnosis and fleet reports; a quarantined provider is not also advised as inactive.
_PROVIDER_STATUS_SQL = """
CASE WHEN consecutive_failures >= 5 THEN 'Quarantined'
     WHEN NOT is_active THEN 'Inactive'
     WHEN last_successful_fetch IS NULL AND requires_authentication
          AND coalesce(trim(api_key_reference), '') = '' THEN 'Pending'
     ELSE 'Active' END"""
_STALE_SQL = f"timezone('UTC', last_successful_fetch) < {_AS_OF_SQL} - INTERVAL 24 HOUR"
_LEVEL_SQL = f"""
CASE WHEN consecutive_failures >= 5 THEN 'Critical'
     WHEN NOT is_active THEN 'Inactive'
     WHEN consecutive_failures >= 3 THEN 'Critical'
     WHEN consecutive_failures > 0 OR coalesce({_STALE_SQL}, false) THEN 'Warning'
     WHEN last_successful_fetch IS NULL THEN 'Unknown'
     ELSE 'Healthy' END"""

PROVIDER_DIAGNOSIS_SQL = f"""
SELECT provider_id, {_LEVEL_SQL.strip()} AS level,
       list_sort(list_filter([
         CASE WHEN consecutive_failures >= 5 THEN 'quarantined' END,
         CASE WHEN coalesce({_STALE_SQL}, false) THEN 'stale' END,
         CASE WHEN consecutive_failures BETWEEN 1 AND 4 THEN 'failing' END,
         CASE WHEN NOT is_active AND consecutive_failures < 5 THEN 'inactive' END,
         CASE WHEN last_successful_fetch IS NULL AND requires_authentication THEN 'needs_key' END],
         lambda x: x IS NOT NULL)) AS advice,
       consecutive_failures >= 5 AND coalesce(
         timezone('UTC', last_failed_fetch) <= {_AS_OF_SQL} - INTERVAL 1 HOUR, false) AS may_recover
FROM provider_dim"""

FLEET_HEALTH_SQL = f"""
SELECT count(*) AS total,
       count(*) FILTER (WHERE {_PROVIDER_STATUS_SQL.strip()} = 'Active' AND consecutive_failures = 0) AS healthy,
       count(*) - count(*) FILTER (WHERE {_PROVIDER_STATUS_SQL.strip()} = 'Active'
                                         AND consecutive_failures = 0) AS unhealthy,
       count(*) FILTER (WHERE consecutive_failures >= 5) AS quarantined,
       count(*) FILTER (WHERE last_successful_fetch IS NULL OR {_STALE_SQL}) AS stale,
       CASE WHEN count(*) = 0 THEN 0.0
            ELSE 100.0 * count(*) FILTER (WHERE {_LEVEL_SQL.strip()} = 'Healthy') / count(*) END AS score
FROM provider_dim"""

# Rate counts of the last twelve months and fetch estimates from the stored provider columns;
# attempts are whole elapsed days since the provider was created.
PROVIDER_STATISTICS_SQL = """
WITH counts AS (
  SELECT provider_id, count(*) AS rates, min(valid_date) AS oldest, max(valid_date) AS newest
  FROM rate_fact
  WHERE valid_date BETWEEN DATE '2025-11-06' - INTERVAL 12 MONTH AND DATE '2025-11-06'
  GROUP BY provider_id),
base AS (
  SELECT p.provider_id, coalesce(c.rates, 0) AS rates, c.oldest, c.newest,
         CASE WHEN p.last_successful_fetch IS NOT NULL OR p.last_failed_fetch IS NOT NULL
              THEN greatest(date_diff('day', timezone('UTC', p.created), TIMESTAMP '2025-11-06 12:00:00')
                            - CASE WHEN timezone('UTC', p.created) + INTERVAL 1 DAY
                                        * date_diff('day', timezone('UTC', p.created), TIMESTAMP '2025-11-06 12:00:00')
                                        > TIMESTAMP '2025-11-06 12:00:00' THEN 1 ELSE 0 END, 1)
              ELSE 0 END AS attempts,
         p.consecutive_failures, p.last_successful_fetch, p.last_failed_fetch, p.created
  FROM provider_dim p LEFT JOIN counts c USING (provider_id)),
s AS (
  SELECT *, CASE WHEN attempts > 0 THEN consecutive_failures ELSE 0 END AS failed,
         CASE WHEN attempts > 0 THEN attempts - consecutive_failures ELSE 0 END AS successful,
         coalesce(last_successful_fetch, created) AS first_fetch,
         coalesce(last_successful_fetch, last_failed_fetch) AS last_fetch
  FROM base)
SELECT provider_id, rates, oldest, newest, CAST(attempts AS INTEGER) AS attempts,
       CAST(successful AS INTEGER) AS successful, CAST(failed AS INTEGER) AS failed,
       CASE WHEN attempts = 0 THEN CAST(0 AS DECIMAL(7,2))
            ELSE CAST(round_even(CAST(successful AS DECIMAL(38,10)) * 100 / attempts, 2) AS DECIMAL(7,2)) END
         AS success_rate,
       CASE WHEN attempts > 1 AND last_fetch IS NOT NULL
            THEN CAST(trunc(epoch(last_fetch - first_fetch) / (attempts - 1)) AS BIGINT) END AS interval_s
FROM s"""

# Failure streaks over each provider's whole completed log in one window (the job computes them
# in day chunks). Completed rows without a completion time apply last, so the last success
# or failure is that of the last row in order, even when its time is null.
REBUILD_PROVIDER_HEALTH_SQL = """
WITH ended AS (
  SELECT provider_id, fetch_id, status, coalesce(fetch_completed, fetch_started) AS ended_at
  FROM fetch_log WHERE status IN ('Success', 'PartialSuccess', 'Failed')),
done AS (
  SELECT *,
         sum(CASE WHEN status = 'Failed' THEN 1 ELSE 0 END) OVER w AS cum_failed,
         max(CASE WHEN status = 'Success' THEN 1 END) OVER w AS any_success
  FROM ended
  WINDOW w AS (PARTITION BY provider_id ORDER BY ended_at NULLS LAST, fetch_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
marked AS (
  SELECT *, max(CASE WHEN status = 'Success' THEN cum_failed END) OVER (
              PARTITION BY provider_id ORDER BY ended_at NULLS LAST, fetch_id
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS failed_at_success
  FROM done),
streaks AS (SELECT *, cum_failed - coalesce(failed_at_success, 0) AS streak FROM marked),
per_provider AS (
  SELECT provider_id,
         arg_max(streak, (coalesce(ended_at, TIMESTAMPTZ '9999-12-31 00:00:00+00'), fetch_id)) AS streak,
         max(streak) AS max_streak,
         arg_max_null(ended_at, (coalesce(ended_at, TIMESTAMPTZ '9999-12-31 00:00:00+00'), fetch_id))
           FILTER (WHERE status IN ('Success', 'PartialSuccess')) AS last_ok,
         arg_max_null(ended_at, (coalesce(ended_at, TIMESTAMPTZ '9999-12-31 00:00:00+00'), fetch_id))
           FILTER (WHERE status = 'Failed') AS last_bad
  FROM streaks GROUP BY provider_id)
SELECT p.provider_id, CAST(coalesce(s.streak, 0) AS INTEGER) AS consecutive_failures,
       CAST(coalesce(s.max_streak, 0) AS INTEGER) AS max_streak,
       s.last_ok AS last_successful_fetch, s.last_bad AS last_failed_fetch,
       coalesce(s.max_streak, 0) >= 10 AS disabled
FROM provider_dim p LEFT JOIN per_provider s USING (provider_id)"""

# The system metrics as eleven text rows; the success rate is half up to 2 places, '0' without fetches.
HEALTH_DASHBOARD_SQL = f"""
WITH m AS ({SYSTEM_HEALTH_SQL.strip()})
SELECT metric, value, 'Info' AS status, CAST(NULL AS VARCHAR) AS detail FROM (
  SELECT 'TotalProviders' AS metric, CAST(total_providers AS VARCHAR) AS value FROM m
  UNION ALL SELECT 'ActiveProviders', CAST(active_providers AS VARCHAR) FROM m
  UNION ALL SELECT 'QuarantinedProviders', CAST(quarantined AS VARCHAR) FROM m
  UNION ALL SELECT 'TotalCurrencies', CAST(total_currencies AS VARCHAR) FROM m
  UNION ALL SELECT 'TotalExchangeRates', CAST(total_rates AS VARCHAR) FROM m
  UNION ALL SELECT 'LatestRateDate', coalesce(strftime(latest_date, '%Y-%m-%d'), '') FROM m
  UNION ALL SELECT 'OldestRateDate', coalesce(strftime(oldest_date, '%Y-%m-%d'), '') FROM m
  UNION ALL SELECT 'TotalFetchesToday', CAST(fetches_today AS VARCHAR) FROM m
  UNION ALL SELECT 'SuccessfulFetchesToday', CAST(successful_today AS VARCHAR) FROM m
  UNION ALL SELECT 'FailedFetchesToday', CAST(failed_today AS VARCHAR) FROM m
  UNION ALL SELECT 'SuccessRateToday',
    CASE WHEN fetches_today = 0 THEN '0'
         ELSE CAST(CAST((2 * successful_today * 10000 + fetches_today) // (2 * fetches_today) AS DECIMAL(38,0))
                   * CAST(0.01 AS DECIMAL(38,2)) AS VARCHAR) END FROM m)"""

# Report text of the error groups; span is d.hh:mm:ss in whole seconds.
FORMAT_REPORTS_SQL = f"""
WITH g AS ({ERROR_GROUPS_SQL.strip()}),
s AS (SELECT *, CAST(floor(epoch(last_seen - first_seen)) AS BIGINT) AS secs FROM g)
SELECT source, message, strftime(timezone('UTC', first_seen), '%Y-%m-%d') AS first_day,
       CAST(secs // 86400 AS VARCHAR) || '.' || lpad(CAST(secs % 86400 // 3600 AS VARCHAR), 2, '0') || ':'
         || lpad(CAST(secs % 3600 // 60 AS VARCHAR), 2, '0') || ':' || lpad(CAST(secs % 60 AS VARCHAR), 2, '0') AS span,
       message || ' (Count: ' || CAST(count AS VARCHAR) || ')' AS label,
       CASE WHEN contains(lower(source), 'critical') OR contains(lower(source), 'fatal') THEN 'Critical'
            WHEN contains(lower(source), 'error') THEN 'Error'
            WHEN contains(lower(source), 'warning') THEN 'Warning' ELSE 'Info' END AS guessed
FROM s"""

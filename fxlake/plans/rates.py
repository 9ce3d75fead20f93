"""Rate-table reports as runnable jobs over a folder of tables.

Each job takes ``(spark, root)`` plus optional parameters, reads the typed
tables under ``root`` and returns the report DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxlake.functions import rate_math as RM
from fxlake.operators import rates as R
from fxlake.operators.upsert import by_codes
from fxlake.plans.clock import resolve_as_of
from fxlake.session import run_folder
from fxlake.sources.tables import Tables


def _rows(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return R.rate_rows(t.rate_fact, t.provider_dim, t.currency_dim)


def enrich_rates(spark: SparkSession, root: str) -> DataFrame:
    """Every stored rate with provider and currency codes (UNKNOWN for orphans)."""
    t = Tables(spark, root)
    return R.enrich_rates(t.rate_fact, t.provider_dim, t.currency_dim)


def latest_rates(spark: SparkSession, root: str, as_of: str | None = None,
                 active_first: bool = False) -> DataFrame:
    """The newest rate of every currency pair across providers, with freshness."""
    return R.latest_rates(_rows(spark, root), resolve_as_of(spark, as_of), active_first)


def latest_rates_by_provider(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """The newest rate of every (provider, pair) among active providers."""
    return R.latest_rates_by_provider(_rows(spark, root), resolve_as_of(spark, as_of))


def last_loaded_rates(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """The most recently loaded rate of every pair, with its load age label."""
    return R.last_loaded_rates(_rows(spark, root), resolve_as_of(spark, as_of))


def current_rates(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Today's rates from active providers."""
    return R.current_rates(_rows(spark, root), resolve_as_of(spark, as_of))


def rates_by_date(spark: SparkSession, root: str, start: str = "2025-10-01", end: str = "2025-10-31",
                  provider_code: str = "ECB") -> DataFrame:
    """October 2025 rates of one provider (run = its code) next to all providers (run = 'all')."""
    rows = _rows(spark, root)
    one = R.rates_by_date(rows, start, end, provider_code).withColumn("run", F.lit(provider_code))
    every = R.rates_by_date(rows, start, end).withColumn("run", F.lit("all"))
    return one.unionByName(every)


def rate_history(spark: SparkSession, root: str, source: str = "EUR", target: str = "USD",
                 start: str = "2024-11-07", end: str = "2025-11-06",
                 provider_code: str | None = None) -> DataFrame:
    """A year of one direct pair, oldest first."""
    return R.rate_history(_rows(spark, root), source, target, start, end, provider_code)


def find_rate_gaps(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Every stretch of weekdays for which an active provider's pair has no rate, for a backfill to fill."""
    t = Tables(spark, root)
    rows = by_codes(t.rate_fact.filter("base_currency_id <> target_currency_id"), t.provider_dim.filter("is_active"),
                    t.currency_dim)
    return R.rate_gaps(rows, ["provider_code", "base_code", "target_code"], resolve_as_of(spark, as_of).date())


def fill_daily_rates(spark: SparkSession, root: str, as_of: str | None = None, out: str | None = None) -> DataFrame:
    """Writes a rate table without holes, for dated tables to be joined to: a row per series and calendar day."""
    t = Tables(spark, root)
    rows = by_codes(t.rate_fact.filter("base_currency_id <> target_currency_id"), t.provider_dim, t.currency_dim)
    path = out or os.path.join(run_folder(spark, "fill_daily_rates"), "daily_rates")
    R.daily_rates(rows, ["provider_code", "base_code", "target_code"], resolve_as_of(spark, as_of).date()).write.parquet(path)
    return spark.read.parquet(path)


def search_rates(spark: SparkSession, root: str, as_of: str | None = None, target: str = "USD",
                 start: str = "2025-01-01", min_rate: str = "0.5", max_rate: str = "2",
                 page: int = 1, size: int = 100) -> DataFrame:
    """USD rates of 2025 with effective rate in [0.5, 2], newest first, first page plus total."""
    clock = resolve_as_of(spark, as_of)
    page_df = R.search_rates(_rows(spark, root), clock, page=page, size=size, target=target,
                             start=start, min_rate=min_rate, max_rate=max_rate)
    return page_df.select(*R.RATE_COLUMNS, "total")


def paginate_rates(spark: SparkSession, root: str, page: int = 3, size: int = 50) -> DataFrame:
    """Page 3 (50 rows) of all rates newest first, with totals and paging flags."""
    page_df = R.page_of_all(_rows(spark, root), page=page, size=size)
    return page_df.select(*R.RATE_COLUMNS, "page_pos", "total", "total_pages", "has_previous",
                          "has_next")


def rate_changes(spark: SparkSession, root: str, start: str = "2025-10-01",
                 end: str = "2025-11-06") -> DataFrame:
    """Change against the previous observation of each series, for rows in the range."""
    return R.rate_changes(_rows(spark, root), start, end)


def pair_availability(spark: SparkSession, root: str) -> DataFrame:
    """Provider coverage of every currency pair among active providers."""
    return R.pair_availability(_rows(spark, root))


def effective_rates(spark: SparkSession, root: str, amount: int = 100) -> DataFrame:
    """Effective rate and the direct and inverse conversion of 100 units, for every stored rate."""
    rf = Tables(spark, root).rate_fact
    fixed = F.lit(amount).cast("decimal(19,6)")
    return rf.select(
        "rate_id", RM.effective_rate().alias("effective_rate"),
        RM.direct_amount(fixed).alias(f"direct_{amount}"),
        F.when(F.col("rate") > 0, RM.inverse_amount(fixed)).alias(f"inverse_{amount}"))


def rate_freshness(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Days since the valid date and the freshness label of every stored rate."""
    today = resolve_as_of(spark, as_of).date()
    rf = Tables(spark, root).rate_fact
    days = RM.days_between("valid_date", RM.date_literal(today))
    return rf.select("rate_id", days.alias("days_old"), RM.freshness_label(days).alias("freshness"),
                     (F.col("valid_date") < RM.date_literal(today)).alias("expired"))


def rate_value_ops(spark: SparkSession, root: str, tolerance_pct: int = 1) -> DataFrame:
    """Scaled form, scaled inverse and a tolerance check against the previous row of the series."""
    rf = Tables(spark, root).rate_fact
    eff = RM.effective_rate()
    with_eff = rf.select("rate_id", "provider_id", "base_currency_id", "target_currency_id",
                         "valid_date", "rate", "multiplier", eff.alias("eff"))
    with_eff = R.previous_in_series(with_eff, ["provider_id", "base_currency_id", "target_currency_id"],
                                    "eff", "_prev")
    prev = F.col("_prev")
    return with_eff.select(
        "rate_id",
        RM.scaled_form("eff").alias("scaled_rate"),
        F.lit(1_000_000).alias("scaled_multiplier"),
        RM.scaled_inverse_exact("rate", "multiplier").alias("inverse_rate"),
        RM.within_pct("eff", prev, tolerance_pct).alias(f"within_{tolerance_pct}pct"))


# Reference SQL (DuckDB, tables registered as views under their names) stating what the
# reports return, with the as-of day fixed to 2025-11-06. The effective rate is computed in
# integers: micro-units of the rate times 10^6, divided half up by the multiplier, scaled 10^-12.
_RATE_ROWS_SQL = """
rate_rows AS (
  SELECT r.rate_id, p.code AS provider_code, p.is_active, b.code AS base_code, t.code AS target_code,
         r.base_currency_id, r.target_currency_id, r.provider_id, r.valid_date, r.rate, r.multiplier, r.created,
         CASE WHEN r.multiplier = 0 THEN NULL ELSE
           CAST((2 * CAST(round(r.rate * 1000000) AS HUGEINT) * 1000000 + r.multiplier)
                // (2 * r.multiplier) AS DECIMAL(38,0)) * CAST(0.000000000001 AS DECIMAL(38,12)) END AS effective_rate
  FROM rate_fact r
  JOIN provider_dim p ON p.provider_id = r.provider_id
  JOIN currency_dim b ON b.currency_id = r.base_currency_id
  JOIN currency_dim t ON t.currency_id = r.target_currency_id)"""

_FRESHNESS_SQL = """
  CAST(DATE '2025-11-06' - valid_date AS INTEGER) AS days_old,
  CASE WHEN DATE '2025-11-06' - valid_date <= 0 THEN 'Current'
       WHEN DATE '2025-11-06' - valid_date <= 1 THEN 'Recent'
       WHEN DATE '2025-11-06' - valid_date <= 7 THEN 'Week Old' ELSE 'Outdated' END AS freshness"""

LATEST_RATES_SQL = f"""
WITH {_RATE_ROWS_SQL.strip()},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY base_currency_id, target_currency_id
                               ORDER BY valid_date DESC, created DESC, rate_id DESC) AS rn
  FROM rate_rows)
SELECT rate_id, provider_code, base_code, target_code, valid_date, rate, multiplier, effective_rate,
{_FRESHNESS_SQL.strip()}
FROM ranked WHERE rn = 1 AND is_active"""

LATEST_RATES_BY_PROVIDER_SQL = f"""
WITH {_RATE_ROWS_SQL.strip()},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY provider_id, base_currency_id, target_currency_id
                               ORDER BY valid_date DESC, created DESC, rate_id DESC) AS rn
  FROM rate_rows WHERE is_active)
SELECT rate_id, provider_code, base_code, target_code, valid_date, rate, multiplier, effective_rate,
{_FRESHNESS_SQL.strip()}
FROM ranked WHERE rn = 1"""

PAIR_AVAILABILITY_SQL = f"""
WITH {_RATE_ROWS_SQL.strip()}
SELECT base_code, target_code, count(DISTINCT provider_code) AS providers,
       string_agg(DISTINCT provider_code, ',' ORDER BY provider_code) AS providers_list,
       max(valid_date) AS newest_date, count(*) AS rows
FROM rate_rows WHERE is_active GROUP BY base_code, target_code"""

ENRICH_RATES_SQL = """
SELECT r.rate_id, coalesce(p.code, 'UNKNOWN') AS provider_code, coalesce(b.code, 'UNKNOWN') AS base_code,
       coalesce(t.code, 'UNKNOWN') AS target_code, r.valid_date, r.rate, r.multiplier,
       CASE WHEN r.multiplier = 0 THEN NULL ELSE
         CAST((2 * CAST(round(r.rate * 1000000) AS HUGEINT) * 1000000 + r.multiplier)
              // (2 * r.multiplier) AS DECIMAL(38,0)) * CAST(0.000000000001 AS DECIMAL(38,12)) END AS effective_rate,
       coalesce(p.name, 'Unknown') AS provider_name
FROM rate_fact r
LEFT JOIN provider_dim p ON p.provider_id = r.provider_id
LEFT JOIN currency_dim b ON b.currency_id = r.base_currency_id
LEFT JOIN currency_dim t ON t.currency_id = r.target_currency_id"""

# The same rate rows with the effective rate kept as an integer count of 10^-12 units, so
# series arithmetic (differences, percent change rounded half up) stays exact in SQL too.
_RATE_UNITS_SQL = """
rate_rows AS (
  SELECT r.rate_id, p.code AS provider_code, p.is_active, b.code AS base_code, t.code AS target_code,
         r.base_currency_id, r.target_currency_id, r.provider_id, r.valid_date, r.rate, r.multiplier, r.created,
         CASE WHEN r.multiplier = 0 THEN NULL ELSE
           (2 * CAST(round(r.rate * 1000000) AS HUGEINT) * 1000000 + r.multiplier) // (2 * r.multiplier) END AS eff_units
  FROM rate_fact r
  JOIN provider_dim p ON p.provider_id = r.provider_id
  JOIN currency_dim b ON b.currency_id = r.base_currency_id
  JOIN currency_dim t ON t.currency_id = r.target_currency_id)"""
_EFF_SQL = "CAST(eff_units AS DECIMAL(38,0)) * CAST(0.000000000001 AS DECIMAL(38,12))"
_RATE_COLUMNS_SQL = f"rate_id, provider_code, base_code, target_code, valid_date, rate, multiplier, {_EFF_SQL} AS effective_rate"

RATE_CHANGES_SQL = f"""
WITH {_RATE_UNITS_SQL.strip()},
series AS (
  SELECT *, lag(eff_units) OVER (PARTITION BY provider_id, base_currency_id, target_currency_id
                                 ORDER BY valid_date, rate_id) AS prev_units
  FROM rate_rows)
SELECT {_RATE_COLUMNS_SQL},
       CAST(prev_units AS DECIMAL(38,0)) * CAST(0.000000000001 AS DECIMAL(38,12)) AS prev_effective,
       CAST(eff_units - prev_units AS DECIMAL(38,0)) * CAST(0.000000000001 AS DECIMAL(38,12)) AS change,
       CASE WHEN prev_units IS NULL OR prev_units = 0 THEN NULL ELSE
         sign(eff_units - prev_units) * sign(prev_units)
         * CAST((2 * abs(eff_units - prev_units) * 100000000 + abs(prev_units)) // (2 * abs(prev_units)) AS DECIMAL(38,0))
         * CAST(0.000001 AS DECIMAL(38,6)) END AS change_pct
FROM series WHERE valid_date BETWEEN DATE '2025-10-01' AND DATE '2025-11-06'"""

LAST_LOADED_RATES_SQL = f"""
WITH {_RATE_UNITS_SQL.strip()},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY base_currency_id, target_currency_id
                               ORDER BY created DESC, rate_id DESC) AS rn
  FROM rate_rows)
SELECT {_RATE_COLUMNS_SQL},
       CAST(date_diff('day', valid_date, DATE '2025-11-06') AS INTEGER) AS days_old,
       date_diff('minute', timezone('UTC', created), TIMESTAMP '2025-11-06 12:00:00') AS minutes_since,
       CASE WHEN date_diff('minute', timezone('UTC', created), TIMESTAMP '2025-11-06 12:00:00') <= 60 THEN 'Fresh'
            WHEN date_diff('minute', timezone('UTC', created), TIMESTAMP '2025-11-06 12:00:00') <= 1440 THEN 'Recent'
            WHEN date_diff('minute', timezone('UTC', created), TIMESTAMP '2025-11-06 12:00:00') <= 10080 THEN 'Week Old'
            ELSE 'Outdated' END AS label
FROM ranked WHERE rn = 1 AND is_active"""

CURRENT_RATES_SQL = f"""
WITH {_RATE_UNITS_SQL.strip()}
SELECT {_RATE_COLUMNS_SQL},
       CAST(date_diff('day', timezone('UTC', created), TIMESTAMP '2025-11-06 12:00:00') AS INTEGER) AS days_old
FROM rate_rows WHERE valid_date = DATE '2025-11-06' AND is_active"""

RATES_BY_DATE_SQL = f"""
WITH {_RATE_UNITS_SQL.strip()}
SELECT {_RATE_COLUMNS_SQL}, 'ECB' AS run FROM rate_rows
WHERE valid_date BETWEEN DATE '2025-10-01' AND DATE '2025-10-31' AND provider_code = 'ECB'
UNION ALL
SELECT {_RATE_COLUMNS_SQL}, 'all' AS run FROM rate_rows
WHERE valid_date BETWEEN DATE '2025-10-01' AND DATE '2025-10-31'"""

RATE_HISTORY_SQL = f"""
WITH {_RATE_UNITS_SQL.strip()}
SELECT {_RATE_COLUMNS_SQL} FROM rate_rows
WHERE upper(base_code) = 'EUR' AND upper(target_code) = 'USD'
  AND valid_date BETWEEN DATE '2024-11-07' AND DATE '2025-11-06'
ORDER BY valid_date, rate_id"""

_SEARCH_ORDER_SQL = "valid_date DESC, created DESC, rate_id DESC"

SEARCH_RATES_SQL = f"""
WITH {_RATE_UNITS_SQL.strip()},
matches AS (
  SELECT * FROM rate_rows
  WHERE upper(target_code) = 'USD' AND valid_date BETWEEN DATE '2025-01-01' AND DATE '2025-11-06'
    AND eff_units BETWEEN 500000000000 AND 2000000000000)
SELECT {_RATE_COLUMNS_SQL}, count(*) OVER () AS total
FROM matches ORDER BY {_SEARCH_ORDER_SQL} LIMIT 100"""

PAGINATE_RATES_SQL = f"""
WITH {_RATE_UNITS_SQL.strip()},
ordered AS (
  SELECT *, row_number() OVER (ORDER BY {_SEARCH_ORDER_SQL}) AS n, count(*) OVER () AS total FROM rate_rows)
SELECT {_RATE_COLUMNS_SQL}, CAST(n - 100 AS INTEGER) AS page_pos, total,
       CAST(ceil(total / 50) AS BIGINT) AS total_pages, true AS has_previous, 3 < ceil(total / 50) AS has_next
FROM ordered WHERE n BETWEEN 101 AND 150"""

RATE_FRESHNESS_SQL = """
SELECT rate_id, CAST(DATE '2025-11-06' - valid_date AS INTEGER) AS days_old,
       CASE WHEN DATE '2025-11-06' - valid_date <= 0 THEN 'Current'
            WHEN DATE '2025-11-06' - valid_date <= 1 THEN 'Recent'
            WHEN DATE '2025-11-06' - valid_date <= 7 THEN 'Week Old' ELSE 'Outdated' END AS freshness,
       valid_date < DATE '2025-11-06' AS expired
FROM rate_fact"""

# 100 * rate / multiplier and 100 * multiplier / rate, half up (away from zero) to 6 places, in micro-units.
EFFECTIVE_RATES_SQL = """
WITH r AS (SELECT rate_id, multiplier, CAST(round(rate * 1000000) AS HUGEINT) AS ru FROM rate_fact)
SELECT rate_id,
       CASE WHEN multiplier = 0 THEN NULL ELSE
         CAST(sign(ru) * sign(multiplier) * ((2 * abs(ru) * 1000000 + abs(multiplier)) // (2 * abs(multiplier)))
              AS DECIMAL(38,0)) * CAST(0.000000000001 AS DECIMAL(38,12)) END AS effective_rate,
       CASE WHEN multiplier = 0 THEN NULL ELSE
         CAST(sign(ru) * sign(multiplier) * ((2 * abs(ru) * 100 + abs(multiplier)) // (2 * abs(multiplier)))
              AS DECIMAL(38,0)) * CAST(0.000001 AS DECIMAL(38,6)) END AS direct_100,
       CASE WHEN ru = 0 THEN NULL ELSE
         CAST(sign(ru) * sign(multiplier)
              * ((2 * 100 * abs(CAST(multiplier AS HUGEINT)) * 1000000000000 + abs(ru)) // (2 * abs(ru)))
              AS DECIMAL(38,0)) * CAST(0.000001 AS DECIMAL(38,6)) END AS inverse_100
FROM r"""

"""Conversion jobs over the request table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxlake.operators import conversion as C
from fxlake.operators import arbitrage, cross_rates
from fxlake.operators.feeds import parse_documents
from fxlake.operators.rates import rate_rows
from fxlake.plans.clock import resolve_as_of
from fxlake.plans.rates import _EFF_SQL, _RATE_UNITS_SQL
from fxlake.session import run_folder
from fxlake.sources.tables import Tables


def _inputs(spark: SparkSession, root: str):
    t = Tables(spark, root)
    return t, rate_rows(t.rate_fact, t.provider_dim, t.currency_dim)


def _layouts(t: Tables) -> DataFrame:
    """Whether each provider quotes target units for one base unit, as Envelope documents do, or the reverse."""
    return parse_documents(t.feed_doc).filter("not malformed and layout is not null").groupBy("provider_code").agg(
        (F.max("layout") == "ecb").alias("per_base"))


def lookup_latest_rate(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """The latest direct rate for every request's pair (pinned provider honoured)."""
    t, rows = _inputs(spark, root)
    return C.lookup_latest_rate(t.conversion_request, rows, t.currency_dim, resolve_as_of(spark, as_of))


def convert_on_date(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Dated requests converted at the rate of exactly their date."""
    t, rows = _inputs(spark, root)
    return C.convert_direct(t.conversion_request, rows, t.currency_dim, resolve_as_of(spark, as_of),
                            dated=True)


def convert_latest(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Undated requests converted at the latest direct rate."""
    t, rows = _inputs(spark, root)
    return C.convert_direct(t.conversion_request, rows, t.currency_dim, resolve_as_of(spark, as_of),
                            dated=False)


def _write_converted(spark: SparkSession, df: DataFrame, job: str, out: str | None) -> DataFrame:
    path = out or os.path.join(run_folder(spark, job), "converted")
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def convert_transactions(spark: SparkSession, root: str, as_of: str | None = None,
                         out: str | None = None, write: bool = True) -> DataFrame:
    """Convert the whole request table (direct, else inverse) and write the converted table."""
    t, rows = _inputs(spark, root)
    df = C.convert(t.conversion_request, rows, t.currency_dim, resolve_as_of(spark, as_of))
    return _write_converted(spark, df, "convert_transactions", out) if write else df


def convert_inverted_providers(spark: SparkSession, root: str, as_of: str | None = None,
                               inverted: tuple[str, ...] = ("CNB", "BNR"), out: str | None = None,
                               write: bool = True) -> DataFrame:
    """Whole-table conversion reading the listed providers' quotes as base per target."""
    t, rows = _inputs(spark, root)
    df = C.convert(t.conversion_request, rows, t.currency_dim, resolve_as_of(spark, as_of), inverted)
    return _write_converted(spark, df, "convert_inverted_providers", out) if write else df


def convert_by_cross_rate(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """The requests for which no provider quotes the pair either way, converted through a third currency."""
    t, rows = _inputs(spark, root)
    clock = resolve_as_of(spark, as_of)
    folder = run_folder(spark, "convert_by_cross_rate")
    # Both are read several times and written once: the requests for the questions they ask and for their amounts.
    kept = {"not_found": C.not_found(t.conversion_request, rows, t.currency_dim, clock), "layouts": _layouts(t)}
    for name, df in kept.items():
        df.write.parquet(os.path.join(folder, name))
    requests, layouts = (spark.read.parquet(os.path.join(folder, name)) for name in kept)
    return cross_rates.convert_resolved(requests, rows, layouts, clock)


def detect_arbitrage(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """For every day, the three-currency round trip that gains most across all providers' quotes."""
    t, rows = _inputs(spark, root)
    return arbitrage.detect_arbitrage(rows, _layouts(t), resolve_as_of(spark, as_of))


# Reference SQL (DuckDB, tables registered as views under their names) stating what the
# conversions return, with today fixed to 2025-11-06. Amounts are rounded half up in integer
# micro-units so the SQL is as exact as the decimal arithmetic of the jobs.
_TODAY = "DATE '2025-11-06'"
_REQUESTS_SQL = f"""
requests AS (
  SELECT q.request_id, q.amount, q.on_date, q.provider_id AS pin,
         upper(q.source_code) AS source, upper(q.target_code) AS target,
         (q.amount IS NULL OR q.amount <= 0 OR coalesce(q.on_date > {_TODAY}, false)
          OR length(q.source_code) IS DISTINCT FROM 3 OR length(q.target_code) IS DISTINCT FROM 3
          OR NOT EXISTS (SELECT 1 FROM currency_dim c WHERE upper(c.code) = upper(q.source_code))
          OR NOT EXISTS (SELECT 1 FROM currency_dim c WHERE upper(c.code) = upper(q.target_code))) AS invalid
  FROM conversion_request q)"""

# The newest direct row of each request's pair, and of its pinned provider within 90 days.
_LATEST_CHOICE_SQL = f"""
candidates AS (
  SELECT q.request_id, q.pin, r.*
  FROM requests q JOIN rate_rows r ON upper(r.base_code) = q.source AND upper(r.target_code) = q.target
  WHERE r.valid_date <= {_TODAY}),
best AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id
                                              ORDER BY valid_date DESC, created DESC, rate_id DESC) AS rn
                 FROM candidates) WHERE rn = 1),
pinned AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id
                                              ORDER BY valid_date DESC, created DESC, rate_id DESC) AS rn
                 FROM candidates
                 WHERE provider_id = pin AND valid_date >= {_TODAY} - 90) WHERE rn = 1),
choice AS (
  SELECT q.request_id,
         CASE WHEN q.pin IS NULL OR b.provider_id = q.pin THEN b.rate_id ELSE p.rate_id END AS rate_id
  FROM requests q LEFT JOIN best b USING (request_id) LEFT JOIN pinned p USING (request_id))"""

LOOKUP_LATEST_RATE_SQL = f"""
WITH {_RATE_UNITS_SQL.strip()},
{_REQUESTS_SQL.strip()},
{_LATEST_CHOICE_SQL.strip()}
SELECT c.request_id, r.rate_id IS NOT NULL AS found, r.rate_id, r.provider_code, r.valid_date, r.rate,
       r.multiplier, {_EFF_SQL.replace('eff_units', 'r.eff_units')} AS effective_rate
FROM choice c LEFT JOIN rate_rows r ON r.rate_id = c.rate_id"""

# amount * rate / multiplier, half up to 6 places, in integer micro-units.
_CONVERTED_SQL = """CASE WHEN r.multiplier = 0 THEN NULL ELSE
  CAST(sign(q.amount) * sign(r.rate) *
       ((2 * abs(CAST(round(q.amount * 1000000) AS HUGEINT)) * abs(CAST(round(r.rate * 1000000) AS HUGEINT))
         + r.multiplier * 1000000) // (2 * r.multiplier * 1000000)) AS DECIMAL(38,0))
  * CAST(0.000001 AS DECIMAL(38,6)) END"""

_CONVERT_COLUMNS_SQL = f"""
  q.request_id,
  CASE WHEN q.invalid THEN 'Invalid' WHEN r.rate_id IS NULL THEN 'NotFound' ELSE 'Ok' END AS status,
  CASE WHEN NOT q.invalid THEN {_CONVERTED_SQL} END AS converted_amount,
  CASE WHEN NOT q.invalid THEN r.rate END AS rate,
  CASE WHEN NOT q.invalid THEN r.multiplier END AS multiplier,
  CASE WHEN NOT q.invalid THEN {_EFF_SQL.replace('eff_units', 'r.eff_units')} END AS effective_rate,
  CASE WHEN NOT q.invalid THEN r.valid_date END AS valid_date,
  CASE WHEN NOT q.invalid THEN r.provider_code END AS provider_code"""

CONVERT_LATEST_SQL = f"""
WITH {_RATE_UNITS_SQL.strip()},
{_REQUESTS_SQL.strip()},
{_LATEST_CHOICE_SQL.strip()}
SELECT {_CONVERT_COLUMNS_SQL.strip()}
FROM requests q JOIN choice c USING (request_id) LEFT JOIN rate_rows r ON r.rate_id = c.rate_id
WHERE q.on_date IS NULL"""

CONVERT_ON_DATE_SQL = f"""
WITH {_RATE_UNITS_SQL.strip()},
{_REQUESTS_SQL.strip()},
dated AS (
  SELECT * FROM (
    SELECT q.request_id, r.rate_id,
           row_number() OVER (PARTITION BY q.request_id ORDER BY r.created DESC, r.rate_id DESC) AS rn
    FROM requests q JOIN rate_rows r
      ON upper(r.base_code) = q.source AND upper(r.target_code) = q.target AND r.valid_date = q.on_date
         AND (q.pin IS NULL OR r.provider_id = q.pin)) WHERE rn = 1)
SELECT {_CONVERT_COLUMNS_SQL.strip()}
FROM requests q LEFT JOIN dated d USING (request_id) LEFT JOIN rate_rows r ON r.rate_id = d.rate_id
WHERE q.on_date IS NOT NULL"""

# Both directions of every searchable request: 'D' looks up (source, target), 'I' the reversed pair.
CONVERT_TRANSACTIONS_SQL = f"""
WITH {_RATE_UNITS_SQL.strip()},
{_REQUESTS_SQL.strip()},
directions AS (
  SELECT request_id, pin, on_date, 'D' AS d, source AS b, target AS t FROM requests
  WHERE NOT invalid AND source <> target
  UNION ALL
  SELECT request_id, pin, on_date, 'I' AS d, target AS b, source AS t FROM requests
  WHERE NOT invalid AND source <> target),
candidates AS (
  SELECT q.request_id, q.d, q.pin, q.on_date, r.rate_id, r.provider_id, r.valid_date, r.created
  FROM directions q JOIN rate_rows r ON upper(r.base_code) = q.b AND upper(r.target_code) = q.t
  WHERE r.valid_date <= {_TODAY}),
dated AS (
  SELECT request_id, d, rate_id FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id, d ORDER BY created DESC, rate_id DESC) AS rn
    FROM candidates WHERE valid_date = on_date AND (pin IS NULL OR provider_id = pin)) WHERE rn = 1),
best AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id, d
                                 ORDER BY valid_date DESC, created DESC, rate_id DESC) AS rn
    FROM candidates WHERE on_date IS NULL) WHERE rn = 1),
pinned AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id, d
                                 ORDER BY valid_date DESC, created DESC, rate_id DESC) AS rn
    FROM candidates WHERE on_date IS NULL AND provider_id = pin AND valid_date >= {_TODAY} - 90) WHERE rn = 1),
undated AS (
  SELECT q.request_id, q.d,
         CASE WHEN q.pin IS NULL OR b.provider_id = q.pin THEN b.rate_id ELSE p.rate_id END AS rate_id
  FROM directions q LEFT JOIN best b ON b.request_id = q.request_id AND b.d = q.d
  LEFT JOIN pinned p ON p.request_id = q.request_id AND p.d = q.d
  WHERE q.on_date IS NULL),
picks AS (
  SELECT request_id, d, rate_id FROM dated UNION ALL
  SELECT request_id, d, rate_id FROM undated WHERE rate_id IS NOT NULL),
chosen AS (
  SELECT request_id, arg_min(rate_id, d) AS rate_id, min(d) = 'I' AS is_inverse
  FROM picks GROUP BY request_id)
SELECT q.request_id,
       CASE WHEN q.invalid THEN 'Invalid' WHEN c.rate_id IS NULL THEN 'NotFound' ELSE 'Ok' END AS status,
       CASE WHEN c.rate_id IS NULL THEN NULL
            WHEN NOT c.is_inverse THEN {_CONVERTED_SQL}
            WHEN r.rate = 0 THEN NULL
            ELSE CAST(sign(q.amount) * sign(r.rate) *
                      ((2 * abs(CAST(round(q.amount * 1000000) AS HUGEINT)) * r.multiplier * 1000000
                        + abs(CAST(round(r.rate * 1000000) AS HUGEINT)))
                       // (2 * abs(CAST(round(r.rate * 1000000) AS HUGEINT)))) AS DECIMAL(38,0))
                 * CAST(0.000001 AS DECIMAL(38,6)) END AS converted_amount,
       r.rate, r.multiplier, r.valid_date, r.provider_code, c.is_inverse
FROM requests q LEFT JOIN chosen c USING (request_id) LEFT JOIN rate_rows r ON r.rate_id = c.rate_id"""

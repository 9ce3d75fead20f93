"""Dimension, settings, constraint and retention jobs over a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxlake.operators import dimensions as D
from fxlake.operators.common import union_all, with_one_row
from fxlake.operators.paging import search_directory
from fxlake.plans.clock import resolve_as_of
from fxlake.plans.health import _PROVIDER_STATUS_SQL
from fxlake.session import run_folder
from fxlake.sources.tables import Tables, table_counts


def search_providers(spark: SparkSession, root: str, active: bool | None = True,
                     term: str | None = "RATES") -> DataFrame:
    """Active providers whose name, code or url contains 'rates', ignoring case."""
    t = Tables(spark, root)
    return D.search_providers(t.provider_dim, t.currency_dim, active, term)


def search_currencies(spark: SparkSession, root: str, term: str | None = "u") -> DataFrame:
    """Currencies whose code contains the upper-cased term."""
    return D.search_currencies(Tables(spark, root).currency_dim, term)


def search_users(spark: SparkSession, root: str, term: str | None = "NOV",
                 role: str | None = "Consumer") -> DataFrame:
    """Consumers matching 'nov' in email or any part of the name, by email."""
    return D.search_users(Tables(spark, root).app_account, term, role)


def page_directory_search(spark: SparkSession, root: str, term: str = "r", page: int = 2, size: int = 3) -> DataFrame:
    """The second page, of three rows each, of the currencies, providers and users that match 'r'."""
    t = Tables(spark, root)
    return search_directory(t.currency_dim, t.provider_dim, t.app_account, term, page, size)


def provider_details(spark: SparkSession, root: str) -> DataFrame:
    """Every provider with base code, status and its settings as a sorted list and a map."""
    t = Tables(spark, root)
    return D.provider_details(t.provider_dim, t.currency_dim, t.provider_config)


def provider_settings_summary(spark: SparkSession, root: str) -> DataFrame:
    """The four scheduling settings of every provider as columns, plus its setting count."""
    t = Tables(spark, root)
    return D.provider_settings_summary(t.provider_dim, t.currency_dim, t.provider_config)


def bulk_key_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Every code a conversion request names, looked up in the currency table."""
    t = Tables(spark, root)
    return D.bulk_key_lookup(t.conversion_request, t.currency_dim)


def label_currencies(spark: SparkSession, root: str) -> DataFrame:
    """Display name and symbol of the well-known currencies."""
    return D.label_currencies(Tables(spark, root).currency_dim)


def normalize_dimensions(spark: SparkSession, root: str) -> DataFrame:
    """Normalised value and validity of every currency, user and provider row."""
    t = Tables(spark, root)
    return D.normalize_dimensions(t.currency_dim, t.app_account, t.provider_dim)


def resolve_settings(spark: SparkSession, root: str) -> DataFrame:
    """Every system setting cast by its type tag, defaults for blank or bad values."""
    return D.resolve_settings(Tables(spark, root).system_config)


def money_ops(spark: SparkSession, root: str) -> DataFrame:
    """Rounded amounts, doubled amounts, a 0.25% fee and the text form of every request."""
    return D.money_ops(Tables(spark, root).conversion_request)


def typed_table_scan(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of the rate, provider, currency and fetch tables, and rates per provider."""
    t = Tables(spark, root)
    out = table_counts(t, ["rate_fact", "provider_dim", "currency_dim", "fetch_log"],
                       {"rate_fact": "provider_id"})
    return out.select("table_name", "provider_id", F.col("rows").cast("bigint").alias("rows"), "exists")


def _write_tables(spark: SparkSession, job: str, tables: dict[str, DataFrame], out: str | None) -> str:
    folder = out or run_folder(spark, job)
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def guarded_delete(spark: SparkSession, root: str, requests: DataFrame, out: str | None = None,
                   write: bool = True) -> DataFrame:
    """Verdicts for ``requests`` (kind, target_id, forced); allowed deletes are applied to
    copies of the dimension tables (settings cascade with their provider) under ``out``."""
    t = Tables(spark, root)
    verdicts = D.guarded_delete(requests, t.currency_dim, t.provider_dim, t.app_account, t.rate_fact)
    if not write:
        return verdicts
    folder = out or run_folder(spark, "guarded_delete")
    verdicts.write.mode("overwrite").parquet(os.path.join(folder, "verdicts.parquet"))
    stored = spark.read.parquet(os.path.join(folder, "verdicts.parquet"))
    _write_tables(spark, "guarded_delete", D.apply_deletes(stored, t.currency_dim, t.provider_dim,
                                                           t.provider_config, t.app_account), folder)
    return stored


def upsert_provider_settings(spark: SparkSession, root: str, changes: DataFrame,
                             as_of: str | None = None) -> DataFrame:
    """All provider settings after applying ``changes``, with the outcome of each, plus rejects."""
    t = Tables(spark, root)
    out = D.upsert_provider_settings(t.provider_config, changes, resolve_as_of(spark, as_of))
    return out.select(F.col("provider_id").cast("bigint").alias("provider_id"), "setting_key",
                      "setting_value", "description", "outcome")


def upsert_system_settings(spark: SparkSession, root: str, changes: DataFrame,
                           as_of: str | None = None) -> DataFrame:
    """Every system setting after upserting ``changes`` by exact key."""
    t = Tables(spark, root)
    return D.upsert_system_settings(t.system_config, changes, resolve_as_of(spark, as_of))


def apply_dimension_changes(spark: SparkSession, root: str, currency_changes: DataFrame,
                            user_changes: DataFrame, provider_changes: DataFrame,
                            as_of: str | None = None) -> DataFrame:
    """One verdict row per change: kind, change_id, key, reason (null when applied)."""
    t = Tables(spark, root)
    clock = resolve_as_of(spark, as_of)
    parts = [D.apply_currency_changes(t.currency_dim, currency_changes, clock),
             D.apply_user_changes(t.app_account, user_changes),
             D.apply_provider_changes(t.provider_dim, t.currency_dim, provider_changes)]
    out = union_all(parts)
    return out.select("kind", F.col("change_id").cast("bigint").alias("change_id"), "key", "reason",
                      F.col("reason").isNull().alias("applied"))


CONSTRAINED = ["rate_fact", "currency_dim", "provider_dim", "provider_config", "fetch_log", "error_log",
               "app_account"]


def check_constraints(spark: SparkSession, root: str, as_of: str | None = None,
                      out: str | None = None, write: bool = True) -> DataFrame:
    """Every broken (table, row, rule); the report and the rate table split into clean and
    quarantined rows are written under ``out``."""
    t = Tables(spark, root)
    report = D.check_constraints({n: getattr(t, n) for n in CONSTRAINED}, resolve_as_of(spark, as_of))
    if not write:
        return report
    folder = out or run_folder(spark, "check_constraints")
    report.write.mode("overwrite").parquet(os.path.join(folder, "violations.parquet"))
    stored = spark.read.parquet(os.path.join(folder, "violations.parquet"))
    bad_ids = stored.filter(F.col("table_name") == "rate_fact").select(
        F.col("row_id").alias("rate_id")).distinct()
    t.rate_fact.join(bad_ids, "rate_id", "left_semi").write.mode("overwrite").parquet(
        os.path.join(folder, "rate_fact_quarantine.parquet"))
    t.rate_fact.join(bad_ids, "rate_id", "left_anti").write.mode("overwrite").parquet(
        os.path.join(folder, "rate_fact.parquet"))
    return stored


def apply_retention(spark: SparkSession, root: str, as_of: str | None = None, out: str | None = None,
                    write: bool = True) -> DataFrame:
    """Kept or expired for every rate, fetch and error row by the configured ages.

    With ``write``, kept rows go to ``<out>/<table>.parquet`` and expired rows
    to ``<out>/archive/<table>.parquet``; the input folder is never rewritten
    while it is being read.
    """
    t = Tables(spark, root)
    clock = resolve_as_of(spark, as_of)
    days = D.retention_days(t.system_config)
    ids = {"rate_fact": "rate_id", "fetch_log": "fetch_id", "error_log": "error_id"}
    marked = {}
    for table, time_col, key, _, against in D.RETENTION:
        df = with_one_row(getattr(t, table), days.select(F.col(key).alias("_days")))
        marked[table] = D.split_retention(df, time_col, "_days", clock, against).drop("_days")
    report = union_all([df.select(F.lit(name).alias("table_name"),
                                  F.col(ids[name]).cast("bigint").alias("row_id"), "expired")
                        for name, df in marked.items()])
    if not write:
        return report
    folder = out or run_folder(spark, "apply_retention")
    for name, df in marked.items():
        df.filter(~F.col("expired")).drop("expired").write.mode("overwrite").parquet(
            os.path.join(folder, f"{name}.parquet"))
        df.filter(F.col("expired")).drop("expired").write.mode("overwrite").parquet(
            os.path.join(folder, "archive", f"{name}.parquet"))
    return union_all([spark.read.parquet(os.path.join(folder, f"{n}.parquet")).select(
        F.lit(n).alias("table_name"), F.col(ids[n]).cast("bigint").alias("row_id"),
        F.lit(False).alias("expired")) for n in marked] + [
        spark.read.parquet(os.path.join(folder, "archive", f"{n}.parquet")).select(
            F.lit(n).alias("table_name"), F.col(ids[n]).cast("bigint").alias("row_id"),
            F.lit(True).alias("expired")) for n in marked])


# Reference SQL (DuckDB, tables registered as views under their names) for the searches.
SEARCH_CURRENCIES_SQL = """
SELECT currency_id, code FROM currency_dim WHERE contains(code, upper('u'))"""

SEARCH_USERS_SQL = """
SELECT user_id, email, first_name || ' ' || last_name AS full_name, role FROM app_account
WHERE role = 'Consumer'
  AND (contains(lower(email), lower('NOV')) OR contains(lower(first_name), lower('NOV'))
       OR contains(lower(last_name), lower('NOV'))
       OR contains(lower(first_name || ' ' || last_name), lower('NOV')))
ORDER BY email"""

SEARCH_PROVIDERS_SQL = f"""
SELECT p.provider_id, p.code, p.name, c.code AS base_code, {_PROVIDER_STATUS_SQL.strip()} AS status,
       p.consecutive_failures >= 5 AS quarantined
FROM provider_dim p LEFT JOIN currency_dim c ON c.currency_id = p.base_currency_id
WHERE p.is_active AND (contains(lower(p.name), 'rates') OR contains(lower(p.code), 'rates')
                       OR contains(lower(p.url), 'rates'))"""

PROVIDER_SETTINGS_SUMMARY_SQL = """
WITH s AS (
  SELECT provider_id,
         max(setting_value) FILTER (WHERE setting_key = 'Format') AS format,
         max(setting_value) FILTER (WHERE setting_key = 'DecimalSeparator') AS decimal_separator,
         max(setting_value) FILTER (WHERE setting_key = 'UpdateTime') AS update_time,
         max(setting_value) FILTER (WHERE setting_key = 'TimeZone') AS time_zone,
         count(*) AS setting_count
  FROM provider_config GROUP BY provider_id)
SELECT p.provider_id, c.code AS base_code, s.format, s.decimal_separator, s.update_time, s.time_zone,
       coalesce(s.setting_count, 0) AS setting_count
FROM provider_dim p LEFT JOIN currency_dim c ON c.currency_id = p.base_currency_id
LEFT JOIN s ON s.provider_id = p.provider_id"""

BULK_KEY_LOOKUP_SQL = """
WITH keys AS (
  SELECT source_code AS key FROM conversion_request WHERE source_code IS NOT NULL
  UNION
  SELECT target_code AS key FROM conversion_request WHERE target_code IS NOT NULL)
SELECT k.key, c.currency_id, c.currency_id IS NOT NULL AS exists
FROM keys k LEFT JOIN currency_dim c ON c.code = upper(k.key)"""

# Name and symbol of the ten currencies the labels cover, matched on the code as stored.
LABEL_CURRENCIES_SQL = """
WITH labels(code, name, symbol) AS (VALUES
  ('USD', 'United States Dollar', '$'), ('EUR', 'Euro', '€'), ('GBP', 'British Pound Sterling', '£'),
  ('JPY', 'Japanese Yen', '¥'), ('CHF', 'Swiss Franc', 'Fr'), ('CAD', 'Canadian Dollar', '$'),
  ('AUD', 'Australian Dollar', '$'), ('CNY', 'Chinese Yuan', '¥'), ('CZK', 'Czech Koruna', 'Kč'),
  ('RON', 'Romanian Leu', 'lei'))
SELECT c.currency_id, c.code, l.name, l.symbol FROM currency_dim c LEFT JOIN labels l ON l.code = c.code"""

# Amounts rounded half away from zero to cents; negative amounts give no money values.
MONEY_OPS_SQL = """
WITH m AS (
  SELECT request_id, source_code,
         CASE WHEN amount >= 0 THEN CAST(round(amount, 2) AS DECIMAL(38,2)) END AS amount_2,
         CASE WHEN amount < 0 THEN 'negative' END AS reason
  FROM conversion_request)
SELECT request_id, amount_2, amount_2 + amount_2 AS doubled,
       CAST(round(amount_2 * 0.0025, 2) AS DECIMAL(38,2)) AS fee,
       CAST(amount_2 AS VARCHAR) || ' ' || upper(source_code) AS text, reason
FROM m"""

"""Settings, directory checks, deletes and retention on built rows, with results written out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from fxlake.operators import dimensions as D
from fxlake.plans import dimensions

NOW = "2025-11-06 12:00:00"


def test_settings_are_cast_by_their_type(spark):
    rows = [("a", " 7 ", "Int"), ("b", "thirty", "Int"), ("c", "TRUE", "Bool"), ("d", "yes", "Bool"), ("e", "2025-01-02T03:04:05Z", "DateTime"),
            ("f", "soon", "DateTime"), ("g", "1.5", "Decimal"), ("h", " ", "Decimal"), ("i", " as is ", "String"), ("j", None, "String")]
    found = {r[0]: tuple(r)[1:] for r in D.resolve_settings(spark.createDataFrame(
        rows, "setting_key string, setting_value string, data_type string")).collect()}
    none = None
    assert found == {
        "a": (7, none, none, none, none), "b": (0, none, none, none, none), "c": (none, True, none, none, none),
        "d": (none, False, none, none, none), "e": (none, none, dt.datetime(2025, 1, 2, 3, 4, 5), none, none), "f": (none,) * 5,
        "g": (none, none, none, Decimal("1.5"), none), "h": (none, none, none, Decimal(0), none),
        "i": (none, none, none, none, " as is "), "j": (none, none, none, none, "")}


def test_directory_rows_are_normalised(spark):
    currency = spark.createDataFrame([(1, " eur "), (2, "EURO"), (3, "E1R")], "currency_id long, code string")
    users = spark.createDataFrame([(1, " Ann@Example.org", "Ann", "Lee "), (2, "ann@org", "A", "B"), (3, "a@b@c.org", "A", "B")],
                                  "user_id long, email string, first_name string, last_name string")
    provider = spark.createDataFrame(
        [(1, "ECB_1", "https://ecb.test/feed", False, None), (2, "ecb", "https://ecb.test", False, None), (3, "LONG_CODE_11", "http://a.test", False, None),
         (4, "FTP", "ftp://a.test", False, None), (5, "KEY", "https://a.test", True, " "), (6, "KEYED", "https://a.test", True, "vault")],
        "provider_id long, code string, url string, requires_authentication boolean, api_key_reference string")
    rows = D.normalize_dimensions(currency, users, provider).collect()
    assert {(r.kind, r.row_id) for r in rows if r.valid} == {("currency", 1), ("user", 1), ("provider", 1), ("provider", 6)}
    values = {(r.kind, r.row_id): (r.value, r.full_name) for r in rows}
    assert len(rows) == 12 and values["currency", 1] == ("EUR", None) and values["user", 1] == ("ann@example.org", "Ann Lee ")


def test_deletes_that_orphan_rows_are_blocked(spark):
    currency = spark.createDataFrame([(1,), (2,), (3,), (4,)], "currency_id long")
    provider = spark.createDataFrame([(10, 1), (11, 1)], "provider_id long, base_currency_id long")
    rates = spark.createDataFrame([(10, 2, 3)], "provider_id long, base_currency_id long, target_currency_id long")
    users = spark.createDataFrame([(1, "Admin"), (2, "Admin"), (3, "Consumer")], "user_id long, role string")
    asked = [("currency", i, False) for i in (1, 2, 3, 4)] + [("currency", 99, False), ("provider", 10, False), ("provider", 11, None),
                                                              ("user", 1, False), ("user", 2, True), ("user", 3, False)]
    requests = spark.createDataFrame(asked, "kind string, target_id long, forced boolean")
    verdicts = D.guarded_delete(requests, currency, provider, users, rates)
    assert {(r.kind, r.target_id): r.reason for r in verdicts.collect()} == {
        ("currency", 1): "in_use", ("currency", 2): "in_use", ("currency", 3): "in_use", ("currency", 4): None,
        ("provider", 10): "has_rates", ("provider", 11): None, ("user", 1): None, ("user", 2): "last_admin", ("user", 3): None}
    settings = spark.createDataFrame([(10, "Format"), (11, "Format")], "provider_id long, setting_key string")
    left = D.apply_deletes(verdicts, currency, provider, settings, users)
    assert {name: sorted(r[0] for r in df.collect()) for name, df in left.items()} == {
        "currency_dim": [1, 2, 3], "provider_dim": [10], "provider_config": [10], "app_account": [2]}
    one = D.guarded_delete(requests.filter("kind = 'user' and target_id = 2"), currency, provider, users, rates)
    assert one.first().allowed


def test_retention_keeps_the_boundary(spark, odd, tmp_path):
    report = dimensions.apply_retention(spark, odd, NOW, str(tmp_path))
    settings = {r.setting_key: r.setting_value for r in spark.read.parquet(f"{odd}/system_config.parquet").collect()}
    now = dt.datetime.fromisoformat(NOW)

    def age(key, default):
        value = (settings.get(key) or "").strip()
        return dt.timedelta(days=int(value) if value.lstrip("-").isdigit() else default)
    limits = {"rate_fact": ("rate_id", "valid_date", now.date() - age("ExchangeRateRetentionDays", 730)),
              "fetch_log": ("fetch_id", "fetch_started", now - age("FetchLogRetentionDays", 90)),
              "error_log": ("error_id", "logged_at", now - age("ErrorLogRetentionDays", 30))}
    for table, (key, time, limit) in limits.items():
        stored = spark.read.parquet(f"{odd}/{table}.parquet").select(key, time).collect()
        found = sorted((r.row_id, r.expired) for r in report.filter(F.col("table_name") == table).collect())
        assert found == sorted((r[0], r[1] < limit) for r in stored)
        archived = spark.read.parquet(str(tmp_path / "archive" / f"{table}.parquet")).count()
        assert archived == sum(expired for _, expired in found)

"""Dimension and settings operators: search, details, lookups, upserts, deletes, checks.

Dimension tables are small, but nothing here assumes it: lookups are joins,
per-provider settings are grouped by provider, and checks against the rate
table reduce it to distinct keys before joining.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxlake.functions import providers as P
from fxlake.functions import text as T
from fxlake.functions.rate_math import date_literal, money_text, ts_literal
from fxlake.operators.common import union_all, with_one_row


def _base_code(provider: DataFrame, currency: DataFrame) -> DataFrame:
    cur = currency.select(F.col("currency_id").alias("base_currency_id"), F.col("code").alias("base_code"))
    return provider.join(cur, "base_currency_id", "left")


def search_providers(provider: DataFrame, currency: DataFrame, active: bool | None = None,
                     term: str | None = None, quarantined_only: bool = False) -> DataFrame:
    """Providers by active flag and case-insensitive substring of name, code or url."""
    rows = provider
    if active is not None:
        rows = rows.filter(F.col("is_active") == F.lit(active))
    if term:
        t = F.lower(F.lit(term))
        rows = rows.filter(F.lower("name").contains(t) | F.lower("code").contains(t) | F.lower("url").contains(t))
    if quarantined_only:
        rows = rows.filter(F.col("consecutive_failures") >= P.QUARANTINE_STREAK)
    rows = _base_code(rows, currency)
    return rows.select("provider_id", "code", "name", "base_code", P.domain_status().alias("status"),
                       (F.col("consecutive_failures") >= P.QUARANTINE_STREAK).alias("quarantined"))


def search_currencies(currency: DataFrame, term: str | None = None) -> DataFrame:
    """Currencies whose stored code contains the upper-cased term."""
    rows = currency if not term else currency.filter(F.col("code").contains(F.upper(F.lit(term))))
    return rows.select("currency_id", "code")


def search_users(users: DataFrame, term: str | None = None, role: str | None = None) -> DataFrame:
    """Users by role and case-insensitive substring of email, first, last or full name, by email."""
    rows = users
    if role is not None:
        rows = rows.filter(F.col("role") == role)
    name = T.full_name()
    if term:
        t = F.lower(F.lit(term))
        rows = rows.filter(F.lower("email").contains(t) | F.lower("first_name").contains(t)
                           | F.lower("last_name").contains(t) | F.lower(name).contains(t))
    return rows.select("user_id", "email", name.alias("full_name"), "role").orderBy("email", "user_id")


def provider_details(provider: DataFrame, currency: DataFrame, settings: DataFrame) -> DataFrame:
    """Each provider with base code, status and its stored settings as a sorted list and a map.

    The map keeps the first value of a key that is stored twice; the list
    keeps every row.
    """
    per = settings.groupBy("provider_id").agg(
        F.array_sort(F.collect_list(F.struct(F.col("setting_key").alias("key"),
                                             F.col("setting_value").alias("value")))).alias("settings"))
    out = _base_code(provider, currency).join(per, "provider_id", "left")
    empty = F.array().cast("array<struct<key:string,value:string>>")
    lst = F.coalesce(F.col("settings"), empty)
    firsts = F.filter(lst, lambda x, i: (i == 0) | (x["key"] != F.element_at(lst, i)["key"]))
    return out.select("provider_id", "code", "base_code", P.domain_status().alias("status"),
                      lst.alias("settings"), F.map_from_entries(firsts).alias("as_map"),
                      F.size(lst).cast("int").alias("setting_count"))


SUMMARY_KEYS = {"format": "Format", "decimal_separator": "DecimalSeparator",
                "update_time": "UpdateTime", "time_zone": "TimeZone"}


def provider_settings_summary(provider: DataFrame, currency: DataFrame, settings: DataFrame) -> DataFrame:
    """Pivot of the four scheduling settings (exact key match) and the count of all settings."""
    aggs = [F.max(F.when(F.col("setting_key") == key, F.col("setting_value"))).alias(name)
            for name, key in SUMMARY_KEYS.items()]
    per = settings.groupBy("provider_id").agg(*aggs, F.count(F.lit(1)).alias("setting_count"))
    out = _base_code(provider, currency).join(per, "provider_id", "left")
    return out.select("provider_id", "base_code", *SUMMARY_KEYS.keys(),
                      F.coalesce("setting_count", F.lit(0)).alias("setting_count"))


def lookup_by_key(keys: DataFrame, table: DataFrame, key_expr: Column, table_key: str,
                  value: str) -> DataFrame:
    """Bulk lookup: every row of ``keys`` with the matching ``value`` (or null) and an exists flag."""
    side = table.select(F.col(table_key).alias("_tk"), F.col(value).alias(value))
    out = keys.withColumn("_k", key_expr).join(side, F.col("_k") == F.col("_tk"), "left")
    return out.drop("_k", "_tk").withColumn("exists", F.col(value).isNotNull())


def bulk_key_lookup(requests: DataFrame, currency: DataFrame) -> DataFrame:
    """Every distinct non-null source or target code as written, with its currency id and an exists flag."""
    keys = (requests.select(F.col("source_code").alias("key"))
            .unionByName(requests.select(F.col("target_code").alias("key")))
            .filter(F.col("key").isNotNull()).distinct())
    return lookup_by_key(keys, currency, F.upper("key"), "code", "currency_id").select(
        "key", "currency_id", "exists")


def label_currencies(currency: DataFrame) -> DataFrame:
    return currency.select("currency_id", "code", T.currency_label("code", 1).alias("name"),
                           T.currency_label("code", 2).alias("symbol"))


def normalize_dimensions(currency: DataFrame, users: DataFrame, provider: DataFrame) -> DataFrame:
    """Normalised value and validity of every currency, user and provider row."""
    code = T.normalize_code("code")
    cur = currency.select(F.lit("currency").alias("kind"), F.col("currency_id").alias("row_id"),
                          code.alias("value"), F.lit(None).cast("string").alias("full_name"),
                          F.coalesce(code.rlike(T.CURRENCY_CODE), F.lit(False)).alias("valid"))
    email = T.normalize_email("email")
    usr = users.select(F.lit("user").alias("kind"), F.col("user_id").alias("row_id"), email.alias("value"),
                       T.full_name().alias("full_name"),
                       F.coalesce(email.rlike(T.EMAIL), F.lit(False)).alias("valid"))
    prv = provider.select(F.lit("provider").alias("kind"), F.col("provider_id").alias("row_id"),
                          F.col("code").alias("value"), F.lit(None).cast("string").alias("full_name"),
                          T.valid_provider().alias("valid"))
    return union_all([cur, usr, prv])


def resolve_settings(settings: DataFrame) -> DataFrame:
    return settings.select("setting_key", *T.typed_setting())


def money_ops(requests: DataFrame, fee_rate: str = "0.0025") -> DataFrame:
    """Money arithmetic on request amounts: rounding, same-currency addition, a fee and text form."""
    amt = F.col("amount")
    ok = amt.isNotNull() & (amt >= 0)
    a2 = F.when(ok, F.round(amt, 2)).cast("decimal(38,2)")
    fee = F.round(F.col("amount_2") * F.lit(fee_rate).cast("decimal(10,4)"), 2).cast("decimal(38,2)")
    text = money_text("amount_2", "source_code")
    return (requests.withColumn("amount_2", a2)
            .select("request_id", "amount_2", (F.col("amount_2") + F.col("amount_2")).cast("decimal(38,2)").alias("doubled"),
                    fee.alias("fee"), text.alias("text"),
                    F.when(amt < 0, F.lit("negative")).alias("reason")))


# --- deletes -----------------------------------------------------------------

def used_currency_ids(provider: DataFrame, rate_fact: DataFrame) -> DataFrame:
    """Distinct currency ids referenced by a provider base or either side of any rate."""
    return (provider.select(F.col("base_currency_id").alias("currency_id"))
            .unionByName(rate_fact.select(F.col("base_currency_id").alias("currency_id")))
            .unionByName(rate_fact.select(F.col("target_currency_id").alias("currency_id")))
            .filter(F.col("currency_id").isNotNull()).distinct())


def guarded_delete(requests: DataFrame, currency: DataFrame, provider: DataFrame, users: DataFrame,
                   rate_fact: DataFrame) -> DataFrame:
    """A verdict per delete request (kind, target_id, forced).

    Unless forced, a currency in use (provider base or any rate) and a
    provider with any rates are blocked, since deleting them would orphan
    rows. The last remaining Admin is always blocked: with every admin
    requested, the one with the highest id is the survivor.
    """
    used = used_currency_ids(provider, rate_fact).withColumn("_used", F.lit(True))
    with_rates = rate_fact.select("provider_id").distinct().withColumn("_has", F.lit(True))
    admins = users.filter(F.col("role") == "Admin").select("user_id")
    req = requests.withColumn("forced", F.coalesce("forced", F.lit(False)))
    cur = (req.filter(F.col("kind") == "currency")
           .join(currency.select(F.col("currency_id").alias("target_id")), "target_id", "left_semi")
           .join(used.withColumnRenamed("currency_id", "target_id"), "target_id", "left")
           .withColumn("reason", F.when(~F.col("forced") & F.col("_used").isNotNull(), "in_use")))
    prv = (req.filter(F.col("kind") == "provider")
           .join(provider.select(F.col("provider_id").alias("target_id")), "target_id", "left_semi")
           .join(with_rates.withColumnRenamed("provider_id", "target_id"), "target_id", "left")
           .withColumn("reason", F.when(~F.col("forced") & F.col("_has").isNotNull(), "has_rates")))
    usr = req.filter(F.col("kind") == "user").join(
        users.select(F.col("user_id").alias("target_id"), "role"), "target_id")
    # Admins not asked for stay; the survivor among requested ones is the highest id.
    asked_admins = usr.filter(F.col("role") == "Admin").select("target_id")
    remaining = admins.join(asked_admins.withColumnRenamed("target_id", "user_id"), "user_id", "left_anti")
    left = remaining.agg(F.count(F.lit(1)).alias("_left"))
    last = asked_admins.agg(F.max("target_id").alias("_last"))
    usr = with_one_row(with_one_row(usr, left), last)
    usr = usr.withColumn("reason", F.when((F.col("role") == "Admin") & (F.col("_left") == 0)
                                          & (F.col("target_id") == F.col("_last")), "last_admin"))
    cols = ["kind", "target_id", "reason"]
    out = union_all([cur.select(*cols), prv.select(*cols), usr.select(*cols)])
    return out.select("kind", F.col("target_id").cast("bigint").alias("target_id"),
                      F.col("reason").isNull().alias("allowed"), "reason")


def apply_deletes(verdicts: DataFrame, currency: DataFrame, provider: DataFrame, settings: DataFrame,
                  users: DataFrame) -> dict[str, DataFrame]:
    """The dimension tables after removing allowed targets; a provider's settings go with it."""
    ok = verdicts.filter("allowed")

    def gone(kind: str, col: str) -> DataFrame:
        return ok.filter(F.col("kind") == kind).select(F.col("target_id").alias(col))

    prov_gone = gone("provider", "provider_id")
    return {
        "currency_dim": currency.join(gone("currency", "currency_id"), "currency_id", "left_anti"),
        "provider_dim": provider.join(prov_gone, "provider_id", "left_anti"),
        "provider_config": settings.join(prov_gone, "provider_id", "left_anti"),
        "app_account": users.join(gone("user", "user_id"), "user_id", "left_anti"),
    }


# --- settings upserts --------------------------------------------------------

def upsert_provider_settings(settings: DataFrame, changes: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Apply provider setting changes (provider_id, setting_key, setting_value, description, seq).

    Keys match on lower(trim(key)) within a provider. A blank key or value is
    rejected. A match keeps the stored key spelling (and description when
    the change has none), takes the value and modified = as_of; otherwise the
    change is inserted with created = as_of. When several changes hit one
    key, the highest ``seq`` wins. Output: every setting afterwards with its
    outcome (unchanged, updated, inserted) plus the rejected changes.
    """
    now = ts_literal(as_of)
    norm = F.lower(F.trim("setting_key"))
    bad = T.present("setting_key") & T.present("setting_value")
    rejected = changes.filter(~bad).select("provider_id", "setting_key", "setting_value", "description",
                                           F.lit("rejected").alias("outcome"))
    good = changes.filter(bad).withColumn("_nk", norm)
    w = Window.partitionBy("provider_id", "_nk").orderBy(F.col("seq").desc())
    good = good.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").select(
        "provider_id", "_nk", F.col("setting_key").alias("c_key"), F.col("setting_value").alias("c_value"),
        F.col("description").alias("c_desc"))
    cur = settings.withColumn("_nk", norm)
    merged = cur.join(good, ["provider_id", "_nk"], "full_outer")
    matched = F.col("setting_id").isNotNull() & F.col("c_key").isNotNull()
    inserted = F.col("setting_id").isNull()
    out = merged.select(
        "provider_id",
        F.when(inserted, F.col("c_key")).otherwise(F.col("setting_key")).alias("setting_key"),
        F.when(F.col("c_key").isNotNull(), F.col("c_value")).otherwise(F.col("setting_value")).alias("setting_value"),
        F.when(inserted, F.col("c_desc")).otherwise(F.coalesce("c_desc", "description")).alias("description"),
        F.when(inserted, "inserted").when(matched, "updated").otherwise("unchanged").alias("outcome"),
        "setting_id",
        F.when(inserted, now).otherwise(F.col("created")).alias("created"),
        F.when(matched, now).otherwise(F.col("modified")).alias("modified"))
    return out.unionByName(rejected, allowMissingColumns=True)


def upsert_system_settings(settings: DataFrame, changes: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Upsert system settings by exact key: (setting_key, setting_value, data_type, modified_by).

    A match takes value, type, editor and modified = as_of and keeps its
    description; a new key is inserted with a null description.
    """
    now = ts_literal(as_of)
    c = changes.select("setting_key", F.col("setting_value").alias("c_value"),
                       F.col("data_type").alias("c_type"), F.col("modified_by").alias("c_by"))
    m = settings.join(c, "setting_key", "full_outer")
    hit = F.col("c_value").isNotNull() | F.col("c_type").isNotNull()
    return m.select(
        "setting_key",
        F.when(hit, F.col("c_value")).otherwise(F.col("setting_value")).alias("setting_value"),
        F.when(hit, F.col("c_type")).otherwise(F.col("data_type")).alias("data_type"),
        "description",
        F.when(hit, now).otherwise(F.col("modified")).alias("modified"),
        F.when(hit, F.col("c_by")).otherwise(F.col("modified_by")).cast("bigint").alias("modified_by"))


# --- dimension changes ---------------------------------------------------------

def apply_currency_changes(currency: DataFrame, changes: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Insert currencies from (change_id, code): normalised code, rejects with a reason.

    Reasons: invalid_code (not three letters after trim and upper-casing),
    duplicate_code (already stored, or an earlier change in the batch).
    """
    code = T.normalize_code("code")
    ch = changes.withColumn("_code", code)
    w = Window.partitionBy("_code").orderBy("change_id")
    ch = ch.withColumn("_rn", F.row_number().over(w))
    existing = currency.select(F.col("code").alias("_code"), F.lit(True).alias("_exists"))
    ch = ch.join(existing, "_code", "left")
    reason = (F.when(~F.coalesce(F.col("_code").rlike(T.CURRENCY_CODE), F.lit(False)), "invalid_code")
              .when(F.col("_exists").isNotNull() | (F.col("_rn") > 1), "duplicate_code"))
    return ch.select(F.lit("currency").alias("kind"), "change_id", F.col("_code").alias("key"),
                     reason.alias("reason"), F.lit(ts_literal(as_of)).alias("applied_at"))


def apply_user_changes(users: DataFrame, changes: DataFrame) -> DataFrame:
    """Patch users from (change_id, user_id, email?, first_name?, last_name?, role?).

    Omitted fields keep their value. Rejects: unknown_id, invalid_email,
    duplicate_email (held by another user), invalid_role, last_admin
    (demoting the only remaining admin).
    """
    cur = users.select("user_id", F.col("email").alias("_old_email"), F.col("role").alias("_old_role"))
    ch = changes.join(cur, "user_id", "left")
    email = F.coalesce(T.normalize_email("email"), F.col("_old_email"))
    role = F.coalesce(F.col("role"), F.col("_old_role"))
    ch = ch.withColumn("_email", email).withColumn("_role", role)
    owners = users.select(F.lower("email").alias("_email"), F.col("user_id").alias("_owner"))
    ch = ch.join(owners, "_email", "left")
    admins = users.filter(F.col("role") == "Admin").agg(F.count(F.lit(1)).alias("_admins"))
    ch = with_one_row(ch, admins)
    reason = (F.when(F.col("_old_email").isNull(), "unknown_id")
              .when(~F.coalesce(F.col("_email").rlike(T.EMAIL), F.lit(False)), "invalid_email")
              .when(F.col("_owner").isNotNull() & (F.col("_owner") != F.col("user_id")), "duplicate_email")
              .when(~F.col("_role").isin("Admin", "Consumer"), "invalid_role")
              .when((F.col("_old_role") == "Admin") & (F.col("_role") != "Admin") & (F.col("_admins") <= 1),
                    "last_admin"))
    return ch.select(F.lit("user").alias("kind"), "change_id", F.col("user_id").cast("string").alias("key"),
                     reason.alias("reason"), F.lit(None).cast("timestamp").alias("applied_at"))


def apply_provider_changes(provider: DataFrame, currency: DataFrame, changes: DataFrame) -> DataFrame:
    """Insert providers from (change_id, code, name, url, base_code, requires_authentication,
    api_key_reference); rejects: invalid_provider, duplicate_code, unknown_base."""
    cur = currency.select(F.col("code").alias("base_code"), F.col("currency_id").alias("base_currency_id"))
    ch = changes.join(cur, "base_code", "left")
    taken = provider.select(F.col("code").alias("_taken")).withColumn("_dup", F.lit(True))
    ch = ch.join(taken, F.col("code") == F.col("_taken"), "left")
    reason = (F.when(~T.valid_provider(), "invalid_provider").when(F.col("_dup").isNotNull(), "duplicate_code")
              .when(F.col("base_currency_id").isNull(), "unknown_base"))
    return ch.select(F.lit("provider").alias("kind"), "change_id", F.col("code").alias("key"),
                     reason.alias("reason"), F.lit(None).cast("timestamp").alias("applied_at"))


# --- constraints and retention ---------------------------------------------------

FETCH_STATUSES = ["Running", "Success", "PartialSuccess", "Failed"]


def _violations(df: DataFrame, table: str, row_id: str, rules: list[tuple[str, Column]]) -> DataFrame:
    arr = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]))
    return df.select(F.lit(table).alias("table_name"), F.col(row_id).cast("bigint").alias("row_id"),
                     F.explode(arr).alias("rule"))


def _repeated(df: DataFrame, keys: list[Column], names: list[str]) -> DataFrame:
    """Rows of ``df`` whose key occurs more than once (every copy), via a partial count."""
    keyed = df.select("*", *[k.alias(n) for k, n in zip(keys, names)])
    dup = keyed.groupBy(*names).count().filter("count > 1").drop("count").withColumn("_dup", F.lit(True))
    return keyed.join(dup, names, "left").withColumn("_dup", F.coalesce("_dup", F.lit(False)))


def check_constraints(tables: dict[str, DataFrame], as_of: dt.datetime) -> DataFrame:
    """Every (table, row id, rule) broken by a stored row.

    Rules: positive_rate, positive_multiplier, distinct_pair, not_future,
    unique_key, fk_provider, fk_currency, valid_status, valid_severity,
    unique_email, valid_role. Repeated keys report every copy.
    """
    rf, cur, prov = tables["rate_fact"], tables["currency_dim"], tables["provider_dim"]
    cfg, log, err, usr = (tables["provider_config"], tables["fetch_log"], tables["error_log"],
                          tables["app_account"])
    known_p = prov.select(F.col("provider_id").alias("_p"), F.lit(True).alias("_pk"))
    known_b = cur.select(F.col("currency_id").alias("_b"), F.lit(True).alias("_bk"))
    known_t = cur.select(F.col("currency_id").alias("_t"), F.lit(True).alias("_tk"))
    r = _repeated(rf, [F.col("provider_id"), F.col("base_currency_id"), F.col("target_currency_id"),
                       F.col("valid_date")], ["_k1", "_k2", "_k3", "_k4"])
    r = (r.join(known_p, F.col("provider_id") == F.col("_p"), "left")
         .join(known_b, F.col("base_currency_id") == F.col("_b"), "left")
         .join(known_t, F.col("target_currency_id") == F.col("_t"), "left"))
    rate_v = _violations(r, "rate_fact", "rate_id", [
        ("positive_rate", ~(F.col("rate") > 0)), ("positive_multiplier", ~(F.col("multiplier") > 0)),
        ("distinct_pair", F.col("base_currency_id") == F.col("target_currency_id")),
        ("not_future", F.col("valid_date") > date_literal(as_of.date())),
        ("unique_key", F.col("_dup")), ("fk_provider", F.col("_pk").isNull()),
        ("fk_currency", F.col("_bk").isNull() | F.col("_tk").isNull())])
    pb = prov.join(known_b, F.col("base_currency_id") == F.col("_b"), "left")
    prov_v = _violations(pb, "provider_dim", "provider_id", [("fk_currency", F.col("_bk").isNull())])
    c = _repeated(cfg, [F.col("provider_id"), F.lower("setting_key")], ["_k1", "_k2"]).join(
        known_p, F.col("provider_id") == F.col("_p"), "left")
    cfg_v = _violations(c, "provider_config", "setting_id", [("unique_key", F.col("_dup")),
                                                               ("fk_provider", F.col("_pk").isNull())])
    lg = log.join(known_p, F.col("provider_id") == F.col("_p"), "left")
    log_v = _violations(lg, "fetch_log", "fetch_id", [
        ("valid_status", ~F.coalesce(F.col("status").isin(FETCH_STATUSES), F.lit(False))),
        ("fk_provider", F.col("_pk").isNull())])
    err_v = _violations(err, "error_log", "error_id", [
        ("valid_severity", ~F.coalesce(F.col("severity").isin(["Info", "Warning", "Error", "Critical"]),
                                       F.lit(False)))])
    u = _repeated(usr, [F.lower("email")], ["_k1"])
    usr_v = _violations(u, "app_account", "user_id", [
        ("unique_email", F.col("_dup")),
        ("valid_role", ~F.coalesce(F.col("role").isin("Admin", "Consumer"), F.lit(False)))])
    return union_all([rate_v, prov_v, cfg_v, log_v, err_v, usr_v])


RETENTION = [  # (table, time column, setting key, default days, compared against)
    ("rate_fact", "valid_date", "ExchangeRateRetentionDays", 730, "today"),
    ("fetch_log", "fetch_started", "FetchLogRetentionDays", 90, "as_of"),
    ("error_log", "logged_at", "ErrorLogRetentionDays", 30, "as_of"),
]


def retention_days(settings: DataFrame) -> DataFrame:
    """One row: each retention age from the settings, the default when missing or not an integer."""
    aggs = []
    for _, _, key, default, _ in RETENTION:
        v = F.max(F.when(F.col("setting_key") == key, F.trim("setting_value").try_cast("int")))
        aggs.append(F.coalesce(v, F.lit(default)).alias(key))
    return settings.agg(*aggs)


def split_retention(df: DataFrame, time_col: str, days_col: str, as_of: dt.datetime, against: str) -> DataFrame:
    """Adds ``expired``: the row's time is strictly before the cut-off (the boundary is kept)."""
    if against == "today":
        cutoff = F.date_sub(date_literal(as_of.date()), F.col(days_col))
    else:
        cutoff = ts_literal(as_of) - F.make_dt_interval(F.col(days_col))
    return df.withColumn("expired", F.coalesce(F.col(time_col) < cutoff, F.lit(False)))

"""Whole-table currency conversion and latest-rate lookup.

Requests are a table, not a loop. Rates are first reduced to one candidate
per lookup key (pair; pair and provider; pair and date; pair, date and
provider), so each request matches at most one candidate row and keeps its
own row: the output always has exactly one row per request. The latest-rate
candidate tables are bounded by the number of pairs times providers and are
broadcast by Spark's size check. Dated requests are reduced to the different
questions they ask, and only rates that answer one are kept: few requests
leave the rate table unshuffled, and a popular day is looked up once. Adaptive
skew handling splits a hot key where the answers return to the requests.

A direct (source -> target) rate wins; only requests without one try the
reversed pair, so the second lookup touches just the leftovers.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxlake.functions.rate_math import date_literal, direct_amount, effective_rate, inverse_amount

CANDIDATE = ["rate_id", "provider_id", "provider_code", "valid_date", "rate", "multiplier", "created"]


def resolve_codes(requests: DataFrame, currency: DataFrame) -> DataFrame:
    """Add src_id and tgt_id: the currency whose code equals the upper-cased code as written.

    Codes are not trimmed, so a padded code stays unknown.
    """
    cur = currency.select("currency_id", "code")
    src = cur.select(F.col("code").alias("_src_code"), F.col("currency_id").alias("src_id"))
    tgt = cur.select(F.col("code").alias("_tgt_code"), F.col("currency_id").alias("tgt_id"))
    out = requests.withColumn("_src_code", F.upper("source_code")).withColumn(
        "_tgt_code", F.upper("target_code"))
    out = out.join(src, "_src_code", "left").join(tgt, "_tgt_code", "left")
    return out.drop("_src_code", "_tgt_code")


def _cand(df: DataFrame) -> Column:
    return F.struct(*[F.col(c) for c in CANDIDATE])


class RateCandidates:
    """The newest rows of every pair, reduced from one shared aggregate.

    One pass per (pair, provider) finds the newest row up to today and the
    newest row inside the lookback window; it is merged within each task before
    the shuffle. The per-pair table is a reduction of that small result.
    """

    def __init__(self, rows: DataFrame, as_of: dt.datetime, lookback_days: int = 90):
        self.rows = rows.select("base_currency_id", "target_currency_id", *CANDIDATE)
        self.today = as_of.date()
        self.lookback = lookback_days
        self._pp = None

    def _by_provider(self) -> DataFrame:
        if self._pp is None:
            today = date_literal(self.today)
            lo = date_literal(self.today - dt.timedelta(days=self.lookback))
            ranked = F.struct(F.col("valid_date").alias("_o1"), F.col("created").alias("_o2"),
                              F.col("rate_id").alias("_o3"), *CANDIDATE)
            self._pp = self.rows.groupBy("base_currency_id", "target_currency_id", "provider_id").agg(
                F.max(F.when(F.col("valid_date") <= today, ranked)).alias("newest"),
                F.max(F.when(F.col("valid_date").between(lo, today), ranked)).alias("recent"))
        return self._pp

    @staticmethod
    def _unpack(df: DataFrame, keys: list[str], col: str) -> DataFrame:
        return df.filter(F.col(col).isNotNull()).select(
            *keys, *[F.col(f"{col}.{c}").alias(c) for c in CANDIDATE if c not in keys])

    def latest_pair(self) -> DataFrame:
        """Newest row per pair with valid_date <= today (date, then created, then rate_id)."""
        keys = ["base_currency_id", "target_currency_id"]
        best = self._by_provider().groupBy(*keys).agg(F.max("newest").alias("newest"))
        return self._unpack(best, keys, "newest")

    def latest_pair_provider(self) -> DataFrame:
        """Newest row per (pair, provider) with valid_date in [today - lookback, today]."""
        keys = ["base_currency_id", "target_currency_id"]
        return self._unpack(self._by_provider(), keys, "recent")

#: Dated requests whose questions every task can hold.
FEW_REQUESTS = 100_000
LOOKUP_KEYS = ["_kb", "_kt", "_kd", "_kp"]


def latest_table(rows: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Every lookup an undated request can make, one candidate per key (base, target, null date, pinned provider).

    * (pair, -): the pair's newest row up to today;
    * (pair, provider): that row if it is the provider's, else the provider's newest row within the
      lookback window (only for pairs that have a newest row at all).

    The table is bounded by pairs times providers.
    """
    cands = RateCandidates(rows, as_of)

    def keyed(df: DataFrame, pin: Column) -> DataFrame:
        return df.select(F.col("base_currency_id").alias("_kb"), F.col("target_currency_id").alias("_kt"),
                         F.lit(None).cast("date").alias("_kd"), pin.alias("_kp"), _cand(df).alias("_c"))

    pair = cands.latest_pair()
    others = cands.latest_pair_provider().join(
        pair.select("base_currency_id", "target_currency_id", F.col("provider_id").alias("_lp")),
        ["base_currency_id", "target_currency_id"]).filter(F.col("provider_id") != F.col("_lp"))
    return keyed(pair, F.lit(None).cast("bigint")).unionByName(keyed(pair, F.col("provider_id"))).unionByName(
        keyed(others, F.col("provider_id")))


def dated_table(rows: DataFrame, requests: DataFrame, ways: list[tuple[str, str]]) -> DataFrame:
    """The newest-loaded row of each (base, target, day, pinned provider) that a dated request asks for.

    ``ways`` names the pairs of request columns that are looked up as base and target. Rates meet only the different
    questions. Those of at most FEW_REQUESTS requests are broadcast, so the rate rows that answer none are never shuffled.
    """
    asked = requests.filter("on_date is not null").select(
        F.explode(F.array(*[F.struct(F.col(b).alias("_kb"), F.col(t).alias("_kt")) for b, t in ways])).alias("_pair"),
        F.col("on_date").alias("_kd"), F.col("provider_id").alias("_kp")).select("_pair.*", "_kd", "_kp").filter(
        "_kb is not null and _kt is not null").distinct()
    if requests.filter("on_date is not null").limit(FEW_REQUESTS + 1).count() <= FEW_REQUESTS:
        asked = F.broadcast(asked)
    met = rows.select("base_currency_id", "target_currency_id", *CANDIDATE).join(
        asked, (F.col("base_currency_id") == F.col("_kb")) & (F.col("target_currency_id") == F.col("_kt"))
        & (F.col("valid_date") == F.col("_kd")) & (F.col("_kp").isNull() | (F.col("_kp") == F.col("provider_id"))))
    newest = F.max(F.struct(F.col("created").alias("_o1"), F.col("rate_id").alias("_o2"), _cand(met).alias("_c")))
    return met.groupBy(*LOOKUP_KEYS).agg(newest.alias("_best")).select(*LOOKUP_KEYS, "_best._c")


def attach(req: DataFrame, table: DataFrame, b: str, t: str, name: str, day: Column | None = None) -> DataFrame:
    """Left-join each request to its candidate for pair (b, t) as struct ``name``.

    ``day`` is the lookup date (default ``on_date``; pass a null literal for
    latest-only lookups); the pinned provider is ``provider_id``. A request
    whose ``b`` is null looks nothing up. Hot keys (a popular pair without a
    date) are split by adaptive skew-join handling on the request side.
    """
    day = F.col("on_date") if day is None else day
    probe = req.withColumn("_day", day)
    cond = ((F.col(b) == F.col("_kb")) & (F.col(t) == F.col("_kt"))
            & F.col("_day").eqNullSafe(F.col("_kd")) & F.col("provider_id").eqNullSafe(F.col("_kp")))
    return probe.join(table.withColumnRenamed("_c", name), cond, "left").drop(*LOOKUP_KEYS, "_day")


def request_validity(today: dt.date) -> Column:
    """Why a request cannot be converted, or null: amount, future date or unknown code."""
    return (F.when(F.col("amount").isNull() | (F.col("amount") <= 0), F.lit("amount"))
            .when(F.col("on_date") > date_literal(today), F.lit("future_date"))
            .when(F.col("src_id").isNull() | F.col("tgt_id").isNull(), F.lit("unknown_code")))


def lookup_latest_rate(requests: DataFrame, rows: DataFrame, currency: DataFrame,
                       as_of: dt.datetime) -> DataFrame:
    """For every request, the newest direct rate of its pair, optionally of its pinned provider."""
    table = latest_table(rows, as_of)
    req = resolve_codes(requests.select("request_id", "source_code", "target_code", "provider_id"),
                        currency)
    chosen = attach(req, table, "src_id", "tgt_id", "c", F.lit(None).cast("date"))
    return chosen.select(
        "request_id", F.col("c").isNotNull().alias("found"), F.col("c.rate_id").alias("rate_id"),
        F.col("c.provider_code").alias("provider_code"), F.col("c.valid_date").alias("valid_date"),
        F.col("c.rate").alias("rate"), F.col("c.multiplier").alias("multiplier"),
        effective_rate("c.rate", "c.multiplier").alias("effective_rate"))


def _status_and_amount(found: Column, amount: Column) -> list[Column]:
    return [F.when(F.col("_invalid").isNotNull(), "Invalid").when(found, "Ok")
            .otherwise("NotFound").alias("status"), amount.alias("converted_amount")]


def convert_direct(requests: DataFrame, rows: DataFrame, currency: DataFrame, as_of: dt.datetime,
                   dated: bool) -> DataFrame:
    """Direct-only conversion of dated requests (exact date) or undated ones (latest rate)."""
    req = resolve_codes(requests, currency)
    req = req.filter(F.col("on_date").isNotNull() if dated else F.col("on_date").isNull())
    req = req.withColumn("_invalid", request_validity(as_of.date()))
    req = req.withColumn("_pb", F.when(F.col("_invalid").isNull(), F.col("src_id")))
    table = dated_table(rows, req, [("_pb", "tgt_id")]) if dated else latest_table(rows, as_of)
    allr = attach(req, table, "_pb", "tgt_id", "c")
    amount = F.when(F.col("c").isNotNull(), direct_amount("amount", "c.rate", "c.multiplier"))
    return allr.select(
        "request_id", *_status_and_amount(F.col("c").isNotNull(), amount),
        F.col("c.rate").alias("rate"), F.col("c.multiplier").alias("multiplier"),
        effective_rate("c.rate", "c.multiplier").alias("effective_rate"),
        F.col("c.valid_date").alias("valid_date"), F.col("c.provider_code").alias("provider_code"))


def looked_up(requests: DataFrame, rows: DataFrame, currency: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Every request with ``_invalid`` (why it cannot be converted) and its direct and reversed rate, ``_cd`` and ``_ci``.

    The requests are joined twice to the same lookup table (direct and
    reversed keys), which Spark shuffles once and reuses.
    """
    req = resolve_codes(requests, currency).withColumn("_invalid", request_validity(as_of.date()))
    searchable = F.col("_invalid").isNull() & (F.col("src_id") != F.col("tgt_id"))
    req = (req.withColumn("_pb", F.when(searchable, F.col("src_id")))
           .withColumn("_pt", F.when(searchable, F.col("tgt_id"))))
    table = latest_table(rows, as_of).unionByName(dated_table(rows, req, [("_pb", "_pt"), ("_pt", "_pb")]))
    return attach(attach(req, table, "_pb", "_pt", "_cd"), table, "_pt", "_pb", "_ci")


def not_found(requests: DataFrame, rows: DataFrame, currency: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The valid requests that ``convert`` finds no rate for, with src_id and tgt_id."""
    return looked_up(requests, rows, currency, as_of).filter("_invalid is null and _cd is null and _ci is null").select(
        *requests.columns, "src_id", "tgt_id")


def convert(requests: DataFrame, rows: DataFrame, currency: DataFrame, as_of: dt.datetime,
            inverted_providers: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Convert every request: direct rate first, else the reversed pair, with a status per row.

    Dated requests use rows of exactly ``on_date``; undated ones the latest
    choice. ``inverted_providers`` lists providers whose quotes read as base
    per target: their chosen rows divide where others multiply. Results are
    half up to 6 places; the reported rate is the stored one; is_inverse
    marks a reversed-pair rate. Source equal to target finds nothing.
    """
    allr = looked_up(requests, rows, currency, as_of)
    allr = allr.withColumn("c", F.coalesce("_cd", "_ci")).withColumn(
        "is_inverse", F.col("_cd").isNull() & F.col("_ci").isNotNull())
    flipped = F.col("c.provider_code").isin(list(inverted_providers)) if inverted_providers else F.lit(False)
    divide = F.col("is_inverse") != flipped      # exactly one of the two flips the direction
    amount = F.when(F.col("c").isNull(), F.lit(None)).when(
        divide, inverse_amount("amount", "c.rate", "c.multiplier")).otherwise(
        direct_amount("amount", "c.rate", "c.multiplier"))
    found = F.col("c").isNotNull()
    return allr.select(
        "request_id", *_status_and_amount(found, amount.cast("decimal(38,6)")),
        F.col("c.rate").alias("rate"), F.col("c.multiplier").alias("multiplier"),
        F.col("c.valid_date").alias("valid_date"), F.col("c.provider_code").alias("provider_code"),
        F.when(found, F.col("is_inverse")).alias("is_inverse"))

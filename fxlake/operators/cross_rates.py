"""Conversion through a third currency, for amounts whose pair nobody quotes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxlake.functions.rate_math import date_literal, ratio_amount
from fxlake.operators.common import top_per_group
from fxlake.operators.conversion import resolve_codes

ASK = ["src_id", "tgt_id", "pinned", "on_date"]
PAIR = ASK[:3]
#: Days that one number marks, with a bit for each.
SPAN = 63


def usable_quotes(rows: DataFrame, layouts: DataFrame, today: dt.date) -> DataFrame:
    """The quotes up to ``today`` that can convert, with ``per_base``: the rate is in target units.

    ``layouts`` has provider_code and per_base; providers without one are left out.
    """
    return rows.filter((F.col("valid_date") <= date_literal(today)) & (F.col("rate") > 0) & (F.col("multiplier") > 0)
                       & (F.col("base_currency_id") != F.col("target_currency_id"))).join(layouts, "provider_code")


def span_of(day: str) -> Column:
    return F.floor(F.unix_date(day) / SPAN)


def bit_of(day: str) -> Column:
    """The bit of a day within its span."""
    return F.expr(f"shiftleft(1L, CAST(pmod(unix_date({day}), {SPAN}) AS INT))")


def crossing_days(asks: DataFrame, quotes: DataFrame) -> DataFrame:
    """The days on which a pair (src_id, tgt_id, pinned) has a cross rate, each at the provider and base that come first.

    Output: the pair, provider_id, provider_code, base_currency_id, via_code, per_base, span and days, a bit for each day of
    the span. Days are compared by the span, so a long history is never joined day by day.
    """
    base = ["provider_id", "provider_code", "per_base", "base_currency_id", "base_code"]
    spans = quotes.groupBy(*base, "target_currency_id", span_of("valid_date").alias("span")).agg(
        F.bit_or(bit_of("valid_date")).alias("days"))
    source = spans.withColumnsRenamed({"target_currency_id": "src_id", "base_code": "via_code", "days": "src_days"})
    target = spans.select("provider_id", "base_currency_id", "span", F.col("target_currency_id").alias("tgt_id"),
                          F.col("days").alias("tgt_days"))
    pairs = asks.select(*PAIR).distinct()
    free = pairs.filter("pinned is null").join(source, "src_id")
    bound = pairs.filter("pinned is not null").withColumn("provider_id", F.col("pinned")).join(source, ["src_id", "provider_id"])
    both = free.unionByName(bound).join(target, ["provider_id", "base_currency_id", "span", "tgt_id"]).withColumn(
        "days", F.col("src_days").bitwiseAND(F.col("tgt_days"))).filter("days <> 0").drop("src_days", "tgt_days")
    before = Window.partitionBy(*PAIR, "span").orderBy("provider_code", "via_code").rowsBetween(Window.unboundedPreceding, -1)
    taken = F.coalesce(F.bit_or("days").over(before), F.lit(0))
    return both.withColumn("days", F.col("days").bitwiseAND(F.bitwise_not(taken))).filter("days <> 0")


def cross_rates(asks: DataFrame, quotes: DataFrame) -> DataFrame:
    """The chosen cross rate of every ask (src_id, tgt_id, pinned, on_date) that has one.

    A cross rate is two quotes of one provider and day, from one base to both currencies. The newest day counts, then the
    first provider code, then the first base code. Of repeated quotes of a day the newest created counts. Only the two
    quotes of each choice are looked up.
    """
    days = crossing_days(asks, quotes)
    via = F.struct("provider_id", "provider_code", "base_currency_id", "via_code", "per_base")
    newest = F.col("span") * SPAN + F.length(F.bin("days")) - 1
    latest = days.groupBy(*PAIR).agg(F.max(F.struct(newest.cast("int").alias("day"), via.alias("via"))).alias("best")).select(
        *(F.col(c).alias(f"_{c}") for c in PAIR), F.date_from_unix_date("best.day").alias("valid_date"), "best.via")
    dated = days.select(*(F.col(c).alias(f"_{c}") for c in PAIR), "span", "days", via.alias("via"))
    same = (F.col("src_id") == F.col("_src_id")) & (F.col("tgt_id") == F.col("_tgt_id")) & F.col("pinned").eqNullSafe(F.col("_pinned"))
    chosen = asks.filter("on_date is null").join(latest, same).select(*ASK, "valid_date", "via.*").unionByName(
        asks.filter("on_date is not null").join(dated, same & (span_of("on_date") == F.col("span"))).filter(
            F.col("days").bitwiseAND(bit_of("on_date")) != 0).select(*ASK, F.col("on_date").alias("valid_date"), "via.*"))
    key = ["provider_id", "base_currency_id", "target_currency_id", "valid_date"]
    daily = top_per_group(quotes.select(*key, "created", "rate_id", "rate", "multiplier"), key, ["created", "rate_id"])
    for side in ("src", "tgt"):
        quote = daily.select(*key, F.struct("rate", "multiplier").alias(side))
        chosen = chosen.withColumn("target_currency_id", F.col(f"{side}_id")).join(quote, key).drop("target_currency_id")
    return chosen.drop("provider_id", "base_currency_id")


def convert_by_cross_rate(requests: DataFrame, rows: DataFrame, currency: DataFrame, layouts: DataFrame,
                          as_of: dt.datetime) -> DataFrame:
    """Every request with its amount converted through a third currency; see ``convert_resolved``."""
    return convert_resolved(resolve_codes(requests, currency), rows, layouts, as_of)


def convert_resolved(requests: DataFrame, rows: DataFrame, layouts: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Every request (with src_id and tgt_id) with its amount converted through a third currency; nulls without a cross rate.

    Requests are first reduced to the different questions they ask, so popular pairs are looked up once. Amounts are rounded
    once, half up to 6 places. Output: request_id, converted_amount, via_code, provider_code, valid_date.
    """
    asked = requests.withColumnRenamed("provider_id", "pinned")
    asks = asked.filter("src_id <> tgt_id").select(*ASK).distinct()
    chosen = cross_rates(asks, usable_quotes(rows, layouts, as_of.date())).withColumnsRenamed({c: f"_{c}" for c in ASK})
    same = F.col("src_id") == F.col("_src_id")
    for name in ASK[1:]:
        same = same & F.col(name).eqNullSafe(F.col(f"_{name}"))

    def units(side: str, other: str) -> tuple[Column, Column]:
        return F.col(f"{side}.rate"), F.col(f"{other}.multiplier")
    amount = F.when(F.col("per_base"), ratio_amount("amount", units("tgt", "src"), units("src", "tgt"))).otherwise(
        ratio_amount("amount", units("src", "tgt"), units("tgt", "src")))
    return asked.join(chosen, same, "left").select(
        "request_id", amount.alias("converted_amount"), "via_code", "provider_code", "valid_date")

"""Submitted rate batches: JSON parsing, validation, late skip and first-per-code dedupe.

A batch is one row with its items kept as an array, so parsing, validation
and dedupe are column expressions evaluated inside the task that read the
row; nothing about a batch needs a shuffle. Only the exploded item rows of
accepted batches move on to the upsert.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxlake.functions.rate_math import date_literal

RAW_ITEMS = "array<struct<currencyCode: string, rate: string, multiplier: string>>"
ITEM_TYPE = "array<struct<pos: int, currency_code: string, rate: decimal(19,6), multiplier: int>>"
ITEM_COLUMNS = ["batch_id", "pos", "provider_id", "valid_date", "currency_code", "rate", "multiplier"]

CURRENCY_CODE = r"^[A-Z]{3}$"
LATE_DAYS = 90


def _rate(raw: Column) -> Column:
    """A JSON number or numeric string with a dot decimal point; anything else is null."""
    s = F.trim(raw)
    return F.when(s.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"), s.try_cast("decimal(19,6)"))


def _multiplier(raw: Column) -> Column:
    """An integer value; 1 when absent or null; null when not an integer."""
    s = F.trim(raw)
    return F.when(raw.isNull(), F.lit(1)).when(s.rlike(r"^[+-]?\d+$"), s.try_cast("int"))


def parse_items(rates_json: Column) -> Column:
    """The typed item array of a JSON rate list, or null when the text is not a JSON array.

    Empty text, truncated or invalid JSON and a bare object give null; ``[]``
    gives an empty array. Item order is kept in ``pos``.
    """
    text = F.trim(rates_json)
    parsed = F.from_json(rates_json, RAW_ITEMS, {"mode": "PERMISSIVE"})
    typed = F.transform(parsed, lambda x, i: F.struct(
        i.cast("int").alias("pos"), x["currencyCode"].alias("currency_code"),
        _rate(x["rate"]).alias("rate"), _multiplier(x["multiplier"]).alias("multiplier")))
    return F.when(text.startswith("[") & text.endswith("]"), typed).cast(ITEM_TYPE)


def with_items(batches: DataFrame) -> DataFrame:
    """Add ``items`` (see :func:`parse_items`) to a rate_batch-shaped frame."""
    return batches.withColumn("items", parse_items(F.col("rates_json")))


def explode_items(batches: DataFrame, column: str = "items") -> DataFrame:
    """One row per item of every batch that has items."""
    exploded = batches.select("batch_id", "provider_id", "valid_date", F.explode_outer(column).alias("_i"))
    return exploded.filter(F.col("_i").isNotNull()).select(
        "batch_id", F.col("_i.pos").alias("pos"), "provider_id", "valid_date",
        F.col("_i.currency_code").alias("currency_code"), F.col("_i.rate").alias("rate"),
        F.col("_i.multiplier").alias("multiplier"))


def _item_fields(i: Column) -> Column:
    return F.array_compact(F.array(
        F.when(F.coalesce(~i["currency_code"].rlike(CURRENCY_CODE), F.lit(True)), F.lit("CurrencyCode")),
        F.when(F.coalesce(i["rate"] <= 0, F.lit(True)), F.lit("Rate")),
        F.when(F.coalesce(i["multiplier"] <= 0, F.lit(False)), F.lit("Multiplier"))))


def validate(batches: DataFrame, provider: DataFrame, today: dt.date) -> DataFrame:
    """Add ``valid``, ``fields`` (sorted failing field names) and ``errors`` to item batches.

    Batch-level failures: ProviderId (unknown provider), Rates (no items or
    unreadable JSON), ValidDate (after today). Item failures: CurrencyCode
    (null or not three upper-case letters), Rate (null or <= 0), Multiplier
    (<= 0). ``errors`` counts failing items plus batch-level failures.
    Provider ids are checked with a left join on the distinct known ids, a
    small side that adaptive execution broadcasts when its size allows.
    """
    known = provider.select("provider_id").distinct().withColumn("_known", F.lit(True))
    b = batches.join(known, "provider_id", "left")
    items = F.coalesce(F.col("items"), F.array().cast(ITEM_TYPE))
    per_item = F.transform(items, _item_fields)
    batch_level = F.array_compact(F.array(
        F.when(F.col("_known").isNull(), F.lit("ProviderId")),
        F.when(F.size(items) == 0, F.lit("Rates")),
        F.when(F.col("valid_date") > date_literal(today), F.lit("ValidDate"))))
    fields = F.array_sort(F.array_distinct(F.concat(batch_level, F.flatten(per_item))))
    failing_items = F.size(F.filter(per_item, lambda f: F.size(f) > 0))
    return b.withColumn("fields", fields).withColumn(
        "errors", (failing_items + F.size(batch_level)).cast("int")).withColumn(
        "valid", F.size("fields") == 0).drop("_known")


def is_late(today: dt.date, days: int = LATE_DAYS) -> Column:
    """valid_date before today - ``days``; the boundary day itself is kept."""
    return F.coalesce(F.col("valid_date") < F.date_sub(date_literal(today), days), F.lit(False))


def first_per_code(items: Column) -> Column:
    """Items whose currency code (exact text, nulls one group) has no earlier item in the array.

    Only the different codes are looked up, each up to its first place, so a long document costs little more than a short one.
    """
    codes = F.transform(items, lambda x: F.coalesce(x["currency_code"], F.lit("\0")))
    # The one-element array names the codes, so that they are taken from the items once.
    first = F.transform(F.array(codes), lambda known: F.array_sort(
        F.transform(F.array_distinct(known), lambda code: F.array_position(known, code))))
    return F.transform(F.element_at(first, 1), lambda place: F.element_at(items, place.cast("int")))

"""Parsing landed feed documents into quotes, entirely as column expressions.

Each document is parsed on its own with Spark's built-in ``from_xml``
(namespace prefixes ignored), so a feed table of any size is a map-only job:
no document ever moves between tasks and a bad document cannot affect
another one. Three layouts exist, told apart by the root element:

* ``Envelope``: ``Cube time=`` date blocks of ``Cube currency= rate=`` quotes,
  target per base, multiplier 1.
* ``kurzy datum="dd.MM.yyyy"``: one date, ``tabulka/radek kod= mnozstvi= kurz=``
  quotes, base per amount, decimal comma.
* ``DataSet``: ``Body/Cube date=`` blocks of ``Rate currency= multiplier=``
  elements whose text is the rate.

Every layout is first flattened into one array of raw items (date text, code,
multiplier text, rate text) in document order; validation, outcomes and the
quote rows are then computed from that array with higher-order functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

XML_OPTIONS = {
    "ignoreNamespace": "true",
    "ignoreSurroundingSpaces": "false",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt",
}

ENVELOPE_SCHEMA = ("Cube struct<Cube: array<struct<_time: string, "
                   "Cube: array<struct<_currency: string, _rate: string>>>>>, _corrupt string")
KURZY_SCHEMA = ("_datum string, tabulka struct<radek: array<struct<_kod: string, _mnozstvi: string, "
                "_kurz: string>>>, _corrupt string")
DATASET_SCHEMA = ("Body struct<Cube: array<struct<_date: string, Rate: array<struct<_VALUE: string, "
                  "_currency: string, _multiplier: string>>>>>, _corrupt string")

ITEM_TYPE = "array<struct<date_raw: string, code: string, mult_raw: string, rate_raw: string>>"

LAYOUTS = {"Envelope": "ecb", "kurzy": "cnb", "DataSet": "bnr"}

QUOTE_COLUMNS = ["doc_id", "pos", "provider_code", "base_code", "target_code", "multiplier", "rate",
                 "valid_date"]

# Root element name: skip the XML declaration, comments and doctype, drop a prefix.
_ROOT = r"^\s*(?:<\?[^>]*\?>\s*|<!--(?s:.*?)-->\s*|<![^>]*>\s*)*<(?:[A-Za-z_][\w.-]*:)?([A-Za-z_][\w.-]*)"


def root_element(payload: Column) -> Column:
    """The local name of the document's root element, null when there is none."""
    name = F.regexp_extract(payload, _ROOT, 1)
    return F.when(name != "", name)


def _is_blank(c: Column) -> Column:
    return c.isNull() | (F.trim(c) == "")


def _block_date(raw: Column) -> Column:
    """A block date: yyyy-MM-dd or yyyy/MM/dd, surrounding spaces allowed; null otherwise."""
    s = F.trim(raw)
    return F.coalesce(F.try_to_date(s, "yyyy-MM-dd"), F.try_to_date(s, "yyyy/MM/dd"))


def _plain_decimal(raw: Column) -> Column:
    return F.trim(raw).try_cast("decimal(19,6)")


def _comma_decimal(raw: Column) -> Column:
    """Decimal comma first, then a dot: '17,854' and '11.612' both read."""
    s = F.trim(raw)
    return F.coalesce(F.when(s.contains(",") & ~s.contains("."),
                             F.regexp_replace(s, ",", ".").try_cast("decimal(19,6)")),
                      s.try_cast("decimal(19,6)"))


def _integer(raw: Column) -> Column:
    return F.trim(raw).try_cast("int")


def _envelope_items(x: Column) -> Column:
    blocks = F.coalesce(x["Cube"]["Cube"], F.array())
    return F.flatten(F.transform(blocks, lambda b: F.transform(
        F.coalesce(b["Cube"], F.array()),
        lambda q: F.struct(b["_time"].alias("date_raw"), q["_currency"].alias("code"),
                           F.lit("1").alias("mult_raw"), q["_rate"].alias("rate_raw")))))


def _kurzy_items(x: Column) -> Column:
    rows = F.coalesce(x["tabulka"]["radek"], F.array())
    return F.transform(rows, lambda r: F.struct(
        x["_datum"].alias("date_raw"), r["_kod"].alias("code"), r["_mnozstvi"].alias("mult_raw"),
        r["_kurz"].alias("rate_raw")))


def _dataset_items(x: Column) -> Column:
    blocks = F.coalesce(x["Body"]["Cube"], F.array())
    return F.flatten(F.transform(blocks, lambda b: F.transform(
        F.coalesce(b["Rate"], F.array()),
        lambda q: F.struct(b["_date"].alias("date_raw"), q["_currency"].alias("code"),
                           F.coalesce(q["_multiplier"], F.lit("1")).alias("mult_raw"),
                           q["_VALUE"].alias("rate_raw")))))


def _kurzy_date(raw: Column) -> Column:
    return F.when(raw.rlike(r"^\d{2}\.\d{2}\.\d{4}$"), F.try_to_date(raw, "dd.MM.yyyy"))


def parse_documents(docs: DataFrame) -> DataFrame:
    """One row per document with its layout, raw items and the checks on them.

    Output columns: doc_id, provider_code, fetched_at, layout (ecb, cnb, bnr
    or null), malformed, has_container, date_ok, bad_number and ``items``:
    the document's quote elements in order, each with its parsed valid_date,
    target_code, multiplier, rate and ``keep`` (the element gives a quote).
    """
    root = root_element(F.col("payload"))
    layout = F.coalesce(*[F.when(root == name, F.lit(short)) for name, short in LAYOUTS.items()])
    ecb = F.from_xml("payload", ENVELOPE_SCHEMA, XML_OPTIONS)
    cnb = F.from_xml("payload", KURZY_SCHEMA, XML_OPTIONS)
    bnr = F.from_xml("payload", DATASET_SCHEMA, XML_OPTIONS)
    parsed = docs.select(
        "doc_id", "provider_code", "fetched_at", layout.alias("layout"),
        F.when(layout == "ecb", ecb).alias("_ecb"),
        F.when(layout == "cnb", cnb).alias("_cnb"),
        F.when(layout == "bnr", bnr).alias("_bnr"),
        _is_blank(F.col("payload")).alias("_empty"))
    lay = F.col("layout")
    x_ecb, x_cnb, x_bnr = F.col("_ecb"), F.col("_cnb"), F.col("_bnr")
    corrupt = F.coalesce(x_ecb["_corrupt"], x_cnb["_corrupt"], x_bnr["_corrupt"]).isNotNull()
    malformed = F.col("_empty") | (lay.isNotNull() & corrupt)
    raw_items = (F.when(lay == "ecb", _envelope_items(x_ecb))
                 .when(lay == "cnb", _kurzy_items(x_cnb))
                 .when(lay == "bnr", _dataset_items(x_bnr))
                 .otherwise(F.array().cast(ITEM_TYPE)))
    has_container = (F.when(lay == "ecb", F.exists(F.coalesce(x_ecb["Cube"]["Cube"], F.array()),
                                                   lambda b: b["_time"].isNotNull()))
                     .when(lay == "cnb", x_cnb["tabulka"].isNotNull())
                     .when(lay == "bnr", F.exists(F.coalesce(x_bnr["Body"]["Cube"], F.array()),
                                                  lambda b: b["_date"].isNotNull()))
                     .otherwise(F.lit(False)))
    date_ok = F.when(lay == "cnb", _kurzy_date(x_cnb["_datum"]).isNotNull()).otherwise(F.lit(True))
    staged = parsed.select("doc_id", "provider_code", "fetched_at", "layout", malformed.alias("malformed"),
                           has_container.alias("has_container"), date_ok.alias("date_ok"),
                           raw_items.alias("_raw"))

    def typed(i: Column, cnb: bool) -> Column:
        rate = _comma_decimal(i["rate_raw"]) if cnb else _plain_decimal(i["rate_raw"])
        mult = _integer(i["mult_raw"])
        vdate = _kurzy_date(i["date_raw"]) if cnb else _block_date(i["date_raw"])
        # A number that is present but unreadable spoils the whole document,
        # except a CNB rate, which only skips its row.
        bad = mult.isNull() if cnb else (rate.isNull() | mult.isNull())
        keep = (vdate.isNotNull() & ~_is_blank(i["code"]) & F.coalesce(rate > 0, F.lit(False))
                & F.coalesce(mult > 0, F.lit(False)))
        return F.struct(vdate.alias("valid_date"), F.upper(i["code"]).alias("target_code"),
                        mult.alias("multiplier"), rate.alias("rate"), bad.alias("bad_number"),
                        keep.alias("keep"))

    # The layout is chosen once per document, outside the per-item functions.
    items = F.when(lay == "cnb", F.transform(F.col("_raw"), lambda i: typed(i, True))).otherwise(
        F.transform(F.col("_raw"), lambda i: typed(i, False)))
    return staged.select("doc_id", "provider_code", "fetched_at", "layout", "malformed", "has_container",
                         "date_ok", items.alias("items")).select(
        "*", F.exists("items", lambda i: i["bad_number"]).alias("bad_number"))


def with_provider_base(docs: DataFrame, provider: DataFrame, currency: DataFrame) -> DataFrame:
    """Attach ``known_provider`` and the provider's ``base_code`` by exact provider code.

    The provider side is reduced to (code, base code) before the join, so
    adaptive execution broadcasts it when its measured size is small and
    falls back to a shuffle join otherwise.
    """
    base = provider.join(currency.select(F.col("currency_id").alias("base_currency_id"),
                                         F.col("code").alias("base_code")), "base_currency_id", "left")
    side = base.select(F.col("code").alias("provider_code"), "base_code", F.lit(True).alias("known_provider"))
    return docs.join(side, "provider_code", "left").withColumn(
        "known_provider", F.coalesce("known_provider", F.lit(False)))


def failure_reason() -> Column:
    """The first failing check of a parsed document, null when it gives quotes."""
    return (F.when(~F.col("known_provider"), "unknown_provider")
            .when(F.col("malformed"), "malformed")
            .when(F.col("layout").isNull(), "unknown_layout")
            .when(~F.col("has_container"), "missing_container")
            .when(~F.col("date_ok"), "bad_date")
            .when(F.col("bad_number"), "bad_number")
            .when(~F.exists("items", lambda i: i["keep"]), "no_valid_rate"))


def feed_outcomes(parsed: DataFrame) -> DataFrame:
    """One status row per document: Success with quote count and newest date, or Failed with a reason."""
    reason = failure_reason()
    kept = F.filter("items", lambda i: i["keep"])
    ok = reason.isNull()
    return parsed.select(
        "doc_id",
        F.when(ok, "Success").otherwise("Failed").alias("status"),
        F.when(ok, F.size(kept)).otherwise(0).cast("int").alias("quotes"),
        F.when(ok, F.array_max(F.transform(kept, lambda i: i["valid_date"]))).alias("newest_date"),
        reason.alias("reason"))


def quotes(parsed: DataFrame, layout: str | None = None) -> DataFrame:
    """Quote rows of the documents that parse cleanly, ``pos`` counting every quote element."""
    good = parsed.filter(failure_reason().isNull())
    if layout is not None:
        good = good.filter(F.col("layout") == layout)
    # The outer form keeps Spark from inferring a size(items) > 0 filter, which it would push
    # below the parse and evaluate on the raw document a second time.
    exploded = good.select("doc_id", "provider_code", "base_code",
                           F.posexplode_outer("items").alias("pos", "item")).filter(F.col("item.keep"))
    return exploded.select(
        "doc_id", F.col("pos").cast("int").alias("pos"), "provider_code", "base_code",
        F.col("item.target_code").alias("target_code"),
        F.col("item.multiplier").cast("int").alias("multiplier"),
        F.col("item.rate").cast("decimal(19,6)").alias("rate"),
        F.col("item.valid_date").alias("valid_date"))

"""User-supplied feed converters for document layouts the built-in parsers do not know.

A converter is a plain Python function from one document's text to quote
tuples ``(target_code, multiplier, rate_text, valid_date)``. Converters are
registered per provider code; ``convert_documents`` runs them with
``mapInPandas`` over Arrow batches of the documents of registered providers,
so the documents stay distributed and each task converts its own share. A
converter that raises marks its document as failed instead of failing the
job.
"""

from __future__ import annotations

import datetime as dt
import re
import xml.etree.ElementTree as ET
from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxlake.operators.batches import ITEM_TYPE

Quote = tuple[str, int, str, dt.date]
Converter = Callable[[str], Iterable[Quote]]

OUTPUT_SCHEMA = ("doc_id bigint, pos int, provider_code string, target_code string, multiplier int, "
                 "rate_text string, valid_date date, error string")


def _local(tag: str) -> str:
    return tag.rsplit("}", 1)[-1]


def kurzy_converter(payload: str) -> Iterator[Quote]:
    """Example converter: a kurzy document (decimal comma, base per amount) read with ElementTree."""
    root = ET.fromstring(payload)
    day = dt.datetime.strptime(root.attrib["datum"], "%d.%m.%Y").date()
    for table in root:
        if _local(table.tag) != "tabulka":
            continue
        for row in table:
            if _local(row.tag) == "radek":
                yield (row.attrib.get("kod", "").upper(), int(row.attrib.get("mnozstvi", "1")),
                       row.attrib.get("kurz", "").strip().replace(",", "."), day)


def convert_documents(docs: DataFrame, converters: dict[str, Converter]) -> DataFrame:
    """Quotes from every document whose provider has a converter; one error row per failed document."""
    selected = docs.filter(F.col("provider_code").isin(list(converters))).select(
        "doc_id", "provider_code", "payload")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cols = ["doc_id", "pos", "provider_code", "target_code", "multiplier", "rate_text", "valid_date", "error"]
        for batch in batches:
            out = []
            for doc_id, code, payload in zip(batch["doc_id"], batch["provider_code"], batch["payload"]):
                try:
                    quotes = list(converters[code](payload))
                except Exception as exc:
                    out.append((doc_id, None, code, None, None, None, None, f"{type(exc).__name__}: {exc}"))
                    continue
                for pos, (target, mult, rate, day) in enumerate(quotes):
                    out.append((doc_id, pos, code, target, mult, rate, day, None))
            yield pd.DataFrame(out, columns=cols)

    return selected.mapInPandas(run, OUTPUT_SCHEMA)


def typed_quotes(converted: DataFrame) -> DataFrame:
    """Successful converter output with the rate read as decimal(19,6)."""
    return converted.filter(F.col("error").isNull()).select(
        "doc_id", "pos", "provider_code", "target_code", "multiplier",
        F.col("rate_text").try_cast("decimal(19,6)").alias("rate"), "valid_date")


# --- whole documents as batches -------------------------------------------------

#: From a document's text to its date and its quotes (code, multiplier, rate), the rate as text.
SheetConverter = Callable[[str], tuple[dt.date, list[tuple[str, int, str]]]]

QUOTE_LINE = re.compile(r"(\S+)\s+(\d+)\s+=\s+([+]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\s*", re.ASCII)
LARGEST_MULTIPLIER = 2 ** 31 - 1


def rate_sheet(payload: str) -> tuple[dt.date, list[tuple[str, int, str]]]:
    """Reads a sheet: ``@SHEET yyyy-MM-dd``, lines ``CODE MULTIPLIER = RATE``, and ``@END`` with their number.

    Blank lines and those that start with # are comments. Quote lines of another form, or without a positive multiplier
    and rate, count but give no quote. A sheet that is cut off or miscounted raises ValueError.
    """
    lines = [line.removesuffix("\r") for line in payload.removesuffix("\n").split("\n")]
    start, end = re.fullmatch(r"@SHEET (\d{4}-\d{2}-\d{2})", lines[0], re.ASCII), re.fullmatch(r"@END (\d+)", lines[-1], re.ASCII)
    if not start or not end:
        raise ValueError("no first or last line")
    day = dt.date.fromisoformat(start[1])
    told = [line for line in lines[1:-1] if line.strip() and not line.startswith("#")]
    if len(told) != int(end[1]):
        raise ValueError(f"{len(told)} quote lines instead of {end[1]}")
    found = [m.groups() for line in told if (m := QUOTE_LINE.fullmatch(line.strip()))]
    return day, [(code.upper(), int(multiplier), rate) for code, multiplier, rate in found
                 if 0 < int(multiplier) <= LARGEST_MULTIPLIER and float(rate) > 0]


def convert_to_batches(docs: DataFrame, converters: dict[str, SheetConverter]) -> DataFrame:
    """One row per document of a provider that has a converter, or of any if there is one for ``*``.

    Returns doc_id, provider_code, fetched_at, valid_date, items and parse_reason. A document whose converter raises has
    neither date nor items, but the error as its reason.
    """
    if "*" not in converters:
        docs = docs.filter(F.col("provider_code").isin(list(converters)))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            read = []
            for code, payload in zip(batch["provider_code"], batch["payload"]):
                try:
                    day, quotes = (converters.get(code) or converters["*"])(payload or "")
                    read.append((day, [{"currency_code": c, "rate": r, "multiplier": m} for c, m, r in quotes], None))
                except Exception as error:
                    read.append((None, None, f"{type(error).__name__}: {error}"))
            yield batch[["doc_id", "provider_code", "fetched_at"]].assign(
                **{name: pd.Series([r[i] for r in read], dtype=object) for i, name in enumerate(["valid_date", "quotes", "parse_reason"])})

    read = docs.select("doc_id", "provider_code", "fetched_at", "payload").mapInPandas(
        run, "doc_id bigint, provider_code string, fetched_at timestamp, valid_date date, "
             "quotes array<struct<currency_code: string, rate: string, multiplier: int>>, parse_reason string")
    items = F.transform("quotes", lambda q, i: F.struct(
        i.alias("pos"), q["currency_code"].alias("currency_code"), q["rate"].try_cast("decimal(19,6)").alias("rate"),
        q["multiplier"].alias("multiplier")))
    return read.withColumn("items", items.cast(ITEM_TYPE)).drop("quotes")

"""Feed parsing: built documents with odd cases, and the sample table against a plain parser."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pandas as pd

from fxlake.operators import feeds as FD

# Made-up feed documents for the test, one per interesting case.
ENVELOPE = """<?xml version="1.0"?>
<g:Envelope xmlns:g="urn:x" xmlns="urn:y"><Cube>
 <Cube time="2025-11-05"><Cube currency="USD" rate="1.1580"/><Cube currency=" usd" rate="0"/>
   <Cube currency="JPY" rate="177.123456789"/></Cube>
 <Cube time="bad"><Cube currency="GBP" rate="0.88"/></Cube>
 <Cube time="2025/11/06"><Cube currency="gbp" rate="0.8791"/></Cube>
</Cube></g:Envelope>"""
ENVELOPE_NAN = ENVELOPE.replace('rate="0.8791"', 'rate="n/a"')
KURZY = """<kurzy banka="CNB" datum="05.11.2025"><tabulka>
<radek kod="EUR" mnozstvi="1" kurz="24,335"/><radek kod="HUF" mnozstvi="100" kurz="6.220"/>
<radek kod="" mnozstvi="1" kurz="1,0"/><radek kod="XDR" mnozstvi="1" kurz="abc"/></tabulka></kurzy>"""
KURZY_BAD_DATE = KURZY.replace("05.11.2025", "2025-11-05")
KURZY_NO_TABLE = '<kurzy banka="CNB" datum="05.11.2025"></kurzy>'
DATASET = """<DataSet xmlns="urn:z"><Body><Cube date="2025-11-05">
<Rate currency="EUR">4.9766</Rate><Rate currency="HUF" multiplier="100">1.3093</Rate>
<Rate currency="XAU" multiplier="0">500</Rate></Cube></Body></DataSet>"""
TRUNCATED = DATASET[:60]
HTML = "<html><head><title>503</title></head><body>later</body></html>"

DOCS = [(1, "ECB", ENVELOPE), (2, "ECB", ENVELOPE_NAN), (3, "CNB", KURZY), (4, "CNB", KURZY_BAD_DATE),
        (5, "CNB", KURZY_NO_TABLE), (6, "BNR", DATASET), (7, "BNR", TRUNCATED), (8, "CNB", HTML),
        (9, "ECB", ""), (10, " ecb", ENVELOPE)]


def _frames(spark):
    ts = dt.datetime(2025, 11, 6, 12)
    docs = spark.createDataFrame([(d, c, ts, p) for d, c, p in DOCS],
                                 "doc_id bigint, provider_code string, fetched_at timestamp, payload string")
    provider = spark.createDataFrame([(1, "ECB", 1), (2, "CNB", 2), (3, "BNR", 3)],
                                     "provider_id bigint, code string, base_currency_id bigint")
    currency = spark.createDataFrame([(1, "EUR"), (2, "CZK"), (3, "RON")], "currency_id bigint, code string")
    return FD.with_provider_base(FD.parse_documents(docs), provider, currency)


def test_outcomes_of_built_documents(spark):
    got = {r.doc_id: (r.status, r.quotes, r.reason) for r in FD.feed_outcomes(_frames(spark)).collect()}
    assert got == {
        1: ("Success", 3, None), 2: ("Failed", 0, "bad_number"), 3: ("Success", 2, None),
        4: ("Failed", 0, "bad_date"), 5: ("Failed", 0, "missing_container"), 6: ("Success", 2, None),
        7: ("Failed", 0, "malformed"), 8: ("Failed", 0, "unknown_layout"), 9: ("Failed", 0, "malformed"),
        10: ("Failed", 0, "unknown_provider")}


def test_quotes_of_built_documents(spark):
    rows = {(r.doc_id, r.pos): (r.base_code, r.target_code, r.multiplier, r.rate, r.valid_date)
            for r in FD.quotes(_frames(spark)).collect()}
    nov5, nov6 = dt.date(2025, 11, 5), dt.date(2025, 11, 6)
    assert rows == {
        (1, 0): ("EUR", "USD", 1, Decimal("1.158000"), nov5),
        (1, 2): ("EUR", "JPY", 1, Decimal("177.123457"), nov5),
        (1, 4): ("EUR", "GBP", 1, Decimal("0.879100"), nov6),
        (3, 0): ("CZK", "EUR", 1, Decimal("24.335000"), nov5),
        (3, 1): ("CZK", "HUF", 100, Decimal("6.220000"), nov5),
        (6, 0): ("RON", "EUR", 1, Decimal("4.976600"), nov5),
        (6, 1): ("RON", "HUF", 100, Decimal("1.309300"), nov5)}

"""Rate batch JSON parsing, validation, dedupe and the late check on built batches."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from fxlake.operators import batches as B

TODAY = dt.date(2025, 11, 6)

# Made-up submitted batches covering the dirty shapes a client can send.
BATCHES = [
    (1, 1, "2025-11-05", '[{"currencyCode":"USD","rate":1.5},{"currencyCode":"USD","rate":"1.6","multiplier":100}]'),
    (2, 1, "2025-11-05", '[{"currencyCode":"usd","rate":"1,2"},{"currencyCode":null,"rate":0,"multiplier":null}]'),
    (3, 9, "2025-11-05", '[{"currencyCode":"GBP","rate":2}]'),
    (4, 1, "2025-11-09", '[]'),
    (5, 1, "2025-11-05", '{"currencyCode":"GBP","rate":2}'),
    (6, 1, "2025-11-05", '[{"currencyCode":"GBP","rate":2'),
    (7, 1, "2025-08-07", '[ {"currencyCode" : "CHF", "rate" : 0.9, "multiplier" : 2.5} ]'),
    (8, 1, "2025-08-08", ''),
]


def _batches(spark):
    df = spark.createDataFrame(BATCHES, "batch_id bigint, provider_id bigint, valid_date string, rates_json string")
    return B.with_items(df.withColumn("valid_date", F.to_date("valid_date")))


def test_items_keep_order_and_nulls(spark):
    items = {(r.batch_id, r.pos): (r.currency_code, r.rate, r.multiplier)
             for r in B.explode_items(_batches(spark)).collect()}
    assert items == {
        (1, 0): ("USD", Decimal("1.500000"), 1), (1, 1): ("USD", Decimal("1.600000"), 100),
        (2, 0): ("usd", None, 1), (2, 1): (None, Decimal("0E-6"), 1),
        (3, 0): ("GBP", Decimal("2.000000"), 1), (7, 0): ("CHF", Decimal("0.900000"), None)}


def test_validation_fields_and_errors(spark):
    provider = spark.createDataFrame([(1,)], "provider_id bigint")
    got = {r.batch_id: (r.valid, r.fields, r.errors)
           for r in B.validate(_batches(spark), provider, TODAY).collect()}
    assert got[1] == (True, [], 0)
    assert got[2] == (False, ["CurrencyCode", "Rate"], 2)
    assert got[3] == (False, ["ProviderId"], 1)
    assert got[4] == (False, ["Rates", "ValidDate"], 2)
    assert got[5] == (False, ["Rates"], 1)
    assert got[6] == (False, ["Rates"], 1)
    assert got[7] == (True, [], 0)


def test_first_per_code_and_late(spark):
    b = _batches(spark).withColumn("items", B.first_per_code(F.col("items")))
    kept = {(r.batch_id, r.pos) for r in B.explode_items(b).collect()}
    assert (1, 0) in kept and (1, 1) not in kept and (2, 1) in kept
    late = {r.batch_id: r.late for r in b.select("batch_id", B.is_late(TODAY).alias("late")).collect()}
    assert late[7] is True and late[8] is False and late[1] is False

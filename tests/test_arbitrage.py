"""Round trips against a search over every order of three currencies."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from itertools import permutations

import pytest

from fxlake.operators.arbitrage import detect_arbitrage
from fxlake.operators.feeds import parse_documents
from fxlake.plans import conversion

NOW = dt.datetime(2025, 11, 6, 12)
QUOTE = "provider_code string, base_code string, target_code string, valid_date date, rate decimal(19,6), multiplier int"


def searched(quotes, per_base):
    """{day: (product, trip, providers)} of (provider, base, target, day, rate, multiplier) rows, by trying every trip."""
    legs = defaultdict(dict)
    for provider, base, target, day, rate, multiplier in quotes:
        if provider in per_base and base != target and day <= NOW.date():
            there, back = float(rate) / multiplier, multiplier / float(rate)
            if not per_base[provider]:
                there, back = back, there
            for leg, factor in (((base, target), there), ((target, base), back)):
                legs[day][leg] = min(legs[day].get(leg, (0, "")), (-factor, provider))
    found = {}
    for day, known in legs.items():
        names = sorted({code for leg in known for code in leg})
        trips = [(a, b, c) for a, b, c in permutations(names, 3) if a == min(a, b, c) and {(a, b), (b, c), (c, a)} <= known.keys()]
        if trips:
            def gain(trip):
                a, b, c = trip
                return -known[a, b][0] * -known[b, c][0] * -known[c, a][0]
            best = min(trips, key=lambda trip: (-gain(trip), trip))
            a, b, c = best
            found[day] = gain(best), best, [known[leg][1] for leg in ((a, b), (b, c), (c, a))]
    return found


def test_built_quotes(spark):
    from decimal import Decimal
    day, lone, late = dt.date(2025, 11, 5), dt.date(2025, 11, 4), dt.date(2025, 11, 7)
    rows = [("P", "EUR", "USD", day, 2, 1), ("Q", "EUR", "USD", day, 2, 1), ("P", "USD", "GBP", day, 1, 1),
            ("R", "EUR", "GBP", day, 200, 100), ("X", "EUR", "USD", day, 900, 1), ("P", "GBP", "GBP", day, 9, 1),
            ("P", "EUR", "USD", lone, 2, 1), ("P", "EUR", "USD", late, 2, 1), ("P", "USD", "GBP", late, 1, 1),
            ("P", "GBP", "EUR", late, 1, 1)]
    ids = {"EUR": 1, "USD": 2, "GBP": 3}
    quotes = spark.createDataFrame([(*r[:4], Decimal(r[4]), r[5], ids[r[1]], ids[r[2]]) for r in rows],
                                   QUOTE + ", base_currency_id int, target_currency_id int")
    layouts = spark.createDataFrame([("P", True), ("Q", True), ("R", False)], "provider_code string, per_base boolean")
    found = [tuple(r) for r in detect_arbitrage(quotes, layouts, NOW).collect()]
    # One EUR buys 2 USD and so 2 GBP, for each of which R gives 2 EUR. X has no layout.
    assert found == [(day, "EUR", "USD", "GBP", 4.0, ["P", "P", "R"])]
    assert searched(rows, {"P": True, "Q": True, "R": False}) == {day: (4.0, ("EUR", "USD", "GBP"), ["P", "P", "R"])}
    assert detect_arbitrage(quotes.limit(0), layouts, NOW).count() == 0


def test_stored_quotes(spark, odd):
    rates, provider, currency, feed = (spark.read.parquet(f"{odd}/{t}.parquet") for t in (
        "rate_fact", "provider_dim", "currency_dim", "feed_doc"))
    per_base = {r.provider_code: r.layout == "ecb" for r in parse_documents(feed).filter("not malformed and layout is not null").collect()}
    names, codes = ({r[0]: r[1] for r in df.collect()} for df in (provider.select("provider_id", "code"), currency.select("currency_id", "code")))
    quotes = [(names[r.provider_id], codes[r.base_currency_id], codes[r.target_currency_id], r.valid_date, r.rate, r.multiplier)
              for r in rates.collect() if r.provider_id in names and r.base_currency_id in codes and r.target_currency_id in codes]
    # Recent days keep the plain search short.
    since = dt.date(2025, 10, 1)
    expected = searched([q for q in quotes if q[3] >= since], per_base)
    found = {r[0]: (r[4], tuple(r[1:4]), r[5]) for r in conversion.detect_arbitrage(spark, odd).collect()}
    assert expected and {d for d in found if d >= since} == expected.keys()
    for day, (product, trip, providers) in expected.items():
        assert found[day] == (pytest.approx(product), trip, providers)

"""Cross rates against a search over all quotes of each request with exact fractions."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal
from fractions import Fraction
from math import floor

from fxlake.operators.cross_rates import SPAN, convert_by_cross_rate, cross_rates, crossing_days
from fxlake.operators.feeds import parse_documents
from fxlake.plans import conversion

NOW = dt.datetime(2025, 11, 6, 12)


def searched(request, quotes, codes, per_base):
    """(converted_amount, via_code, provider_code, valid_date) of one request.

    ``quotes`` has, for each currency and day (or None), the quotes of all currencies by provider, base and day.
    """
    source, target = (codes.get((c or "").upper()) for c in (request.source_code, request.target_code))
    found = []
    for (provider_id, provider, base, day), to in quotes[source, request.on_date]:
        if target in to and source != target and request.provider_id in (None, provider_id):
            s, t = (Fraction(to[c][0]) / to[c][1] for c in (source, target))
            ratio = t / s if per_base[provider] else s / t
            found.append((-day.toordinal(), provider, base, day, ratio))
    if not found:
        return None, None, None, None
    _, provider, base, day, ratio = min(found)
    return Decimal(floor(Fraction(request.amount) * ratio * 10**6 + Fraction(1, 2))).scaleb(-6), base, provider, day


def test_built_quotes(spark):
    rates = "provider_id long, provider_code string, base_currency_id int, target_currency_id int, base_code string, " \
            "valid_date date, created timestamp, rate_id long, rate decimal(19,6), multiplier int"
    day, before = dt.date(2025, 11, 5), dt.date(2025, 11, 4)

    def quote(i, provider, target, rate, multiplier, when, base=1):
        return ord(provider), provider, base, target, "EUR" if base == 1 else "CZK", when, NOW, i, Decimal(rate), multiplier
    rows = [quote(1, "A", 2, "2", 1, before), quote(2, "A", 3, "3", 1, before), quote(3, "A", 2, "9", 1, day),
            quote(4, "B", 2, "50", 100, before, 4), quote(5, "B", 3, "7", 1, before, 4), quote(6, "A", 3, "6", 1, before),
            quote(7, "C", 2, "1", 1, day), quote(8, "C", 3, "1", 1, day), quote(9, "B", 3, "0", 1, day, 4), quote(10, "B", 2, "1", 1, day, 4)]
    quotes = spark.createDataFrame(rows, rates)
    currency = spark.createDataFrame([(1, "EUR"), (2, "USD"), (3, "GBP"), (4, "CZK")], "currency_id int, code string")
    layouts = spark.createDataFrame([("A", True), ("B", False)], "provider_code string, per_base boolean")
    requests = spark.createDataFrame(
        [(1, "usd", "GBP", Decimal(10), None, None), (2, "USD", "GBP", Decimal(10), ord("B"), before), (3, "USD", "GBP", Decimal(10), None, day),
         (4, "USD", "USD", Decimal(10), None, None), (5, " USD", "GBP", Decimal(10), None, None), (6, "GBP", "USD", Decimal(1), ord("B"), None)],
        "request_id int, source_code string, target_code string, amount decimal(19,6), provider_id long, on_date date")
    found = {r[0]: tuple(r)[1:] for r in convert_by_cross_rate(requests, quotes, currency, layouts, NOW).collect()}
    none = (None,) * 4
    # A: 6 GBP and 2 USD per EUR. B: 0.5 CZK per USD and 7 CZK per GBP.
    assert found == {1: (Decimal(30), "EUR", "A", before), 2: (Decimal("0.714286"), "CZK", "B", before), 3: none, 4: none, 5: none,
                     6: (Decimal(14), "CZK", "B", before)}


def test_long_history_is_met_by_spans(spark):
    """A pair has a row for each span of its history, not for each day, and the right provider on every day."""
    length, first = 1000, dt.date(2023, 1, 2)
    # A quotes both currencies on every third day, B on all days but the last, where only one is quoted.
    quotes = spark.range(length).selectExpr(f"date_add(DATE'{first}', CAST(id AS INT)) AS valid_date", "id AS n").selectExpr(
        "valid_date", "n", "explode(array(named_struct('p', 'A', 't', 2), named_struct('p', 'A', 't', 3), "
        "named_struct('p', 'B', 't', 2), named_struct('p', 'B', 't', 3))) AS q").filter(
        f"q.t = 2 OR (q.p = 'A' AND n % 3 = 0 AND n < {length - 1}) OR (q.p = 'B' AND n < {length - 1})").selectExpr(
        "CAST(ascii(q.p) AS LONG) AS provider_id", "q.p AS provider_code", "true AS per_base", "1 AS base_currency_id", "'EUR' AS base_code",
        "q.t AS target_currency_id", "valid_date", "TIMESTAMP'2025-11-06' AS created", "n * 10 + q.t AS rate_id",
        "CAST(n + q.t AS DECIMAL(19,6)) AS rate", "1 AS multiplier")
    days = [first + dt.timedelta(n) for n in range(length)]
    asks = spark.createDataFrame([(2, 3, None, day) for day in [None, *days]], "src_id int, tgt_id int, pinned long, on_date date")
    assert crossing_days(asks, quotes).count() <= 2 * (length // SPAN + 2)
    found = {r.on_date: (r.provider_code, r.valid_date, r.src.rate, r.tgt.rate) for r in cross_rates(asks, quotes).collect()}
    expected = {day: ("B" if n % 3 else "A", day, n + 2, n + 3) for n, day in enumerate(days[:-1])}
    assert found == expected | {None: expected[days[-2]]}


def test_stored_requests(spark, odd):
    root = odd
    rate_fact, provider, currency, request, feed = (spark.read.parquet(f"{root}/{t}.parquet") for t in (
        "rate_fact", "provider_dim", "currency_dim", "conversion_request", "feed_doc"))
    per_base = {r.provider_code: r.layout == "ecb" for r in parse_documents(feed).filter("not malformed and layout is not null").collect()}
    names, labels = ({r[0]: r[1] for r in df.collect()} for df in (provider.select("provider_id", "code"), currency.select("currency_id", "code")))
    quotes = defaultdict(dict)
    for r in sorted(rate_fact.collect(), key=lambda r: (r.created, r.rate_id)):
        known = r.provider_id in names and r.base_currency_id in labels and r.target_currency_id in labels
        if known and names[r.provider_id] in per_base and r.base_currency_id != r.target_currency_id and r.valid_date <= NOW.date() \
                and r.rate > 0 and r.multiplier > 0:
            quotes[r.provider_id, names[r.provider_id], labels[r.base_currency_id], r.valid_date][r.target_currency_id] = (r.rate, r.multiplier)
    by_currency = defaultdict(list)
    for key, to in quotes.items():
        for target in to:
            by_currency[target, key[3]].append((key, to))
            by_currency[target, None].append((key, to))
    left = {r.request_id for r in conversion.convert_transactions(spark, root, write=False).filter("status = 'NotFound'").collect()}
    codes = {code: i for i, code in labels.items()}
    found = {r.request_id: tuple(r)[1:] for r in conversion.convert_by_cross_rate(spark, root).collect()}
    assert found.keys() == left
    # Every fifth request keeps the plain search short.
    for r in request.filter("request_id % 5 = 0").collect():
        if r.request_id in left:
            assert found[r.request_id] == searched(r, by_currency, codes, per_base), r

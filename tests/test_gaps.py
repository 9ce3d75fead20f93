"""Rate gaps against a day-by-day search over the stored rates."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from fxlake.operators.rates import rate_gaps
from fxlake.plans import rates

TODAY = dt.date(2025, 11, 6)
DAY = dt.timedelta(days=1)


def searched(days: set[dt.date], today: dt.date):
    """The gaps of one series, found by walking over its days."""
    day, run = min(days), []
    while day <= today + DAY:
        missing = day.weekday() < 5 and day not in days and day <= today
        if missing:
            run.append(day)
        elif run and (day.weekday() < 5 or day > today):
            yield run[0], run[-1], len(run), False
            run = []
        day += DAY
    if run:
        yield run[0], run[-1], len(run), False


def test_built_series(spark):
    # Friday 31 October to Thursday 6 November 2025; series 2 starts on a Saturday.
    rows = [(1, dt.date(2025, 10, 31)), (1, dt.date(2025, 11, 4)), (1, dt.date(2025, 11, 4)), (1, dt.date(2025, 11, 9)),
            (2, dt.date(2025, 11, 1)), (2, dt.date(2025, 11, 2)), (2, dt.date(2025, 11, 6)), (3, dt.date(2025, 11, 6))]
    found = rate_gaps(spark.createDataFrame(rows, "s int, valid_date date"), ["s"], TODAY)
    assert {tuple(r) for r in found.collect()} == {
        (1, dt.date(2025, 11, 3), dt.date(2025, 11, 3), 1, False), (1, dt.date(2025, 11, 5), TODAY, 2, True),
        (2, dt.date(2025, 11, 3), dt.date(2025, 11, 5), 3, False)}


def test_stored_rates(spark, odd):
    found = {tuple(r)[:6] for r in rates.find_rate_gaps(spark, odd, "2025-11-06 12:00:00").collect()}
    series = defaultdict(set)
    for r in rates.enrich_rates(spark, odd).join(
            spark.read.parquet(f"{odd}/provider_dim.parquet").filter("is_active").selectExpr("code provider_code"),
            "provider_code").filter("base_code <> 'UNKNOWN' and target_code <> 'UNKNOWN' and base_code <> target_code").collect():
        if r.valid_date <= TODAY:
            series[r.provider_code, r.base_code, r.target_code].add(r.valid_date)
    assert found == {(*s, a, b, n) for s, days in series.items() for a, b, n, _ in searched(days, TODAY)}

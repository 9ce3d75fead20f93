"""Pages against slices of the sorted rows, and the daily rate table against a walk over its days."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fxlake.operators.paging import near_page, paginate
from fxlake.plans import dimensions, rates


@pytest.mark.parametrize("descending", [False, True])
def test_every_page(spark, descending):
    values = [None, None, *([7] * 40), *range(60)]
    df = spark.createDataFrame([(v, i) for i, v in enumerate(values)], "value int, id int").repartition(5)
    order = [F.col("value").desc() if descending else F.col("value").asc(), F.col("id")]
    ranges = F.floor(F.col("value") / 5)
    ordered = sorted(((v is not None, v or 0, i) for i, v in enumerate(values)),
                     key=lambda r: (not r[0], -r[1], r[2]) if descending else r)
    for page in (1, 2, 5, 6, 15, 16):
        found = paginate(df, order, page, 7, ranges, descending).orderBy("page_pos").collect()
        assert [r.id for r in found] == [i for *_, i in ordered[7 * page - 7:7 * page]]
        assert all((r.total, r.total_pages, r.has_next) == (102, 15, page < 15) for r in found)


def test_a_late_page_sorts_only_its_range(spark):
    df = spark.range(100_000)
    rows, skip = near_page(df, F.floor(F.col("id") / 100), 70_250, 10)
    assert (rows.count(), skip) == (100, 50)


def test_directory(spark, odd):
    found = dimensions.page_directory_search(spark, odd).collect()
    assert [tuple(r) for r in found] == [tuple(r) for r in dimensions.page_directory_search(spark, odd, "R").collect()]
    users = spark.read.parquet(f"{odd}/app_account.parquet").collect()
    matching = sorted((u.email.encode(), u.user_id) for u in users if any(
        "r" in (text or "").lower() for text in (u.email, u.first_name, u.last_name)))
    assert [(r.label.encode(), r.item_id) for r in found if r.directory == "users"] == matching[3:6]
    currencies = sorted((c.currency_id, c.code) for c in spark.read.parquet(f"{odd}/currency_dim.parquet").collect() if "R" in c.code)
    assert [(r.item_id, r.label) for r in found if r.directory == "currencies"] == currencies[3:6]
    assert {r.total for r in found if r.directory == "currencies"} <= {len(currencies)}


def test_daily_rates(spark, odd):
    today = dt.date(2025, 11, 6)
    found = {(r.provider_code, r.base_code, r.target_code, r.rate_day): r for r in rates.fill_daily_rates(spark, odd).collect()}
    stored = {}
    codes = {c.currency_id: c.code for c in spark.read.parquet(f"{odd}/currency_dim.parquet").collect()}
    names = {p.provider_id: p.code for p in spark.read.parquet(f"{odd}/provider_dim.parquet").collect()}
    for r in sorted(spark.read.parquet(f"{odd}/rate_fact.parquet").collect(), key=lambda r: (r.created, r.rate_id)):
        base, target = codes.get(r.base_currency_id), codes.get(r.target_currency_id)
        if r.provider_id in names and base and target and base != target and r.valid_date <= today:
            stored.setdefault((names[r.provider_id], base, target), {})[r.valid_date] = (r.rate, r.multiplier)
    days = 0
    for series, by_day in stored.items():
        day = last = min(by_day)
        while day <= today:
            last = day if day in by_day else last
            row = found[*series, day]
            assert (row.rate, row.multiplier, row.valid_date, row.days_carried) == (*by_day[last], last, (day - last).days)
            day += dt.timedelta(days=1)
            days += 1
    assert days == len(found) > 0

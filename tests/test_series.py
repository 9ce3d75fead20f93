"""The previous row of a series, across months, against a plain walk over sorted rows."""

from __future__ import annotations

import datetime as dt
import re

from fxlake.operators.rates import previous_in_series


def test_previous_in_series(spark):
    days = [dt.date(2024, 1, 30), dt.date(2024, 1, 31), dt.date(2024, 1, 31), dt.date(2024, 4, 1), dt.date(2024, 4, 1), dt.date(2025, 4, 1)]
    # Ids fall while dates rise; the last row of January and one in April have no value.
    rows = [(series, 2**62 - 10 * i + series, day, None if i in (1, 4) else float(i)) for series in (1, 2) for i, day in enumerate(days)]
    rows.append((3, 1, days[0], 7.0))
    df = spark.createDataFrame(rows, "series int, rate_id long, valid_date date, value double")
    expected, last = {}, {}
    for series, rate_id, day, value in sorted(rows, key=lambda r: (r[0], r[2], r[1])):
        expected[series, rate_id] = last.get(series)
        last[series] = value
    found = previous_in_series(df, ["series"], "value", "previous")
    assert found.columns == [*df.columns, "previous"]
    assert {(r.series, r.rate_id): r.previous for r in found.collect()} == expected


def test_rows_are_sorted_once(spark):
    """Each sort keeps the rows of its task in memory: one for all rows, one for the months of a series."""
    df = spark.range(10).selectExpr("id % 2 AS series", "id AS rate_id", "date_add(DATE'2024-01-01', CAST(id * 9 AS INT)) AS valid_date",
                                    "CAST(id AS DECIMAL(38,12)) AS value")
    plan = previous_in_series(df, ["series"], "value", "previous")._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"\bSort \[", plan)) == 2 and "SortAggregate" not in plan and "Join" not in plan

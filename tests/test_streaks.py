"""Provider health from daily summaries against rebuilds from the whole log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from fxlake.operators import streaks
from fxlake.operators.health import rebuild_provider_health
from fxlake.plans import health


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: r[0])


def built_log(spark, fetches):
    """A log of (provider, day, status letter) fetches, an hour apart on each day; the completion of every third is null."""
    status = {"S": "Success", "P": "PartialSuccess", "F": "Failed", "R": "Running"}
    made = []
    for i, (provider, day, letter) in enumerate(fetches):
        at = dt.datetime(2025, 1, day) + dt.timedelta(minutes=i)
        made.append((i, provider, at, None if i % 3 == 0 else at, status[letter]))
    return spark.createDataFrame(made, "fetch_id long, provider_id long, fetch_started timestamp, fetch_completed timestamp, status string")


def test_streaks_run_on_over_days(spark):
    days = {1: ["FFS", "FFF", "P", "FF", "FSFR"], 2: ["F" * 6, "F" * 5, "S"], 3: ["P"], 4: ["R"], 5: ["SFF", "F", "PF"]}
    log = built_log(spark, [(p, day, letter) for p, each in days.items() for day, letters in enumerate(each, 1) for letter in letters])
    provider = spark.range(1, 7).withColumnRenamed("id", "provider_id")
    found = streaks.merge_days(streaks.summarise_days(log), provider)
    assert {r[0]: (r.consecutive_failures, r.max_streak, r.disabled) for r in found.collect()} == {
        1: (1, 6, False), 2: (0, 11, True), 3: (0, 0, False), 4: (0, 0, False), 5: (4, 4, False), 6: (0, 0, False)}
    assert rows(found) == rows(rebuild_provider_health(log, provider))


def test_a_growing_log_is_read_from_its_last_day_on(spark, odd, tmp_path):
    log, provider = (spark.read.parquet(f"{odd}/{t}.parquet") for t in ("fetch_log", "provider_dim"))
    time = streaks.fetch_time()
    newest = log.agg(F.max(time)).first()[0]
    kept, before = str(tmp_path / "kept"), None
    # The cuts fall within days, so each last day grows later.
    for back in (200, 60, 59, 1, 0):
        cut = newest - dt.timedelta(days=back)
        known = log.filter(time <= F.lit(cut))
        root = str(tmp_path / str(back))
        # Earlier days are not even there any more.
        streaks.since(known, before).write.parquet(f"{root}/fetch_log.parquet")
        provider.write.parquet(f"{root}/provider_dim.parquet")
        assert rows(health.refresh_provider_health(spark, root, kept)) == rows(rebuild_provider_health(known, provider)), back
        before = known.filter(F.col("status").isin("Success", "PartialSuccess", "Failed")).agg(F.max(F.to_date(time))).first()[0]
    again = health.refresh_provider_health(spark, odd, kept, redo_from=dt.date(2000, 1, 1))
    assert rows(again) == rows(rebuild_provider_health(log, provider))

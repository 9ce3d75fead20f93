"""Outages against a replay of each provider's fetches, one after another."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from fxlake.operators.outages import provider_outages
from fxlake.plans import health

START = dt.datetime(2025, 1, 1)


def replayed(fetches, known):
    """Outages as (provider, first fetch, start, end, failures, fifth, tenth, last error)."""
    by_provider = defaultdict(list)
    for f in fetches:
        if f.provider_id in known and f.status in ("Success", "PartialSuccess", "Failed"):
            by_provider[f.provider_id].append((f.fetch_completed or f.fetch_started or dt.datetime.max, f.fetch_id, f))
    for provider, rows in by_provider.items():
        failed = []
        for time, fetch_id, f in sorted(rows, key=lambda r: r[:2]):
            if f.status == "Failed":
                failed.append((time, fetch_id, f.error_message))
            elif f.status == "Success" and failed:
                yield outage(provider, failed, time)
                failed = []
        if failed:
            yield outage(provider, failed, None)


def outage(provider, failed, end):
    times = [f[0] for f in failed] + [None] * 10
    return (provider, failed[0][1], times[0], end, len(failed), times[4] if len(failed) > 4 else None,
            times[9] if len(failed) > 9 else None, failed[-1][2])


def test_built_outages(spark):
    hours = "SFFPFSSFFFFFFFFFFFSF"
    names = {"S": "Success", "F": "Failed", "P": "PartialSuccess"}
    # Ten-hour steps spread an outage over days; every third fetch lacks its completion time.
    rows = [(i, 1, names[c], START + dt.timedelta(hours=10 * i), None if i % 3 == 0 else START + dt.timedelta(hours=10 * i + 1),
             None if i == 4 else f"error {i}") for i, c in enumerate(hours)]
    rows += [(90, 1, "Running", START, None, None), (91, 2, "Failed", START, START, "unknown provider"), (92, 3, "Success", START, START, None)]
    log = spark.createDataFrame(rows, "fetch_id long, provider_id long, status string, fetch_started timestamp, "
                                      "fetch_completed timestamp, error_message string")
    providers = spark.createDataFrame([(1,), (3,), (3,)], "provider_id long")
    found = {tuple(r) for r in provider_outages(log, providers).collect()}

    def at(i):
        return START + dt.timedelta(hours=10 * i + (i % 3 != 0))
    assert found == {(1, 1, at(1), at(5), 3, None, None, None), (1, 7, at(7), at(18), 11, at(11), at(16), "error 17"),
                     (1, 19, at(19), None, 1, None, None, "error 19")}


def test_stored_log(spark, odd):
    log, providers = (spark.read.parquet(f"{odd}/{t}.parquet") for t in ("fetch_log", "provider_dim"))
    want = sorted(map(repr, replayed(log.collect(), {r.provider_id for r in providers.collect()})))
    assert sorted(repr(tuple(r)) for r in health.provider_outages(spark, odd).collect()) == want
    assert want

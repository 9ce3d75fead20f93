"""Streams: several micro-batches give the batch result; replayed batches have no second effect."""

from __future__ import annotations

import os
import tempfile
import time

import pandas as pd

from fxlake.plans import rates
from fxlake.streaming import  provider_state, snapshot

TABLES = ["provider_dim", "currency_dim", "rate_fact", "app_account", "provider_event", "error_log", "fetch_log"]


def _landing(spark, source: str) -> str:
    """A table folder whose feed_doc arrives as four files; other tables are linked."""
    root = tempfile.mkdtemp(prefix="landing-")
    for name in TABLES:
        os.symlink(os.path.join(source, f"{name}.parquet"), os.path.join(root, f"{name}.parquet"))
    docs = spark.read.parquet(os.path.join(source, "feed_doc.parquet"))
    docs.repartitionByRange(4, "doc_id").write.parquet(os.path.join(root, "feed_doc.parquet"))
    return root


def test_snapshot_equals_latest_rates(spark, odd):
    both = snapshot.stream_latest_snapshot(spark, odd)
    snap = both.filter(both.kind == snapshot.LATEST)
    assert both.count() == 2 * snap.count()
    want = rates.latest_rates(spark, odd)
    cols = ["provider_code", "base_code", "target_code", "valid_date", "rate", "multiplier"]
    assert snap.select(*cols).exceptAll(want.select(*cols)).count() == 0
    assert want.select(*cols).exceptAll(snap.select(*cols)).count() == 0


def _replay(prov: pd.DataFrame, events: pd.DataFrame) -> dict:
    events = events.drop_duplicates("event_id").sort_values(["event_time", "event_id"])
    out = {}
    for p in prov.itertuples():
        active, streak, ok, bad, seen = bool(p.is_active), int(p.consecutive_failures), \
            p.last_successful_fetch, p.last_failed_fetch, set()
        for e in events[events.provider_id == p.provider_id].itertuples():
            if e.kind == "complete" and e.status in ("Success", "PartialSuccess", "Failed"):
                if not pd.isna(e.fetch_id):
                    if e.fetch_id in seen:
                        continue
                    seen.add(e.fetch_id)
                if e.status == "Success":
                    streak, ok = 0, e.event_time
                elif e.status == "PartialSuccess":
                    ok = e.event_time
                else:
                    streak, bad = streak + 1, e.event_time
                    active = active and streak < 10
            elif e.kind == "activate" and streak < 5:
                active = True
            elif e.kind == "deactivate":
                active = False
            elif e.kind == "reset":
                streak, bad = 0, None
        out[p.provider_id] = (active, streak, _ts(ok), _ts(bad))
    return out


def _ts(v):
    return None if v is None or pd.isna(v) else pd.Timestamp(v).tz_localize(None)


def _provider_landing(spark, source: str, files: int) -> str:
    """A table folder whose provider_event arrives as ``files`` files; other tables are linked."""
    root = tempfile.mkdtemp(prefix="landing-")
    for name in TABLES:
        if name != "provider_event":
            os.symlink(os.path.join(source, f"{name}.parquet"), os.path.join(root, f"{name}.parquet"))
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    events = spark.read.parquet(os.path.join(source, "provider_event.parquet"))
    part = F.ntile(files).over(Window.orderBy("received_at", "event_id"))
    events = events.withColumn("_part", part)
    target = os.path.join(root, "provider_event.parquet")
    # One write per arrival range, oldest first: a file stream takes files by modification time.
    for n in range(1, files + 1):
        events.filter(F.col("_part") == n).drop("_part").coalesce(1).write.mode("append").parquet(target)
        time.sleep(1.1)
    return root


def _state(df) -> dict:
    return {r.provider_id: (r.is_active, r.consecutive_failures, _ts(r.last_successful_fetch),
                            _ts(r.last_failed_fetch)) for r in df.collect()}


def test_provider_state_equals_sequential_replay(spark, odd):
    got = _state(provider_state.stream_provider_state(spark, odd))
    want = _replay(pd.read_parquet(f"{odd}/provider_dim.parquet"), pd.read_parquet(f"{odd}/provider_event.parquet"))
    assert got == want


def test_replay_with_small_chunks_equals_sequential_replay(spark, odd, monkeypatch):
    from pyspark.sql import functions as F
    trunc = F.date_trunc
    # Minute chunks put many chunk boundaries inside each provider's sequence, so the carries are exercised.
    monkeypatch.setattr(provider_state.F, "date_trunc", lambda unit, col: trunc("minute", col))
    events = spark.read.parquet(f"{odd}/provider_event.parquet").dropDuplicates(["event_id"]).filter(
        ((F.col("kind") == "complete") & F.col("status").isin(*provider_state.FINAL_STATUSES))
        | F.col("kind").isin(*provider_state.CONTROL_KINDS)).select(*provider_state.EVENT_COLUMNS)
    state = provider_state.start_state(spark.read.parquet(f"{odd}/provider_dim.parquet"))
    applied = provider_state.first_completions(events.join(state.select("provider_id"), "provider_id"), None)
    replayed = provider_state.replay(applied, state)
    got = _state(provider_state.next_state(state, replayed, applied))
    want = _replay(pd.read_parquet(f"{odd}/provider_dim.parquet"), pd.read_parquet(f"{odd}/provider_event.parquet"))
    assert got == want

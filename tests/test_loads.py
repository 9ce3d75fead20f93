"""Loads into one folder build on one another, and leave what they don't touch as it was."""

from __future__ import annotations

import os
import re

import pytest
from pyspark.sql import functions as F
from fxlake.plans import upserts

AS_OF = "2025-11-06 12:00:00"


def test_retry_applies_exactly_the_deferred(spark, odd, tmp_path):
    folder = str(tmp_path / "daily")
    upserts.ingest_latest_feeds(spark, odd, AS_OF, folder)
    waiting = {r.doc_id for r in spark.read.parquet(os.path.join(folder, "deferred")).collect()}
    assert waiting == {r.doc_id for r in upserts.deferred_feed_batches(spark, odd, AS_OF).collect()}
    before = upserts.logged_fetches(spark, folder)
    assert waiting == {r.doc_id for r in before.filter("status = 'Running'").collect()}
    retried = upserts.retry_deferred_batches(spark, odd, AS_OF, folder)
    assert upserts.logged_fetches(spark, folder).filter("status = 'Running'").count() == 0
    whole = str(tmp_path / "whole")
    once = upserts.load_documents(spark, odd, upserts.resolve_as_of(spark, AS_OF), False, whole).table().drop("action")
    assert retried.exceptAll(once).isEmpty() and once.exceptAll(retried).isEmpty()


def test_recovered_provider_still_gets_its_critical_row(spark, odd):
    from fxlake.plans import health
    rebuilt = health.rebuild_provider_health(spark, odd, write=False)
    disabled = {r.provider_id for r in rebuilt.filter("disabled").collect()}
    rows = upserts.append_errors(spark, odd, AS_OF)
    assert {r.ref_id for r in rows.filter("severity = 'Critical'").collect()} == disabled
    assert all(", " not in r.message for r in rows.filter("source = 'UpsertProcedure'").collect())

"""Provider health state kept from a stream of fetch completions and control events.

Events are deduplicated by event_id within a watermark on arrival time; each
micro-batch is then applied by ``foreachBatch`` as a batch job:

* events of unknown providers are ignored; events ordered before a
  provider's applied position are reported as ``late`` and not applied;
* only the first completion of a fetch counts: repeats inside the batch are
  dropped by (event_time, event_id) order, repeats of fetches counted by
  earlier batches by an anti-join with the counted-fetch log;
* the state after every event is a running scan over the provider's events
  in (event_time, event_id) order, computed per (provider, hour) chunk with
  carries between chunks (``running_by_chunks``): a provider that sends most
  of the traffic is spread over its hours instead of landing in one task;
* a transition row is emitted for every event that changes the state.

The state (one row per known provider with its applied position), the
transitions and the counted fetch ids are written under the batch id and a
commit marker last: a replayed batch whose marker exists is skipped, and the
next batch starts from the state of the last committed one. The stream's own
checkpoint keeps the source offsets and the event_id dedupe state.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fxlake.functions.providers import DISABLE_STREAK, QUARANTINE_STREAK
from fxlake.operators.common import running_by_chunks
from fxlake.session import run_folder
from fxlake.sources.tables import Tables
from fxlake.streaming.ingest import _exists
from fxlake.streaming.sources import read_stream, run_to_end

FINAL_STATUSES = ("Success", "PartialSuccess", "Failed")
CONTROL_KINDS = ("activate", "deactivate", "reset")
LATENESS = "3 days"

STATE_COLUMNS = ["is_active", "consecutive_failures", "last_successful_fetch", "last_failed_fetch"]
STATE_SCHEMA = ("provider_id bigint, is_active boolean, consecutive_failures int, "
                "last_successful_fetch timestamp, last_failed_fetch timestamp, "
                "applied_time timestamp, applied_id bigint")
OUTPUT_SCHEMA = ("provider_id bigint, event_id bigint, event_time timestamp, change string, is_active boolean, "
                 "consecutive_failures int, last_successful_fetch timestamp, last_failed_fetch timestamp")
EVENT_COLUMNS = ["provider_id", "event_id", "event_time", "kind", "fetch_id", "status"]


def counted_events(events: DataFrame) -> DataFrame:
    """Events that can change a provider's state, each event_id once (within the lateness watermark)."""
    dedup = events.withWatermark("received_at", LATENESS).dropDuplicatesWithinWatermark(["event_id"])
    useful = dedup.filter(((F.col("kind") == "complete") & F.col("status").isin(*FINAL_STATUSES))
                          | F.col("kind").isin(*CONTROL_KINDS))
    return useful.select(*EVENT_COLUMNS)


def start_state(provider: DataFrame) -> DataFrame:
    """The stored provider values as the state before any event."""
    return provider.select(
        F.col("provider_id").cast("bigint"), "is_active",
        F.col("consecutive_failures").cast("int").alias("consecutive_failures"),
        "last_successful_fetch", "last_failed_fetch",
        F.lit(None).cast("timestamp").alias("applied_time"), F.lit(None).cast("bigint").alias("applied_id"))


def first_completions(events: DataFrame, counted: DataFrame | None) -> DataFrame:
    """Drop every completion of a fetch but its first; control events and id-less completions pass."""
    is_fetch = (F.col("kind") == "complete") & F.col("fetch_id").isNotNull()
    first = Window.partitionBy("fetch_id").orderBy("event_time", "event_id")
    fetches = events.filter(is_fetch).withColumn("_n", F.row_number().over(first)).filter(
        F.col("_n") == 1).drop("_n")
    if counted is not None:
        fetches = fetches.join(counted.select("fetch_id"), "fetch_id", "left_anti")
    return events.filter(~is_fetch).unionByName(fetches.select(*events.columns))


def _streak(cum: str, reset_at: str, s0: str = "_s0") -> Column:
    """Failures since the last reset point, or the start streak plus every failure if none."""
    return F.when(F.col(reset_at).isNull(), F.col(s0) + F.col(cum)).otherwise(
        F.col(cum) - F.col(reset_at)).cast("int")


def replay(events: DataFrame, state: DataFrame) -> DataFrame:
    """The state after every event of ``events`` applied to ``state``, with the state before it.

    ``events`` are applied events (not late, first completions only) of
    providers in ``state``. Rules: Success sets the streak to 0 and the last
    success; PartialSuccess sets the last success; Failed adds one to the
    streak, sets the last failure and deactivates at the disable streak;
    activate is refused at the quarantine streak; deactivate deactivates;
    reset sets the streak to 0 and the last failure to null.
    """
    start = state.select("provider_id", F.col("is_active").alias("_a0"),
                         F.col("consecutive_failures").alias("_s0"),
                         F.col("last_successful_fetch").alias("_ok0"), F.col("last_failed_fetch").alias("_bad0"))
    kind, status = F.col("kind"), F.col("status")
    ok = (kind == "complete") & status.isin("Success", "PartialSuccess")
    failed = (kind == "complete") & (status == "Failed")
    resets = ((kind == "complete") & (status == "Success")) | (kind == "reset")
    keys, order = ["provider_id"], ["event_time", "event_id"]
    df = events.join(start, "provider_id").withColumn("_chunk", F.date_trunc("hour", "event_time"))
    df = running_by_chunks(df, keys, "_chunk", order, sums={"_cum": failed.cast("int")})
    df = running_by_chunks(df, keys, "_chunk", order, lasts={
        "_reset_at": F.when(resets, F.col("_cum")),
        "_ok": F.when(ok, F.col("event_time")),
        "_bad": F.when(failed, F.struct(F.col("event_time").alias("t"))).when(
            kind == "reset", F.struct(F.lit(None).cast("timestamp").alias("t")))})
    df = df.withColumn("_streak", _streak("_cum", "_reset_at"))
    act = (F.when(kind == "deactivate", F.lit(False))
           .when((kind == "activate") & (F.col("_streak") < QUARANTINE_STREAK), F.lit(True))
           .when(failed & (F.col("_streak") >= DISABLE_STREAK), F.lit(False)))
    df = running_by_chunks(df, keys, "_chunk", order, lasts={"_act": act})

    def state_of(prefix: str) -> list[Column]:
        bad = F.col(f"{prefix}_bad")
        return [F.coalesce(F.col(f"{prefix}_act"), F.col("_a0")).alias("is_active"),
                _streak(f"{prefix}_cum", f"{prefix}_reset_at").alias("consecutive_failures"),
                F.coalesce(F.col(f"{prefix}_ok"), F.col("_ok0")).alias("last_successful_fetch"),
                F.when(bad.isNull(), F.col("_bad0")).otherwise(bad["t"]).alias("last_failed_fetch")]

    after, chunk_start = state_of(""), state_of("_before_")
    df = df.select(*EVENT_COLUMNS, "_chunk", F.struct(*after).alias("after"),
                   F.struct(*chunk_start).alias("_chunk_start"))
    in_chunk = Window.partitionBy("provider_id", "_chunk").orderBy(*order)
    before = F.coalesce(F.lag("after").over(in_chunk), F.col("_chunk_start"))
    return df.withColumn("before", before).drop("_chunk", "_chunk_start")


def transitions(replayed: DataFrame) -> DataFrame:
    """One row per event whose state differs from the state before it."""
    changed = replayed.filter(~F.col("after").eqNullSafe(F.col("before")))
    return changed.select("provider_id", "event_id", "event_time", F.col("kind").alias("change"),
                          *[F.col(f"after.{c}").alias(c) for c in STATE_COLUMNS])


def next_state(state: DataFrame, replayed: DataFrame, applied: DataFrame) -> DataFrame:
    """Every known provider's state after the batch, with its new applied position."""
    last = replayed.groupBy("provider_id").agg(
        F.max_by("after", F.struct("event_time", "event_id")).alias("_s"))
    pos = applied.groupBy("provider_id").agg(F.max(F.struct("event_time", "event_id")).alias("_p"))
    out = state.join(last, "provider_id", "left").join(pos, "provider_id", "left")
    has = F.col("_s").isNotNull()
    cols = [F.when(has, F.col(f"_s.{c}")).otherwise(F.col(c)).alias(c) for c in STATE_COLUMNS]
    moved = F.col("_p").isNotNull()
    return out.select(
        "provider_id", *cols,
        F.when(moved, F.col("_p.event_time")).otherwise(F.col("applied_time")).alias("applied_time"),
        F.when(moved, F.col("_p.event_id")).otherwise(F.col("applied_id")).alias("applied_id"))


class ProviderStreamState:
    """The stream's own tables under ``folder``: state, transitions, counted fetches and commits."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self.commits = os.path.join(folder, "commits")

    def path(self, part: str, batch_id: int | None = None) -> str:
        base = os.path.join(self.folder, part)
        return base if batch_id is None else os.path.join(base, f"batch={batch_id}")

    def committed(self) -> list[int]:
        if not _exists(self.spark, self.commits):
            return []
        return [r["batch_id"] for r in self.spark.read.parquet(self.commits).collect()]

    def state(self, provider: DataFrame) -> DataFrame:
        done = self.committed()
        if not done:
            return start_state(provider)
        return self.spark.read.schema(STATE_SCHEMA).parquet(self.path("state", max(done)))

    def counted(self, done: list[int]) -> DataFrame | None:
        if not done:
            return None
        return self.spark.read.schema("fetch_id bigint").parquet(*[self.path("counted", b) for b in done])


def apply_micro_batch(spark: SparkSession, root: str, folder: str, batch: DataFrame, batch_id: int) -> None:
    store = ProviderStreamState(spark, folder)
    done = store.committed()
    if batch_id in done:
        return
    state = store.state(Tables(spark, root).provider_dim)
    pos = state.select("provider_id", "applied_time", "applied_id")
    events = batch.select(*EVENT_COLUMNS).join(pos, "provider_id")
    late = (F.col("event_time") < F.col("applied_time")) | (
        (F.col("event_time") == F.col("applied_time")) & (F.col("event_id") < F.col("applied_id")))
    late = F.coalesce(late, F.lit(False))
    staged = store.path("stage", batch_id)
    events.withColumn("_late", late).drop("applied_time", "applied_id").write.mode("overwrite").parquet(staged)
    events = spark.read.parquet(staged)
    on_time = events.filter(~F.col("_late")).drop("_late")
    applied = first_completions(on_time, store.counted(done))
    applied.filter(F.col("kind") == "complete").select("fetch_id").write.mode("overwrite").parquet(
        store.path("counted", batch_id))
    replayed = replay(applied, state)
    stored = state.select("provider_id", *STATE_COLUMNS)
    late_rows = events.filter(F.col("_late")).join(stored, "provider_id").select(
        "provider_id", "event_id", "event_time", F.lit("late").alias("change"), *STATE_COLUMNS)
    transitions(replayed).unionByName(late_rows).write.mode("overwrite").parquet(
        store.path("transitions", batch_id))
    next_state(state, replayed, on_time).write.mode("overwrite").parquet(store.path("state", batch_id))
    spark.range(1).select(F.lit(batch_id).cast("bigint").alias("batch_id")).write.mode("append").parquet(
        store.commits)


def start_provider_state(spark: SparkSession, root: str, folder: str, files_per_trigger: int | None = None):
    """Start the state stream; every micro-batch writes its state and transitions under ``folder``."""
    events = counted_events(read_stream(spark, root, "provider_event", files_per_trigger))

    def step(batch: DataFrame, batch_id: int) -> None:
        apply_micro_batch(spark, root, folder, batch, batch_id)

    return (events.writeStream.foreachBatch(step)
            .option("checkpointLocation", os.path.join(folder, "checkpoint"))
            .trigger(availableNow=True).start())


def final_state(spark: SparkSession, root: str, folder: str) -> DataFrame:
    """Every known provider's state after the last committed batch."""
    state = ProviderStreamState(spark, folder).state(Tables(spark, root).provider_dim)
    return state.select("provider_id", *STATE_COLUMNS)


def all_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Every transition and late row the committed batches emitted."""
    store = ProviderStreamState(spark, folder)
    done = store.committed()
    paths = [store.path("transitions", b) for b in done]
    if not paths:
        return spark.createDataFrame([], OUTPUT_SCHEMA)
    return spark.read.schema(OUTPUT_SCHEMA).parquet(*paths)


def stream_provider_state(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Run the state stream over the whole event table and return every provider's final state."""
    folder = folder or run_folder(spark, "stream_provider_state")
    run_to_end(start_provider_state(spark, root, folder))
    return final_state(spark, root, folder)

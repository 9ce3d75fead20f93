"""A continuously refreshed latest-rates snapshot.

The rate table is read as a stream and reduced by a streaming aggregation to
the best row per currency pair: ``max`` of (valid_date, created, rate_id,
version), where the version is ``coalesce(modified, created)`` so that a
corrected row replaces its earlier version. The aggregation state is one
row per pair, held in Spark's checkpointed state store, so it is bounded by
the currency table whatever the size of the rate table. In complete mode
every micro-batch hands the whole reduced table to a publisher, which drops
inactive providers (after ranking), attaches codes and writes the snapshot
of that batch; the newest committed snapshot is what a new consumer reads.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxlake.functions.rate_math import effective_rate
from fxlake.session import run_folder
from fxlake.sources.tables import Tables
from fxlake.streaming.sources import read_stream, run_to_end

LATEST = "LatestRatesUpdated"
HISTORICAL = "HistoricalRatesUpdated"
KINDS = {"latest": [LATEST], "historical": [HISTORICAL], "all": [LATEST, HISTORICAL]}


def best_per_pair(rates: DataFrame, provider: DataFrame, currency: DataFrame) -> DataFrame:
    """Streaming aggregate: the best known row per (base, target) of rows with known dimensions."""
    known = (rates.join(provider.select("provider_id"), "provider_id", "left_semi")
             .join(currency.select(F.col("currency_id").alias("base_currency_id")), "base_currency_id", "left_semi")
             .join(currency.select(F.col("currency_id").alias("target_currency_id")), "target_currency_id",
                   "left_semi"))
    ranked = F.struct(F.col("valid_date"), F.col("created"), F.col("rate_id"),
                      F.coalesce("modified", "created").alias("version"), F.col("provider_id"), F.col("rate"),
                      F.col("multiplier"))
    return known.groupBy("base_currency_id", "target_currency_id").agg(F.max(ranked).alias("best"))


def publishable(best: DataFrame, provider: DataFrame, currency: DataFrame) -> DataFrame:
    """Snapshot rows from the reduced table: active providers only, with codes and effective rate.

    The table takes in both daily loads and backfills, so every row is published once under each kind.
    """
    prov = provider.filter("is_active").select("provider_id", F.col("code").alias("provider_code"))
    base = currency.select(F.col("currency_id").alias("base_currency_id"), F.col("code").alias("base_code"))
    tgt = currency.select(F.col("currency_id").alias("target_currency_id"), F.col("code").alias("target_code"))
    rows = best.select("base_currency_id", "target_currency_id", "best.*")
    rows = rows.join(prov, "provider_id").join(base, "base_currency_id").join(tgt, "target_currency_id")
    return rows.select("provider_code", "base_code", "target_code", "valid_date", "rate", "multiplier",
                       effective_rate().alias("effective_rate"),
                       F.explode(F.array(F.lit(LATEST), F.lit(HISTORICAL))).alias("kind"))


def start_latest_snapshot(spark: SparkSession, root: str, folder: str, files_per_trigger: int | None = None):
    """Start the snapshot stream over ``root``'s rate table, publishing under ``folder``."""
    t = Tables(spark, root)
    provider, currency = t.provider_dim, t.currency_dim
    best = best_per_pair(read_stream(spark, root, "rate_fact", files_per_trigger), provider, currency)

    def publish(batch: DataFrame, batch_id: int) -> None:
        path = os.path.join(folder, "snapshots", f"batch={batch_id}")
        publishable(batch, provider, currency).write.mode("overwrite").parquet(path)
        # The marker is written after the snapshot, so it only ever names a complete one.
        spark.range(1).select(F.lit(batch_id).cast("bigint").alias("batch_id")).write.mode(
            "overwrite").parquet(os.path.join(folder, "current"))

    return (best.writeStream.outputMode("complete").foreachBatch(publish)
            .option("checkpointLocation", os.path.join(folder, "checkpoint"))
            .trigger(availableNow=True).start())


def read_snapshot(spark: SparkSession, folder: str, kind: str = "latest") -> DataFrame:
    """The newest committed snapshot, filtered to ``kind`` (latest, historical or all)."""
    batch_id = spark.read.parquet(os.path.join(folder, "current")).first()["batch_id"]
    snap = spark.read.parquet(os.path.join(folder, "snapshots", f"batch={batch_id}"))
    return snap.filter(F.col("kind").isin(KINDS[kind]))


def stream_latest_snapshot(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Run the snapshot stream over the whole rate table and return the final snapshot."""
    folder = folder or run_folder(spark, "stream_latest_snapshot")
    run_to_end(start_latest_snapshot(spark, root, folder))
    return read_snapshot(spark, folder, "all")

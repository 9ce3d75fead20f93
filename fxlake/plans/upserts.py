"""Batch and feed loading jobs: parse, validate, skip late, dedupe, register, upsert, report.

Two loaders share one merge:

* ``bulk_upsert_rate_batches`` applies submitted JSON batches in batch_id order.
* ``ingest_latest_feeds`` treats each landed document as one batch dated at
  its newest quote, defers batches whose (provider, date) was written in the
  last two hours, and applies the rest latest-fetched first-to-last.

Loads into the same folder build on one another (``fxlake.sources.store``): every month a load touches is merged
once, staged to its own folder and then swapped in with a dynamic partition overwrite, so untouched months are
neither read by the merge nor rewritten, and no path is overwritten while it is being read.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxlake.operators import batches as B
from fxlake.operators import custom
from fxlake.operators import feeds as FD
from fxlake.operators import upsert as U
from fxlake.functions.providers import QUARANTINE_STREAK
from fxlake.operators.common import top_per_group, with_one_row
from fxlake.plans.clock import resolve_as_of
from fxlake.plans.health import rebuild_provider_health
from fxlake.session import run_folder
from fxlake.sources.store import RateStore, table_exists
from fxlake.sources.tables import Tables

DEFER_HOURS = 2


# --- submitted batches ------------------------------------------------------------

def checked_batches(t: Tables, as_of: dt.datetime) -> DataFrame:
    """rate_batch with parsed items, validation and the late flag."""
    today = as_of.date()
    b = B.validate(B.with_items(t.rate_batch), t.provider_dim, today)
    return b.withColumn("late", B.is_late(today))


def parse_rate_batches(spark: SparkSession, root: str) -> DataFrame:
    """One typed row per item of every batch whose JSON is a non-empty array."""
    return B.explode_items(B.with_items(Tables(spark, root).rate_batch)).select(*B.ITEM_COLUMNS)


def validate_rate_batches(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Whole-batch verdict with the failing field names and error count."""
    t = Tables(spark, root)
    return checked_batches(t, resolve_as_of(spark, as_of)).select("batch_id", "valid", "fields", "errors")


def dedupe_quotes(spark: SparkSession, root: str) -> DataFrame:
    """Items of every batch, keeping the first item per currency code."""
    b = B.with_items(Tables(spark, root).rate_batch)
    b = b.withColumn("items", B.first_per_code(F.col("items")))
    return B.explode_items(b).select("batch_id", "pos", "currency_code", "rate", "multiplier")


def drop_late_batches(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Every batch with its late flag and keep or skip action."""
    today = resolve_as_of(spark, as_of).date()
    b = Tables(spark, root).rate_batch.withColumn("late", B.is_late(today))
    return b.select("batch_id", "late", F.when(F.col("late"), "skip").otherwise("keep").alias("action"))


def skipped_batch_count(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """One row: how many submitted batches the late check skips."""
    return drop_late_batches(spark, root, as_of).agg(F.count_if("late").alias("skipped"))


def _accepted_items(checked: DataFrame) -> DataFrame:
    ok = checked.filter(F.col("valid") & ~F.col("late"))
    return B.explode_items(ok.withColumn("items", B.first_per_code(F.col("items"))))


def _registered(t: Tables, codes: DataFrame, as_of: dt.datetime) -> DataFrame:
    return U.register_codes(t.currency_dim, codes, as_of)


def register_currencies(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """The currency table after adding the codes of accepted batches it lacks."""
    t = Tables(spark, root)
    clock = resolve_as_of(spark, as_of)
    ok = checked_batches(t, clock).filter(F.col("valid") & ~F.col("late"))
    codes = B.explode_items(ok).select(F.col("currency_code").alias("code"))
    return _registered(t, codes, clock).select("code", "currency_id", "is_new", "created")


class Upsert:
    """One load: merges accepted items into the landed rate table, or into the store of ``folder``.

    Without a folder nothing is written and the merge is part of the result's plan.
    """

    def __init__(self, spark: SparkSession, t: Tables, items: DataFrame, as_of: dt.datetime, folder: str | None = None):
        self.spark, self.t, self.as_of, self.folder = spark, t, as_of, folder
        # The items' dates are enough: a month with no surviving write only passes through. Months are
        # bounded by the calendar, so the driver can hold them at any table size.
        self.months = sorted(r["m"] for r in items.select(U.month_of().alias("m")).distinct().collect())
        self.store = RateStore(spark, t, folder) if folder else None
        codes = items.select(F.col("currency_code").alias("code"))
        if self.store:
            self.store.create()
            known, above, stored = self.store.currency(), self.store.highest_used_id(), self.store.rates()
        else:
            known, above = t.currency_dim, 0
            stored = U.known_rows(t.rate_fact, t.provider_dim, t.currency_dim).withColumn("valid_month", U.month_of())
            if self.months:
                last = dt.date.fromisoformat(f"{self.months[-1]}-01") + dt.timedelta(days=31)
                self.span = F.col("valid_date").between(dt.date.fromisoformat(f"{self.months[0]}-01"), last)
        self.currency = U.register_codes(known, codes, as_of, above)
        self.stored = stored
        touched = stored.filter(F.col("valid_month").isin(self.months))
        if self.months and not self.store:
            touched = touched.filter(self.span)
        if self.store:
            self.add_codes()
        self.merged = U.merge(touched, U.keyed_writes(items, t.provider_dim, self.currency), as_of)
        if self.store:
            self.save()

    def add_codes(self) -> None:
        """Appends new codes before any rate refers to them, and reads them back with their ids."""
        self.currency.filter("is_new").drop("is_new").write.mode("append").parquet(self.store.codes_path)
        self.currency = self.store.currency()

    def save(self) -> None:
        """Writes the merge once, then swaps its months in; actions and counts are read from what was written."""
        staged = os.path.join(run_folder(self.spark, "stage"), "merged")
        self.merged.write.parquet(staged)
        self.merged = self.spark.read.schema(self.merged.schema).parquet(staged)
        final = self.merged.filter("final").select(*U.STORED).withColumn("valid_month", U.month_of())
        if self.months:
            self.store.replace_months(final)

    def table(self) -> DataFrame:
        """The whole table afterwards by codes, with the action of each final row."""
        untouched = self.stored.filter(~F.col("valid_month").isin(self.months)).withColumn("final_action", F.lit("none"))
        # Untouched months are neither merged nor rewritten; a natural key stored more than once
        # there still reads as its newest row (created, then rate_id), as merged keys do.
        untouched = top_per_group(untouched.select(*U.STORED, "final_action"), U.KEY, ["created", "rate_id"])
        rows = untouched.unionByName(self.merged.filter("final").select(*U.STORED, "final_action"))
        out = U.by_codes(rows, self.t.provider_dim, self.currency)
        return out.select(*U.OUTPUT, F.col("final_action").alias("action"))

    def counts(self) -> DataFrame:
        return U.batch_counts(self.merged)


def _batch_upsert(spark: SparkSession, root: str, as_of: str | None, folder: str | None = None):
    t = Tables(spark, root)
    clock = resolve_as_of(spark, as_of)
    checked = checked_batches(t, clock)
    items = _accepted_items(checked).withColumn("_order", F.col("batch_id"))
    return t, clock, checked, Upsert(spark, t, items, clock, folder)


def upsert_rates(spark: SparkSession, root: str, as_of: str | None = None, write: bool = True,
                 folder: str | None = None) -> DataFrame:
    """The whole rate table after applying every accepted batch, with the action per key."""
    if write:
        folder = folder or run_folder(spark, "upsert_rates")
    return _batch_upsert(spark, root, as_of, folder if write else None)[3].table()


def batch_summary(checked: DataFrame, counts: DataFrame) -> DataFrame:
    """Per batch: status and total, inserted, updated, processed, skipped, unchanged counts."""
    out = checked.select("batch_id", "valid", "late", F.size(F.coalesce(
        "items", F.array().cast(B.ITEM_TYPE))).alias("_total")).join(counts, "batch_id", "left")
    status = F.when(F.col("late"), "Skipped").when(~F.col("valid"), "Failed").otherwise("Success")
    ok = status == "Success"
    ins = F.when(ok, F.coalesce("inserted", F.lit(0))).otherwise(0)
    upd = F.when(ok, F.coalesce("updated", F.lit(0))).otherwise(0)
    total = F.col("_total")
    return out.select("batch_id", status.alias("status"), total.cast("int").alias("total"),
                      ins.cast("int").alias("inserted"), upd.cast("int").alias("updated"),
                      (ins + upd).cast("int").alias("processed"), (total - ins - upd).cast("int").alias("skipped"),
                      F.lit(0).alias("unchanged"))


def upsert_summary(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Per-batch counts computed from the upsert's actions."""
    _, _, checked, up = _batch_upsert(spark, root, as_of)
    return batch_summary(checked, up.counts())


def rejected_batch_errors(checked: DataFrame, as_of: dt.datetime) -> DataFrame:
    """An Error row for every batch that fails validation."""
    return checked.filter(~F.col("valid")).select(
        F.lit("Error").alias("severity"), F.lit("UpsertProcedure").alias("source"),
        F.concat(F.lit("Batch "), F.col("batch_id").cast("string"), F.lit(" rejected: "),
                 F.array_join("fields", ",")).alias("message"),
        F.lit(as_of).cast("timestamp").alias("logged_at"), F.col("batch_id").cast("bigint").alias("ref_id"))


def bulk_upsert_rate_batches(spark: SparkSession, root: str, as_of: str | None = None,
                             write: bool = True, folder: str | None = None) -> DataFrame:
    """Apply all submitted batches; write the table, new codes and error rows; return the summary."""
    if write:
        folder = folder or run_folder(spark, "bulk_upsert_rate_batches")
    t, clock, checked, up = _batch_upsert(spark, root, as_of, folder if write else None)
    summary = batch_summary(checked, up.counts())
    if not write:
        return summary
    new_errors = with_error_ids(rejected_batch_errors(checked.filter(~F.col("late")), clock), t.error_log)
    new_errors.write.mode("append").parquet(os.path.join(folder, "error_log_added"))
    summary.write.mode("overwrite").parquet(os.path.join(folder, "summary"))
    return spark.read.parquet(os.path.join(folder, "summary"))


def with_error_ids(rows: DataFrame, error_log: DataFrame) -> DataFrame:
    """Give new error rows unique ids above every stored id, without a global ordering."""
    top = error_log.agg(F.coalesce(F.max("error_id"), F.lit(0)).alias("_top"))
    return with_one_row(rows, top).withColumn(
        "error_id", F.col("_top") + 1 + F.monotonically_increasing_id()).drop("_top")


def append_errors(spark: SparkSession, root: str, as_of: str | None = None, folder: str | None = None) -> DataFrame:
    """Appends an Error row per rejected batch and a Critical row per provider that its failures once disabled.

    The rows go to ``error_log_added`` below ``folder`` and are returned. A provider that has recovered since it
    reached the limit still gets its row.
    """
    t = Tables(spark, root)
    clock = resolve_as_of(spark, as_of)
    batch_rows = rejected_batch_errors(checked_batches(t, clock), clock)
    streaks = rebuild_provider_health(spark, root, write=False)
    disabled = streaks.filter("disabled").join(
        t.provider_dim.select("provider_id", "code"), "provider_id")
    provider_rows = disabled.select(
        F.lit("Critical").alias("severity"), F.lit("ProviderMonitor").alias("source"),
        F.concat(F.lit("Provider "), F.col("code"), F.lit(" auto-disabled")).alias("message"),
        F.lit(clock).cast("timestamp").alias("logged_at"), F.col("provider_id").cast("bigint").alias("ref_id"))
    added = os.path.join(folder or run_folder(spark, "append_errors"), "error_log_added")
    with_error_ids(batch_rows.unionByName(provider_rows), t.error_log).write.mode("append").parquet(added)
    return spark.read.parquet(added).select(*batch_rows.columns)


# --- landed feed documents --------------------------------------------------------

def of_fetching_providers(docs: DataFrame, provider: DataFrame) -> DataFrame:
    """The documents of active providers that are not quarantined, with provider_id."""
    fetching = provider.filter(F.col("is_active") & (F.col("consecutive_failures") < QUARANTINE_STREAK))
    return docs.join(fetching.select(F.col("code").alias("provider_code"), "provider_id"), "provider_code")


def feed_batches(t: Tables, as_of: dt.datetime, docs: DataFrame | None = None) -> DataFrame:
    """One batch per document of a provider that may fetch, validated like a submitted batch.

    ``docs`` defaults to the whole landed table; a stream passes the
    documents of one micro-batch.
    """
    docs = t.feed_doc if docs is None else docs
    parsed = FD.with_provider_base(FD.parse_documents(docs), t.provider_dim, t.currency_dim)
    ok = FD.failure_reason().isNull()
    kept = F.filter("items", lambda i: i["keep"])
    newest = F.array_max(F.transform(kept, lambda i: i["valid_date"]))
    docs = of_fetching_providers(parsed, t.provider_dim)
    items = F.when(ok, F.transform(kept, lambda i, n: F.struct(
        n.cast("int").alias("pos"), i["target_code"].alias("currency_code"),
        i["rate"].cast("decimal(19,6)").alias("rate"), i["multiplier"].cast("int").alias("multiplier"))))
    b = docs.select(F.col("doc_id").alias("batch_id"), "provider_id", "provider_code", "fetched_at",
                    F.when(ok, newest).alias("valid_date"), items.cast(B.ITEM_TYPE).alias("items"),
                    FD.failure_reason().alias("parse_reason"))
    today = as_of.date()
    b = B.validate(b, t.provider_dim, today).withColumn("late", B.is_late(today))
    return b


def _recently_written(t: Tables, batches: DataFrame, stored: DataFrame, as_of: dt.datetime, hours: int) -> DataFrame:
    """(provider_id, valid_date) pairs of the batches whose stored rows changed later than ``hours`` before."""
    keys = batches.select("provider_id", "valid_date").distinct()
    touched = stored.join(keys, ["provider_id", "valid_date"], "left_semi").groupBy(
        "provider_id", "valid_date").agg(F.max(F.coalesce("modified", "created")).alias("_last"))
    limit = F.lit(as_of - dt.timedelta(hours=hours)).cast("timestamp")
    return touched.filter(F.col("_last") > limit).select("provider_id", "valid_date", F.lit(True).alias("deferred"))


def checked_documents(t: Tables, clock: dt.datetime, defer: bool, docs: DataFrame | None = None,
                      stored: DataFrame | None = None) -> DataFrame:
    """One validated batch per document, with ``deferred`` set where its rates were written lately."""
    b = feed_batches(t, clock, docs)
    if not defer:
        return b.withColumn("deferred", F.lit(False))
    recent = _recently_written(t, b.filter("valid_date is not null"), t.rate_fact if stored is None else stored,
                               clock, DEFER_HOURS)
    return b.join(recent, ["provider_id", "valid_date"], "left").withColumn(
        "deferred", F.coalesce("deferred", F.lit(False)))


def _feed_upsert(spark: SparkSession, t: Tables, b: DataFrame, clock: dt.datetime, folder: str | None) -> Upsert:
    """Merges the documents that pass; among documents of one key the latest fetched wins."""
    applied = b.filter(F.col("valid") & ~F.col("late") & ~F.col("deferred"))
    items = B.explode_items(applied.withColumn("items", B.first_per_code(F.col("items"))))
    items = items.join(applied.select("batch_id", F.struct("fetched_at", "batch_id").alias("_order")), "batch_id")
    return Upsert(spark, t, items, clock, folder)


def fetch_rows(batches: DataFrame, counts: DataFrame, as_of: dt.datetime) -> DataFrame:
    """One fetch_log row per document: Success with counts, Failed with reasons, Running if deferred."""
    b = batches.join(counts, "batch_id", "left")
    status = (F.when(F.col("deferred"), "Running").when(~F.col("valid"), "Failed").otherwise("Success"))
    msg = F.when(~F.col("valid"), F.concat_ws(": ", F.coalesce("parse_reason", F.lit("rejected")),
                                               F.array_join("fields", ", "))).when(
        F.col("late"), F.lit("skipped: older than 90 days"))
    done = status != "Running"
    return b.select(F.col("batch_id").alias("doc_id"), "provider_id", F.lit(as_of).cast("timestamp").alias("fetch_started"),
                    F.when(done, F.lit(as_of).cast("timestamp")).alias("fetch_completed"), status.alias("status"),
                    F.when(done, F.coalesce("inserted", F.lit(0))).cast("int").alias("rates_imported"),
                    F.when(done, F.coalesce("updated", F.lit(0))).cast("int").alias("rates_updated"),
                    msg.alias("error_message"), F.lit(None).cast("bigint").alias("requested_by"),
                    F.when(done, F.lit(0)).cast("int").alias("duration_ms"))


def load_documents(spark: SparkSession, root: str, clock: dt.datetime, defer: bool, folder: str,
                   docs: DataFrame | None = None, batches: DataFrame | None = None) -> Upsert:
    """One load of landed documents into the store of ``folder``, with its log, error and summary rows.

    The parsed and checked batches are written once and read back, so the steps that follow don't parse again. ``batches``
    are documents that another parser has made into checked batches.
    """
    t = Tables(spark, root)
    store = RateStore(spark, t, folder)
    store.create()
    checked = os.path.join(run_folder(spark, "stage"), "documents")
    if batches is None:
        batches = checked_documents(t, clock, defer, docs, store.rates())
    batches.write.parquet(checked)
    b = spark.read.parquet(checked)
    up = _feed_upsert(spark, t, b, clock, folder)
    fetch_rows(b, up.counts(), clock).write.mode("append").parquet(os.path.join(folder, "fetch_log_added"))
    errors = b.filter(F.col("valid_date").isNull() | ~F.col("valid")).filter("not late and not deferred").select(
        F.lit("Error").alias("severity"), F.lit("FeedLoader").alias("source"),
        F.concat(F.lit("Document "), F.col("batch_id").cast("string"), F.lit(" rejected: "),
                 F.coalesce("parse_reason", F.array_join("fields", ","))).alias("message"),
        F.lit(clock).cast("timestamp").alias("logged_at"), F.col("batch_id").alias("ref_id"))
    with_error_ids(errors, t.error_log).write.mode("append").parquet(os.path.join(folder, "error_log_added"))
    if defer:
        b.filter("deferred").select(F.col("batch_id").alias("doc_id"), "provider_code", "valid_date").write.mode(
            "overwrite").parquet(os.path.join(folder, "deferred"))
    batch_summary(b.withColumn("late", F.col("late") | F.col("deferred")), up.counts()).write.mode(
        "overwrite").parquet(os.path.join(folder, "summary"))
    return up


def logged_fetches(spark: SparkSession, folder: str) -> DataFrame:
    """The fetch log rows of all loads of ``folder``; a document that was deferred counts as its retry ended."""
    rows = spark.read.parquet(os.path.join(folder, "fetch_log_added"))
    ended = (F.col("status") != "Running").cast("int")
    return top_per_group(rows.withColumn("_ended", ended), ["doc_id"], ["_ended", "fetch_started"], rows.columns).select(
        rows.columns)


def ingest_latest_feeds(spark: SparkSession, root: str, as_of: str | None = None, folder: str | None = None) -> DataFrame:
    """The daily load: the whole rate table after applying every landed document not deferred."""
    folder = folder or run_folder(spark, "ingest_latest_feeds")
    return load_documents(spark, root, resolve_as_of(spark, as_of), True, folder).table().drop("action")


def deferred_feed_batches(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """The documents that the daily load puts off because their provider's rates of that date were just written."""
    deferred = checked_documents(Tables(spark, root), resolve_as_of(spark, as_of), True).filter("deferred")
    return deferred.select(F.col("batch_id").alias("doc_id"), "provider_code", "valid_date")


def retry_deferred_batches(spark: SparkSession, root: str, as_of: str | None = None, folder: str | None = None) -> DataFrame:
    """The retry run: applies exactly the documents that the daily load of ``folder`` put off, and completes their log.

    Without such a load in ``folder``, it runs first. The deferral goes by provider and date, so documents that
    write the same keys are put off together and the retry leaves the table of one load without deferral.
    """
    folder = folder or run_folder(spark, "retry_deferred_batches")
    clock = resolve_as_of(spark, as_of)
    waiting = os.path.join(folder, "deferred")
    if not table_exists(spark, waiting):
        load_documents(spark, root, clock, True, folder)
    docs = Tables(spark, root).feed_doc.join(spark.read.parquet(waiting).select("doc_id"), "doc_id", "left_semi")
    return load_documents(spark, root, clock, False, folder, docs).table().drop("action")


def load_batches_then_feeds(spark: SparkSession, root: str, as_of: str | None = None, folder: str | None = None) -> DataFrame:
    """Two loads in a row into one store: the submitted batches, then every landed document."""
    folder = folder or run_folder(spark, "load_batches_then_feeds")
    bulk_upsert_rate_batches(spark, root, as_of, folder=folder)
    return load_documents(spark, root, resolve_as_of(spark, as_of), False, folder).table().drop("action")


def ingest_partner_sheets(spark: SparkSession, root: str, converters: dict | None = None, as_of: str | None = None,
                          folder: str | None = None) -> DataFrame:
    """Daily load of documents in layouts of the partners' own: the whole rate table afterwards.

    ``converters`` maps a provider code, or ``*`` for all others, to a function from a document's text to its date and
    quotes; rate sheets are read unless given. Every document is one batch and goes through the checks of the other
    loads. A document that its converter can't read, or whose quotes fail the checks, gets a Failed row in the fetch log
    and an Error row.
    """
    t = Tables(spark, root)
    clock = resolve_as_of(spark, as_of)
    today = clock.date()
    read = of_fetching_providers(custom.convert_to_batches(t.partner_doc, converters or {"*": custom.rate_sheet}), t.provider_dim)
    b = B.validate(read.withColumnRenamed("doc_id", "batch_id"), t.provider_dim, today).withColumns(
        {"late": B.is_late(today), "deferred": F.lit(False)})
    folder = folder or run_folder(spark, "ingest_partner_sheets")
    return load_documents(spark, root, clock, False, folder, batches=b).table().drop("action")


def history_batches(quotes: DataFrame, today: dt.date) -> tuple[DataFrame, DataFrame]:
    """One batch per provider and date of ``quotes``, checked like a submitted one, and its first quote per code.

    A date may be delivered any number of times: quotes are cut down to one per code before they are shuffled.
    """
    key = ["provider_id", "valid_date"]
    first = quotes.groupBy(*key, "target_code").agg(
        F.min_by(F.struct("pos", "rate", "multiplier"), F.struct("pos", "doc_id")).alias("quote"),
        F.bool_or(~F.coalesce(F.col("target_code").rlike(B.CURRENCY_CODE), F.lit(False))).alias("CurrencyCode"),
        F.bool_or(~F.coalesce(F.col("rate") > 0, F.lit(False))).alias("Rate"),
        F.bool_or(F.coalesce(F.col("multiplier") <= 0, F.lit(False))).alias("Multiplier"))
    checks = ["CurrencyCode", "Multiplier", "Rate"]
    batches = first.groupBy(*key).agg(*(F.bool_or(c).alias(c) for c in checks)).withColumn(
        "ValidDate", F.col("valid_date") > F.lit(today))
    fields = F.array_compact(F.array(*(F.when(F.col(c), F.lit(c)) for c in [*checks, "ValidDate"])))
    batches = batches.select(F.xxhash64(*key).alias("batch_id"), *key, fields.alias("fields"), B.is_late(today).alias("late"))
    return batches, first.select(*key, F.col("target_code").alias("currency_code"), "quote.pos", "quote.rate", "quote.multiplier")


def backfill(spark: SparkSession, root: str, as_of: str | None, folder: str) -> DataFrame:
    """Loads every quote of active providers' documents into ``folder``; one row per provider that has documents."""
    t = Tables(spark, root)
    clock = resolve_as_of(spark, as_of)
    parsed = FD.with_provider_base(FD.parse_documents(t.feed_doc), t.provider_dim, t.currency_dim)
    active = t.provider_dim.filter("is_active").select(F.col("code").alias("provider_code"), "provider_id")
    parsed = parsed.join(active.select("provider_code"), "provider_code", "left_semi")
    b, first = history_batches(FD.quotes(parsed).join(active, "provider_code"), clock.date())
    failed = F.size("fields") > 0
    accepted = b.filter(~failed & ~F.col("late")).select("batch_id", "provider_id", "valid_date")
    items = first.join(accepted, ["provider_id", "valid_date"]).withColumn("_order", F.col("batch_id"))
    counts = Upsert(spark, t, items, clock, folder).counts()
    message = F.when(failed, F.concat(F.lit("Date "), F.date_format("valid_date", "yyyy-MM-dd"), F.lit(": "), F.array_join("fields", ",")))
    per = b.join(counts, "batch_id", "left").withColumns({"failed": failed, "message": message})
    zero = F.lit(0).cast("bigint")
    total = per.groupBy("provider_id").agg(
        F.count("*").alias("batches"), F.count_if("failed").alias("failed_batches"),
        F.sum(F.coalesce("inserted", zero)).alias("inserted"), F.sum(F.coalesce("updated", zero)).alias("updated"),
        F.array_sort(F.collect_list(F.when(F.col("failed"), F.struct("valid_date", "message")))).alias("failures"))
    out = parsed.select("provider_code").distinct().join(active, "provider_code").join(total, "provider_id", "left")
    wrote = F.col("inserted") + F.col("updated") > 0
    status = F.when(F.col("failed_batches") == 0, "Success").when(F.col("batches").isNull() | ~wrote, "Failed").otherwise("PartialSuccess")
    out = out.select("provider_id", "provider_code", status.alias("status"),
                     *(F.coalesce(c, zero).alias(c) for c in ("batches", "failed_batches", "inserted", "updated")),
                     F.when(F.size("failures") > 0, F.array_join("failures.message", "; ")).alias("errors"))
    now = F.lit(clock).cast("timestamp")
    errors = per.filter("failed").select(
        F.lit("Error").alias("severity"), F.lit("HistoryLoader").alias("source"), "message",
        now.alias("logged_at"), F.col("provider_id").alias("ref_id"))
    with_error_ids(errors, t.error_log).write.mode("append").parquet(os.path.join(folder, "error_log_added"))
    path = os.path.join(folder, "backfill_outcomes")
    out.write.mode("overwrite").parquet(path)
    return spark.read.schema(out.schema).parquet(path)


def ingest_history_feeds(spark: SparkSession, root: str, as_of: str | None = None,
                         folder: str | None = None) -> DataFrame:
    """Backfill: every quote of active providers' documents, one batch per (provider, date).

    The outcome per provider is returned, and logged as in ``backfill_load_log``.
    """
    folder = folder or run_folder(spark, "ingest_history_feeds")
    backfill_load_log(spark, root, as_of, folder)
    return spark.read.parquet(os.path.join(folder, "backfill_outcomes")).drop("provider_id")


def backfill_load_log(spark: SparkSession, root: str, as_of: str | None = None, folder: str | None = None) -> DataFrame:
    """Runs the backfill and returns the fetch log rows it adds, one per provider that has documents.

    They are appended to ``backfill_log_added`` below ``folder`` under ids that the fetch log doesn't use yet.
    """
    folder = folder or run_folder(spark, "ingest_history_feeds")
    added, log = os.path.join(folder, "backfill_log_added"), Tables(spark, root).fetch_log
    outcomes = backfill(spark, root, as_of, folder)
    used = log.agg(F.coalesce(F.max("fetch_id"), F.lit(0)).alias("top"))
    if table_exists(spark, added):
        used = used.unionByName(spark.read.parquet(added).agg(F.max("fetch_id").alias("top"))).agg(F.max("top").alias("top"))
    now = F.lit(resolve_as_of(spark, as_of)).cast("timestamp")
    nothing = F.when(F.col("status") == "Failed", F.lit("No document gives a quote"))
    rows = with_one_row(outcomes, used).select(
        (F.col("top") + 1 + F.monotonically_increasing_id()).alias("fetch_id"), "provider_id", now.alias("fetch_started"),
        now.alias("fetch_completed"), "status", F.col("inserted").cast("int").alias("rates_imported"),
        F.col("updated").cast("int").alias("rates_updated"), F.coalesce("errors", nothing).alias("error_message"),
        F.lit(None).cast("bigint").alias("requested_by"), F.lit(0).alias("duration_ms"))
    new = os.path.join(run_folder(spark, "stage"), "backfill-log")
    rows.write.parquet(new)
    written = spark.read.schema(rows.schema).parquet(new)
    written.write.mode("append").parquet(added)
    return written


def daily_refresh_and_notify(spark: SparkSession, root: str, as_of: str | None = None,
                             folder: str | None = None) -> DataFrame:
    """One scheduled run: load the landed feeds, rebuild provider state from the fetch log with
    the new fetch rows, publish the latest snapshot of the loaded table and the health dashboard.

    Everything is written under ``folder``; the returned frame is the dashboard after the run,
    one (metric, value, status, detail) row per metric, with the load's counts appended.
    """
    from fxlake.operators import health as H
    from fxlake.operators import rates as R
    folder = folder or run_folder(spark, "daily_refresh_and_notify")
    clock = resolve_as_of(spark, as_of)
    t = Tables(spark, root)
    load_documents(spark, root, clock, True, folder)
    loaded = RateStore(spark, t, folder)
    store, currency = loaded.rates().drop("valid_month"), loaded.currency()
    top = t.fetch_log.agg(F.coalesce(F.max("fetch_id"), F.lit(0)).alias("_top"))
    new_log = with_one_row(logged_fetches(spark, folder), top).withColumn("fetch_id", F.col("_top") + F.col("doc_id") + 1)
    log = t.fetch_log.unionByName(new_log.select(*t.fetch_log.columns))
    rebuilt = H.rebuild_provider_health(log, t.provider_dim)
    rebuilt.write.mode("overwrite").parquet(os.path.join(folder, "provider_health"))
    provider = H.apply_rebuilt_health(t.provider_dim, spark.read.parquet(os.path.join(folder, "provider_health")))
    provider.write.mode("overwrite").parquet(os.path.join(folder, "provider_dim"))
    provider = spark.read.parquet(os.path.join(folder, "provider_dim"))
    latest = R.latest_rates(R.rate_rows(store, provider, currency), clock)
    latest.withColumn("kind", F.lit("LatestRatesUpdated")).write.mode("overwrite").parquet(
        os.path.join(folder, "latest_snapshot"))
    dashboard = H.health_dashboard(H.system_health(provider, currency, store, log, clock))
    summary = spark.read.parquet(os.path.join(folder, "summary")).agg(
        F.count(F.when(F.col("status") == "Success", 1)).alias("ok"),
        F.count(F.when(F.col("status") == "Failed", 1)).alias("failed"),
        F.count(F.when(F.col("status") == "Skipped", 1)).alias("skipped"),
        F.sum("inserted").alias("inserted"), F.sum("updated").alias("updated"))
    load = summary.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("metric"), F.coalesce(F.col(c), F.lit(0)).cast("string").alias("value"))
        for name, c in [("DocumentsLoaded", "ok"), ("DocumentsRejected", "failed"),
                        ("DocumentsSkippedOrDeferred", "skipped"), ("RatesInserted", "inserted"),
                        ("RatesUpdated", "updated")]]))).select(
        "metric", "value", F.lit("Info").alias("status"), F.lit(None).cast("string").alias("detail"))
    out = dashboard.unionByName(load)
    out.write.mode("overwrite").parquet(os.path.join(folder, "dashboard"))
    return spark.read.parquet(os.path.join(folder, "dashboard"))

# Reference SQL (DuckDB, tables registered as views under their names) for the batch items: one
# row per element of a non-empty JSON array, bad values null, an absent multiplier 1.
_ITEMS_SQL = """
arrays AS (
  SELECT batch_id, provider_id, valid_date, CAST(rates_json AS JSON) AS j FROM rate_batch
  WHERE json_valid(rates_json) AND json_type(CAST(rates_json AS JSON)) = 'ARRAY'
    AND json_array_length(CAST(rates_json AS JSON)) > 0),
elements AS (
  SELECT batch_id, provider_id, valid_date, i AS pos, json_extract(j, CAST(i AS BIGINT)) AS el
  FROM arrays, unnest(range(CAST(json_array_length(j) AS BIGINT))) AS t(i)),
items AS (
  SELECT batch_id, CAST(pos AS INTEGER) AS pos, provider_id, valid_date,
         json_extract_string(el, '$.currencyCode') AS currency_code,
         CASE WHEN json_type(json_extract(el, '$.rate')) IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'VARCHAR')
              THEN TRY_CAST(json_extract_string(el, '$.rate') AS DECIMAL(19,6)) END AS rate,
         CASE WHEN json_extract(el, '$.multiplier') IS NULL OR json_type(json_extract(el, '$.multiplier')) = 'NULL' THEN 1
              WHEN json_type(json_extract(el, '$.multiplier')) IN ('UBIGINT', 'BIGINT')
              THEN TRY_CAST(json_extract_string(el, '$.multiplier') AS INTEGER) END AS multiplier
  FROM elements)"""

PARSE_RATE_BATCHES_SQL = f"""
WITH {_ITEMS_SQL.strip()}
SELECT batch_id, pos, provider_id, valid_date, currency_code, rate, multiplier FROM items"""

DEDUPE_QUOTES_SQL = f"""
WITH {_ITEMS_SQL.strip()}
SELECT batch_id, pos, currency_code, rate, multiplier FROM (
  SELECT *, row_number() OVER (PARTITION BY batch_id, currency_code ORDER BY pos) AS n FROM items)
WHERE n = 1"""

# Whole-batch verdicts: failing items count once each, batch-level failures once each.
VALIDATE_RATE_BATCHES_SQL = f"""
WITH {_ITEMS_SQL.strip()},
item_fields AS (
  SELECT batch_id, pos, list_filter([
           CASE WHEN currency_code IS NULL OR NOT regexp_full_match(currency_code, '[A-Z]{{3}}')
                THEN 'CurrencyCode' END,
           CASE WHEN rate IS NULL OR rate <= 0 THEN 'Rate' END,
           CASE WHEN multiplier <= 0 THEN 'Multiplier' END], lambda x: x IS NOT NULL) AS f
  FROM items),
per_batch AS (
  SELECT batch_id, count(*) FILTER (WHERE len(f) > 0) AS failing_items,
         list_distinct(flatten(list(f))) AS item_fields, count(*) AS n_items
  FROM item_fields GROUP BY batch_id),
checked AS (
  SELECT b.batch_id,
         list_filter([
           CASE WHEN b.provider_id NOT IN (SELECT provider_id FROM provider_dim) THEN 'ProviderId' END,
           CASE WHEN p.n_items IS NULL THEN 'Rates' END,
           CASE WHEN b.valid_date > DATE '2025-11-06' THEN 'ValidDate' END], lambda x: x IS NOT NULL) AS batch_fields,
         coalesce(p.failing_items, 0) AS failing_items, coalesce(p.item_fields, []) AS item_fields
  FROM rate_batch b LEFT JOIN per_batch p USING (batch_id))
SELECT batch_id, failing_items + len(batch_fields) = 0 AS valid,
       list_sort(list_distinct(list_concat(batch_fields, item_fields))) AS fields,
       CAST(failing_items + len(batch_fields) AS INTEGER) AS errors
FROM checked"""

# The rate table after the batch upsert, by codes: accepted batches (valid, not late), first item
# per code, the later batch winning a shared key, over the stored table reduced to one row per key.
UPSERT_RATES_SQL = f"""
WITH verdicts AS ({VALIDATE_RATE_BATCHES_SQL.strip()}),
{_ITEMS_SQL.strip()},
quotes AS (
  SELECT i.*, p.code AS provider_code, b.code AS base_code,
         row_number() OVER (PARTITION BY i.batch_id, i.currency_code ORDER BY i.pos) AS n
  FROM items i
  JOIN verdicts v ON v.batch_id = i.batch_id AND v.valid
  JOIN provider_dim p ON p.provider_id = i.provider_id
  JOIN currency_dim b ON b.currency_id = p.base_currency_id
  WHERE i.valid_date >= DATE '2025-11-06' - 90),
incoming AS (
  SELECT * FROM (
    SELECT provider_code, base_code, currency_code AS target_code, valid_date, multiplier, rate,
           row_number() OVER (PARTITION BY provider_code, base_code, currency_code, valid_date
                              ORDER BY batch_id DESC) AS w
    FROM quotes WHERE n = 1 AND currency_code <> base_code) WHERE w = 1),
stored AS (
  SELECT * FROM (
    SELECT p.code AS provider_code, b.code AS base_code, t.code AS target_code, r.valid_date, r.multiplier,
           r.rate, r.created, r.modified,
           row_number() OVER (PARTITION BY p.code, b.code, t.code, r.valid_date
                              ORDER BY r.created DESC, r.rate_id DESC) AS k
    FROM rate_fact r
    JOIN provider_dim p ON p.provider_id = r.provider_id
    JOIN currency_dim b ON b.currency_id = r.base_currency_id
    JOIN currency_dim t ON t.currency_id = r.target_currency_id) WHERE k = 1)
SELECT coalesce(i.provider_code, s.provider_code) AS provider_code, coalesce(i.base_code, s.base_code) AS base_code,
       coalesce(i.target_code, s.target_code) AS target_code, coalesce(i.valid_date, s.valid_date) AS valid_date,
       CASE WHEN i.rate IS NOT NULL OR i.provider_code IS NOT NULL THEN i.multiplier ELSE s.multiplier END AS multiplier,
       CASE WHEN i.provider_code IS NOT NULL THEN i.rate ELSE s.rate END AS rate,
       CASE WHEN s.provider_code IS NOT NULL THEN s.created ELSE TIMESTAMPTZ '2025-11-06 12:00:00+00' END AS created,
       CASE WHEN i.provider_code IS NULL THEN s.modified ELSE
         (CASE WHEN s.provider_code IS NOT NULL THEN TIMESTAMPTZ '2025-11-06 12:00:00+00' END) END AS modified,
       CASE WHEN i.provider_code IS NULL THEN 'none' WHEN s.provider_code IS NULL THEN 'insert' ELSE 'update' END AS action
FROM incoming i FULL OUTER JOIN stored s
  ON i.provider_code = s.provider_code AND i.base_code = s.base_code AND i.target_code = s.target_code
 AND i.valid_date = s.valid_date"""

# Per-batch counts of the upsert: a key is an insert for the first batch that writes it when the
# stored table lacks it, every other write an update; counts are 0 unless the batch succeeded.
UPSERT_SUMMARY_SQL = f"""
WITH verdicts AS ({VALIDATE_RATE_BATCHES_SQL.strip()}),
{_ITEMS_SQL.strip()},
quotes AS (
  SELECT i.*, p.code AS provider_code, b.code AS base_code,
         row_number() OVER (PARTITION BY i.batch_id, i.currency_code ORDER BY i.pos) AS n
  FROM items i
  JOIN verdicts v ON v.batch_id = i.batch_id AND v.valid
  JOIN provider_dim p ON p.provider_id = i.provider_id
  JOIN currency_dim b ON b.currency_id = p.base_currency_id
  WHERE i.valid_date >= DATE '2025-11-06' - 90),
writes AS (
  SELECT batch_id, provider_code, base_code, currency_code AS target_code, valid_date,
         row_number() OVER (PARTITION BY provider_code, base_code, currency_code, valid_date ORDER BY batch_id) AS nth
  FROM quotes WHERE n = 1 AND currency_code <> base_code),
stored AS (
  SELECT DISTINCT p.code AS provider_code, b.code AS base_code, t.code AS target_code, r.valid_date
  FROM rate_fact r
  JOIN provider_dim p ON p.provider_id = r.provider_id
  JOIN currency_dim b ON b.currency_id = r.base_currency_id
  JOIN currency_dim t ON t.currency_id = r.target_currency_id),
counts AS (
  SELECT w.batch_id,
         count(*) FILTER (WHERE w.nth = 1 AND s.provider_code IS NULL) AS inserted,
         count(*) FILTER (WHERE w.nth > 1 OR s.provider_code IS NOT NULL) AS updated
  FROM writes w LEFT JOIN stored s
    ON s.provider_code = w.provider_code AND s.base_code = w.base_code AND s.target_code = w.target_code
   AND s.valid_date = w.valid_date
  GROUP BY w.batch_id),
batches AS (
  SELECT b.batch_id, v.valid, b.valid_date < DATE '2025-11-06' - 90 AS late,
         CASE WHEN json_valid(b.rates_json) AND json_type(CAST(b.rates_json AS JSON)) = 'ARRAY'
              THEN json_array_length(CAST(b.rates_json AS JSON)) ELSE 0 END AS items
  FROM rate_batch b JOIN verdicts v USING (batch_id)),
summary AS (
  SELECT b.batch_id, CASE WHEN b.late THEN 'Skipped' WHEN NOT b.valid THEN 'Failed' ELSE 'Success' END AS status,
         b.items, coalesce(c.inserted, 0) AS inserted, coalesce(c.updated, 0) AS updated
  FROM batches b LEFT JOIN counts c USING (batch_id))
SELECT batch_id, status,
       CAST(items AS INTEGER) AS total,
       CAST(CASE WHEN status = 'Success' THEN inserted ELSE 0 END AS INTEGER) AS inserted,
       CAST(CASE WHEN status = 'Success' THEN updated ELSE 0 END AS INTEGER) AS updated,
       CAST(CASE WHEN status = 'Success' THEN inserted + updated ELSE 0 END AS INTEGER) AS processed,
       CAST(items - CASE WHEN status = 'Success' THEN inserted + updated ELSE 0 END AS INTEGER) AS skipped,
       0 AS unchanged
FROM summary"""

# The bulk load reports the same per-batch summary.
BULK_UPSERT_RATE_BATCHES_SQL = UPSERT_SUMMARY_SQL

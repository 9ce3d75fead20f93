"""Rate queries: enrichment, latest-per-pair views, history, search and change series.

Every operator takes the rate fact and the two dimensions (or the enriched
rows made by ``rate_rows``) and returns a DataFrame. Dimension joins are
equi-joins on ids; the dimensions are small and Spark broadcasts them by its
size-checked threshold (falling back to a sort-merge join beyond it), so the
rate table itself is never shuffled for enrichment. Per-pair reductions are
partial aggregates (``top_per_group``) rather than full sorts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxlake.functions.rate_math import (
    boundary_diff, date_literal, days_between, effective_rate, exact_difference, exact_div, freshness_label,
    load_age_label,
    ts_literal,
)
from fxlake.operators.common import top_per_group
from fxlake.operators.paging import paginate

RATE_COLUMNS = ["rate_id", "provider_code", "base_code", "target_code", "valid_date", "rate",
                "multiplier", "effective_rate"]


def _provider_side(provider: DataFrame) -> DataFrame:
    return provider.select(
        F.col("provider_id"), F.col("code").alias("provider_code"),
        F.col("name").alias("provider_name"), F.col("is_active").alias("provider_active"))


def _currency_side(currency: DataFrame, prefix: str) -> DataFrame:
    return currency.select(F.col("currency_id").alias(f"{prefix}_currency_id"),
                           F.col("code").alias(f"{prefix}_code"))


def rate_rows(rate_fact: DataFrame, provider: DataFrame, currency: DataFrame) -> DataFrame:
    """Rate rows whose provider and both currencies exist, with codes and effective rate.

    Inner joins, as the stored views do: orphan rows are dropped. Adds
    provider_code, provider_name, provider_active, base_code and target_code.
    The effective rate (rate / multiplier, half up to 12 places) is added by
    each report after its own reduction, so exact decimal division runs only
    on the rows a report returns.
    """
    return (rate_fact
            .join(_provider_side(provider), "provider_id")
            .join(_currency_side(currency, "base"), "base_currency_id")
            .join(_currency_side(currency, "target"), "target_currency_id"))


def _eff(df: DataFrame) -> DataFrame:
    """Recompute effective_rate on the rows that remain (cheaper after a reduction)."""
    return df.withColumn("effective_rate", effective_rate())


def enrich_rates(rate_fact: DataFrame, provider: DataFrame, currency: DataFrame) -> DataFrame:
    """Every rate row with codes, provider name and effective rate; orphans kept.

    Left joins: a missing provider reads as code 'UNKNOWN' and name 'Unknown',
    a missing currency as code 'UNKNOWN'. Dirty rows are kept.
    """
    rows = (rate_fact
            .join(_provider_side(provider), "provider_id", "left")
            .join(_currency_side(currency, "base"), "base_currency_id", "left")
            .join(_currency_side(currency, "target"), "target_currency_id", "left"))
    return rows.select(
        "rate_id",
        F.coalesce("provider_code", F.lit("UNKNOWN")).alias("provider_code"),
        F.coalesce("base_code", F.lit("UNKNOWN")).alias("base_code"),
        F.coalesce("target_code", F.lit("UNKNOWN")).alias("target_code"),
        "valid_date", "rate", "multiplier",
        effective_rate().alias("effective_rate"),
        F.coalesce("provider_name", F.lit("Unknown")).alias("provider_name"))


def _today(as_of) -> dt.date:
    if isinstance(as_of, str):
        as_of = dt.datetime.fromisoformat(as_of)
    return as_of.date()


def latest_rates(rows: DataFrame, as_of, active_first: bool = False) -> DataFrame:
    """One newest rate per (base, target) across providers, with freshness.

    Ranking is by valid_date, then created, then rate_id, all descending.
    By default the active-provider filter follows the ranking, so a pair whose
    newest row belongs to an inactive provider is absent; ``active_first``
    filters before ranking instead. Future-dated rows take part.
    """
    if active_first:
        rows = rows.filter("provider_active")
    best = top_per_group(rows, ["base_currency_id", "target_currency_id"],
                         ["valid_date", "created", "rate_id"])
    if not active_first:
        best = best.filter("provider_active")
    days = days_between("valid_date", date_literal(_today(as_of)))
    return _eff(best).select(*RATE_COLUMNS, days.alias("days_old"),
                             freshness_label(days).alias("freshness"))


def latest_rates_by_provider(rows: DataFrame, as_of) -> DataFrame:
    """Newest rate per (provider, base, target) among active providers, with freshness."""
    best = top_per_group(rows.filter("provider_active"),
                         ["provider_id", "base_currency_id", "target_currency_id"],
                         ["valid_date", "created", "rate_id"])
    days = days_between("valid_date", date_literal(_today(as_of)))
    return _eff(best).select(*RATE_COLUMNS, days.alias("days_old"),
                             freshness_label(days).alias("freshness"))


def last_loaded_rates(rows: DataFrame, as_of) -> DataFrame:
    """One most recently loaded row per pair (newest created, then rate_id), with load age.

    Valid date and modification time are ignored for the choice. The pair is
    absent when the chosen row's provider is inactive.
    """
    best = top_per_group(rows, ["base_currency_id", "target_currency_id"], ["created", "rate_id"])
    best = best.filter("provider_active")
    minutes = boundary_diff("minute", "created", ts_literal(as_of))
    return _eff(best).select(*RATE_COLUMNS,
                       days_between("valid_date", date_literal(_today(as_of))).alias("days_old"),
                       minutes.alias("minutes_since"), load_age_label(minutes).alias("label"))


def current_rates(rows: DataFrame, as_of) -> DataFrame:
    """Rates dated exactly today from active providers; days_old counts day boundaries since load."""
    today = _today(as_of)
    cur = rows.filter((F.col("valid_date") == date_literal(today)) & F.col("provider_active"))
    return _eff(cur).select("rate_id", "provider_code", "base_code", "target_code", "valid_date", "rate",
                      "multiplier", "effective_rate",
                      boundary_diff("day", "created", ts_literal(as_of)).cast("int").alias("days_old"))


def rates_by_date(rows: DataFrame, start, end, provider_code: str | None = None) -> DataFrame:
    """Rates over an inclusive date range, of one provider or all (inactive ones included)."""
    cond = F.col("valid_date").between(date_literal(start), date_literal(end))
    if provider_code is not None:
        cond = cond & (F.col("provider_code") == F.lit(provider_code))
    return _eff(rows.filter(cond)).select(*RATE_COLUMNS)


def rate_history(rows: DataFrame, source: str, target: str, start, end,
                 provider_code: str | None = None, max_days: int = 365) -> DataFrame:
    """One direct pair over an inclusive range of at most ``max_days`` days, oldest first.

    Codes match case-insensitively; the reversed pair is not included; a
    longer range gives no rows.
    """
    start_d, end_d = dt.date.fromisoformat(str(start)), dt.date.fromisoformat(str(end))
    cond = ((F.col("base_code") == F.upper(F.lit(source)))
            & (F.col("target_code") == F.upper(F.lit(target)))
            & F.col("valid_date").between(date_literal(start_d), date_literal(end_d)))
    if provider_code is not None:
        cond = cond & (F.col("provider_code") == F.lit(provider_code))
    if (end_d - start_d).days > max_days or end_d < start_d:
        cond = F.lit(False)
    return _eff(rows.filter(cond)).select(*RATE_COLUMNS).orderBy("valid_date", "rate_id")


def search_filter(rows: DataFrame, as_of, source: str | None = None, target: str | None = None,
                  provider_code: str | None = None, start=None, end=None,
                  min_rate=None, max_rate=None) -> DataFrame:
    """Apply every given search filter; ``end`` defaults to today.

    Rate bounds are inclusive and apply to the effective rate.
    """
    rows = _eff(rows)
    cond = F.lit(True)
    if source is not None:
        cond = cond & (F.col("base_code") == F.upper(F.lit(source)))
    if target is not None:
        cond = cond & (F.col("target_code") == F.upper(F.lit(target)))
    if provider_code is not None:
        cond = cond & (F.upper(F.col("provider_code")) == F.upper(F.lit(provider_code)))
    if start is not None:
        cond = cond & (F.col("valid_date") >= date_literal(start))
    cond = cond & (F.col("valid_date") <= date_literal(end if end is not None else _today(as_of)))
    if min_rate is not None:
        cond = cond & (F.col("effective_rate") >= F.lit(min_rate).cast("decimal(38,12)"))
    if max_rate is not None:
        cond = cond & (F.col("effective_rate") <= F.lit(max_rate).cast("decimal(38,12)"))
    return rows.filter(cond)


def newest_first() -> list[Column]:
    return [F.col("valid_date").desc(), F.col("created").desc(), F.col("rate_id").desc()]


def search_rates(rows: DataFrame, as_of, page: int = 1, size: int = 100, **filters) -> DataFrame:
    """Filtered rates, newest first (valid_date, created, rate_id), one page plus the match total."""
    found = search_filter(rows, as_of, **filters)
    return paginate(found.select(*RATE_COLUMNS, "created"), newest_first(), page, size, F.col("valid_date"), descending=True)


def page_of_all(rows: DataFrame, page: int = 1, size: int = 100) -> DataFrame:
    """One page of every rate row, newest first, with totals; no date bound, future rows included."""
    return paginate(_eff(rows).select(*RATE_COLUMNS, "created"), newest_first(), page, size, F.col("valid_date"), descending=True)


def previous_in_series(df: DataFrame, series: list[str], value: str, name: str) -> DataFrame:
    """Add ``name``: ``value`` of the previous row of the series in (valid_date, rate_id) order.

    The series is cut into months. The last row of each month is also handed
    to the next month of the series, where it comes first, so a series holding
    most of the table is spread over its months rather than one task. Months
    are summed up by numbers of fixed size, which Spark merges without sorting,
    and all rows are then sorted once. Rows without a series or date are left out.
    """
    df = df.withColumn("_month", F.trunc("valid_date", "month")).dropna(subset=[*series, "_month"])
    # Orders the rows of a month by valid_date, then by rate_id, which has 19 digits at most.
    place = F.expr("day(valid_date) * 100000000000000000000BD + rate_id")
    following = F.lead("_month").over(Window.partitionBy(*series).orderBy("_month"))
    handed = df.groupBy(*series, "_month").agg(F.max_by(value, place).alias(value)).withColumn(
        "_month", following).filter("_month is not null").withColumn("_own", F.lit(False))
    both = df.withColumn("_own", F.lit(True)).unionByName(handed, allowMissingColumns=True)
    order = Window.partitionBy(*series, "_month").orderBy("_own", "valid_date", "rate_id")
    return both.withColumn(name, F.lag(value).over(order)).filter("_own").drop("_month", "_own")


def rate_changes(rows: DataFrame, start=None, end=None) -> DataFrame:
    """Previous observation's effective rate per (provider, base, target), with changes.

    The series is ordered by valid_date then rate_id; "previous" is the prior
    row, not the prior calendar day. The optional date range applies after the
    series is formed. Only rows in the range plus one predecessor per series
    (a partial aggregate) are shuffled for the window, not the whole history,
    and the window runs per (series, month).
    change = effective - previous; change_pct = change * 100 / previous,
    half up to 6 places.
    """
    series = ["provider_id", "base_currency_id", "target_currency_id"]
    cols = [*RATE_COLUMNS, *series]
    rows = _eff(rows)
    if start is not None or end is not None:
        lo = date_literal(start) if start is not None else F.lit(None).cast("date")
        hi = date_literal(end) if end is not None else F.lit(None).cast("date")
        in_range = rows.filter(F.col("valid_date").between(F.coalesce(lo, F.col("valid_date")),
                                                           F.coalesce(hi, F.col("valid_date"))))
        in_range = in_range.select(*cols, F.lit(True).alias("_keep"))
        if start is not None:
            before = top_per_group(rows.filter(F.col("valid_date") < lo).select(*cols),
                                   series, ["valid_date", "rate_id"])
            in_range = in_range.unionByName(before.select(*cols, F.lit(False).alias("_keep")))
        work = in_range
    else:
        work = rows.select(*cols, F.lit(True).alias("_keep"))
    out = previous_in_series(work, series, "effective_rate", "prev_effective").filter("_keep")
    change = exact_difference("effective_rate", "prev_effective")
    hundred = F.lit(100).cast("decimal(3,0)")
    pct = exact_div(change.cast("decimal(29,12)") * hundred, 12, "prev_effective", 26, 12, 6)
    return out.select(*RATE_COLUMNS, "prev_effective", change.alias("change"), pct.alias("change_pct"))


def pair_availability(rows: DataFrame) -> DataFrame:
    """Per pair over active providers: distinct providers, their sorted list, newest date, rows."""
    active = rows.filter("provider_active")
    return active.groupBy("base_code", "target_code").agg(
        F.count_distinct("provider_code").alias("providers"),
        F.array_join(F.array_sort(F.collect_set("provider_code")), ",").alias("providers_list"),
        F.max("valid_date").alias("newest_date"),
        F.count(F.lit(1)).alias("rows"))


# --- gaps ------------------------------------------------------------------------

def weekday_number(day: Column) -> Column:
    """Counts weekdays in order; Saturday and Sunday have the number of the Friday before."""
    days = F.datediff(day, F.lit("1970-01-05").cast("date"))
    return F.floor(days / 7) * 5 + F.least(F.pmod(days, F.lit(7)), F.lit(4))


def weekday_of(number: Column) -> Column:
    """The date of a weekday number."""
    return F.date_add(F.lit("1970-01-05").cast("date"), (F.floor(number / 5) * 7 + F.pmod(number, F.lit(5))).cast("int"))


def rate_gaps(rows: DataFrame, series: list[str], today: dt.date) -> DataFrame:
    """Longest runs of weekdays without a rate, from a series' first valid_date to ``today``.

    Output: the series columns, gap_start, gap_end, missing_days, is_open (the gap reaches today). Rates dated on a
    weekend fill no day. A series has a row per day at most, so its window is bounded by the calendar.
    """
    number = weekday_number(F.col("valid_date"))
    until = weekday_number(F.lit(today)) + 1
    days = rows.filter(F.col("valid_date") <= F.lit(today)).select(*series, "valid_date").distinct()
    in_order = Window.partitionBy(*series).orderBy("valid_date")
    # A first rate on a weekend opens the series with the Monday after.
    known = (days.withColumns({"number": number, "first": F.row_number().over(in_order) == 1})
             .filter(F.col("first") | (F.weekday("valid_date") < 5)))
    following = F.coalesce(F.lead("number").over(in_order), until)
    gaps = known.withColumn("following", following).filter("following > number + 1")
    return gaps.select(*series, weekday_of(F.col("number") + 1).alias("gap_start"), weekday_of(F.col("following") - 1).alias("gap_end"),
                       (F.col("following") - F.col("number") - 1).cast("int").alias("missing_days"),
                       (F.col("following") == until).alias("is_open"))


def daily_rates(rows: DataFrame, series: list[str], today: dt.date) -> DataFrame:
    """The rate in force on every calendar day, from a series' first valid_date to ``today``, weekends included.

    Output: rate_day, the series columns, rate, multiplier, valid_date (of the rate in force) and days_carried. Of several
    rates for one day the newest created counts, then the highest rate_id. Each rate is repeated up to the day before the
    next one, so nothing is joined; a series has a row per day at most, so its window is bounded by the calendar.
    """
    stored = rows.filter(F.col("valid_date") <= F.lit(today)).select(*series, "valid_date", "created", "rate_id", "rate", "multiplier")
    stored = top_per_group(stored, [*series, "valid_date"], ["created", "rate_id"])
    following = F.lead("valid_date").over(Window.partitionBy(*series).orderBy("valid_date"))
    stored = stored.withColumn("until", F.coalesce(F.date_sub(following, 1), F.lit(today)))
    days = stored.withColumn("rate_day", F.explode(F.sequence("valid_date", "until")))
    return days.select("rate_day", *series, "rate", "multiplier", "valid_date",
                       F.datediff("rate_day", "valid_date").alias("days_carried"))

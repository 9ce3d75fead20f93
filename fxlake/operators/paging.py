"""Pages of sorted tables, found by counting before anything is sorted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxlake.operators.common import union_all, with_one_row
from fxlake.operators.dimensions import search_currencies, search_providers, search_users

#: Ids that share a range, and first characters that do.
IDS, LETTERS = 10_000, 4


def near_page(df: DataFrame, within: Column, skip: int, size: int, descending: bool = False) -> tuple[DataFrame, int]:
    """The rows of ``df`` whose ranges hold the places ``skip`` + 1 to ``skip`` + ``size``, and how many of them to skip.

    ``within`` gives each row's range and must follow the order of the page. Ranges are counted map-side first; only
    those that the page touches, ``size`` at most, come back to the driver.
    """
    order = F.col("within").desc() if descending else F.col("within").asc()
    counts = df.groupBy(within.alias("within")).agg(F.count("*").alias("rows"))
    ends = counts.withColumn("last", F.sum("rows").over(Window.orderBy(order).rowsBetween(Window.unboundedPreceding, 0)))
    touched = ends.filter((F.col("last") > skip) & (F.col("last") - F.col("rows") < skip + size)).orderBy("last").collect()
    if not touched:
        return df.filter(F.lit(False)), 0
    inside = within.isin([r.within for r in touched if r.within is not None])
    if any(r.within is None for r in touched):
        inside = F.coalesce(inside, F.lit(True))
    return df.filter(inside), skip - (touched[0]["last"] - touched[0].rows)


def paginate(df: DataFrame, order: list[Column], page: int, size: int, within: Column | None = None,
             descending: bool = False) -> DataFrame:
    """One page of ``df`` in ``order`` with totals on every row.

    Pages are 1-based and hold 1 to 100 rows. Adds page_pos (1-based), total, total_pages, has_previous and has_next. A
    page past the end is empty. Spark plans the page as a bounded top-k; with ``within`` (see ``near_page``), a later page
    sorts only the rows of its own ranges, however far down it is.
    """
    if page < 1 or not 1 <= size <= 100:
        raise ValueError("page must be >= 1 and size between 1 and 100")
    rows, skip = df, (page - 1) * size
    if skip and within is not None:
        rows, skip = near_page(df, within, skip, size, descending)
    rows = rows.orderBy(*order).offset(skip).limit(size)
    # The page holds at most 100 rows, so numbering it in one partition is bounded.
    rows = rows.withColumn("page_pos", F.row_number().over(Window.orderBy(*order)).cast("int"))
    totals = df.agg(F.count("*").alias("total")).select(
        "total", F.ceil(F.col("total") / F.lit(size)).cast("bigint").alias("total_pages"))
    totals = totals.select("total", "total_pages", F.lit(page > 1).alias("has_previous"),
                           (F.lit(page) < F.col("total_pages")).alias("has_next"))
    return with_one_row(rows, totals)


def search_directory(currency: DataFrame, provider: DataFrame, users: DataFrame, term: str, page: int, size: int) -> DataFrame:
    """The asked page of currencies, of providers and of users that match ``term``, each counted and paged on its own.

    Output: directory, page_pos, item_id, label (code or email), total, total_pages, has_previous, has_next. Currencies and
    providers are in the order of their ids, users in that of their emails.
    """
    by_id = F.floor(F.col("item_id") / IDS)
    found = {
        "currencies": (search_currencies(currency, term).select(F.col("currency_id").alias("item_id"), F.col("code").alias("label")),
                       ["item_id"], by_id),
        "providers": (search_providers(provider, currency, term=term).select(
            F.col("provider_id").alias("item_id"), F.col("code").alias("label")), ["item_id"], by_id),
        "users": (search_users(users, term).select(F.col("user_id").alias("item_id"), F.col("email").alias("label")),
                  ["label", "item_id"], F.substring("label", 1, LETTERS))}
    return union_all([
        paginate(rows, [F.col(c) for c in order], page, size, within).select(
            F.lit(name).alias("directory"), "page_pos", F.col("item_id").cast("bigint").alias("item_id"), "label", "total",
            "total_pages", "has_previous", "has_next") for name, (rows, order, within) in found.items()])

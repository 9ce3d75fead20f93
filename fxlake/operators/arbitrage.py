"""The best three-currency round trip of every day over the quotes of all providers."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxlake.functions.rate_math import date_literal

TRIP = ("valid_date date, first_code string, second_code string, third_code string, product double, "
        "providers array<string>")


def best_legs(rows: DataFrame, layouts: DataFrame, today: dt.date) -> DataFrame:
    """(valid_date, source, target, factor, provider_code): the most target units that one source unit buys on a day.

    ``layouts`` has provider_code and per_base, true where quotes are target units for base units; providers without
    one are left out. Each quote serves both ways. Of equal factors the first provider code counts. Quotes are
    merged within each task, so what is shuffled is bounded by days and pairs.
    """
    usable = rows.filter((F.col("valid_date") <= date_literal(today)) & (F.col("rate") > 0) & (F.col("multiplier") > 0)
                         & (F.col("base_currency_id") != F.col("target_currency_id"))).join(layouts, "provider_code")
    rate, multiplier = F.col("rate").cast("double"), F.col("multiplier").cast("double")
    buys, costs = rate / multiplier, multiplier / rate
    onward = F.when(F.col("per_base"), buys).otherwise(costs)
    back = F.when(F.col("per_base"), costs).otherwise(buys)
    legs = usable.select("valid_date", "provider_code", F.explode(F.array(
        F.struct(F.col("base_code").alias("source"), F.col("target_code").alias("target"), onward.alias("factor")),
        F.struct(F.col("target_code").alias("source"), F.col("base_code").alias("target"), back.alias("factor")))).alias("leg"))
    best = F.min(F.struct((-F.col("leg.factor")).alias("loss"), "provider_code"))
    return legs.groupBy("valid_date", "leg.source", "leg.target").agg(best.alias("best")).select(
        "valid_date", "source", "target", (-F.col("best.loss")).alias("factor"), "best.provider_code")


def best_trip(day: pd.DataFrame) -> pd.DataFrame:
    """The round trip with the largest product among the legs of one day; no row if there is none.

    A trip starts at its alphabetically first currency, so each is met once in either sense; of equal products the first
    codes count.
    """
    codes = sorted({*day["source"], *day["target"]})
    place = {code: i for i, code in enumerate(codes)}
    legs = day["source"].map(place).to_numpy(), day["target"].map(place).to_numpy()
    factors = np.zeros((len(codes), len(codes)))
    factors[legs] = day["factor"]
    top, trip = 0.0, None
    for first in range(len(codes) - 2):
        later = slice(first + 1, None)
        products = factors[first, later, None] * factors[later, later] * factors[later, first][None, :]
        second, third = np.unravel_index(products.argmax(), products.shape)
        if products[second, third] > top:
            top, trip = products[second, third], (first, first + 1 + second, first + 1 + third)
    if trip is None:
        return pd.DataFrame(columns=["valid_date", "first_code", "second_code", "third_code", "product", "providers"])
    provider = dict(zip(zip(*legs), day["provider_code"]))
    a, b, c = trip
    return pd.DataFrame({"valid_date": day["valid_date"].iloc[:1], "first_code": codes[a], "second_code": codes[b],
                         "third_code": codes[c], "product": top,
                         "providers": [[provider[a, b], provider[b, c], provider[c, a]]]})


def detect_arbitrage(rows: DataFrame, layouts: DataFrame, as_of: dt.datetime) -> DataFrame:
    """One row per day up to ``as_of`` that has a round trip: its three currencies, product and providers in trip order.

    A day's legs, one per ordered pair of currencies, are all that a task holds of it.
    """
    return best_legs(rows, layouts, as_of.date()).groupBy("valid_date").applyInPandas(best_trip, TRIP)

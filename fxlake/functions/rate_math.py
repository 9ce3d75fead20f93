"""Decimal rate arithmetic and clock helpers as Column expressions.

All of these stay inside Spark's generated code: no Python runs per row.

Decimal division in Spark rounds its quotient HALF_UP to the result type's
scale. A second rounding of that quotient (say from 8 places to 6) can round
a ...49|6 tail up twice, so ``exact_div`` shapes the operand types so that the
division itself lands on the wanted scale and rounds exactly once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_PRECISION = 38

MICROS = {
    "millisecond": 1_000,
    "second": 1_000_000,
    "minute": 60_000_000,
    "hour": 3_600_000_000,
    "day": 86_400_000_000,
}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_div(num, num_scale: int, den, den_precision: int, den_scale: int, scale: int) -> Column:
    """``num / den`` rounded half up to ``scale`` places, with a single rounding.

    ``num`` must fit DECIMAL(38 - scale + den_scale ... ) integer digits, i.e.
    at most ``38 - scale - den_scale`` digits before the point. The numerator is
    widened so that Spark's precision-loss rule yields exactly ``scale``
    fractional digits for the quotient. A zero divisor gives null.
    """
    num_precision = MAX_PRECISION - scale + num_scale - den_scale
    n = _col(num).cast(f"decimal({num_precision},{num_scale})")
    d = _col(den).cast(f"decimal({den_precision},{den_scale})")
    return F.try_divide(n, d).cast(f"decimal(38,{scale})")


def effective_rate(rate="rate", multiplier="multiplier", scale: int = 12) -> Column:
    """rate / multiplier, half up to 12 places; null when the multiplier is 0."""
    return exact_div(rate, 6, multiplier, 10, 0, scale)


def _unscaled(c, scale: int) -> Column:
    """The integer ``c * 10^scale`` as DECIMAL(38,0) (exact for ``scale`` decimals)."""
    factor = F.lit(10 ** scale).cast(f"decimal({scale + 1},0)")
    return (_col(c) * factor).cast("decimal(38,0)")


def direct_amount(amount, rate="rate", multiplier="multiplier", scale: int = 6) -> Column:
    """amount * rate / multiplier: multiply first, round once, half up.

    Computed on unscaled integers, q = floor((2n + d) / 2d), so the rounding is
    exact however many digits the quotient has. Positive operands only; a
    zero or null divisor gives null.
    """
    n = _unscaled(amount, 6) * _unscaled(rate, 6)                 # amount * rate * 10^12
    d = _col(multiplier).cast("decimal(38,0)") * F.lit(10 ** (12 - scale)).cast("decimal(38,0)")
    two = F.lit(2).cast("decimal(38,0)")
    num = (two * n + d).cast("decimal(38,0)")
    den = (two * d).cast("decimal(38,0)")
    # floor(num / den) exactly: the remainder is removed before dividing.
    q = F.when(d > 0, F.try_divide(num - F.pmod(num, den), den))
    return _from_unscaled(q, scale)


def _from_unscaled(q: Column, scale: int) -> Column:
    factor = F.lit(10 ** scale).cast(f"decimal({scale + 1},0)")
    return (q.cast("decimal(38,0)") / factor).cast(f"decimal(38,{scale})")


def ratio_amount(amount, up: tuple[Column, Column], down: tuple[Column, Column]) -> Column:
    """amount * up / down, rounded once, half up to 6 places; both are a rate times a multiplier, above zero.

    Null where the exact product takes more than 38 digits.
    """
    def whole(rate: Column, multiplier: Column) -> Column:
        return (_unscaled(rate, 6) * multiplier.cast("decimal(10,0)")).cast("decimal(38,0)")
    two = F.lit(2).cast("decimal(38,0)")
    num = F.try_add(F.try_multiply(two, F.try_multiply(_unscaled(amount, 6), whole(*up))), whole(*down))
    den = (two * whole(*down)).cast("decimal(38,0)")
    return _from_unscaled(F.try_divide(num - F.pmod(num, den), den), 6)


def inverse_amount(amount, rate="rate", multiplier="multiplier", scale: int = 6) -> Column:
    """amount * multiplier / rate: multiply first, round once, half up."""
    product = _col(amount).cast("decimal(19,6)") * _col(multiplier).cast("decimal(10,0)")
    return exact_div(product, 6, rate, 19, 6, scale)


def round_half_even(c, places: int) -> Column:
    return F.bround(_col(c), places)


def round_half_up(c, places: int) -> Column:
    return F.round(_col(c), places)


def ts_literal(ts: str | dt.datetime) -> Column:
    """A UTC timestamp literal (the session clock is UTC)."""
    if isinstance(ts, dt.datetime):
        ts = ts.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.to_timestamp(F.lit(ts))


def date_literal(d: str | dt.date) -> Column:
    return F.to_date(F.lit(str(d)))


def floor_div(value: Column, unit: int) -> Column:
    """Integer floor division that is also right for negative values."""
    return (value - F.pmod(value, F.lit(unit))) / F.lit(unit)


def boundary_diff(unit: str, start, end) -> Column:
    """Number of ``unit`` boundaries crossed going from ``start`` to ``end``.

    Counts calendar boundaries, not elapsed time: 10:59 to 11:01 is one hour,
    11:00 to 11:59 is none. Units: millisecond, second, minute, hour, day.
    """
    step = MICROS[unit]
    s = F.unix_micros(_col(start))
    e = F.unix_micros(_col(end))
    return (floor_div(e, step) - floor_div(s, step)).cast("bigint")


def elapsed_micros(start, end) -> Column:
    return F.unix_micros(_col(end)) - F.unix_micros(_col(start))


def days_between(start_date, end_date) -> Column:
    """Whole days from ``start_date`` to ``end_date`` (negative when start is later)."""
    return F.datediff(_col(end_date), _col(start_date)).cast("int")


def freshness_label(days_old) -> Column:
    """Current (0 or future), Recent (<= 1), Week Old (<= 7), else Outdated."""
    d = _col(days_old)
    return (F.when(d <= 0, "Current").when(d <= 1, "Recent").when(d <= 7, "Week Old")
            .otherwise("Outdated"))


def load_age_label(minutes) -> Column:
    """Fresh (<= 60 min), Recent (<= 24 h), Week Old (<= 7 days), else Outdated."""
    m = _col(minutes)
    return (F.when(m <= 60, "Fresh").when(m <= 1440, "Recent").when(m <= 10080, "Week Old")
            .otherwise("Outdated"))


def scaled_form(eff_rate, places: int = 6) -> Column:
    """A rate expressed per 10^places units, rounded half-even to ``places``."""
    factor = F.lit(10 ** places).cast("decimal(20,0)")
    return F.bround(_col(eff_rate) * factor, places).cast(f"decimal(38,{places})")


def scaled_inverse_exact(rate="rate", multiplier="multiplier", places: int = 6) -> Column:
    """(multiplier / rate) * 10^places, rounded half-even to ``places``, exactly.

    The inverse of the effective rate, scaled the same way as
    ``scaled_form``. Integer arithmetic: q = floor(n / d) and the remainder
    decides, with ties going to the even neighbour. Null for a rate <= 0.
    """
    n = _col(multiplier).cast("decimal(38,0)") * F.lit(10 ** (6 + 2 * places)).cast("decimal(38,0)")
    d = _unscaled(rate, 6)
    rem = F.pmod(n, d)
    q = F.try_divide(n - rem, d).cast("decimal(38,0)")
    twice = rem * F.lit(2).cast("decimal(1,0)")
    up = (twice > d) | ((twice == d) & (F.pmod(q, F.lit(2).cast("decimal(1,0)")) == 1))
    q = F.when(d > 0, q + F.when(up, 1).otherwise(0))
    return _from_unscaled(q, places)


def exact_difference(a, b) -> Column:
    """a - b with all 12 places. Two decimals of full precision would lose the last one when subtracted."""
    return (_col(a).cast("decimal(25,12)") - _col(b).cast("decimal(25,12)")).cast("decimal(38,12)")


def within_pct(a, b, pct) -> Column:
    """abs(a - b) / a * 100 <= pct, asymmetric (relative to ``a``), compared without dividing."""
    return F.abs(exact_difference(a, b)).cast("decimal(27,12)") * F.lit(100) <= _col(a) * F.lit(pct)


# --- money -----------------------------------------------------------------

def money_round(amount, places: int = 2) -> Column:
    """Round half away from zero (Spark's ``round``) to ``places``."""
    return F.round(_col(amount), places).cast(f"decimal(38,{places})")


def money_text(amount, currency, places: int = 2) -> Column:
    """'12.30 EUR': exactly ``places`` decimals, a space and the upper-cased code."""
    # A decimal of scale ``places`` prints in plain form with exactly that many decimals.
    fmt = _col(amount).cast(f"decimal(38,{places})").cast("string")
    return F.when(_col(amount).isNull() | _col(currency).isNull(), F.lit(None)).otherwise(
        F.concat_ws(" ", fmt, F.upper(_col(currency))))

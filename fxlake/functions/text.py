"""Text normalisation, labels and typed settings as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Display name and symbol of the ten well-known currencies (code, name, symbol).
CURRENCY_LABELS = [
    ("USD", "United States Dollar", "$"),
    ("EUR", "Euro", "€"),
    ("GBP", "British Pound Sterling", "£"),
    ("JPY", "Japanese Yen", "¥"),
    ("CHF", "Swiss Franc", "Fr"),
    ("CAD", "Canadian Dollar", "$"),
    ("AUD", "Australian Dollar", "$"),
    ("CNY", "Chinese Yuan", "¥"),
    ("CZK", "Czech Koruna", "Kč"),
    ("RON", "Romanian Leu", "lei"),
]

CURRENCY_CODE = r"^[A-Z]{3}$"
PROVIDER_CODE = r"^[A-Z0-9_]+$"
EMAIL = r"^[^@]+@[^@]+\.[^@]+$"
HTTP_URL = r"^(?i)https?://[^/\s?#]+([/?#]\S*)?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def currency_label(code, field: int) -> Column:
    """Name (field 1) or symbol (field 2) of a well-known code, matched as stored; else null."""
    pairs = []
    for row in CURRENCY_LABELS:
        pairs += [F.lit(row[0]), F.lit(row[field])]
    return F.try_element_at(F.create_map(*pairs), _col(code))


def normalize_code(code) -> Column:
    return F.upper(F.trim(_col(code)))


def normalize_email(email) -> Column:
    return F.lower(F.trim(_col(email)))


def full_name(first="first_name", last="last_name") -> Column:
    return F.concat(_col(first), F.lit(" "), _col(last))


def present(c) -> Column:
    return _col(c).isNotNull() & (F.trim(_col(c)) != "")


def valid_provider() -> Column:
    """Code ^[A-Z0-9_]+$ of at most 10 characters, absolute http(s) URL, key when authenticated."""
    code = F.col("code")
    return (F.coalesce(code.rlike(PROVIDER_CODE) & (F.length(code) <= 10), F.lit(False))
            & F.coalesce(F.col("url").rlike(HTTP_URL), F.lit(False))
            & (~F.coalesce(F.col("requires_authentication"), F.lit(False)) | present("api_key_reference")))


def typed_setting(value="setting_value", data_type="data_type") -> list[Column]:
    """as_int, as_bool, as_timestamp, as_decimal, as_string: the value cast by its type tag.

    A blank or failed cast gives the type's default (0, 0, null, ''), except
    that a bad Bool is false. Only the column of the row's type is filled.
    """
    v, t = _col(value), _col(data_type)
    blank = v.isNull() | (F.trim(v) == "")
    as_int = F.when(t == "Int", F.when(blank, 0).otherwise(F.coalesce(v.try_cast("int"), F.lit(0))))
    low = F.lower(F.trim(v))
    as_bool = F.when(t == "Bool", F.coalesce(low == "true", F.lit(False)) & low.isin("true", "false"))
    as_ts = F.when(t == "DateTime", F.when(~blank, F.trim(v).try_cast("timestamp")))
    as_dec = F.when(t == "Decimal", F.when(blank, F.lit(0).cast("decimal(38,10)")).otherwise(
        F.coalesce(F.trim(v).try_cast("decimal(38,10)"), F.lit(0).cast("decimal(38,10)"))))
    as_str = F.when(t == "String", F.coalesce(v, F.lit("")))
    return [as_int.cast("int").alias("as_int"), as_bool.alias("as_bool"),
            as_ts.cast("timestamp").alias("as_timestamp"), as_dec.cast("decimal(38,10)").alias("as_decimal"),
            as_str.alias("as_string")]

"""Declared schemas of the stored tables.

Parquet does not enforce these types, so every scan applies them explicitly;
nothing is inferred. Names are snake_case. Rates are DECIMAL(19,6), never
floating point; times are UTC timestamps.
"""

from pyspark.sql.types import (
    BooleanType, DateType, DecimalType, IntegerType, LongType, StringType,
    StructField, StructType, TimestampType,
)

RATE_TYPE = DecimalType(19, 6)


def _s(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


CURRENCY_DIM = _s(("currency_id", LongType()), ("code", StringType()), ("created", TimestampType()))

SYSTEM_CONFIG = _s(
    ("setting_key", StringType()), ("setting_value", StringType()), ("description", StringType()),
    ("data_type", StringType()), ("modified", TimestampType()), ("modified_by", LongType()),
)

PROVIDER_DIM = _s(
    ("provider_id", LongType()), ("name", StringType()), ("code", StringType()), ("url", StringType()),
    ("base_currency_id", LongType()), ("requires_authentication", BooleanType()),
    ("api_key_reference", StringType()), ("is_active", BooleanType()),
    ("last_successful_fetch", TimestampType()), ("last_failed_fetch", TimestampType()),
    ("consecutive_failures", IntegerType()), ("created", TimestampType()), ("modified", TimestampType()),
)

PROVIDER_CONFIG = _s(
    ("setting_id", LongType()), ("provider_id", LongType()), ("setting_key", StringType()),
    ("setting_value", StringType()), ("description", StringType()), ("created", TimestampType()),
    ("modified", TimestampType()),
)

APP_ACCOUNT = _s(
    ("user_id", LongType()), ("email", StringType()), ("first_name", StringType()),
    ("last_name", StringType()), ("role", StringType()),
)

RATE_FACT = _s(
    ("rate_id", LongType()), ("provider_id", LongType()), ("base_currency_id", LongType()),
    ("target_currency_id", LongType()), ("multiplier", IntegerType()), ("rate", RATE_TYPE),
    ("valid_date", DateType()), ("created", TimestampType()), ("modified", TimestampType()),
)

FEED_DOC = _s(
    ("doc_id", LongType()), ("provider_code", StringType()), ("fetched_at", TimestampType()),
    ("payload", StringType()),
)

RATE_BATCH = _s(
    ("batch_id", LongType()), ("provider_id", LongType()), ("valid_date", DateType()),
    ("rates_json", StringType()),
)

FETCH_LOG = _s(
    ("fetch_id", LongType()), ("provider_id", LongType()), ("fetch_started", TimestampType()),
    ("fetch_completed", TimestampType()), ("status", StringType()), ("rates_imported", IntegerType()),
    ("rates_updated", IntegerType()), ("error_message", StringType()), ("requested_by", LongType()),
    ("duration_ms", IntegerType()),
)

PROVIDER_EVENT = _s(
    ("event_id", LongType()), ("provider_id", LongType()), ("event_time", TimestampType()),
    ("kind", StringType()), ("fetch_id", LongType()), ("status", StringType()),
    ("rates_imported", IntegerType()), ("rates_updated", IntegerType()), ("error_message", StringType()),
    ("requested_by", LongType()), ("received_at", TimestampType()),
)

ERROR_LOG = _s(
    ("error_id", LongType()), ("logged_at", TimestampType()), ("severity", StringType()),
    ("source", StringType()), ("message", StringType()), ("exception", StringType()),
    ("stack_trace", StringType()), ("user_id", LongType()), ("additional_data", StringType()),
)

CONVERSION_REQUEST = _s(
    ("request_id", LongType()), ("source_code", StringType()), ("target_code", StringType()),
    ("amount", RATE_TYPE), ("provider_id", LongType()), ("on_date", DateType()),
)

PARTNER_DOC = FEED_DOC

ACCOUNT_CHANGE = _s(
    ("change_id", LongType()), ("requested_at", TimestampType()), ("kind", StringType()), ("user_id", LongType()),
    ("email", StringType()), ("first_name", StringType()), ("last_name", StringType()), ("role", StringType()),
)

PROVIDER_CHANGE = _s(
    ("change_id", LongType()), ("requested_at", TimestampType()), ("kind", StringType()),
    ("provider_id", LongType()), ("code", StringType()), ("name", StringType()), ("url", StringType()),
    ("base_currency_id", LongType()), ("requires_authentication", BooleanType()),
    ("api_key_reference", StringType()),
)

# Common output of every feed parser: one quote with its lineage.
QUOTE = _s(
    ("doc_id", LongType()), ("pos", IntegerType()), ("provider_code", StringType()),
    ("base_code", StringType()), ("target_code", StringType()), ("multiplier", IntegerType()),
    ("rate", RATE_TYPE), ("valid_date", DateType()),
)

TABLES = {
    "currency_dim": CURRENCY_DIM,
    "system_config": SYSTEM_CONFIG,
    "provider_dim": PROVIDER_DIM,
    "provider_config": PROVIDER_CONFIG,
    "app_account": APP_ACCOUNT,
    "rate_fact": RATE_FACT,
    "feed_doc": FEED_DOC,
    "rate_batch": RATE_BATCH,
    "fetch_log": FETCH_LOG,
    "provider_event": PROVIDER_EVENT,
    "error_log": ERROR_LOG,
    "conversion_request": CONVERSION_REQUEST,
    "partner_doc": PARTNER_DOC,
    "account_change": ACCOUNT_CHANGE,
    "provider_change": PROVIDER_CHANGE,
}

# The id column of each table, used by reports that name rows.
ROW_ID = {
    "currency_dim": "currency_id",
    "system_config": "setting_key",
    "provider_dim": "provider_id",
    "provider_config": "setting_id",
    "app_account": "user_id",
    "rate_fact": "rate_id",
    "feed_doc": "doc_id",
    "rate_batch": "batch_id",
    "fetch_log": "fetch_id",
    "provider_event": "event_id",
    "error_log": "error_id",
    "conversion_request": "request_id",
    "partner_doc": "doc_id",
    "account_change": "change_id",
    "provider_change": "change_id",
}

"""fxlake: exchange-rate analytics on Spark.

Feeds from reference banks and regional quote services land as XML documents
or JSON batches; fxlake parses and validates them, merges them into a daily
rate table, answers latest-rate, history, change and search questions,
converts whole tables of amounts with exact decimal arithmetic, and reports on
provider and ingest health. Every operator is a DataFrame -> DataFrame
function on Spark's public API; the jobs in ``fxlake.plans`` wire them to a
folder of Parquet tables.
"""

__all__ = ["schemas", "session"]

"""Typed scans of the stored tables.

A table lives at ``<root>/<name>.parquet`` (a file or a folder of part files,
possibly partitioned). Scans always apply the declared schema, so a column
that drifted in type fails loudly instead of being silently re-inferred, and
Catalyst can push filters and column pruning into the Parquet reader.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fxlake import schemas
from fxlake.session import ensure_utc


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def scan_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema."""
    ensure_utc(spark)
    schema = schemas.TABLES[name]
    return spark.read.schema(schema).parquet(table_path(root, name))


class Tables:
    """Lazy, typed access to the tables of one folder: ``Tables(spark, root).rate_fact``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.TABLES:
            df = scan_table(self.spark, self.root, name)
            self.__dict__[name] = df
            return df
        raise AttributeError(name)


def count_where(df: DataFrame, predicate: Column | None = None) -> DataFrame:
    """One-row count of the rows matching ``predicate`` (all rows when None)."""
    if predicate is not None:
        df = df.filter(predicate)
    return df.agg(F.count(F.lit(1)).alias("rows"))


def exists_where(df: DataFrame, predicate: Column | None = None) -> DataFrame:
    """One-row existence check; stops at the first match."""
    if predicate is not None:
        df = df.filter(predicate)
    return df.limit(1).agg((F.count(F.lit(1)) > 0).alias("exists"))


def table_counts(tables: Tables, names: list[str], group_by: dict[str, str] | None = None) -> DataFrame:
    """Row counts of whole tables and, for tables named in ``group_by``, per key.

    Output: table_name, <key> (null on whole-table rows), rows, exists. Dirty
    and repeated rows count like any other. Every count is one aggregate over
    a single scan of its table.
    """
    group_by = group_by or {}
    key_name = next(iter(group_by.values()), "group_key")
    parts = []
    for name in names:
        df = getattr(tables, name)
        whole = df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), F.lit(None).cast("bigint").alias(key_name), "rows")
        parts.append(whole)
        if name in group_by:
            key = group_by[name]
            per_key = df.groupBy(F.col(key).cast("bigint").alias(key_name)).agg(
                F.count(F.lit(1)).alias("rows")).select(
                F.lit(name).alias("table_name"), key_name, "rows")
            parts.append(per_key)
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.withColumn("exists", F.col("rows") > 0)

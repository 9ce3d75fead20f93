"""Jobs that apply batches of account and provider requests to copies of the tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from fxlake.operators import changes as C
from fxlake.plans.clock import resolve_as_of
from fxlake.session import run_folder
from fxlake.sources.tables import Tables


def _stage(df: DataFrame) -> DataFrame:
    path = run_folder(df.sparkSession, "change-requests")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _written(judged: DataFrame, table: DataFrame, name: str, folder: str) -> DataFrame:
    """Writes the changed table and the rejected requests with their reasons, and reads the table back."""
    judged.filter("reason IS NOT NULL").select(*C.ORDER, "kind", "reason").write.parquet(os.path.join(folder, "rejected"))
    path = os.path.join(folder, f"{name}.parquet")
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def apply_account_changes(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """The account table after all requests to create, update, re-role and delete accounts.

    It is written below ``folder``, a new one unless given, beside ``rejected``: each request turned down, with its reason.
    """
    t = Tables(spark, root)
    judged = C.judge_accounts(t.account_change, t.app_account, _stage)
    return _written(judged, C.changed_accounts(judged, t.account_change, t.app_account), "app_account",
                    folder or run_folder(spark, "apply_account_changes"))


def apply_provider_changes(spark: SparkSession, root: str, as_of: str | None = None, folder: str | None = None) -> DataFrame:
    """The provider table after all requests to create and update providers, written like the account table."""
    t = Tables(spark, root)
    judged = _stage(C.judge_providers(t.provider_change, t.provider_dim, t.currency_dim))
    table = C.changed_providers(judged, t.provider_change, t.provider_dim, resolve_as_of(spark, as_of))
    return _written(judged, table, "provider_dim", folder or run_folder(spark, "apply_provider_changes"))

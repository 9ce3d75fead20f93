"""Batches of requests to change accounts and providers, applied in the order of their time.

A request is judged on the table as the accepted ones before it left it. Accounts depend on one another through their
e-mail addresses and the last Admin, so their verdicts are worked out for the whole batch at once, again and again: each
pass judges every request by the verdicts of the pass before, until none changes. The first request is right after one pass,
and each further pass settles at least the next one; in practice a few passes settle all, since only requests that
hinge on one another need more.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxlake.functions import text as T
from fxlake.operators.common import running_by_chunks, with_one_row

ORDER = ["requested_at", "change_id"]
ROLES = ("Admin", "Consumer")
LONGEST_NAME = 200


def blank_to_null(column: str) -> Column:
    return F.when(T.present(column), F.trim(column))


def is_true(condition: Column) -> Column:
    return F.coalesce(condition, F.lit(False))


def latest(value: str, when: Column) -> Column:
    """The value of the last request for which ``when`` holds."""
    return F.max_by(value, F.when(when, F.struct(*ORDER))).alias(value)


def with_new_ids(rows: DataFrame, key: str, *used: DataFrame) -> DataFrame:
    """Gives ``rows`` ids above all that the tables ``used`` mention."""
    ids = used[0].select(key)
    for table in used[1:]:
        ids = ids.unionByName(table.select(key))
    top = ids.agg(F.coalesce(F.max(key), F.lit(0)).alias("_top"))
    return with_one_row(rows, top).withColumn(key, F.col("_top") + 1 + F.monotonically_increasing_id()).drop("_top")


# --- accounts ------------------------------------------------------------------

def account_requests(changes: DataFrame, users: DataFrame) -> DataFrame:
    """The requests with tidy values, what is stored of their account, and a reason if they are wrong by themselves.

    ``subject`` names the account: the user_id, or the request that creates it.
    """
    kind, creates = F.col("kind"), F.col("kind") == "create"
    named = kind.isin("create", "update")
    tidy = changes.select(
        *ORDER, "kind", "role", T.normalize_email(blank_to_null("email")).alias("email"),
        blank_to_null("first_name").alias("first_name"), blank_to_null("last_name").alias("last_name"),
        F.when(creates, F.concat(F.lit("new "), F.col("change_id"))).otherwise(
            F.coalesce(F.col("user_id").cast("string"), F.lit("none"))).alias("subject"),
        F.date_trunc("hour", "requested_at").alias("hour"))
    tidy = tidy.withColumns({c: F.when(named, F.col(c)) for c in ("email", "first_name", "last_name")}
                            | {"role": F.when(kind.isin("create", "role"), F.col("role"))})
    stored = users.select(F.col("user_id").cast("string").alias("subject"), F.lower("email").alias("stored_email"),
                          F.col("role").alias("stored_role"), F.lit(True).alias("stored"))
    wrong = (F.when(~is_true(kind.isin("create", "update", "role", "delete")), "unknown_kind")
             .when(~creates & F.col("stored").isNull(), "unknown_user")
             .when(named & (F.col("first_name").isNull() | F.col("last_name").isNull()), "missing_name")
             .when((creates & F.col("email").isNull()) | ~F.coalesce(F.col("email").rlike(T.EMAIL), F.lit(True)), "invalid_email")
             .when(kind.isin("create", "role") & ~is_true(F.col("role").isin(*ROLES)), "invalid_role"))
    return tidy.join(stored, "subject", "left").withColumn("wrong", wrong).drop("stored")


def judged_accounts(requests: DataFrame, users: DataFrame) -> DataFrame:
    """One pass: ``requests`` with a new ``reason``, given the ``reason`` of the pass before (null if accepted)."""
    accepted, deletes = F.col("reason").isNull(), F.col("kind") == "delete"
    was = running_by_chunks(requests, ["subject"], "hour", ORDER, itself=False, lasts={
        "last_email": F.when(accepted, F.col("email")), "last_role": F.when(accepted, F.col("role")),
        "gone": F.when(accepted & deletes, F.lit(True))})
    was = was.select(*requests.columns, F.coalesce("last_email", "stored_email").alias("email_was"),
                     F.coalesce("last_role", "stored_role").alias("role_was"), is_true(F.col("gone")).alias("gone"))

    # Who holds an address: those stored with it, plus takers and minus leavers so far.
    moves = F.col("email").isNotNull() & ~F.col("email").eqNullSafe(F.col("email_was"))
    leaves = F.col("email_was").isNotNull() & (deletes | moves)
    one = accepted.cast("int")
    holds = F.array_compact(F.array(
        F.when(moves, F.struct(F.col("email").alias("address"), one.alias("held"), F.lit(True).alias("asks"))),
        F.when(leaves, F.struct(F.col("email_was").alias("address"), (-one).alias("held"), F.lit(False).alias("asks")))))
    held = running_by_chunks(was.select(*ORDER, "hour", F.inline(holds)), ["address"], "hour", ORDER, itself=False,
                             sums={"holders": F.col("held")}).filter("asks")
    start = users.groupBy(F.lower("email").alias("address")).agg(F.count("*").alias("at_start"))
    taken = held.join(start, "address", "left").filter(F.col("holders") + F.coalesce("at_start", F.lit(0)) > 0).select(
        "change_id", F.lit(True).alias("taken"))
    reason = F.coalesce("wrong", F.when(F.col("gone"), "unknown_user"), F.when(F.col("taken"), "email_in_use"))
    checked = was.join(taken, "change_id", "left").withColumn("reason_now", reason)

    # The number of Admins if none were protected; a step below the lowest one so far, or below 1, takes the last Admin.
    admin, becomes = F.col("role_was") == "Admin", F.col("role") == "Admin"
    step = F.when(is_true(admin) & (deletes | is_true(~becomes)), -1).when(~is_true(admin) & is_true(becomes), 1)
    steps = checked.filter(F.col("reason_now").isNull()).select(*ORDER, "hour", step.alias("step")).filter("step IS NOT NULL")
    admins = users.filter("role = 'Admin'").agg(F.count("*").alias("admins"))
    steps = running_by_chunks(with_one_row(steps, admins), [], "hour", ORDER, sums={"change": F.col("step")}).withColumn(
        "left", F.col("admins") + F.col("change")).select(*ORDER, "hour", "step", "left")
    steps = running_by_chunks(steps, [], "hour", ORDER, itself=False, mins={"lowest": F.when(F.col("step") < 0, F.col("left"))})
    last = steps.filter((F.col("step") < 0) & (F.col("left") < F.least(F.lit(1), "lowest"))).select(
        "change_id", F.lit("last_admin").alias("last_admin"))
    return checked.join(last, "change_id", "left").select(
        *(c for c in requests.columns if c != "reason"), F.coalesce("reason_now", "last_admin").alias("reason"))


def judge_accounts(changes: DataFrame, users: DataFrame, stage: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Every account request with its ``reason`` for being rejected, null if accepted. ``stage`` stores each pass."""
    judged = stage(account_requests(changes, users).withColumn("reason", F.col("wrong")))
    while True:
        before = judged.select("change_id", F.col("reason").alias("before"))
        judged = stage(judged_accounts(judged, users))
        if judged.join(before, "change_id").filter(~F.col("reason").eqNullSafe(F.col("before"))).isEmpty():
            return judged


def changed_accounts(judged: DataFrame, changes: DataFrame, users: DataFrame) -> DataFrame:
    """The account table after the accepted requests; new accounts get ids that neither table mentions."""
    fields = ["email", "first_name", "last_name", "role"]
    last = judged.filter("reason IS NULL").groupBy("subject").agg(
        F.bool_or(F.col("kind") == "delete").alias("gone"), F.bool_or(F.col("kind") == "create").alias("new"),
        *(latest(c, F.col(c).isNotNull()) for c in fields))
    created = with_new_ids(last.filter("new").select(*fields), "user_id", users, changes)
    patch = last.filter("not new").select(F.col("subject").try_cast("long").alias("user_id"), "gone",
                                          *(F.col(c).alias(f"new_{c}") for c in fields))
    kept = users.join(patch, "user_id", "left").filter(~is_true(F.col("gone"))).select(
        "user_id", *(F.coalesce(f"new_{c}", c).alias(c) for c in fields))
    return kept.unionByName(created)


# --- providers -----------------------------------------------------------------

def judge_providers(changes: DataFrame, providers: DataFrame, currencies: DataFrame) -> DataFrame:
    """Every provider request with tidy values and its ``reason`` for being rejected, null if accepted.

    Codes never change and providers are never removed, so a code is taken by the first sound request for it.
    """
    kind, creates = F.col("kind"), F.col("kind") == "create"
    secured = is_true(F.col("requires_authentication"))
    given = F.col("name").isNotNull() | F.col("url").isNotNull() | F.col("requires_authentication").isNotNull()
    name, url = F.trim("name"), F.trim("url")
    known = providers.select("provider_id", F.lit(True).alias("known"))
    codes = providers.select("code", F.lit(True).alias("stored")).distinct()
    bases = currencies.select(F.col("currency_id").alias("base_currency_id"), F.lit(True).alias("base_known"))
    looked_up = changes.join(known, "provider_id", "left").join(codes, "code", "left").join(bases, "base_currency_id", "left")
    wrong = (F.when(~is_true(kind.isin("create", "update")), "unknown_kind")
             .when(~creates & F.col("known").isNull(), "unknown_provider").when(~creates & ~given, "nothing_to_change")
             .when(creates & ~is_true(F.col("code").rlike(T.PROVIDER_CODE) & (F.length("code") <= 10)), "invalid_code")
             .when(creates & F.col("stored").isNotNull(), "code_in_use").when(creates & F.col("base_known").isNull(), "unknown_base")
             .when(~F.coalesce((name != "") & (F.length(name) <= LONGEST_NAME), ~creates), "invalid_name")
             .when(~F.coalesce(url.rlike(T.HTTP_URL), ~creates), "invalid_url")
             .when(secured & ~T.present("api_key_reference"), "missing_key"))
    judged = looked_up.withColumn("wrong", wrong)
    first = judged.filter(creates & F.col("wrong").isNull()).groupBy("code").agg(
        F.min_by("change_id", F.struct(*ORDER)).alias("first_change"))
    later = creates & (F.col("change_id") != F.col("first_change"))
    return judged.join(first, "code", "left").select(
        *ORDER, "kind", "provider_id", "code", name.alias("name"), url.alias("url"), "base_currency_id",
        "requires_authentication", blank_to_null("api_key_reference").alias("api_key_reference"),
        F.coalesce("wrong", F.when(later, "code_in_use")).alias("reason"))


def changed_providers(judged: DataFrame, changes: DataFrame, providers: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The provider table after the accepted requests, each field as the last one that gave it left it."""
    now, accepted = F.lit(as_of).cast("timestamp"), judged.filter("reason IS NULL")
    created = accepted.filter("kind = 'create'").select(
        "name", "code", "url", "base_currency_id", F.coalesce("requires_authentication", F.lit(False)).alias("requires_authentication"),
        "api_key_reference", F.lit(True).alias("is_active"), F.lit(0).alias("consecutive_failures"), now.alias("created"))
    secured = F.col("requires_authentication").isNotNull()
    patch = accepted.filter("kind = 'update'").groupBy("provider_id").agg(
        latest("name", F.col("name").isNotNull()), latest("url", F.col("url").isNotNull()),
        latest("api_key_reference", F.col("api_key_reference").isNotNull() & secured), latest("requires_authentication", secured))
    fields = [c for c in patch.columns if c != "provider_id"]
    patch = patch.select("provider_id", F.lit(True).alias("patched"), *(F.col(c).alias(f"new_{c}") for c in fields))
    kept = providers.join(patch, "provider_id", "left").withColumns(
        {c: F.coalesce(f"new_{c}", c) for c in fields} | {"modified": F.when(F.col("patched"), now).otherwise(F.col("modified"))})
    return kept.select(providers.columns).unionByName(
        with_new_ids(created, "provider_id", providers, changes), allowMissingColumns=True)

"""Batches of account and provider requests against a replay, one request after another."""

import datetime as dt
import random
import re

from fxlake import schemas
from fxlake.functions import text as T
from fxlake.operators import changes as C
from fxlake.plans import changes as plans

START = dt.datetime(2025, 11, 1)


def replay_accounts(changes, users):
    """The account table as sorted rows without the ids of new accounts, and the requests turned down."""
    table = {u[0]: list(u[1:]) for u in users}
    rejected, new = set(), 0
    for change_id, _, kind, user, email, first, last, role in sorted(changes, key=lambda c: (c[1], c[0])):
        email, first, last = ((v or "").strip() for v in (email, first, last))
        email = email.lower()
        admins = sum(u[3] == "Admin" for u in table.values())
        named, own = kind in ("create", "update"), table.get(user) if kind != "create" else None
        bad = kind not in ("create", "update", "role", "delete") or (kind != "create" and own is None)
        bad |= named and not (first and last)
        bad |= named and ((kind == "create" and not email) or bool(email and not re.match(T.EMAIL, email)))
        bad |= bool(named and email and any(u[0].lower() == email for i, u in table.items() if own is None or i != user))
        bad |= kind in ("create", "role") and role not in ("Admin", "Consumer")
        if not bad and own and own[3] == "Admin" and admins == 1:
            bad = kind == "delete" or (kind == "role" and role != "Admin")
        if bad:
            rejected.add(change_id)
        elif kind == "create":
            new += 1
            table[f"new {new}"] = [email, first, last, role]
        elif kind == "update":
            table[user][:3] = [email or own[0], first, last]
        elif kind == "role":
            table[user][3] = role
        else:
            del table[user]
    return sorted(((i if isinstance(i, int) else None), *u) for i, u in table.items() if isinstance(i, int)), sorted(
        tuple(u) for i, u in table.items() if isinstance(i, str)), rejected


def apply_accounts(spark, changes, users):
    c, u = spark.createDataFrame(changes, schemas.ACCOUNT_CHANGE), spark.createDataFrame(users, schemas.APP_ACCOUNT)
    judged = C.judge_accounts(c, u, plans._stage)
    table = [tuple(r) for r in C.changed_accounts(judged, c, u).collect()]
    stored, mentioned = {r[0] for r in users}, {r[3] for r in changes}
    assert len({r[0] for r in table}) == len(table)
    assert not (mentioned - stored) & {r[0] for r in table}
    return (sorted(r for r in table if r[0] in stored), sorted(r[1:] for r in table if r[0] not in stored),
            {r.change_id for r in judged.filter("reason IS NOT NULL").collect()})


def test_accounts_equal_a_replay(spark):
    # Made up: few accounts and addresses and many requests, so that most hinge on others before them.
    draw = random.Random(11)
    users = [(i, f"u{i}@a.b", "Ann", " Bo ", "Admin" if i < 4 else "Consumer") for i in range(8)]
    emails = [f"U{i}@a.b" for i in range(10)] + [" n@x.y ", "bad", "", None]
    changes = [(60 - i, START + dt.timedelta(hours=draw.randrange(30)), draw.choice(["create", "update", "role", "role", "delete", "x"]),
                draw.choice([*range(9), None]), draw.choice(emails), draw.choice(["Eve", " Al ", "Jo", " "]), "Li",
                draw.choice(["Admin", "Consumer", "Consumer", "Owner"])) for i in range(60)]
    assert apply_accounts(spark, changes, users) == replay_accounts(changes, users)


def test_the_last_admin_stays(spark):
    users = [(1, "a@b.c", "A", "B", "Admin"), (2, "b@b.c", "A", "B", "Admin"), (3, "c@b.c", "A", "B", "Consumer")]
    asks = [(1, "role", "Consumer"), (2, "delete", None), (3, "role", "Admin"), (2, "delete", None), (3, "role", "Consumer")]
    changes = [(i, START, kind, user, None, None, None, role) for i, (user, kind, role) in enumerate(asks)]
    assert apply_accounts(spark, changes, users) == (
        [(1, "a@b.c", "A", "B", "Consumer"), (3, "c@b.c", "A", "B", "Admin")], [], {1, 4})


def test_account_job_equals_a_replay(spark, odd, tmp_path):
    from fxlake.sources.tables import Tables
    t = Tables(spark, odd)
    changes, users = ([tuple(r) for r in df.collect()] for df in (t.account_change, t.app_account))
    table = [tuple(r) for r in plans.apply_account_changes(spark, odd, folder=str(tmp_path / "run")).collect()]
    kept, new, rejected = replay_accounts(changes, users)
    stored = {u[0] for u in users}
    assert sorted(r for r in table if r[0] in stored) == kept and sorted(r[1:] for r in table if r[0] not in stored) == new
    turned_down = spark.read.parquet(str(tmp_path / "run" / "rejected")).collect()
    assert {r.change_id for r in turned_down} == rejected and all(r.reason for r in turned_down)


def test_provider_changes(spark):
    now = dt.datetime(2025, 11, 6, 12)
    stored = [(1, "One", "ONE", "https://one.example", 1, False, None, True, START, None, 2, START, None),
              (2, "Two", "TWO", "https://two.example", 1, True, "k", False, None, START, 7, START, START)]

    def ask(change_id, kind, provider=None, code=None, name=None, url=None, base=None, secured=None, key=None):
        return change_id, START + dt.timedelta(minutes=change_id), kind, provider, code, name, url, base, secured, key
    good = "https://new.example/feed"
    changes = [
        ask(1, "update", 1, name=" First "), ask(2, "update", 1, url=good, key="ignored"), ask(3, "update", 1, secured=True, key=" k1 "),
        ask(4, "update", 1, name="x" * 201), ask(5, "update", 1, secured=True), ask(6, "update", 1), ask(7, "update", 9, name="x"),
        ask(8, "update", 1, url="ftp://x.example"), ask(9, "create", None, "NEW", " New ", "gopher://x", 1),
        ask(10, "create", None, "NEW", " New ", good, 1), ask(11, "create", None, "NEW", "Again", good, 1),
        ask(12, "create", None, "ONE", "Taken", good, 1), ask(13, "create", None, "low", "Low", good, 1),
        ask(14, "create", None, "BASE", "Base", good, 5), ask(15, "create", None, "KEY", "Key", good, 1, True),
        ask(16, "create", None, "NONE", None, good, 1), ask(17, "drop", 1, name="x"), ask(18, "create", None, None, "x", good, 1)]
    c, p = spark.createDataFrame(changes, schemas.PROVIDER_CHANGE), spark.createDataFrame(stored, schemas.PROVIDER_DIM)
    judged = plans._stage(C.judge_providers(c, p, spark.createDataFrame([(1, "EUR", START)], schemas.CURRENCY_DIM)))
    reasons = {r.change_id: r.reason for r in judged.collect()}
    assert reasons == {1: None, 2: None, 3: None, 4: "invalid_name", 5: "missing_key", 6: "nothing_to_change", 7: "unknown_provider",
                       8: "invalid_url", 9: "invalid_url", 10: None, 11: "code_in_use", 12: "code_in_use", 13: "invalid_code",
                       14: "unknown_base", 15: "missing_key", 16: "invalid_name", 17: "unknown_kind", 18: "invalid_code"}
    table = sorted(tuple(r) for r in C.changed_providers(judged, c, p, now).collect())
    assert table == [
        (1, "First", "ONE", good, 1, True, "k1", True, START, None, 2, START, now), stored[1],
        (10, "New", "NEW", good, 1, False, None, True, None, None, 0, now, None)]

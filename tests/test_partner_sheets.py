"""Partner sheets and the backfill: small made-up documents with results written out by hand."""

import datetime as dt
import os
from decimal import Decimal

import pytest

from fxlake import schemas
from fxlake.operators import custom
from fxlake.plans import upserts

AS_OF = "2025-11-06 12:00:00"
NOW, THEN, DAY = dt.datetime(2025, 11, 6, 12), dt.datetime(2025, 10, 1), dt.date(2025, 11, 5)


def provider(i, code, active=True, failures=0, base=1):
    return i, code, code, "https://x.example", base, False, None, active, None, None, failures, THEN, None


@pytest.fixture
def tables(spark, tmp_path):
    def write(**rows):
        base = {"currency_dim": [(1, "EUR", THEN), (2, "USD", THEN)],
                "provider_dim": [provider(1, "ONE"), provider(2, "TWO"), provider(3, "OFF", False), provider(4, "BAD", failures=5)],
                "rate_fact": [(1, 1, 1, 2, 1, Decimal(1), DAY, THEN, None)], "fetch_log": [(7, 1, THEN, THEN, "Success", 1, 0, None, None, 5)],
                "error_log": [(3, THEN, "Info", "x", "y", None, None, None, None)]}
        for name, content in (base | rows).items():
            spark.createDataFrame(content, schemas.TABLES[name]).write.parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)
    return write


def test_sheets_are_read_or_refused():
    good = "@SHEET 2025-11-05\r\nusd 1 = 1.5\r\n# note\r\n\r\nJPY\t100  =\t2\nGBP 0 = 1\nGBP 1 = n/a\nGBP 1 = 0\nGBP 1 1\n@END 6\r\n"
    assert custom.rate_sheet(good) == (DAY, [("USD", 1, "1.5"), ("JPY", 100, "2")])
    for broken in ("", "@SHEET 2025-11-05\nUSD 1 = 1.5", "@SHEET 05.11.2025\n@END 0", "@SHEET 2025-11-05\nUSD 1 = 1.5\n@END 2"):
        with pytest.raises(ValueError):
            custom.rate_sheet(broken)


def test_partner_sheets_are_loaded_and_logged(spark, tables, tmp_path):
    def sheet(*lines, day="2025-11-05"):
        return "\n".join([f"@SHEET {day}", *lines, f"@END {len(lines)}"]) + "\n"

    def raising(payload):
        raise RuntimeError("not today")
    docs = [(10, "ONE", NOW, sheet("USD 1 = 1.5", "USD 1 = 9", "CHF 1 = 2", "EUR 1 = 1")), (11, "ONE", THEN, sheet("USD 1 = 7", "NOK 1 = 3")),
            (12, "ONE", NOW, sheet("USD 1 = 1")[:-3]), (13, "ONE", NOW, sheet("USDX 1 = 1")), (14, "TWO", NOW, sheet("USD 1 = 4")),
            (15, "OFF", NOW, sheet("USD 1 = 4")), (16, "BAD", NOW, sheet("USD 1 = 4")), (17, "ONE", NOW, sheet("USD 1 = 5", day="2025-01-01")),
            (18, "NEW", NOW, sheet("USD 1 = 4"))]
    root, folder = tables(partner_doc=docs), str(tmp_path / "run")
    table = upserts.ingest_partner_sheets(spark, root, {"*": custom.rate_sheet, "TWO": raising}, AS_OF, folder)
    assert {(r.provider_code, r.target_code, float(r.rate), r.created, r.modified) for r in table.collect()} == {
        ("ONE", "USD", 1.5, THEN, NOW), ("ONE", "CHF", 2.0, NOW, None), ("ONE", "NOK", 3.0, NOW, None)}
    log = {r.doc_id: (r.status, r.rates_imported) for r in spark.read.parquet(os.path.join(folder, "fetch_log_added")).collect()}
    assert {d: s for d, (s, _) in log.items()} == {10: "Success", 11: "Success", 12: "Failed", 13: "Failed", 14: "Failed", 17: "Success"}
    errors = {r.ref_id: r.message for r in spark.read.parquet(os.path.join(folder, "error_log_added")).collect()}
    assert set(errors) == {12, 13, 14} and "not today" in errors[14]


def test_backfill_outcomes_and_log(spark, tables, tmp_path):
    def envelope(day, **rates):
        cubes = "".join(f'<Cube currency="{c}" rate="{r}"/>' for c, r in rates.items())
        return f'<gesmes:Envelope xmlns:gesmes="g" xmlns="e"><Cube><Cube time="{day}">{cubes}</Cube></Cube></gesmes:Envelope>'
    docs = [(1, "ONE", NOW, envelope("2025-11-05", USD="1.5", CHF="2")), (2, "ONE", NOW, envelope("2025-11-05", USD="9")),
            (3, "ONE", NOW, envelope("2025-11-09", USD="9", ABCD="1")), (4, "TWO", NOW, "<broken"), (5, "TWO", NOW, ""),
            (6, "OFF", NOW, envelope("2025-11-05", USD="1"))]
    root, folder = tables(feed_doc=docs), str(tmp_path / "run")
    outcomes = {r.provider_code: tuple(r)[1:] for r in upserts.ingest_history_feeds(spark, root, AS_OF, folder).collect()}
    assert outcomes == {"ONE": ("PartialSuccess", 2, 1, 1, 1, "Date 2025-11-09: CurrencyCode,ValidDate"), "TWO": ("Failed", 0, 0, 0, 0, None)}
    log = {r.provider_id: r for r in spark.read.parquet(os.path.join(folder, "backfill_log_added")).collect()}
    assert (log[1].status, log[1].rates_imported, log[1].rates_updated, log[1].error_message) == (
        "PartialSuccess", 1, 1, "Date 2025-11-09: CurrencyCode,ValidDate")
    assert log[2].error_message and log[2].rates_imported == 0 and len({7, log[1].fetch_id, log[2].fetch_id}) == 3


def test_health_counts_fetches_without_completion_at_their_start(spark):
    from fxlake.operators import health
    hour = [dt.datetime(2025, 11, 1, h) for h in range(6)]
    log = [(1, 1, hour[0], hour[1], "Failed"), (2, 1, hour[2], None, "Success"), (3, 1, hour[3], hour[5], "Failed"), (4, 1, hour[4], None, "Failed"),
           (5, 1, hour[5], None, "Running")]
    rebuilt = health.rebuild_provider_health(
        spark.createDataFrame(log, "fetch_id long, provider_id long, fetch_started timestamp, fetch_completed timestamp, status string"),
        spark.createDataFrame([(1,), (2,)], "provider_id long"))
    assert sorted(tuple(r) for r in rebuilt.collect()) == [(1, 2, 2, hour[2], hour[5], False), (2, 0, 0, None, None, False)]


def test_only_a_known_failure_lets_a_provider_recover(spark):
    from fxlake.functions import providers
    rows = [(5, None), (5, NOW - dt.timedelta(hours=1)), (5, NOW), (4, THEN)]
    df = spark.createDataFrame(rows, "consecutive_failures int, last_failed_fetch timestamp")
    assert [r[0] for r in df.select(providers.may_recover(NOW)).collect()] == [False, True, False, False]

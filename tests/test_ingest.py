"""Till-upload ingest: validation rules, copies, and restarts of the batch ledger."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from collections import Counter

import pytest

from tests.compare import spark_rows
from tillroll import jobs
from tillroll.plans import ingest
from tillroll.sources.tables import PURCHASE_UPLOADS_SCHEMA, load_tables
from tillroll.streaming.ingest import start_ingest_stream
from tillroll.streaming.running import table_stream

T0 = dt.datetime(2022, 3, 1, 9, 0, 0)
LATER = dt.datetime(2022, 3, 1, 15, 0, 0)

# Made-up till lines covering each kind of dirt the tills produce.
LINES = [
    (1, 1, T0, "C0000000007", "2022-02-28", "12", None),
    (1, 2, T0, "  C0000000007\t", "\t2022-02-28 ", " 0012 ", None),
    (1, 3, T0, "c0000000008", "28/02/2022", "12", "order_date"),
    (1, 4, T0, "C0000000009", "2022/02/28", "12", "order_date"),
    (1, 5, T0, "C0000000009", "2022-02-30", "12", "order_date"),
    (1, 6, T0, "C0000000009", "2022-13-01", "12", "order_date"),
    (1, 7, T0, "", "2022-02-28", "12", "customer_id"),
    (1, 8, T0, " \t ", "2022-02-28", "12", "customer_id"),
    (1, 9, T0, None, None, None, "customer_id"),
    (1, 10, T0, "C0000000010", None, "12", "order_date"),
    (1, 11, T0, "C0000000010", "2022-02-28", "#N/A", "product_id"),
    (1, 12, T0, "C0000000010", "2022-02-28", "x12", "product_id"),
    (1, 13, T0, "C0000000010", "2022-02-28", "12.0", "product_id"),
    (1, 14, T0, "C0000000010", "2022-02-28", "", "product_id"),
    (1, 15, T0, "C0000000010", "2022-02-28", "1234567890123456789", "product_id"),
    (1, 16, T0, "C0000000010", "2022-02-28", "123456789012345678", None),
    (1, 17, T0, "Ünïcode 고객", "2024-02-29", "99999999", None),
    (1, 18, T0, "C0000000010", "2023-02-29", "5", "order_date"),
    (1, 19, T0, "C0000000010", "2022-2-28", "5", "order_date"),
    (2, 1, T0, "C0000000011", "2022-03-01", "3", None),
    (2, 2, T0, "C0000000011", "2022-03-01", "3", None),
]


def upload_rows(lines, received=None):
    return [(u, n, received or t, c, d, p) for u, n, t, c, d, p, _ in lines]


@pytest.fixture()
def uploads(spark):
    rows = upload_rows(LINES)
    rows += upload_rows(LINES[:2])  # loaded twice at once
    rows += upload_rows(LINES[19:], LATER)  # re-sent hours later
    return spark.createDataFrame(rows, PURCHASE_UPLOADS_SCHEMA)


def test_validation_reasons(uploads):
    quarantine = {(r.upload_id, r.line_no): r.reason for r in ingest.purchase_quarantine(uploads).collect()}
    expected = {(u, n): reason for u, n, _, _, _, _, reason in LINES if reason}
    assert quarantine == expected


def test_accepted_lines_are_typed_and_stripped(uploads):
    accepted = {(r.upload_id, r.line_no): r for r in ingest.purchase_ingest(uploads).collect()}
    assert set(accepted) == {(u, n) for u, n, _, _, _, _, reason in LINES if not reason}
    padded = accepted[(1, 2)]
    assert (padded.customer_id, padded.order_date, padded.product_id) == ("C0000000007", dt.date(2022, 2, 28), 12)
    assert accepted[(1, 17)].customer_id == "Ünïcode 고객"
    assert accepted[(1, 16)].product_id == 123456789012345678
    assert accepted[(2, 1)].received_at == T0


def test_quarantine_keeps_raw_values(uploads):
    row = next(r for r in ingest.purchase_quarantine(uploads).collect() if (r.upload_id, r.line_no) == (1, 8))
    assert row.customer_id == " \t "


def test_restart_and_late_copies_add_nothing(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="ingest-test-"), "tables")
    first = spark.createDataFrame(upload_rows(LINES[:10]), PURCHASE_UPLOADS_SCHEMA)
    second = spark.createDataFrame(upload_rows(LINES[5:]) + upload_rows(LINES[:3], LATER), PURCHASE_UPLOADS_SCHEMA)
    ingest.ingest_batch(spark, first, root, "till", 0)
    ingest.ingest_batch(spark, first, root, "till", 0)
    # A failed attempt of batch 1 leaves files without a commit row.
    spark.createDataFrame(upload_rows(LINES[:1]), PURCHASE_UPLOADS_SCHEMA).select(
        "upload_id", "line_no", "received_at", "customer_id"
    ).write.parquet(os.path.join(root, "lines", "source=till", "batch=1", "attempt=afailed"))
    ingest.ingest_batch(spark, second, root, "till", 1)
    accepted, quarantine = ingest.ingest_result(spark, root)
    all_lines = spark.createDataFrame(upload_rows(LINES), PURCHASE_UPLOADS_SCHEMA)

    def keys(df):
        return Counter((r.upload_id, r.line_no, r.received_at) for r in df.collect())

    assert keys(accepted) == keys(ingest.purchase_ingest(all_lines))
    assert keys(quarantine) == keys(ingest.purchase_quarantine(all_lines))
    purchases = ingest.ingested_purchases(spark, root)
    assert purchases.columns == ["customer_id", "order_date", "product_id", "received_at"]
    assert purchases.count() == accepted.count()


def test_calls_and_streams_on_one_root_keep_every_line_once(spark):
    folder = tempfile.mkdtemp(prefix="ingest-test-")
    root, inbox = os.path.join(folder, "tables"), os.path.join(folder, "inbox")
    ingest.ingest_uploads(spark, spark.createDataFrame(upload_rows(LINES[:5]), PURCHASE_UPLOADS_SCHEMA), root)
    rest = spark.createDataFrame(upload_rows(LINES[3:]), PURCHASE_UPLOADS_SCHEMA)
    rest.repartition(4).write.parquet(inbox)
    for checkpoint in ("first", "second"):
        query = start_ingest_stream(table_stream(spark, inbox, "purchase_uploads"), root, os.path.join(folder, checkpoint))
        query.awaitTermination()
    got = [(r.upload_id, r.line_no) for table in ingest.ingest_result(spark, root) for r in table.collect()]
    assert Counter(got) == Counter((u, n) for u, n, *_ in LINES)


@pytest.mark.parametrize("ending", ["\n", "\r\n", "\u0085", "\u2028"])
def test_line_breaks_after_a_value_are_rejected(spark, ending):
    """The uploads are made up for the test."""
    rows = [(1, 1, T0, "C1", "2022-01-01", "12" + ending), (1, 2, T0, "C1", "2022-01-01" + ending, "12")]
    uploads = spark.createDataFrame(rows, PURCHASE_UPLOADS_SCHEMA)
    assert ingest.purchase_ingest(uploads).count() == 0
    reasons = {r.line_no: r.reason for r in ingest.purchase_quarantine(uploads).collect()}
    assert reasons == {1: "product_id", 2: "order_date"}


def test_jobs_equal_the_plain_functions(spark, small_dir):
    uploads = load_tables(spark, small_dir).purchase_uploads
    for job, plain in ((jobs.purchase_ingest, ingest.purchase_ingest), (jobs.purchase_quarantine, ingest.purchase_quarantine)):
        got, want = job(spark, small_dir), plain(uploads)
        assert got.columns == want.columns
        assert Counter(spark_rows(got)) == Counter(spark_rows(want))

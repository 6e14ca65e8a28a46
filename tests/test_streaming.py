"""Streaming jobs: deliveries arrive over time, the stream stops and restarts, totals stay exact."""

from __future__ import annotations

import os
import tempfile
from collections import Counter
from decimal import Decimal
from datetime import date, datetime, timedelta

from pyspark.sql import functions as F

from tests.compare import spark_rows
from tillroll.plans import customers, ingest, points, products
from tillroll.sources.tables import SCHEMAS, load_tables
from tillroll.streaming import bursts, ledger, running
from tillroll.streaming.ingest import start_ingest_stream


def deliver(table, folder, parts=3):
    """Append ``table`` to ``folder`` in ``parts`` received_at ranges, yielding after each."""
    micros = F.unix_micros("received_at")
    lo, hi = table.agg(F.min(micros), F.max(micros)).first()
    step = (hi - lo) // parts + 1
    for i in range(parts):
        chunk = table.where((micros >= lo + i * step) & (micros < lo + (i + 1) * step))
        chunk.repartitionByRange(1, "received_at").sortWithinPartitions("received_at").write.mode("append").parquet(folder)
        yield i


def run_restarting(spark, table, start):
    folder = tempfile.mkdtemp(prefix="stream-test-")
    inbox = os.path.join(folder, "inbox")
    for _ in deliver(table, inbox):
        query = start(inbox, folder)
        query.awaitTermination()
        query.stop()
    return folder


def test_customer_spend_stream_equals_batch(spark, small_dir):
    t = load_tables(spark, small_dir)

    def start(inbox, folder):
        stream = running.table_stream(spark, inbox, "purchases")
        return running.start_running_table(
            running.customer_spend_stream(stream, t.menu), os.path.join(folder, "result"), os.path.join(folder, "ckpt")
        )

    folder = run_restarting(spark, t.purchases, start)
    result = running.current_table(spark, os.path.join(folder, "result"), ["customer_id"], ["total_amount_spent"])
    assert Counter(spark_rows(result)) == Counter(spark_rows(customers.customer_spend(t.purchases, t.menu)))


def test_daily_sales_stream_equals_batch(spark, small_dir):
    t = load_tables(spark, small_dir)

    def start(inbox, folder):
        stream = running.table_stream(spark, inbox, "purchases")
        return running.start_running_table(
            running.daily_units_stream(stream),
            os.path.join(folder, "result"),
            os.path.join(folder, "ckpt"),
            finish=running.daily_revenue(t.menu),
        )

    folder = run_restarting(spark, t.purchases, start)
    result = running.current_table(
        spark, os.path.join(folder, "result"), ["order_date", "product_id"], ["units", "revenue"]
    )
    assert Counter(spark_rows(result)) == Counter(spark_rows(products.daily_product_sales(t.purchases, t.menu)))


def test_ingest_stream_equals_one_shot_ingest(spark, small_dir):
    t = load_tables(spark, small_dir)
    root = {}

    def start(inbox, folder):
        root["tables"] = os.path.join(folder, "tables")
        stream = running.table_stream(spark, inbox, "purchase_uploads")
        return start_ingest_stream(stream, root["tables"], os.path.join(folder, "ckpt"))

    run_restarting(spark, t.purchase_uploads, start)
    accepted, quarantine = ingest.ingest_result(spark, root["tables"])
    assert Counter(spark_rows(accepted)) == Counter(spark_rows(ingest.purchase_ingest(t.purchase_uploads)))
    assert Counter(spark_rows(quarantine)) == Counter(spark_rows(ingest.purchase_quarantine(t.purchase_uploads)))


def test_compacted_result_table_reads_the_same(spark, small_dir):
    t = load_tables(spark, small_dir)
    folder = tempfile.mkdtemp(prefix="stream-test-")
    inbox, result = os.path.join(folder, "inbox"), os.path.join(folder, "result")
    keys, values = ["customer_id"], ["total_points"]
    for i, _ in enumerate(deliver(t.purchases, inbox)):
        stream = running.table_stream(spark, inbox, "purchases")
        query = running.start_running_table(
            running.loyalty_points_stream(stream, t.menu), result, os.path.join(folder, "ckpt")
        )
        query.awaitTermination()
        query.stop()
        before = Counter(spark_rows(running.current_table(spark, result, keys, values)))
        if i < 2:
            running.compact_running_table(spark, result, keys, values)
            assert Counter(spark_rows(running.current_table(spark, result, keys, values))) == before
    assert running.latest_snapshot(spark, result) is not None
    assert before == Counter(spark_rows(points.loyalty_points(t.purchases, t.menu)))


def test_welcome_stream_with_a_large_members_table_equals_batch(spark, small_dir):
    """Above the broadcast limit members are joined as a bucketed table, without a per-batch shuffle of it."""
    t = load_tables(spark, small_dir)
    spark.conf.set("tillroll.maxBroadcastRows", "0")
    try:

        def start(inbox, folder):
            stream = running.table_stream(spark, inbox, "purchases")
            return running.start_running_table(
                running.welcome_window_points_stream(stream, t.members, t.menu),
                os.path.join(folder, "result"),
                os.path.join(folder, "ckpt"),
            )

        folder = run_restarting(spark, t.purchases, start)
    finally:
        spark.conf.unset("tillroll.maxBroadcastRows")
    result = running.current_table(spark, os.path.join(folder, "result"), ["customer_id"], ["points"])
    assert Counter(spark_rows(result)) == Counter(spark_rows(points.welcome_window_points(t.purchases, t.members, t.menu)))


def test_stream_compacts_itself_every_few_batches(spark, small_dir):
    t = load_tables(spark, small_dir)
    keys, values = ["customer_id"], ["total_amount_spent"]

    def start(inbox, folder):
        stream = running.table_stream(spark, inbox, "purchases")
        return running.start_running_table(
            running.customer_spend_stream(stream, t.menu),
            os.path.join(folder, "result"),
            os.path.join(folder, "ckpt"),
            compact_every=2,
            keys=keys,
            values=values,
        )

    folder = run_restarting(spark, t.purchases, start)
    result = os.path.join(folder, "result")
    assert running.latest_snapshot(spark, result) is not None
    got = Counter(spark_rows(running.current_table(spark, result, keys, values)))
    assert got == Counter(spark_rows(customers.customer_spend(t.purchases, t.menu)))


def test_a_new_checkpoint_starts_the_totals_anew(spark):
    """One customer buys for 4 and for 3; the second stream reads both purchases in one batch."""
    folder = tempfile.mkdtemp(prefix="stream-test-")
    inbox, result = os.path.join(folder, "inbox"), os.path.join(folder, "result")
    menu = spark.createDataFrame([(1, "tea", Decimal("4.00")), (2, "bun", Decimal("3.00"))], SCHEMAS["menu"])

    def run(checkpoint):
        spend = running.customer_spend_stream(running.table_stream(spark, inbox, "purchases"), menu)
        running.start_running_table(spend, result, os.path.join(folder, checkpoint)).awaitTermination()
        return running.current_table(spark, result, ["customer_id"], ["total_amount_spent"]).collect()

    for product, total in ((1, 4), (2, 7)):
        row = [("C1", date(2022, 1, product), product, datetime(2022, 1, product))]
        spark.createDataFrame(row, SCHEMAS["purchases"]).write.mode("append").parquet(inbox)
        assert run("first") == [("C1", total)]
    assert run("second") == [("C1", 7)]


def test_points_ledger_stream_equals_batch_also_after_new_checkpoints_and_failures(spark, small_dir):
    t = load_tables(spark, small_dir)

    def start(inbox, folder, checkpoint="ckpt"):
        stream = running.table_stream(spark, inbox, "purchases")
        paths = os.path.join(folder, "ledger"), os.path.join(folder, checkpoint)
        return ledger.start_points_ledger(stream, t.members, t.menu, *paths)

    folder = run_restarting(spark, t.purchases, start)
    path = os.path.join(folder, "ledger")
    want = Counter(spark_rows(points.member_points_ledger(t.purchases, t.members, t.menu)))
    assert want == Counter(spark_rows(ledger.current_ledger(spark, path)))
    # An attempt that failed before its commit row.
    first = ledger.current_ledger(spark, path).limit(5)
    first.write.parquet(os.path.join(path, "batch=0", "attempt=a0failed"))
    assert want == Counter(spark_rows(ledger.current_ledger(spark, path)))
    start(os.path.join(folder, "inbox"), folder, "another").awaitTermination()
    assert want == Counter(spark_rows(ledger.current_ledger(spark, path)))


def test_burst_alerts_keep_and_compare_many_accounts_together(spark):
    """Made-up accounts: every third buys 8 times within an hour, half before a restart and half after it."""
    start, folder = datetime(2022, 3, 1, 12), tempfile.mkdtemp(prefix="stream-test-")
    inbox, result = os.path.join(folder, "inbox"), os.path.join(folder, "result")
    for half in (0, 1):
        times = {i: [start + timedelta(minutes=20 * half, seconds=i + 60 * n) for n in range(1 if i % 3 else 4)] for i in range(300)}
        rows = [(f"C{i}", t.date(), 1, t) for i, of_account in times.items() for t in of_account]
        spark.createDataFrame(rows, SCHEMAS["purchases"]).write.mode("append").parquet(inbox)
        alerts = bursts.till_bursts(running.table_stream(spark, inbox, "purchases"), groups=4)
        query = running.start_running_table(alerts, result, os.path.join(folder, "ckpt"))
        query.awaitTermination()
        assert max(p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress) <= 4
    found = running.current_table(spark, result, bursts.ALERT_KEYS, bursts.ALERT_VALUES)
    wanted = {(f"C{i}", start + timedelta(minutes=23, seconds=i), 8) for i in range(0, 300, 3)}
    assert sorted(map(tuple, found.drop("day").collect())) == sorted(wanted)

"""The nightly run: apply all waiting feeds, then renew the customer scorecard."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans.catalog import MEMBERS_UPSERT_SQL, MENU_UPSERT_SQL, upsert_members, upsert_menu
from tillroll.plans.ingest import PURCHASE_COLUMNS, PURCHASE_INGEST_SQL, ingest_uploads, ingested_purchases
from tillroll.plans.scorecard import CUSTOMER_SCORECARD_SQL, build_scorecard, write_scorecard
from tillroll.sources.tables import Tables
from tillroll.sources.versioned import current_version, write_version


def refresh(spark: SparkSession, tables: Tables, root: str) -> DataFrame:
    """Apply the feeds of ``tables`` to the tables kept under ``root``; returns the renewed scorecard.

    ``root/menu`` and ``root/members`` are versioned tables that start as
    those of ``tables``.  Till uploads are ingested under ``root/ingest``,
    rejected lines into its quarantine; the purchase log is the given one plus
    the purchases added there, so it is never written again as a whole.  The
    scorecard goes to a new folder under ``root/scorecard``.  Feeds that were
    applied before change nothing.
    """
    menu, members, uploads = (os.path.join(root, name) for name in ("menu", "members", "ingest"))
    for path, start in ((menu, tables.menu), (members, tables.members)):
        if current_version(spark, path) is None:
            write_version(spark, start, path)
    ingest_uploads(spark, tables.purchase_uploads, uploads)
    log = tables.purchases.select(*PURCHASE_COLUMNS).unionByName(ingested_purchases(spark, uploads))
    card = build_scorecard(
        log, upsert_menu(spark, menu, tables.menu_updates), upsert_members(spark, members, tables.enrolments)
    )
    path = os.path.join(root, "scorecard", f"run={uuid.uuid4().hex}")
    write_scorecard(card, path)
    return spark.read.parquet(path)


NIGHTLY_REFRESH_SQL = f"""
WITH new_purchases AS (
  SELECT customer_id, order_date, product_id FROM purchases
  UNION ALL SELECT customer_id, order_date, product_id FROM ({PURCHASE_INGEST_SQL})
), new_menu AS ({MENU_UPSERT_SQL}), new_members AS ({MEMBERS_UPSERT_SQL})
SELECT * FROM ({
    CUSTOMER_SCORECARD_SQL.replace("purchases p", "new_purchases p")
    .replace("FROM purchases", "FROM new_purchases")
    .replace("JOIN menu", "JOIN new_menu")
    .replace("JOIN members", "JOIN new_members")
})
"""

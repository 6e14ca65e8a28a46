"""Ingest raw till upload lines into typed purchases, with a quarantine.

A line is identified by ``(upload_id, line_no)``.  Uploads can arrive again
(re-sent hours later, or loaded twice at once); all copies are one line,
taken with its earliest ``received_at``.  Fields are stripped of spaces and
tabs, then checked in order: customer id present, purchase day exactly
``yyyy-MM-dd`` naming a real date, product id of 1 to 18 digits.  Lines that
pass become purchases; the others go to the quarantine with the first check
they failed.

:func:`ingest_batch` appends one batch to two tables under a root folder:
``lines``, every line with its typed fields or the reason it is quarantined,
and ``purchases``, the accepted ones as the purchase log has them.  Both are
partitioned by source, batch number and attempt, with a commit row per
attempt.  A source is one stream (known by its checkpoint) or one call, so
equal batch numbers of different sources never meet.  Readers see one
committed attempt per batch, and lines already recorded by another batch are
skipped, so a restart neither loses nor repeats a line
and a late copy of an ingested line adds nothing.  Nothing is overwritten
or removed.
"""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.cleaning import is_iso_date, is_product_code, parse_iso_date, strip_blanks
from tillroll.operators.joins import dimension_join
from tillroll.sources.tables import PURCHASE_UPLOADS_SCHEMA, PURCHASES_SCHEMA

LINE_KEY = ["upload_id", "line_no"]
RAW_FIELDS = ["customer_id", "order_date", "product_id"]
SOURCE = "source"
BATCH = "batch"

QUARANTINE_COLUMNS = ["upload_id", "line_no", "received_at", "customer_id", "order_date", "product_id", "reason"]
PURCHASE_COLUMNS = ["customer_id", "order_date", "product_id", "received_at"]


def distinct_lines(uploads: DataFrame) -> DataFrame:
    """One row per line: its earliest copy (ties between copies broken by content)."""
    earliest = F.min(F.struct("received_at", *RAW_FIELDS)).alias("copy")
    return uploads.groupBy(*LINE_KEY).agg(earliest).select(*LINE_KEY, "copy.*")


def check_lines(lines: DataFrame) -> DataFrame:
    """Add the stripped, typed fields and ``reason``, the first failed check (null when valid)."""
    customer = strip_blanks("customer_id")
    day = strip_blanks("order_date")
    product = strip_blanks("product_id")
    reason = (
        F.when(customer.isNull() | (customer == F.lit("")), F.lit("customer_id"))
        .when(~is_iso_date(day), F.lit("order_date"))
        .when(~is_product_code(product), F.lit("product_id"))
    )
    return lines.select(
        "*",
        customer.alias("clean_customer_id"),
        parse_iso_date(day).alias("clean_order_date"),
        F.when(is_product_code(product), product.try_cast("bigint")).alias("clean_product_id"),
        reason.alias("reason"),
    )


def accepted_lines(checked: DataFrame) -> DataFrame:
    """Valid lines as typed purchases with their line key."""
    return checked.where(F.col("reason").isNull()).select(
        *LINE_KEY,
        "received_at",
        F.col("clean_customer_id").alias("customer_id"),
        F.col("clean_order_date").alias("order_date"),
        F.col("clean_product_id").alias("product_id"),
    )


def quarantined_lines(checked: DataFrame) -> DataFrame:
    """Rejected lines exactly as received, with the reason."""
    return checked.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def purchase_ingest(uploads: DataFrame) -> DataFrame:
    """Typed purchases from raw upload lines (all lines of ``uploads`` as one batch)."""
    return accepted_lines(check_lines(distinct_lines(uploads)))


def purchase_quarantine(uploads: DataFrame) -> DataFrame:
    """Rejected upload lines with the first reason each failed."""
    return quarantined_lines(check_lines(distinct_lines(uploads)))


_CLEAN_LINES_SQL = """
WITH ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY upload_id, line_no ORDER BY received_at,
    customer_id NULLS FIRST, order_date NULLS FIRST, product_id NULLS FIRST) AS rn
  FROM purchase_uploads
), lines AS (
  SELECT upload_id, line_no, received_at, customer_id, order_date, product_id,
    trim(customer_id, ' ' || chr(9)) AS c, trim(order_date, ' ' || chr(9)) AS d, trim(product_id, ' ' || chr(9)) AS p
  FROM ranked WHERE rn = 1
), checked AS (
  SELECT *, CASE
    WHEN c IS NULL OR c = '' THEN 'customer_id'
    WHEN d IS NULL OR NOT regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}') OR TRY_CAST(d AS DATE) IS NULL THEN 'order_date'
    WHEN p IS NULL OR NOT regexp_full_match(p, '[0-9]{1,18}') THEN 'product_id'
  END AS reason
  FROM lines
)
"""

PURCHASE_INGEST_SQL = (
    _CLEAN_LINES_SQL
    + """SELECT upload_id, line_no, timezone('UTC', received_at) AS received_at, c AS customer_id,
  CAST(d AS DATE) AS order_date,
  CAST(p AS BIGINT) AS product_id
FROM checked WHERE reason IS NULL
"""
)

PURCHASE_QUARANTINE_SQL = (
    _CLEAN_LINES_SQL
    + """SELECT upload_id, line_no, timezone('UTC', received_at) AS received_at, customer_id, order_date,
  product_id, reason
FROM checked WHERE reason IS NOT NULL
"""
)


ATTEMPT = "attempt"
_PARTITION_FIELDS = [T.StructField(SOURCE, T.StringType()), T.StructField(BATCH, T.LongType()), T.StructField(ATTEMPT, T.StringType())]

LINES_SCHEMA = T.StructType(
    [
        *PURCHASE_UPLOADS_SCHEMA.fields,
        T.StructField("clean_customer_id", T.StringType()),
        T.StructField("clean_order_date", T.DateType()),
        T.StructField("clean_product_id", T.LongType()),
        T.StructField("reason", T.StringType()),
        *_PARTITION_FIELDS,
    ]
)

PURCHASES_OUT_SCHEMA = T.StructType([*PURCHASES_SCHEMA.fields, *_PARTITION_FIELDS])

COMMITS_SCHEMA = T.StructType([T.StructField("lines", T.LongType()), *_PARTITION_FIELDS])


def _read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def committed_batches(spark: SparkSession, root: str) -> DataFrame:
    """One committed attempt per batch of a source: ``source, batch, attempt, lines``.

    Every attempt of a batch writes the same rows, so any committed attempt
    stands for the batch; the smallest attempt id is taken.
    """
    commits = _read_or_empty(spark, os.path.join(root, "commits"), COMMITS_SCHEMA)
    return commits.groupBy(SOURCE, BATCH).agg(F.min_by(F.struct(ATTEMPT, "lines"), F.col(ATTEMPT)).alias("c")).select(
        SOURCE, BATCH, "c.*"
    )


def _committed(spark: SparkSession, root: str, name: str, schema: T.StructType) -> DataFrame:
    """Table ``name`` under ``root`` without the files of attempts that failed part-way."""
    done = committed_batches(spark, root).select(SOURCE, BATCH, ATTEMPT)
    return _read_or_empty(spark, os.path.join(root, name), schema).join(done, [SOURCE, BATCH, ATTEMPT], "left_semi")


def _attempt_path(root: str, name: str, source: str, batch: int, attempt: str) -> str:
    return os.path.join(root, name, f"{SOURCE}={source}", f"{BATCH}={batch}", f"{ATTEMPT}={attempt}")


def ingest_batch(spark: SparkSession, uploads: DataFrame, root: str, source: str, batch: int) -> None:
    """Append one batch of raw upload lines to the tables under ``root``.

    A batch that its source has committed before is done and adds nothing.
    Lines already recorded (accepted or quarantined) are skipped; of the
    recorded lines only those of the batch's own uploads are compared, and
    Parquet statistics skip files outside their range of ids.  The checked
    lines are written once, and the purchases are taken from there.  Every
    attempt writes new folders and its commit row last; readers see one
    committed attempt per batch, so running a batch again after a failure
    neither loses nor repeats a line.
    """
    own = (F.col(SOURCE) == source) & (F.col(BATCH) == batch)
    if not committed_batches(spark, root).where(own).isEmpty():
        return
    attempt = "a" + uuid.uuid4().hex
    fresh = distinct_lines(uploads)
    low, high = uploads.agg(F.min("upload_id"), F.max("upload_id")).first()
    if low is not None:
        recorded = _committed(spark, root, "lines", LINES_SCHEMA).where(F.col("upload_id").between(low, high))
        ids = uploads.select("upload_id").distinct()
        seen = dimension_join(recorded.select(*LINE_KEY), ids, "upload_id", "left_semi")
        fresh = fresh.join(seen, LINE_KEY, "left_anti")
    lines_path = _attempt_path(root, "lines", source, batch, attempt)
    check_lines(fresh).write.parquet(lines_path)
    lines = spark.read.schema(LINES_SCHEMA).parquet(lines_path)
    purchases = accepted_lines(lines).select(*PURCHASE_COLUMNS)
    purchases.write.parquet(_attempt_path(root, "purchases", source, batch, attempt))
    commit = spark.createDataFrame([(lines.count(),)], "lines long")
    commit.write.parquet(_attempt_path(root, "commits", source, batch, attempt))


def ingest_uploads(spark: SparkSession, uploads: DataFrame, root: str) -> str:
    """Ingest ``uploads`` as one batch of a source of its own under ``root``; returns the source's id."""
    source = uuid.uuid4().hex
    ingest_batch(spark, uploads, root, source, 0)
    return source


def ingested_purchases(spark: SparkSession, root: str) -> DataFrame:
    """The committed purchases under ``root`` with the purchase-log columns, for the analyses."""
    return _committed(spark, root, "purchases", PURCHASES_OUT_SCHEMA).select(*PURCHASE_COLUMNS)


def ingest_result(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """The accepted lines and the quarantine under ``root``, without batch numbers."""
    lines = _committed(spark, root, "lines", LINES_SCHEMA)
    return accepted_lines(lines), quarantined_lines(lines)

"""Input tables: declared schemas and Parquet readers.

Every table is read with a declared schema, so types never depend on the
files at hand.  A column that a file lacks reads as null.

``purchases`` is the fact table: one row is one unit of one product bought.
It is a bag: identical rows are separate purchases and must never be
deduplicated.  ``menu`` and ``members`` are dimensions keyed by
``product_id`` and ``customer_id``.  ``enrolments``, ``menu_updates`` and
``purchase_uploads`` are the raw feeds those tables are kept from.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PURCHASES_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

MENU_SCHEMA = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("price", T.DecimalType(10, 2)),
    ]
)

MEMBERS_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("join_date", T.DateType()),
    ]
)

ENROLMENTS_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("join_date", T.DateType()),
        T.StructField("recorded_at", T.TimestampType()),
    ]
)

MENU_UPDATES_SCHEMA = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("price", T.DecimalType(10, 2)),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

PURCHASE_UPLOADS_SCHEMA = T.StructType(
    [
        T.StructField("upload_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("order_date", T.StringType()),
        T.StructField("product_id", T.StringType()),
    ]
)

SCHEMAS = {
    "purchases": PURCHASES_SCHEMA,
    "menu": MENU_SCHEMA,
    "members": MEMBERS_SCHEMA,
    "enrolments": ENROLMENTS_SCHEMA,
    "menu_updates": MENU_UPDATES_SCHEMA,
    "purchase_uploads": PURCHASE_UPLOADS_SCHEMA,
}


def table_path(table_dir: str, name: str) -> str:
    """Location of table ``name`` under ``table_dir``: ``<dir>/<name>.parquet``."""
    return os.path.join(table_dir, f"{name}.parquet")


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one of the known tables from a Parquet file or folder at ``path``."""
    return spark.read.schema(SCHEMAS[name]).parquet(path)


@dataclass(frozen=True)
class Tables:
    """The purchase log and its dimensions, bound to one folder of Parquet tables.

    Attributes are lazy DataFrames; nothing is read until an action runs.
    """

    spark: SparkSession
    table_dir: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, table_path(self.table_dir, name), name)

    @property
    def purchases(self) -> DataFrame:
        return self.table("purchases")

    @property
    def menu(self) -> DataFrame:
        return self.table("menu")

    @property
    def members(self) -> DataFrame:
        return self.table("members")

    @property
    def enrolments(self) -> DataFrame:
        return self.table("enrolments")

    @property
    def menu_updates(self) -> DataFrame:
        return self.table("menu_updates")

    @property
    def purchase_uploads(self) -> DataFrame:
        return self.table("purchase_uploads")


def load_tables(spark: SparkSession, table_dir: str) -> Tables:
    """Bind the tables stored as ``<table_dir>/<name>.parquet``."""
    return Tables(spark, table_dir)

"""Merging change feeds into members and menu, in place and idempotently."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from tillroll.plans import catalog
from tillroll.sources.versioned import current_version, write_version
from tillroll.sources.tables import ENROLMENTS_SCHEMA, MEMBERS_SCHEMA, MENU_SCHEMA, MENU_UPDATES_SCHEMA

D = dt.date
TS = dt.datetime


def members_and_events(spark):
    members = spark.createDataFrame(
        [("M1", D(2021, 1, 1)), ("M2", D(2021, 2, 1)), ("M3", None)], MEMBERS_SCHEMA
    )
    events = spark.createDataFrame(
        [
            ("M2", D(2021, 2, 5), TS(2021, 2, 6)),
            ("M2", D(2021, 2, 3), TS(2021, 2, 4)),
            ("N1", D(2022, 5, 1), TS(2022, 5, 1)),
            ("N1", D(2022, 5, 1), TS(2022, 5, 1)),
            ("N2", D(2022, 6, 9), TS(2022, 6, 10)),
            ("N2", D(2022, 6, 8), TS(2022, 6, 10)),
        ],
        ENROLMENTS_SCHEMA,
    )
    return members, events


def test_merge_members(spark):
    members, events = members_and_events(spark)
    merged = dict(catalog.merge_members(members, events).collect())
    assert merged == {
        "M1": D(2021, 1, 1),
        "M2": D(2021, 2, 5),
        "M3": None,
        "N1": D(2022, 5, 1),
        "N2": D(2022, 6, 8),
    }


def test_upsert_members_in_place_is_idempotent(spark):
    members, events = members_and_events(spark)
    path = os.path.join(tempfile.mkdtemp(prefix="members-test-"), "members")
    write_version(spark, members, path)
    once = sorted(catalog.upsert_members(spark, path, events).collect())
    twice = sorted(catalog.upsert_members(spark, path, events).collect())
    assert once == twice
    assert len(once) == 5
    assert current_version(spark, path) == 2


def test_merge_menu(spark):
    menu = spark.createDataFrame(
        [(1, "sushi", Decimal("10.00")), (2, "curry", Decimal("15.00")), (3, "ramen", Decimal("12.00"))], MENU_SCHEMA
    )
    updates = spark.createDataFrame(
        [
            (2, "curry", Decimal("16.00"), TS(2022, 1, 1)),
            (2, "CURRY", None, TS(2022, 2, 1)),
            (3, "ramen b", Decimal("13.00"), TS(2022, 3, 1)),
            (3, "ramen a", Decimal("13.00"), TS(2022, 3, 1)),
            (3, None, Decimal("14.00"), TS(2022, 3, 1)),
            (4, "gyoza", Decimal("6.50"), TS(2022, 4, 1)),
            (4, "gyoza", Decimal("6.50"), TS(2022, 4, 1)),
        ],
        MENU_UPDATES_SCHEMA,
    )
    merged = {r.product_id: (r.product_name, r.price) for r in catalog.merge_menu(menu, updates).collect()}
    assert merged == {
        1: ("sushi", Decimal("10.00")),
        2: ("CURRY", None),
        3: (None, Decimal("14.00")),
        4: ("gyoza", Decimal("6.50")),
    }
    path = os.path.join(tempfile.mkdtemp(prefix="menu-test-"), "menu")
    write_version(spark, menu, path)
    once = sorted(catalog.upsert_menu(spark, path, updates).collect())
    assert once == sorted(catalog.upsert_menu(spark, path, updates).collect())


def test_a_failed_write_does_not_block_the_next(spark):
    members, events = members_and_events(spark)
    path = os.path.join(tempfile.mkdtemp(prefix="members-test-"), "members")
    write_version(spark, members, path)
    broken = members.withColumn("join_date", F.raise_error(F.lit("lost on the way")).cast("date"))
    with pytest.raises(Exception, match="lost on the way"):
        write_version(spark, broken, path)
    assert catalog.upsert_members(spark, path, events).count() == 5
    assert current_version(spark, path) == 1

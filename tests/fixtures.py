"""Small hand-built tables for golden and edge-case tests.

``EXAMPLE_*`` is a three-customer restaurant example (sushi, curry,
ramen; members A and B).  ``edge_*`` adds purchases on days -1, 0, 1, 6, 7
and 8 around joining, a member who never buys (E) and a first purchase of a
product missing from the menu (F).  The example's rows are a widely published exercise; the edge rows are made up
for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tillroll.sources.tables import MEMBERS_SCHEMA, MENU_SCHEMA, PURCHASES_SCHEMA

MENU_ROWS = [(1, "sushi", Decimal("10.00")), (2, "curry", Decimal("15.00")), (3, "ramen", Decimal("12.00"))]

EXAMPLE_MEMBERS = [("A", "2021-01-07"), ("B", "2021-01-09")]

EXAMPLE_SALES = [
    ("A", "2021-01-01", 1),
    ("A", "2021-01-01", 2),
    ("A", "2021-01-07", 2),
    ("A", "2021-01-10", 3),
    ("A", "2021-01-11", 3),
    ("A", "2021-01-11", 3),
    ("B", "2021-01-01", 2),
    ("B", "2021-01-02", 2),
    ("B", "2021-01-04", 1),
    ("B", "2021-01-11", 1),
    ("B", "2021-01-16", 3),
    ("B", "2021-02-01", 3),
    ("C", "2021-01-01", 3),
    ("C", "2021-01-01", 3),
    ("C", "2021-01-07", 3),
]

EDGE_MEMBERS = [("D", "2021-01-10"), ("E", "2021-01-10"), ("F", "2021-01-10")]

EDGE_SALES = [
    ("D", "2021-01-09", 2),
    ("D", "2021-01-10", 1),
    ("D", "2021-01-11", 2),
    ("D", "2021-01-11", 3),
    ("D", "2021-01-11", 3),
    ("D", "2021-01-16", 2),
    ("D", "2021-01-17", 2),
    ("D", "2021-01-18", 2),
    ("D", "2021-01-31", 3),
    ("D", "2021-02-01", 3),
    ("F", "2021-01-01", 99),
    ("F", "2021-01-02", 1),
    ("F", "2021-01-03", 3),
]


def _day(text):
    return None if text is None else dt.date.fromisoformat(text)


def purchases_df(spark, rows):
    stamp = dt.datetime(2021, 3, 1, 12, 0, 0)
    return spark.createDataFrame([(c, _day(d), p, stamp) for c, d, p in rows], PURCHASES_SCHEMA)


def members_df(spark, rows):
    return spark.createDataFrame([(c, _day(d)) for c, d in rows], MEMBERS_SCHEMA)


def menu_df(spark, rows=MENU_ROWS):
    return spark.createDataFrame(rows, MENU_SCHEMA)

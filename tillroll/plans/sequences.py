"""Position of every purchase in its customer's or product's history.

These return one row per purchase.  They use the skew-safe numbering of
:mod:`tillroll.operators.sequence`, which splits the histories of products and
of large accounts into days, so a single account with a large share of the log
is spread over many tasks; a product's very busy days are split further by
customer-id prefix, so even one best-selling product's busiest day is spread
out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillroll.operators.sequence import SortKey, number_rows

# Leading characters of a customer id that split one product's day into
# ordered pieces: account ids are "C" and ten zero-padded digits, so eight
# characters leave pieces of at most 1,000 accounts.
CUSTOMER_PREFIX = 8
# A product's day with more purchases than this is split; others fit a task.
BUSY_DAY = 1_000_000
# An account with more purchases than this is split into days; others fit a task.
BUSY_ACCOUNT = 100_000


def purchase_sequence(purchases: DataFrame) -> DataFrame:
    """Each purchase's position in its customer's history, oldest first.

    Ordered by day then product id, nulls first:
    ``customer_id, order_date, product_id, order_rank``.
    """
    by_product = [SortKey("product_id")]
    return number_rows(
        purchases, "customer_id", SortKey("order_date"), by_product, rank_type="bigint", whole_up_to=BUSY_ACCOUNT
    )


PURCHASE_SEQUENCE_SQL = """
SELECT customer_id, order_date, product_id,
  ROW_NUMBER() OVER (PARTITION BY customer_id
    ORDER BY order_date ASC NULLS FIRST, product_id ASC NULLS FIRST) AS order_rank
FROM purchases
"""


def purchase_sequence_newest_first(purchases: DataFrame) -> DataFrame:
    """Each purchase's position in its customer's history, newest first (null days last)."""
    newest_first = SortKey("order_date", descending=True, nulls_last=True)
    return number_rows(purchases, "customer_id", newest_first, [SortKey("product_id")], whole_up_to=BUSY_ACCOUNT)


PURCHASE_SEQUENCE_NEWEST_FIRST_SQL = """
SELECT customer_id, order_date, product_id,
  CAST(ROW_NUMBER() OVER (PARTITION BY customer_id
    ORDER BY order_date DESC NULLS LAST, product_id ASC NULLS FIRST) AS INTEGER) AS order_rank
FROM purchases
"""


def product_purchase_sequence(purchases: DataFrame) -> DataFrame:
    """Each purchase's position among its product's purchases, by day then customer id.

    ``product_id, order_date, customer_id, order_rank``; nulls first, strings
    in code-point order.
    """
    by_customer = [SortKey("customer_id")]
    numbered = number_rows(
        purchases, "product_id", SortKey("order_date"), by_customer, split_prefix=CUSTOMER_PREFIX, split_above=BUSY_DAY
    )
    return numbered.select("product_id", "order_date", "customer_id", "order_rank")


PRODUCT_PURCHASE_SEQUENCE_SQL = """
SELECT product_id, order_date, customer_id,
  CAST(ROW_NUMBER() OVER (PARTITION BY product_id
    ORDER BY order_date ASC NULLS FIRST, customer_id ASC NULLS FIRST) AS INTEGER) AS order_rank
FROM purchases
"""


def purchase_day_rank(purchases: DataFrame) -> DataFrame:
    """Rank of each purchase's day in its customer's history; same-day purchases share it.

    ``order_rank`` = 1 + the customer's purchases on strictly earlier days
    (null days count as earliest).
    """
    by_product = [SortKey("product_id")]
    return number_rows(
        purchases, "customer_id", SortKey("order_date"), by_product, ties_share_rank=True, whole_up_to=BUSY_ACCOUNT
    )


PURCHASE_DAY_RANK_SQL = """
SELECT customer_id, order_date, product_id,
  CAST(RANK() OVER (PARTITION BY customer_id ORDER BY order_date ASC NULLS FIRST) AS INTEGER) AS order_rank
FROM purchases
"""

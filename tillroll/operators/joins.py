"""Joins of the purchase log with its dimensions.

* :func:`dimension_join` broadcasts a dimension only after checking that it is
  small (a bounded count), and otherwise leaves a shuffle join to Spark.
* :func:`anchor_join` (and :func:`members_bag` for purchases and members)
  joins events to one anchor row per key without letting one heavy key land
  in one task: with a small anchor table the join is a broadcast hash join
  and events are never shuffled; with a large one the events are first
  collapsed into a weighted bag, which bounds every key's rows by days x
  products before the shuffle.
* :func:`interval_join` and :func:`asof_join` add per-key date windows and
  nearest-date picks on top of that equi-join, so Spark never falls back to
  a nested-loop join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.bag import PURCHASE_KEYS, UNITS, compact, unit_rows
from tillroll.operators.ranking import top_n_per_group

# Largest dimension (in rows) that is shipped whole to every task, unless the
# session sets BROADCAST_ROWS_KEY.
DEFAULT_BROADCAST_ROWS = 2_000_000
BROADCAST_ROWS_KEY = "tillroll.maxBroadcastRows"


def broadcast_limit(df: DataFrame, max_rows: int | None = None) -> int:
    """``max_rows`` if given, else the session's ``tillroll.maxBroadcastRows``, else the default."""
    if max_rows is not None:
        return max_rows
    return int(df.sparkSession.conf.get(BROADCAST_ROWS_KEY, str(DEFAULT_BROADCAST_ROWS)))


# Largest total size of its values, whatever the number of rows.
MAX_BROADCAST_BYTES = 256 << 20


def fits(df: DataFrame, max_rows: int | None = None) -> bool:
    """True when ``df`` has at most ``max_rows`` rows and 256 MB of values; reads at most ``max_rows + 1`` rows."""
    limit = broadcast_limit(df, max_rows)
    if limit <= 0:
        return False
    texts = [F.coalesce(F.octet_length(name), F.lit(0)) for name, kind in df.dtypes if kind in ("string", "binary")]
    size = sum(texts, F.lit(8 * len(df.columns)))
    rows, held = df.limit(limit + 1).agg(F.count("*"), F.sum(size)).first()
    return rows <= limit and (held or 0) <= MAX_BROADCAST_BYTES


def dimension_join(
    facts: DataFrame,
    dim: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    max_broadcast_rows: int | None = None,
) -> DataFrame:
    """Join facts to a dimension, broadcasting the dimension only when its size is proven small."""
    side = F.broadcast(dim) if fits(dim, max_broadcast_rows) else dim
    return facts.join(side, on, how)


def anchor_join(
    events: DataFrame,
    anchors: DataFrame,
    on: str,
    keys: Sequence[str],
    max_broadcast_rows: int | None = None,
    how: str = "inner",
) -> DataFrame:
    """Events joined to their key's anchor row, as a weighted bag: ``keys``, ``units`` and the anchor columns.

    Events without an anchor drop out, unless ``how`` is ``"left"``.  With a small
    anchor table the join is a broadcast hash join and the events never
    move; with a large one the events are first collapsed on ``keys``, which
    bounds the rows of any one key by the distinct values of the other keys
    before the shuffle on ``on``.  Rows stay separate events: their count is
    carried in ``units``.
    """
    if fits(anchors, max_broadcast_rows):
        return unit_rows(events, keys).join(F.broadcast(anchors), on, how)
    return compact(events, keys).join(anchors, on, how)


def members_bag(
    purchases: DataFrame,
    members: DataFrame,
    keys: Sequence[str] = PURCHASE_KEYS,
    max_broadcast_rows: int | None = None,
) -> DataFrame:
    """Members' purchases as a weighted bag: ``keys``, ``units`` and ``join_date``."""
    return anchor_join(purchases, members, "customer_id", keys, max_broadcast_rows)


def day_window(
    date_col: str, anchor_col: str, first_day: int | None = None, last_day: int | None = None
) -> Column:
    """``anchor + first_day <= date <= anchor + last_day`` with inclusive day offsets.

    ``None`` leaves that end open.  A null date or anchor fails the test.
    """
    d, a = F.col(date_col), F.col(anchor_col)
    cond = d.isNotNull() & a.isNotNull()
    if first_day is not None:
        cond = cond & (d >= (a if first_day == 0 else F.date_add(a, first_day)))
    if last_day is not None:
        cond = cond & (d <= (a if last_day == 0 else F.date_add(a, last_day)))
    return cond


def interval_join(
    events: DataFrame,
    anchors: DataFrame,
    on: str,
    date_col: str,
    anchor_col: str,
    first_day: int | None = None,
    last_day: int | None = None,
    keys: Sequence[str] = PURCHASE_KEYS,
    max_broadcast_rows: int | None = None,
) -> DataFrame:
    """Events joined to their key's anchor date and kept when within the day offsets (weighted bag).

    ``first_day=1`` keeps events strictly after the anchor, ``last_day=-1``
    strictly before it, ``(0, 7)`` the anchor day through seven days later.
    """
    joined = anchor_join(events, anchors, on, keys, max_broadcast_rows)
    return joined.where(day_window(date_col, anchor_col, first_day, last_day))


def asof_join(
    events: DataFrame,
    anchors: DataFrame,
    on: str,
    date_col: str,
    anchor_col: str,
    direction: str,
    inclusive: bool = False,
    tie_break: Sequence[Column] = (),
    keep_ties: bool = False,
    keys: Sequence[str] = PURCHASE_KEYS,
    max_broadcast_rows: int | None = None,
) -> DataFrame:
    """Per key, the events nearest to the anchor on one side of it (weighted bag).

    ``direction="forward"`` looks after the anchor (the earliest later date),
    ``"backward"`` before it (the latest earlier date).  ``inclusive`` admits
    the anchor day itself.  With ``keep_ties`` every event on the nearest date
    is kept, equal ones as one row with their ``units``, so that a key's
    nearest day costs a row per item and not per event; otherwise exactly one
    row, ordered by ``tie_break``.  The rank filter lets Spark limit each
    group before its shuffle.
    """
    edge = 0 if inclusive else 1
    if direction == "forward":
        near = interval_join(events, anchors, on, date_col, anchor_col, edge, None, keys, max_broadcast_rows)
        order = [F.col(date_col).asc()]
    elif direction == "backward":
        near = interval_join(events, anchors, on, date_col, anchor_col, None, -edge, keys, max_broadcast_rows)
        order = [F.col(date_col).desc()]
    else:
        raise ValueError("direction must be 'forward' or 'backward'")
    if keep_ties:
        near = near.groupBy(*[c for c in near.columns if c != UNITS]).agg(F.sum(UNITS).alias(UNITS))
    else:
        order = order + list(tie_break)
    return top_n_per_group(near, [on], order, n=1, keep_ties=keep_ties)

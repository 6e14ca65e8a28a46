"""Alerts on accounts with unusually many purchases within an hour, while purchases arrive.

Each account keeps its purchases of the last hour, its numbers of earlier days
and purchases, and the day's first alert.  That is all a new purchase has to
be compared with, so an alert leaves with the micro-batch that shows it.  The
state is part of the stream's checkpoint: after a stop the stream goes on
where it was.

Accounts are kept in groups by a hash of their id.  A group's accounts are
compared together, column by column, so the time of a micro-batch grows with
its purchases and not with a call for every account.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

ALERTS = "customer_id string, day int, alert_at timestamp, purchases_in_hour long"
ALERT_KEYS, ALERT_VALUES = ("customer_id", "day"), ("alert_at", "purchases_in_hour")
#: Times are microseconds and days count from 1970, both in UTC; ``alert_at`` is -1 without an alert that day.
#: The first three columns have an entry for each purchase time of the last hour, the others one for each account.
STATE = (
    "accounts array<long>, times array<long>, counts array<long>, days array<long>, before array<long>, "
    "day array<long>, today array<long>, alert_at array<long>, customers array<string>"
)
#: What is known of an account before its first purchase: ``days, before, day, today, alert_at``.
UNKNOWN = (0, 0, -1, 0, -1)
HOUR = 3_600_000_000
DAY = 24 * HOUR


class Accounts(NamedTuple):
    """The state of several accounts, numbered from 0."""

    accounts: np.ndarray
    times: np.ndarray
    counts: np.ndarray
    days: np.ndarray
    before: np.ndarray
    day: np.ndarray
    today: np.ndarray
    alert_at: np.ndarray


def _starts(*columns: np.ndarray) -> np.ndarray:
    """Where a row differs from the one before it in any of the sorted ``columns``; the first row always does."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return np.flatnonzero(changed)


def find_all_bursts(
    state: Accounts, accounts: np.ndarray, times: np.ndarray, counts: np.ndarray, least: int, factor: float, span: int = HOUR
) -> tuple[Accounts, tuple[np.ndarray, ...]]:
    """The accounts' new state, and ``account, day, alert_at, purchases`` for each day whose alert is new or has grown.

    ``accounts`` had ``counts`` purchases (one at least) at ``times``, in any
    order; none lies before the account's last one in ``state``, which may get
    more purchases.
    """
    added = np.concatenate([np.zeros(len(state.counts), np.int64), counts])
    accounts, times, counts = (np.concatenate(pair) for pair in ((state.accounts, accounts), (state.times, times), (state.counts, counts)))
    order = np.lexsort((times, accounts))
    accounts, times = accounts[order], times[order]
    moments = _starts(accounts, times)
    counts, added = np.add.reduceat(counts[order], moments), np.add.reduceat(added[order], moments)
    accounts, times = accounts[moments], times[moments]

    # An account's place in the order of all times serves as one sorted number for both.
    every = np.unique(times)
    line = accounts * (len(every) + 1)
    starts = np.searchsorted(line + np.searchsorted(every, times), line + np.searchsorted(every, times - span, "right"))
    sums = np.concatenate([[0], np.cumsum(counts)])
    in_hour = sums[1:] - sums[starts]

    # The days with new purchases. An account's first one may go on with the day in its state.
    new = np.flatnonzero(added)
    begins = _starts(accounts[new], times[new] // DAY)
    who, day = accounts[new[begins]], times[new[begins]] // DAY
    of_account = _starts(who)
    first = np.repeat(of_account, np.diff(of_account, append=len(who)))
    goes_on = day == state.day[who]
    today = np.add.reduceat(added[new], begins) + np.where(goes_on, state.today[who], 0)
    ended = ~goes_on[first] & (state.today[who] > 0)
    earlier = np.cumsum(today) - today
    days = state.days[who] + ended + np.arange(len(who)) - first
    before = state.before[who] + np.where(ended, state.today[who], 0) + earlier - earlier[first]

    of_day = np.repeat(np.arange(len(begins)), np.diff(begins, append=len(new)))
    bursts = np.flatnonzero((in_hour[new] >= least) & (in_hour[new] * days[of_day] >= factor * before[of_day]))
    found, at = np.unique(of_day[bursts], return_index=True)
    at = new[bursts[at]]
    alert_at = np.where(goes_on, state.alert_at[who], -1)
    reported = (alert_at[found] < 0) | (alert_at[found] == times[at])
    found, at = found[reported], at[reported]
    alert_at[found] = times[at]

    last = np.append(of_account[1:], len(who)) - 1
    changed = [column.copy() for column in state[3:]]
    for column, values in zip(changed, (days, before, day, today, alert_at), strict=True):
        column[who[last]] = values[last]
    ends = np.append(_starts(accounts)[1:], len(accounts))
    recent = times > np.repeat(times[ends - 1], np.diff(ends, prepend=0)) - span
    return Accounts(accounts[recent], times[recent], counts[recent], *changed), (who[found], day[found], times[at], in_hour[at])


def find_bursts(state: tuple, times: np.ndarray, counts: np.ndarray, least: int, factor: float, span: int = HOUR) -> tuple[tuple, list]:
    """:func:`find_all_bursts` for one account: its new state, and ``day, alert_at, purchases``.

    The state is ``times, counts, days, before, day, today, alert_at``.
    """
    recent = [np.array(column, np.int64) for column in state[:2]]
    known = Accounts(np.zeros(len(recent[0]), np.int64), *recent, *(np.array([value], np.int64) for value in state[2:]))
    changed, found = find_all_bursts(known, np.zeros(len(times), np.int64), times, counts, least, factor, span)
    numbers = [column.item() for column in changed[3:]]
    return (changed.times.tolist(), changed.counts.tolist(), *numbers), list(zip(*(column.tolist() for column in found[1:]), strict=True))


def till_bursts(purchases: DataFrame, least: int = 8, factor: float = 2, groups: int = 512) -> DataFrame:
    """Streaming ``customer_id, day, alert_at, purchases_in_hour``: the first burst of each account and UTC day.

    An account has a burst when the hour up to one of its purchases, by
    ``received_at``, holds at least ``least`` of them and at least ``factor``
    times its average number on earlier days with any.  Purchases must arrive
    in ``received_at`` order; if more follow for the very time of an alert, it
    is sent again with their number, so the latest row of an account and day
    counts.  Rows without customer are left out.

    Purchases of one time are counted where they are read, before an account's
    rows meet in one task.  A task holds the state of one of the ``groups`` of
    accounts at a time; their number must stay the same for a checkpoint.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counted = pa.Table.from_batches([batch]).group_by(batch.schema.names).aggregate([([], "count_all")])
            yield from counted.rename_columns([*batch.schema.names, "purchases"]).to_batches()

    def alerts(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        *columns, customers = state.get if state.exists else [[]] * 9
        known = Accounts(*(np.array(column, np.int64) for column in columns))
        numbers = {customer: number for number, customer in enumerate(customers)}
        parts = []
        for batch in batches:
            codes, ids = pd.factorize(batch["customer_id"])
            accounts = np.array([numbers.setdefault(customer, len(numbers)) for customer in ids], np.int64)[codes]
            parts.append((accounts, batch["time"].to_numpy(), batch["purchases"].to_numpy()))
        new = len(numbers) - len(known.days)
        grown = [np.append(column, np.full(new, value)) for column, value in zip(known[3:], UNKNOWN, strict=True)]
        rows = (np.concatenate(column) for column in zip(*parts, strict=True))
        changed, (accounts, day, alert_at, in_hour) = find_all_bursts(Accounts(*known[:3], *grown), *rows, least, factor)
        customers = list(numbers)
        state.update((*(column.tolist() for column in changed), customers))
        if len(accounts):
            ids, times = [customers[account] for account in accounts], pd.to_datetime(pd.Series(alert_at), unit="us")
            yield pd.DataFrame({"customer_id": ids, "day": day, "alert_at": times, "purchases_in_hour": in_hour})

    rows = purchases.where(F.col("customer_id").isNotNull() & F.col("received_at").isNotNull())
    times = rows.select(F.pmod(F.xxhash64("customer_id"), F.lit(groups)).alias("accounts"), "customer_id", F.unix_micros("received_at").alias("time"))
    counted = times.mapInArrow(count, "accounts long, customer_id string, time long, purchases long")
    return counted.groupBy("accounts").applyInPandasWithState(alerts, ALERTS, STATE, "update", GroupStateTimeout.NoTimeout)


TILL_BURSTS_SQL = """
WITH times AS (
  SELECT customer_id, received_at AS t, received_at::DATE AS day, COUNT(*) AS c FROM (
    SELECT customer_id, timezone('UTC', received_at) AS received_at FROM purchases WHERE customer_id IS NOT NULL
  ) GROUP BY ALL
), days AS (
  SELECT customer_id, day, COUNT(*) OVER w AS days, SUM(c) OVER w AS before
  FROM (SELECT customer_id, day, SUM(c) AS c FROM times GROUP BY ALL)
  WINDOW w AS (PARTITION BY customer_id ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), hours AS (
  SELECT customer_id, day, t, SUM(c) OVER (
    PARTITION BY customer_id ORDER BY t RANGE BETWEEN INTERVAL '3599.999999 seconds' PRECEDING AND CURRENT ROW) AS n
  FROM times
)
SELECT customer_id, MIN(t) AS alert_at, CAST(ARG_MIN(n, t) AS BIGINT) AS purchases_in_hour
FROM hours JOIN days USING (customer_id, day)
WHERE n >= 8 AND n * days >= 2 * COALESCE(before, 0)
GROUP BY customer_id, day
"""

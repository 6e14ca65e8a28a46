"""Running aggregates over a stream of purchases, kept in a batch-partitioned result table.

The result table is a log of changed keys: every micro-batch appends the new
totals of the keys it touched, and the current table is the latest row per
key.

No watermark is set: a purchase received months after its day still updates
its key, and no key is ever closed.  State grows with the number of keys
(customers, or days x products), not with the number of purchases; set the
RocksDB state store provider on clusters with large key counts.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.points import points
from tillroll.operators.joins import day_window, dimension_join, fits
from tillroll.plans.points import POINTS_TYPE, product_points
from tillroll.plans.products import revenue_of_units
from tillroll.session import run_dir
from tillroll.sources.tables import SCHEMAS

BATCH = "batch"
STREAMS = "_streams"

# A batch is stored under its stream's number times this, plus its own number,
# so a later stream's batches always count as newer.
BATCHES_PER_STREAM = 1 << 40


def table_stream(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Stream the Parquet files of table ``name`` arriving in ``folder``; all files waiting make one batch."""
    return spark.readStream.schema(SCHEMAS[name]).parquet(folder)


def stream_id(batch: DataFrame) -> str:
    """The id of the stream whose micro-batch is being written: one for each checkpoint, kept over restarts."""
    return batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")


def _stream_number(spark: SparkSession, result_path: str, stream: str) -> int:
    """The place of ``stream`` among those that have written to the result table, from 0; a new one is recorded."""
    path = os.path.join(result_path, STREAMS)
    try:
        known = {row.stream: row.number for row in spark.read.schema("number long, stream string").parquet(path).collect()}
    except AnalysisException:
        known = {}
    if stream not in known:
        known[stream] = 1 + max(known.values(), default=-1)
        spark.createDataFrame([(known[stream], stream)], "number long, stream string").write.parquet(
            os.path.join(path, f"added={uuid.uuid4().hex}")
        )
    return known[stream]


def stored_batch(result_path: str, changed: DataFrame, batch_id: int) -> int:
    """The number under which the result table keeps a stream's batch: those of later streams are higher."""
    number = _stream_number(changed.sparkSession, result_path, stream_id(changed))
    return number * BATCHES_PER_STREAM + batch_id


def start_running_table(
    aggregated: DataFrame,
    result_path: str,
    checkpoint_path: str,
    finish: Callable[[DataFrame], DataFrame] | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
    compact_every: int | None = None,
    keys: Sequence[str] = (),
    values: Sequence[str] = (),
) -> StreamingQuery:
    """Start a streaming aggregate that writes the keys changed by each batch to ``result_path``.

    ``finish`` turns the changed rows into result rows (for example adding a
    price looked up on a dimension).  Each attempt at a batch writes a new
    folder ``batch=<id>/attempt=<uuid>``; a replayed batch after a restart
    writes the same rows again, so every attempt of a batch agrees and
    nothing has to be replaced or removed.  With ``compact_every`` (and the
    result's ``keys`` and ``values``) a snapshot is written after every that
    many batches, so reading the current table stays bounded.
    """
    if compact_every and not (keys and values):
        raise ValueError("compact_every needs the result's keys and values")

    def write_batch(changed: DataFrame, batch_id: int) -> None:
        rows = finish(changed) if finish else changed
        stored = stored_batch(result_path, changed, batch_id)
        attempt = "a" + uuid.uuid4().hex
        rows.write.parquet(os.path.join(result_path, f"{BATCH}={stored}", f"attempt={attempt}"))
        if compact_every and (batch_id + 1) % compact_every == 0:
            compact_running_table(changed.sparkSession, result_path, keys, values)

    writer = aggregated.writeStream.outputMode("update").option("checkpointLocation", checkpoint_path)
    writer = writer.foreachBatch(write_batch)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


SNAPSHOTS = "_snapshots"
SNAPSHOT_COMMITS = "_snapshot_commits"


def latest_snapshot(spark: SparkSession, result_path: str) -> tuple[int, str] | None:
    """The newest committed snapshot of the result table: (last batch it covers, attempt)."""
    try:
        commits = spark.read.schema("rows long, upto long, attempt string").parquet(
            os.path.join(result_path, SNAPSHOT_COMMITS)
        )
    except AnalysisException:
        return None
    newest = commits.agg(F.max_by(F.struct("upto", "attempt"), F.col("upto")).alias("s")).first()[0]
    return None if newest is None else (int(newest["upto"]), newest["attempt"])


def current_table(spark: SparkSession, result_path: str, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """The current value of every key: its row from the latest batch that changed it.

    Reading starts from the newest committed snapshot, if any, and adds only
    the batches after it (a filter on the batch partition column).  Only the
    newest stream counts: one with a new checkpoint starts its totals anew.
    Attempts of one batch hold the same values, so which of them is read makes no
    difference.
    """
    changes = spark.read.parquet(result_path).select(*keys, *values, BATCH)
    newest = changes.agg(F.max(BATCH)).first()[0] or 0
    since = int(newest) // BATCHES_PER_STREAM * BATCHES_PER_STREAM
    changes = changes.where(F.col(BATCH) >= since)
    snapshot = latest_snapshot(spark, result_path)
    if snapshot is not None and snapshot[0] >= since:
        upto, attempt = snapshot
        base = spark.read.parquet(os.path.join(result_path, SNAPSHOTS, f"upto={upto}", f"attempt={attempt}"))
        changes = base.select(*keys, *values, F.lit(upto).cast("long").alias(BATCH)).unionByName(
            changes.where(F.col(BATCH) > upto).withColumn(BATCH, F.col(BATCH).cast("long"))
        )
    latest = changes.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH)).alias("latest"))
    return latest.select(*keys, *[F.col(f"latest.{v}").alias(v) for v in values])


def compact_running_table(spark: SparkSession, result_path: str, keys: Sequence[str], values: Sequence[str]) -> int:
    """Write the current table as a committed snapshot; later reads start from it.

    Returns the last batch the snapshot covers.  Older batches and snapshots
    stay where they are; readers simply skip them.
    """
    upto = spark.read.parquet(result_path).agg(F.max(BATCH)).first()[0]
    attempt = "a" + uuid.uuid4().hex
    folder = os.path.join(result_path, SNAPSHOTS, f"upto={upto}", f"attempt={attempt}")
    current = current_table(spark, result_path, keys, values)
    current.write.parquet(folder)
    rows = spark.read.parquet(folder).count()
    spark.createDataFrame([(rows,)], "rows long").write.parquet(
        os.path.join(result_path, SNAPSHOT_COMMITS, f"upto={upto}", f"attempt={attempt}")
    )
    return int(upto)


def customer_spend_stream(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Streaming ``customer_id, total_amount_spent`` over purchases of menu products."""
    priced = dimension_join(purchases.select("customer_id", "product_id"), menu.select("product_id", "price"), "product_id")
    return priced.groupBy("customer_id").agg(F.sum("price").cast("decimal(20,2)").alias("total_amount_spent"))


def loyalty_points_stream(purchases: DataFrame, menu: DataFrame, rate: int = 10, multiplier: int = 2) -> DataFrame:
    """Streaming ``customer_id, total_points`` (bonus product doubled)."""
    per_product = product_points(menu, rate, multiplier).select("product_id", "points")
    joined = dimension_join(purchases.select("customer_id", "product_id"), per_product, "product_id")
    return joined.groupBy("customer_id").agg(F.sum("points").cast(POINTS_TYPE).alias("total_points"))


def static_side(dim: DataFrame, key: str, max_broadcast_rows: int | None = None) -> DataFrame:
    """A static table prepared for joining every micro-batch of a stream on ``key``.

    A small table is broadcast.  A large one is written once, bucketed on
    ``key`` into the session's shuffle partitions, as a table in a new folder
    under the shared checkpoint folder; micro-batches then shuffle only their
    own rows to meet it instead of shuffling the whole table every batch.
    """
    if fits(dim, max_broadcast_rows):
        return F.broadcast(dim)
    spark = dim.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    name = f"static_{uuid.uuid4().hex}"
    folder = os.path.join(run_dir(spark, "static"), name)
    dim.write.bucketBy(buckets, key).sortBy(key).option("path", folder).saveAsTable(name)
    return spark.table(name)


def welcome_window_points_stream(
    purchases: DataFrame, members: DataFrame, menu: DataFrame, last_day: int = 7, rate: int = 10, multiplier: int = 2
) -> DataFrame:
    """Streaming ``customer_id, points``: doubled points inside each member's welcome window."""
    rows = purchases.select("customer_id", "order_date", "product_id")
    joined = rows.join(static_side(members.select("customer_id", "join_date"), "customer_id"), "customer_id")
    window = joined.where(day_window("order_date", "join_date", 0, last_day))
    priced = dimension_join(window, menu.select("product_id", "price"), "product_id")
    earned = points("price", F.lit(True), rate, multiplier)
    return priced.groupBy("customer_id").agg(F.sum(earned).cast(POINTS_TYPE).alias("points"))


def daily_units_stream(purchases: DataFrame) -> DataFrame:
    """Streaming ``order_date, product_id, units``; revenue is added when a batch is written."""
    dated = purchases.where(F.col("order_date").isNotNull() & F.col("product_id").isNotNull())
    return dated.groupBy("order_date", "product_id").agg(F.count(F.lit(1)).alias("units"))


def daily_revenue(menu: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Batch finisher for :func:`daily_units_stream`: adds ``revenue`` = units x price."""
    return lambda changed: revenue_of_units(changed, menu)

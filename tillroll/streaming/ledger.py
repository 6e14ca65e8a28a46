"""The members' points ledger, kept current as purchases arrive.

A ledger entry depends on its purchase alone, so the stream needs no state:
each micro-batch appends the entries of its purchases, however late they are.
"""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.plans.points import member_points_ledger
from tillroll.streaming.running import BATCH, BATCHES_PER_STREAM, stored_batch

COMMITS = "_commits"
ENTRIES_SCHEMA = """customer_id string, order_date date, product_id long, join_date date, price decimal(10,2),
    points decimal(38,2), batch long, attempt string"""


def start_points_ledger(
    purchases: DataFrame,
    members: DataFrame,
    menu: DataFrame,
    path: str,
    checkpoint_path: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start appending the ledger entries of a stream of purchases to the table at ``path``.

    Each attempt at a batch writes a new folder and then its commit row.  A
    batch run again after a stop has the same entries, and readers see one
    committed attempt of it, so none is lost or counted twice.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        place = f"{BATCH}={stored_batch(path, batch, batch_id)}", f"attempt=a{uuid.uuid4().hex}"
        member_points_ledger(batch, members, menu).write.parquet(os.path.join(path, *place))
        commit = batch.sparkSession.createDataFrame([(batch_id,)], "batch_of_stream long")
        commit.write.parquet(os.path.join(path, COMMITS, *place))

    writer = purchases.writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(write_batch)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def current_ledger(spark: SparkSession, path: str) -> DataFrame:
    """All committed entries at ``path``; after a new checkpoint, which reads all purchases again, only its own."""
    try:
        commits = spark.read.schema("batch long, attempt string").parquet(os.path.join(path, COMMITS))
    except AnalysisException:
        return spark.createDataFrame([], ENTRIES_SCHEMA).drop(BATCH, "attempt")
    newest = commits.agg(F.max(BATCH)).first()[0]
    done = (
        commits.where(F.col(BATCH) >= newest // BATCHES_PER_STREAM * BATCHES_PER_STREAM)
        .groupBy(BATCH)
        .agg(F.min("attempt").alias("attempt"))
    )
    entries = spark.read.schema(ENTRIES_SCHEMA).parquet(path)
    return entries.join(done, [BATCH, "attempt"], "left_semi").drop(BATCH, "attempt")

"""Continuous ingest of till upload lines.

Every micro-batch goes through :func:`tillroll.plans.ingest.ingest_batch`
under the id of its stream, which restarts from one checkpoint share, and its
batch number: lines already ingested are skipped, and a batch replayed after
its commit adds nothing, so the tables end up exactly as a one-shot ingest of all lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillroll.plans.ingest import ingest_batch
from tillroll.streaming.running import stream_id


def start_ingest_stream(
    uploads: DataFrame, root: str, checkpoint_path: str, available_now: bool = True, processing_time: str | None = None
) -> StreamingQuery:
    """Start ingesting a stream of raw upload lines into the tables under ``root``."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        ingest_batch(batch.sparkSession, batch, root, stream_id(batch), batch_id)

    writer = uploads.writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(write_batch)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()

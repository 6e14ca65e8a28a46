"""Incremental versions of the analyses with Structured Streaming.

Purchases (or raw upload lines) are read as a file stream.  Running
aggregates keep their totals in the streaming state store and write, for
every micro-batch, the keys that changed into a result table partitioned by
batch number; :func:`~tillroll.streaming.running.current_table` reads the
latest value of every key.  A batch replayed after a restart writes the same
totals again, so a restart from the checkpoint neither loses nor double
counts rows.
"""

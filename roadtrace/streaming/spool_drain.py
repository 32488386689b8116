"""Forwarding the offline spool to the queue.

The spool is read as a stream of appended files.  Each micro-batch turns
its spool rows into keyed messages (the spooled JSON point is the message
value, unchanged) and writes them to the queue; the batch is committed in
the checkpoint only after that write succeeded.  A failed write leaves the
batch pending and the restart sends it again; only one attempt per batch
counts, so the final queue holds exactly one message per spool row.  Draining again
sends nothing new.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtrace.streaming.runner import drain


def spool_to_messages(spool: DataFrame) -> DataFrame:
    """``user_id, spool_seq, key, value``: one message per spool row."""
    return spool.select("user_id", "spool_seq", F.col("user_id").cast("string").alias("key"),
                        F.col("payload").alias("value"))


def drain_spool(spool_stream: DataFrame, queue_output: str, checkpoint: str, publish=None) -> None:
    """Forward all pending spool rows to the queue folder, or to ``publish(messages, batch_id)`` if given."""
    messages = spool_to_messages(spool_stream)
    if publish is None:
        # Spark's file sink lists the files of every finished micro-batch; readers see no others.
        writer = messages.writeStream.format("parquet").option("path", queue_output)
    else:
        writer = messages.writeStream.foreachBatch(publish)
    drain(writer, checkpoint)

"""Starting streams: triggers and checkpoints shared by every streaming job."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

# The micro-batch interval of a continuously running stream.
DEFAULT_INTERVAL = "1 second"


def start_batches(
    stream: DataFrame,
    handle: Callable[[DataFrame, int], None],
    checkpoint: str,
    name: str,
    available_now: bool = False,
    interval: str = DEFAULT_INTERVAL,
    output_mode: str = "append",
) -> StreamingQuery:
    """Run ``handle(batch, batch_id)`` for each micro-batch of ``stream``.

    ``checkpoint`` holds the offsets and commits: a restarted stream resumes after the
    last committed batch and replays an uncommitted one with the same input. With
    ``available_now`` the stream processes what has arrived and stops.
    """
    writer = stream.writeStream.queryName(name).option("checkpointLocation", checkpoint)
    writer = writer.outputMode(output_mode).foreachBatch(handle)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()

"""A stored table and the streaming queries that update it."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tastemill.sources.storage import short_lived_scratch


@dataclass(frozen=True)
class LiveTable:
    """A table updated by ``queries``. ``read`` returns its current state, even while they run."""

    queries: Sequence[StreamingQuery]
    read: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Wait for the queries to terminate, then return the table."""
        try:
            for query in self.queries:
                query.awaitTermination()
        finally:
            self.stop()
        return self.read()

    def stop(self) -> None:
        """Stop the queries. If restarted on the same folder, they resume from their checkpoints."""
        for query in self.queries:
            query.stop()


def start(
    writer: DataStreamWriter, checkpoint_path: str, every: str | None
) -> StreamingQuery:
    """Start a query with trigger interval ``every`` (e.g. '1 minute'), or availableNow if None."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        writer.option("checkpointLocation", checkpoint_path).trigger(**trigger).start()
    )


def for_each_batch(
    stream_df: DataFrame, handler: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Call ``handler`` on each micro-batch's new or updated rows, then delete scratch tables."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_scratch():
            handler(batch_df, batch_id)

    return stream_df.writeStream.outputMode("update").foreachBatch(process_batch)

"""Base class for tables updated incrementally from a stream."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from liftledger.sources.changes import ChangeLog


class StreamingTable(ABC):
    """Upserts each micro-batch into a stored table exactly once, at a cost proportional to the batch size.

    The table is merge-on-read: a batch appends one row per changed key, and reads reduce them to one row per key.
    Arbitrarily late data must be included, so no watermark could evict state or emit a final aggregate to a file sink.
    Changes are stored by batch ID, so a batch that Spark replays after a restart is not applied twice. The streaming
    checkpoint is kept inside the table directory because neither is valid without the other.
    """

    def __init__(self, spark: SparkSession, table_dir: str):
        self.changes = ChangeLog(spark, table_dir)

    @abstractmethod
    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Transform the source stream into the input for ``reduce``."""

    @abstractmethod
    def reduce(self, df: DataFrame) -> DataFrame:
        """Reduce prepared or stored rows to one stored row per key. Must be commutative and associative."""

    def read(self) -> DataFrame:
        """Return the table as of the latest batch."""
        return self.reduce(self.changes.read())

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.changes.append(batch_id, self.reduce(batch_df))

    def follow(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the query, triggering at interval ``every`` (e.g. ``"1 minute"``) or else ``availableNow``."""
        writer = self.prepare(stream_df).writeStream.foreachBatch(self.apply_batch)
        writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        return writer.option(
            "checkpointLocation", (self.changes.root / "_checkpoint").path
        ).start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run and return the updated table."""
        query = self.follow(stream_df)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.read()

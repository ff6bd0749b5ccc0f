"""Base class for checkpointed streaming jobs with processing-time or available-now triggers."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


def format_batch_name(batch_id: int) -> str:
    """Return the name that identifies a micro-batch in a table's commit log."""
    return f"micro-batch-{batch_id}"


class StreamJob(ABC):
    """A streaming job that writes to a table. The table and checkpoint are stored under ``location``.

    On restart, Spark may replay the last micro-batch with the same batch ID. Every job applies
    batches idempotently, which gives exactly-once semantics.
    No job sets a watermark, because rows can arrive months late and must not be dropped.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming plan, before ``foreachBatch``."""
        return stream

    @abstractmethod
    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch of prepared rows to the target table."""

    @abstractmethod
    def table(self) -> DataFrame:
        """Return the current contents of the target table."""

    def compact(self) -> None:
        """Compact the target table's accumulated batches. The stream must not be running."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering every ``interval`` (e.g. "5 minutes"), or with ``availableNow`` if omitted."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.apply_batch)
            .option("checkpointLocation", f"{self.location}/_checkpoint")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all new input since the last run, then compact and return the target table."""
        query = self.start(stream)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        self.compact()
        return self.table()

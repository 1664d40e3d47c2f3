"""Base classes for streaming jobs: query lifecycle and exactly-once batch processing."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from panelcast.workspace import batched_file_listing, scratch_tables


class StreamJob(ABC):
    """A job that stores its tables and checkpoints in ``folder`` and resumes from them."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def start(self, **trigger) -> list[StreamingQuery]:
        """Start the job's queries, passing keyword arguments to ``DataStreamWriter.trigger``."""
        return [
            writer.option("checkpointLocation", f"{self.folder}/progress/{name}")
            .trigger(**(trigger or {"processingTime": "0 seconds"}))
            .start()
            for name, writer in self.writers().items()
        ]

    def catch_up(self) -> None:
        """Process all available data, then stop."""
        with batched_file_listing(self.spark):
            queries = self.start(availableNow=True)
            try:
                for query in queries:
                    query.awaitTermination()
            finally:
                for query in queries:
                    query.stop()

    @abstractmethod
    def writers(self) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers, keyed by query name."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's output as of the last completed batch."""


class MicroBatchJob(StreamJob):
    """A job that merges each micro-batch into its tables without using Spark's state store."""

    def writers(self) -> dict[str, DataStreamWriter]:
        return {"rows": self.rows().writeStream.foreachBatch(self.apply)}

    @abstractmethod
    def rows(self) -> DataFrame:
        """Return the input stream."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch. Must be idempotent, since a batch may be replayed."""


class StatefulAggregationJob(StreamJob):
    """A job that keeps running aggregates in Spark's state store and processes their updates."""

    def writers(self) -> dict[str, DataStreamWriter]:
        def on_batch(updates: DataFrame, batch_id: int) -> None:
            # A stateful batch must be evaluated exactly once, even for a replay that is skipped.
            with scratch_tables(self.spark) as save:
                self.apply(save(updates), batch_id)

        writer = self.aggregates().writeStream.outputMode("update")
        return {"aggregates": writer.foreachBatch(on_batch)}

    @abstractmethod
    def aggregates(self) -> DataFrame:
        """Return the streaming aggregation."""

    @abstractmethod
    def apply(self, updates: DataFrame, batch_id: int) -> None:
        """Process a batch's updated aggregates. Must be idempotent, since it may be replayed."""

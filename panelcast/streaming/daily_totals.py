"""Incremental daily totals per entity, including late-arriving postings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from panelcast.functions.money import cents_to_dollars
from panelcast.operators.postings import (
    measure_names,
    rejected_postings,
    sum_columns,
    target_postings,
)
from panelcast.settings import PanelSpec
from panelcast.sources.keyed_table import N_BUCKETS, KeyedTable
from panelcast.streaming.job import MicroBatchJob
from panelcast.workspace import scratch_tables


class DailyTotals(MicroBatchJob):
    """Upserts the daily totals affected by each batch; invalid rows go to ``folder/quarantine``."""

    def __init__(
        self,
        stream: DataFrame,
        folder: str,
        spec: PanelSpec,
        received_column: str = "received_at",
        n_buckets: int = N_BUCKETS,
    ):
        super().__init__(stream.sparkSession, folder)
        self.stream = stream
        self.spec = spec
        self.received_column = received_column
        self.days = KeyedTable(
            self.spark, f"{folder}/days", spec.keys, ["ds"], "ds", n_buckets
        )

    def writers(self) -> dict[str, DataStreamWriter]:
        quarantine_writer = rejected_postings(
            self.stream, self.spec
        ).writeStream.format("parquet")
        quarantine_writer = quarantine_writer.option(
            "path", f"{self.folder}/quarantine"
        )
        return super().writers() | {"quarantine": quarantine_writer}

    def rows(self) -> DataFrame:
        received_at = F.col(self.received_column).alias(self._last_received)
        postings = target_postings(
            self.stream, self.spec, F.lit(1).alias("n_rows"), received_at
        )
        return postings.withColumnRenamed("day", "ds")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_tables(self.spark) as save:
            self.days.add(batch_id, save(self._by_day(batch_df)), self._by_day)

    def read(self) -> DataFrame:
        return cents_to_dollars(self.days.read())

    @property
    def _last_received(self) -> str:
        return f"last_{self.received_column}"

    def _by_day(self, df: DataFrame) -> DataFrame:
        measures = measure_names(df, [*self.spec.keys, self._last_received])
        last_received = F.max(self._last_received).alias(self._last_received)
        return df.groupBy(*self.days.keys).agg(*sum_columns(measures), last_received)

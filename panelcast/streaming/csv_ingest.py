"""Streaming ingestion of CSV exports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from panelcast.functions.money import cents_to_dollars
from panelcast.functions.sql import column
from panelcast.operators.densify import union_by_name
from panelcast.operators.postings import exact_measure, measure_names, sum_columns
from panelcast.sources.commits import CommitLog
from panelcast.sources.csv_exports import (
    POSTINGS,
    QUARANTINE,
    CsvExports,
    read_ingested_table,
    small_file_packing,
)
from panelcast.streaming.job import StreamJob


class CsvIngest(StreamJob):
    """Appends each new file's lines exactly once to a typed table or a quarantine table."""

    def __init__(self, exports: CsvExports, folder: str):
        super().__init__(exports.spark, folder)
        self.exports = exports
        self.log = CommitLog(exports.spark, f"{folder}/ingested")

    def catch_up(self) -> None:
        with small_file_packing(self.spark):
            super().catch_up()

    def writers(self) -> dict[str, DataStreamWriter]:
        def on_batch(lines: DataFrame, batch_id: int) -> None:
            if not self.log.find(f"batch-{batch_id}"):
                self.exports.ingest(lines, self.log, f"batch-{batch_id}")

        return {
            "lines": self.exports.lines(streaming=True).writeStream.foreachBatch(
                on_batch
            )
        }

    def table(self, name: str) -> DataFrame:
        """Read all rows ingested so far into the ``postings`` or ``quarantine`` table."""
        commits = list(self.log.newest_first())
        return (
            read_ingested_table(commits, name)
            if commits
            else self.exports.empty_table(name)
        )

    def read(self) -> DataFrame:
        """Return line counts per file and status, plus date ranges and totals for valid lines."""
        postings = self.table(POSTINGS)
        keys = ["file_path", "status"]
        measures = (*self.exports.amounts, *self.exports.counts)
        measures_df = postings.select(
            *keys,
            column(self.exports.entity_column).alias("series_id"),
            "ds",
            *(exact_measure(postings, name) for name in measures),
        )
        valid_stats = measures_df.groupBy(*keys).agg(
            F.count("*").alias("n_lines"),
            F.count_distinct("series_id").alias("n_entities"),
            F.min("ds").alias("first_day"),
            F.max("ds").alias("last_day"),
            *sum_columns(measure_names(measures_df, [*keys, "series_id"])),
        )
        rejected_stats = (
            self.table(QUARANTINE).groupBy(*keys).agg(F.count("*").alias("n_lines"))
        )
        return union_by_name([cents_to_dollars(valid_stats), rejected_stats])

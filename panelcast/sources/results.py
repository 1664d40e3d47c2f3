"""Storage for forecast run results."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators.densify import union_by_name
from panelcast.operators.panel import Panel, is_selected
from panelcast.sources.commits import Commit
from panelcast.sources.slots import PartitionStore


class ResultStore(PartitionStore):
    """Stores ``predictions``, ``metrics`` and ``candidates`` by dataset, selection and as-of month.

    A single-series run has its own selection, so it never replaces a run on all series.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        partition_keys = ("dataset", "selection", "as_of")
        super().__init__(
            spark, f"{base_dir}/results", partition_keys, filed_by=partition_keys
        )

    def save_run(
        self,
        panel: Panel,
        selection: str,
        tables: Mapping[str, DataFrame],
        label: str = "run",
    ) -> Commit:
        """Save a run's tables and record a ``status`` for each dataset.

        The status is ``ok``, or the reason no forecast was produced: ``unknown_series``,
        ``not_eligible`` or ``all_failed``.
        """
        selected = is_selected(selection)
        tagged_tables = {
            name: tables[name].withColumn("selection", F.lit(selection))
            for name in tables
        }
        series_df = panel.roster.withColumns(
            {"selection": F.lit(selection), "selected": selected}
        )
        return self.save(
            self._records(series_df, tagged_tables["metrics"]),
            tagged_tables,
            label=label,
        )

    def save_selections(
        self, tables: Mapping[str, DataFrame], attachments: Mapping[str, DataFrame]
    ) -> Commit:
        """Save the tables of multiple runs in one commit. Each row must have a ``selection``."""
        series_keys_df = tables["metrics"].select(*self.slot, "series_id").distinct()
        series_df = series_keys_df.withColumns(
            {"selected": F.lit(True), "eligible": F.lit(True)}
        )
        return self.save(
            self._records(series_df, tables["metrics"]), tables, attachments
        )

    def _records(self, series_df: DataFrame, metrics_df: DataFrame) -> DataFrame:
        status = (
            F.when(F.col("n_selected") == 0, "unknown_series")
            .when(F.col("n_eligible") == 0, "not_eligible")
            .when(F.col("n_failed") == F.col("n_rows"), "all_failed")
            .otherwise("ok")
        )
        input_dfs = [
            series_df.select(*self.slot, "selected", "eligible"),
            metrics_df.select(*self.slot, "status"),
        ]
        return (
            union_by_name(input_dfs)
            .groupBy(*self.slot)
            .agg(
                F.count_if("selected").alias("n_selected"),
                F.count_if(F.col("selected") & F.col("eligible")).alias("n_eligible"),
                F.count("status").alias("n_rows"),
                F.count_if(F.col("status") == "failed").alias("n_failed"),
            )
            .withColumns({"status": status, "saved_at": F.current_timestamp()})
        )

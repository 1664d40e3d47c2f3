"""Alerts for running totals that exceed an entity's upper outlier fence."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.money import cents_to_dollars
from panelcast.operators.postings import target_cents, usable_postings
from panelcast.settings import PanelSpec
from panelcast.sources.keyed_table import KeyedTable
from panelcast.streaming.job import StatefulAggregationJob


class OutlierAlerts(StatefulAggregationJob):
    """Maintains open alerts, deleting any whose total falls back within the fence after reversals.

    ``fences`` is a stored result of :func:`~panelcast.operators.profile.series_fences`.
    """

    def __init__(
        self, stream: DataFrame, folder: str, spec: PanelSpec, fences: DataFrame
    ):
        super().__init__(stream.sparkSession, folder)
        self.stream, self.spec = stream, spec
        self.fences = fences.filter(~F.col("series_id").eqNullSafe(spec.total_name))
        self.alerts = KeyedTable(self.spark, f"{folder}/alerts", spec.keys, ["ds"])

    def aggregates(self) -> DataFrame:
        postings = usable_postings(
            self.stream, self.spec, target_cents(self.stream, self.spec)
        )
        ds = F.expr(self.spec.grain.period_end("day")).alias("ds")
        return postings.groupBy(*self.spec.keys, ds).agg(
            F.sum("y_cents").alias("y_cents")
        )

    def apply(self, updates: DataFrame, batch_id: int) -> None:
        keys, y = self.alerts.keys, F.col("y_cents")
        joined = self.fences.join(updates, self.spec.keys).select(
            *keys,
            y,
            "upper_1_5_cents",
            (y > F.col("upper_2_0_cents")).alias("beyond_2_0"),
        )
        self.alerts.merge(
            batch_id, joined.filter(y > F.col("upper_1_5_cents")), updates.select(keys)
        )

    def read(self) -> DataFrame:
        return cents_to_dollars(self.alerts.read())

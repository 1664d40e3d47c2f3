"""Incremental maintenance of the prepared panel from the target and auxiliary streams."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.operators.densify import union_by_name
from panelcast.operators.postings import measures_by_source, usable_postings
from panelcast.plans.incremental import IncrementalPanel
from panelcast.settings import PanelSpec
from panelcast.sources.keyed_table import N_BUCKETS
from panelcast.streaming.job import MicroBatchJob
from panelcast.workspace import scratch_tables


class LivePanel(MicroBatchJob):
    """Merges each batch into an :class:`~panelcast.plans.incremental.IncrementalPanel`."""

    def __init__(
        self,
        streams: Mapping[str, DataFrame],
        folder: str,
        spec: PanelSpec,
        excluded: DataFrame | None = None,
        n_buckets: int = N_BUCKETS,
    ):
        super().__init__(streams[spec.target].sparkSession, folder)
        self.streams, self.spec = streams, spec
        self.panel = IncrementalPanel(self.spark, folder, spec, excluded, n_buckets)

    def rows(self) -> DataFrame:
        sources = []
        for name, measures in measures_by_source(self.streams, self.spec).items():
            is_target = F.lit(name == self.spec.target).alias("is_target")
            sources.append(
                usable_postings(self.streams[name], self.spec, is_target, *measures)
            )
        return union_by_name(sources)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_tables(self.spark) as save:
            self.panel.add(batch_id, batch_df, save)

    def read(self) -> DataFrame:
        return self.panel.read()

"""Track which entities have enough history and which have become stale."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.operators.postings import spans, usable_postings, drop_excluded_entities
from panelcast.operators.trimming import entity_bounds, with_eligibility
from panelcast.settings import PanelSpec
from panelcast.sources.keyed_table import KeyedTable
from panelcast.streaming.job import StatefulAggregationJob


class EligibilityTracker(StatefulAggregationJob):
    """Publishes every entity's status after each batch.

    Newer data for other entities can make an entity stale, so each batch recomputes all statuses.
    """

    def __init__(
        self,
        stream: DataFrame,
        folder: str,
        spec: PanelSpec,
        excluded: DataFrame | None = None,
    ):
        super().__init__(stream.sparkSession, folder)
        self.stream = stream
        self.spec = spec
        self.excluded = excluded
        self.statuses = KeyedTable(self.spark, f"{folder}/statuses", spec.keys)

    def aggregates(self) -> DataFrame:
        postings = usable_postings(self.stream, self.spec)
        return spans(postings, self.spec.keys, F.count("*").alias("n_rows"))

    def apply(self, updates: DataFrame, batch_id: int) -> None:
        existing = self.statuses.read_before(batch_id, updates, whole=True).select(
            updates.columns
        )
        merged = existing.join(updates, self.spec.keys, "left_anti").unionByName(
            drop_excluded_entities(updates, self.spec, self.excluded)
        )
        eligibility = with_eligibility(entity_bounds(merged, self.spec), self.spec)
        status_cols = ("start_date", "end_date", "n_months", "months_missing", "status")
        self.statuses.replace(
            batch_id, eligibility.select(*updates.columns, *status_cols)
        )

    def read(self) -> DataFrame:
        return self.statuses.read()

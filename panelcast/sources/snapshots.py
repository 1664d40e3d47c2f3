"""Panel snapshots and the handoff records that forecasting uses to locate them."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators.panel import Panel, Prepared
from panelcast.settings import PanelSpec
from panelcast.sources.commits import Commit
from panelcast.sources.slots import PartitionStore, read_recorded_partitions
from panelcast.workspace import materialize

PARTITION_COLUMNS = ("dataset", "as_of")


class SnapshotError(RuntimeError):
    """Raised when a handoff record refers to a missing or incomplete snapshot."""


@dataclass(frozen=True)
class Snapshot(Panel):
    """The ``panel`` and ``summary`` of one or more datasets, as read from a store."""

    spec: PanelSpec
    panel: DataFrame
    summary: DataFrame
    version: str
    """Name of the latest commit that contributed rows."""

    @classmethod
    def of_commit(cls, commit: Commit) -> "Snapshot":
        """Load the full snapshot written by a single preparation run."""
        spec = PanelSpec.from_json(commit.info["settings"])
        return cls(
            spec,
            commit.read("panel"),
            commit.read("summary"),
            commit.path.rsplit("/", 1)[1],
        )

    @property
    def roster(self) -> DataFrame:
        eligible = "valid AND months_missing = 0 AS eligible"
        return self.summary.selectExpr(
            *self.spec.saved_keys, "start_date", "end_date", eligible
        )

    def history(self, selected_series: DataFrame) -> DataFrame:
        return self.panel.join(selected_series, self.spec.saved_keys)


class SnapshotStore(PartitionStore):
    """Stores one snapshot per dataset and as-of month."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(
            spark, f"{folder}/snapshots", PARTITION_COLUMNS, filed_by=["dataset"]
        )

    def save_prepared(
        self,
        prepared: Prepared,
        input_path: str | None = None,
        attachments: Mapping[str, DataFrame] | None = None,
        label: str = "run",
        extra_tables: Mapping[str, DataFrame] | None = None,
        **info: Any,
    ) -> Commit:
        """Save the panel, summary and any attachments together with their handoff records."""
        spec = prepared.spec
        prepared = prepared.materialized()
        n_periods = F.expr(spec.grain.distance("start_date", "end_date")) + 1
        records = prepared.roster.groupBy(*PARTITION_COLUMNS).agg(
            F.max("end_date").alias("end_date"),
            F.count("*").alias("n_series"),
            F.sum(n_periods).alias("n_rows"),
            F.lit(spec.to_json()).alias("settings"),
            F.lit(input_path).cast("string").alias("input_path"),
            F.current_timestamp().alias("saved_at"),
        )
        return self.save(
            records,
            {
                "panel": prepared.panel,
                "summary": prepared.summary,
                **(extra_tables or {}),
            },
            attachments=attachments,
            label=label,
            settings=spec.to_json(),
            **info,
        )

    def handoffs(self, dataset: str | None = None) -> DataFrame:
        """Return the latest handoff record for the given dataset, or for every dataset."""
        filters = {} if dataset is None else {"dataset": dataset}
        return self.latest_records(["dataset"], "end_date", **filters)

    def load(self, dataset: str | None = None) -> Snapshot:
        """Load the latest snapshots, which are empty if preparation filtered out every series."""
        handoffs = materialize(self.handoffs(dataset))
        if dataset is not None or not handoffs.isEmpty():
            return load_snapshot(handoffs)
        return Snapshot.of_commit(self.log.latest())


def load_snapshot(handoffs: DataFrame) -> Snapshot:
    """Read only the snapshots referenced by ``handoffs`` and validate their row counts."""
    expected = handoffs.agg(
        F.sum("n_rows").alias("panel"),
        F.sum("n_series").alias("summary"),
        F.min("settings").alias("settings"),
        (F.min("settings") == F.max("settings")).alias("alike"),
        F.max("commit_path").alias("path"),
    ).first()
    if expected.path is None:
        raise SnapshotError("There is no hand-off record for this dataset")
    if not expected.alike:
        raise ValueError(
            "These datasets were prepared with different settings; choose one"
        )
    try:
        tables = read_recorded_partitions(
            handoffs, PARTITION_COLUMNS, ("panel", "summary")
        )
    except (FileNotFoundError, AnalysisException) as error:
        raise SnapshotError(f"The handed-off snapshot is missing: {error}") from error
    for name, table in tables.items():
        if (row_count := table.count()) != expected[name]:
            raise SnapshotError(
                f"Snapshot {expected.path} is incomplete: "
                f"its {name} has {row_count} rows, not {expected[name]}"
            )
    version = expected.path.rsplit("/", 1)[1]
    return Snapshot(PanelSpec.from_json(expected.settings), version=version, **tables)

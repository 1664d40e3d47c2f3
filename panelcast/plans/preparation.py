"""Build a time series panel from dated transactions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.dates import Grain
from panelcast.operators.densify import union_by_name
from panelcast.operators.panel import Prepared
from panelcast.operators.postings import (
    rejected_postings,
    roll_up,
    measures_by_source,
    spans,
    usable_postings,
    filter_within_spans,
    drop_excluded_entities,
)
from panelcast.settings import PanelSpec
from panelcast.sources.commits import Commit
from panelcast.sources.snapshots import SnapshotStore
from panelcast.workspace import materialize


def prepare(
    sources: Mapping[str, DataFrame],
    spec: PanelSpec,
    excluded_df: DataFrame | None = None,
) -> Prepared:
    """Aggregate postings into gap-filled, trimmed series per entity and in total.

    Each source is read once. ``excluded_df`` is an optional table of entities to exclude.
    """
    postings = {
        name: usable_postings(sources[name], spec, *measures)
        for name, measures in measures_by_source(sources, spec).items()
    }
    return prepare_postings(
        postings.pop(spec.target), list(postings.values()), spec, excluded_df
    )


def prepare_postings(
    target_df: DataFrame,
    side_dfs: Sequence[DataFrame],
    spec: PanelSpec,
    excluded_df: DataFrame | None,
) -> Prepared:
    """Like :func:`prepare`, but from valid postings or their sums. Side sums must be daily."""
    sums = materialize(
        drop_excluded_entities(
            roll_up(target_df, spec.keys, spec.grain), spec, excluded_df
        )
    )
    if side_dfs:
        daily_side_sums = roll_up(union_by_name(side_dfs), spec.keys, Grain.DAILY)
        in_span_sums = filter_within_spans(
            daily_side_sums, spans(sums, spec.keys), spec.keys
        )
        sums = union_by_name(
            [sums, materialize(roll_up(in_span_sums, spec.keys, spec.grain))]
        )
    return Prepared.from_sums(sums, spec)


def prepare_and_save(
    sources: Mapping[str, DataFrame],
    spec: PanelSpec,
    store: SnapshotStore,
    excluded_df: DataFrame | None = None,
    input_path: str | None = None,
) -> Commit:
    """Prepare the panel and save the snapshot with its handoff record and quarantined rows."""
    source_measures = measures_by_source(sources, spec)
    quarantine = {
        f"quarantine/{name}": rejected_postings(sources[name], spec)
        for name in source_measures
    }
    return store.save_prepared(
        prepare(sources, spec, excluded_df), input_path, quarantine
    )


def entity_statuses(
    source_df: DataFrame, spec: PanelSpec, excluded_df: DataFrame | None = None
) -> DataFrame:
    """Return each entity's and the total's ``status``: ``eligible``, or the reason it is not."""
    entity_spans = materialize(spans(usable_postings(source_df, spec), spec.keys))
    included_statuses = Prepared.from_sums(
        drop_excluded_entities(entity_spans, spec, excluded_df), spec
    ).bounds
    excluded_statuses = (
        entity_spans.filter(~F.col("series_id").eqNullSafe(spec.total_name))
        .join(included_statuses, spec.keys, "left_anti")
        .withColumn("status", F.lit("excluded"))
    )
    return union_by_name([included_statuses, excluded_statuses]).select(
        *spec.keys, "status", "n_months", "months_missing"
    )

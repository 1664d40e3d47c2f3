"""Point-in-time snapshots for past monthly deliveries.

A delivery contains every row received up to the end of its month, and is identified by that date.
"""

from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.operators.audits import find_restatements
from panelcast.operators.joins import join_group_facts
from panelcast.operators.panel import Prepared
from panelcast.operators.postings import (
    measure_names,
    roll_up,
    target_postings,
    drop_excluded_entities,
)
from panelcast.settings import PanelSpec
from panelcast.sources.snapshots import SnapshotStore
from panelcast.workspace import materialize, run_concurrently


def backfill_deliveries(
    source_df: DataFrame,
    spec: PanelSpec,
    store: SnapshotStore,
    excluded_df: DataFrame | None = None,
    received_column: str = "received_at",
    deliveries_per_commit: int = 120,
) -> None:
    """Backfill snapshots for past deliveries, keeping the latest delivery for each as-of month.

    Deliveries are saved oldest first, in batches of one query plan each, so the hand-off record
    ends up pointing to the latest. A rerun skips the deliveries that are already saved.
    """
    delivery_col = _delivery_month(received_column)
    deliveries = sorted(
        row.delivery for row in source_df.select(delivery_col).distinct().collect()
    )
    dataset = spec.name or spec.total_label or spec.target
    saved_deliveries = {
        day
        for commit in store.log.newest_first()
        if commit.info.get("backfilled_dataset") == dataset
        for day in commit.info["deliveries"]
    }
    if not (
        pending_deliveries := [
            day for day in deliveries if day.isoformat() not in saved_deliveries
        ]
    ):
        return
    increments_df = _delivery_increments(source_df, spec, excluded_df, received_column)
    delivery_spec = replace(spec, scope=("delivery",), name=dataset)
    for start in range(0, len(pending_deliveries), deliveries_per_commit):
        batch = pending_deliveries[start : start + deliveries_per_commit]
        prepared = Prepared.from_sums(
            _cumulative_sums_by_delivery(increments_df, batch, spec), delivery_spec
        )
        store.save_prepared(
            _keep_latest_delivery_per_month(prepared),
            label="backfill",
            backfilled_dataset=dataset,
            deliveries=[day.isoformat() for day in batch],
        )


def restate_latest_delivery(
    source_df: DataFrame,
    spec: PanelSpec,
    folder: str,
    excluded_df: DataFrame | None = None,
    received_column: str = "received_at",
) -> DataFrame:
    """Save the snapshots before and after the latest delivery, and return the restatements between them."""
    spark = source_df.sparkSession
    latest_delivery = (
        source_df.select(_delivery_month(received_column))
        .agg(F.max("delivery"))
        .first()[0]
    )
    increments_df = _delivery_increments(source_df, spec, excluded_df, received_column)
    previous_df = increments_df.filter(F.col("delivery") < F.lit(latest_delivery))
    versions = {"previous": previous_df, "current": increments_df}

    def save_and_read_panel(version: str) -> DataFrame:
        prepared = Prepared.from_sums(versions[version].drop("delivery"), spec)
        return (
            SnapshotStore(spark, f"{folder}/{version}")
            .save_prepared(prepared)
            .read("panel")
        )

    return find_restatements(
        *run_concurrently(spark, save_and_read_panel, versions), spec.keys
    )


def _delivery_month(received_column: str) -> Column:
    return F.last_day(received_column).alias("delivery")


def _delivery_increments(
    source_df: DataFrame,
    spec: PanelSpec,
    excluded_df: DataFrame | None,
    received_column: str,
) -> DataFrame:
    """Compute each delivery's incremental sums per period in a single pass over the postings."""
    postings_df = target_postings(source_df, spec, _delivery_month(received_column))
    sums_df = roll_up(postings_df, [*spec.keys, "delivery"], spec.grain)
    return materialize(drop_excluded_entities(sums_df, spec, excluded_df))


def _cumulative_sums_by_delivery(
    increments_df: DataFrame, deliveries: list[date], spec: PanelSpec
) -> DataFrame:
    """Compute cumulative sums and forward-fill each across deliveries until its next update."""
    cumulative_window = Window.partitionBy(*spec.keys, "ds").orderBy("delivery")
    measures = measure_names(increments_df, [*spec.keys, "delivery"])
    cumulative_df = increments_df.withColumns(
        {name: F.sum(name).over(cumulative_window) for name in measures}
        | {
            "first_day": F.min("first_day").over(cumulative_window),
            "last_day": F.max("last_day").over(cumulative_window),
            "changed": F.lead("delivery").over(cumulative_window),
        }
    )
    date_literals = ", ".join(f"DATE'{day}'" for day in deliveries)
    is_effective = "day >= delivery AND (changed IS NULL OR day < changed)"
    effective_deliveries = F.expr(
        f"filter(array({date_literals}), day -> {is_effective})"
    )
    return (
        materialize(cumulative_df)
        .withColumn("delivery", F.explode(effective_deliveries))
        .drop("changed")
    )


def _keep_latest_delivery_per_month(prepared: Prepared) -> Prepared:
    latest_deliveries_df = prepared.roster.groupBy("as_of").agg(
        F.max("delivery").alias("delivery"), F.count("*").alias("n_series")
    )
    bounds_df = join_group_facts(
        prepared.bounds, latest_deliveries_df, ["as_of", "delivery"], "n_series"
    )
    return replace(prepared, bounds=bounds_df.drop("n_series"))

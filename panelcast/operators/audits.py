"""Audit reports on the data that preparation rejects, excludes or changes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.dates import Grain
from panelcast.functions.sql import column
from panelcast.operators.postings import (
    excluded_series_ids,
    with_posting_status,
    roll_up,
    target_cents,
    usable_postings,
)
from panelcast.operators.trimming import entity_bounds
from panelcast.settings import PanelSpec


def posting_totals(postings: DataFrame, spec: PanelSpec) -> DataFrame:
    """Return the row count, total amount and date range for each ``posting_status``."""
    return postings.groupBy(F.col("posting_status").alias("status")).agg(
        F.count("*").alias("n_rows"),
        F.sum(target_cents(postings, spec)).alias("amount_cents"),
        F.min("posting_day").alias("first_day"),
        F.max("posting_day").alias("last_day"),
    )


def reconcile_amounts(
    source: DataFrame, spec: PanelSpec, excluded: DataFrame
) -> DataFrame:
    """Split each entity's raw amount into rejected, excluded, trimmed and kept, to the cent.

    Rows with a null entity are reported under the empty string.
    """
    postings = with_posting_status(source, spec).select(
        F.coalesce(column(spec.entity_column).cast("string"), F.lit("")).alias(
            "series_id"
        ),
        F.when(F.col("posting_status") == "usable", F.col("posting_day")).alias("day"),
        target_cents(source, spec),
        F.lit(1).alias("n_rows"),
    )
    entity_window = Window.partitionBy("series_id")
    monthly_sums = roll_up(postings, ["series_id"], Grain.MONTHLY).withColumns(
        {
            "day": F.col("first_day"),
            "first_day": F.min("first_day").over(entity_window),
            "last_day": F.max("last_day").over(entity_window),
        }
    )
    excluded_ids = excluded_series_ids(excluded, spec).withColumn("listed", F.lit(True))
    category = (
        F.when(F.isnull("day"), "rejected")
        .when(
            F.col("listed") | F.col("series_id").isin(list(spec.excluded)), "excluded"
        )
        .when(F.col("day").between(F.col("lo"), F.col("hi")), "kept")
        .otherwise("trimmed")
    )
    return (
        entity_bounds(monthly_sums, spec)
        .join(excluded_ids, "series_id", "left")
        .withColumn("fate", category)
        .groupBy(F.col("series_id").alias(spec.entity_column))
        .agg(
            F.sum("n_rows").alias("n_rows"),
            _sum_if(F.col("fate") == "kept", "n_rows").alias("n_kept"),
            F.sum("y_cents").alias("raw_amount_cents"),
            *(
                _sum_if(F.col("fate") == name, "y_cents").alias(f"{name}_amount_cents")
                for name in ("rejected", "excluded", "trimmed", "kept")
            ),
        )
    )


def side_source_coverage(
    side_source: DataFrame, spec: PanelSpec, target_spans: DataFrame
) -> DataFrame:
    """Count side-source rows per entity: before, inside or after the target's span, or unmatched.

    ``spec`` describes the side source; its value column is the amount to reconcile.
    """
    postings = usable_postings(
        side_source, spec, target_cents(side_source, spec), F.lit(1).alias("n_rows")
    )
    daily_sums = roll_up(postings, spec.keys, Grain.DAILY).drop("first_day", "last_day")
    coverage_status = (
        F.when(F.isnull("first_day"), "unmatched")
        .when(F.col("ds") < F.col("first_day"), "before")
        .when(F.col("ds") > F.col("last_day"), "after")
        .otherwise("inside")
    )
    return (
        daily_sums.join(target_spans, spec.keys, "left")
        .withColumn("place", coverage_status)
        .groupBy(*spec.keys)
        .agg(
            *(
                _sum_if(F.col("place") == name, "n_rows").alias(f"n_{name}")
                for name in ("before", "inside", "after", "unmatched")
            ),
            _sum_if(F.col("place") == "inside", "y_cents").alias("kept_amount_cents"),
            _sum_if(F.col("place") != "inside", "y_cents").alias("lost_amount_cents"),
        )
    )


def find_restatements(
    previous: DataFrame, current: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the periods that were ``added``, ``removed`` or ``restated`` between two panels."""
    previous_y = F.col("previous_y")
    current_y = F.col("current_y")
    change_type = (
        F.when(previous_y.isNull(), "added")
        .when(current_y.isNull(), "removed")
        .otherwise("restated")
    )
    delta = (
        F.rint(F.zeroifnull(current_y) * 100) - F.rint(F.zeroifnull(previous_y) * 100)
    ) / 100
    return (
        previous.select(*keys, "ds", F.col("y").alias("previous_y"))
        .join(
            current.select(*keys, "ds", F.col("y").alias("current_y")),
            [*keys, "ds"],
            "full",
        )
        .filter(~previous_y.eqNullSafe(current_y))
        .select(
            *keys,
            "ds",
            change_type.alias("change"),
            previous_y,
            current_y,
            delta.alias("delta"),
        )
    )


def total_series_discrepancies(periods: DataFrame, spec: PanelSpec) -> DataFrame:
    """Compare the total series' ``y_cents`` with the sum of its members in each of its periods."""
    is_total = F.col("series_id") == spec.total_name
    return (
        periods.groupBy(*spec.scope, "ds")
        .agg(
            F.sum(F.when(is_total, F.col("y_cents"))).alias("total_value_cents"),
            _sum_if(~is_total, "y_cents").alias("members_value_cents"),
            F.count_if(~is_total).alias("n_members"),
        )
        .filter(F.isnotnull("total_value_cents"))
        .withColumn(
            "gap_cents", F.col("total_value_cents") - F.col("members_value_cents")
        )
    )


def _sum_if(condition: Column, column_name: str) -> Column:
    return F.sum(F.when(condition, F.col(column_name)).otherwise(0))

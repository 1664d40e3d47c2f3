"""Queries that build daily series, prepared panels, series summaries and snapshots."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.dates import (
    LENIENT_DATE_FORMATS,
    Grain,
    calendar_parts,
    with_parsed_date,
)
from panelcast.functions.money import cents_to_dollars
from panelcast.functions.sql import column, to_column_map
from panelcast.operators.configs import with_config_status
from panelcast.operators.densify import (
    join_side_sources,
    densify_with_total,
    resample,
    union_by_name,
)
from panelcast.operators.holidays import HOLIDAY_COLUMNS, holidays_for_bounds
from panelcast.operators.panel import Prepared
from panelcast.operators.postings import (
    roll_up,
    measures_by_source,
    spans,
    target_postings,
    usable_postings,
    drop_excluded_entities,
)
from panelcast.operators.series import future_periods, split_holdout
from panelcast.plans.configured import prepare_configured
from panelcast.plans.deliveries import backfill_deliveries, restate_latest_delivery
from panelcast.plans.preparation import prepare_and_save
from panelcast.queries.inputs import (
    CHARGES,
    CHARGES_AND_COUNTS,
    CHARGES_AND_SIDES,
    CUSTOMERS,
    SUPPLIERS,
    read_billing_sources,
    read_exclusions,
    create_charges_snapshot,
    prepared_billing,
    prepared_orders,
    read_table,
    save_tables,
)
from panelcast.settings import ForecastSpec, PanelSpec
from panelcast.sources.snapshots import PARTITION_COLUMNS, SnapshotStore
from panelcast.workspace import materialize, new_scratch_path

_BACKFILL_COLUMNS = """
    as_of string, series_id string, delivery date, start_date date, end_date date,
    n_months bigint, months_missing int, total_value double, eligible boolean"""
_CONFIGURED_COLUMNS = """
    config_name string, as_of string, series_id string, ds date, y double, extras array<double>,
    minor_holiday int, major_holiday int, observed_holiday int"""


def densify_daily(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate charges by entity and day, zero-filling the gaps between postings."""
    postings = target_postings(read_table(spark, sf_dir, "charges"), CHARGES_AND_COUNTS)
    return cents_to_dollars(resample(postings, CHARGES.keys, Grain.DAILY))


def resample_weekly(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate charges by entity and Monday-to-Sunday week, keeping the partial last week."""
    postings = target_postings(read_table(spark, sf_dir, "charges"), CHARGES_AND_COUNTS)
    return cents_to_dollars(resample(postings, CHARGES.keys, Grain.WEEKLY))


def combine_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join daily charges to payments and visits, with nulls outside a side source's date range."""
    extra_columns = ("charge_count", "total_payment", "payment_count", "visit_count")
    spec = replace(CHARGES, extra_columns=extra_columns)
    sources = read_billing_sources(spark, sf_dir)
    target_df, *side_dfs = (
        roll_up(usable_postings(sources[name], spec, *measures), spec.keys, Grain.DAILY)
        for name, measures in measures_by_source(sources, spec).items()
    )
    return cents_to_dollars(join_side_sources(target_df, side_dfs, spec.keys))


def add_total_series(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the daily series of each non-excluded entity, plus their total series."""
    return _daily_with_total(spark, sf_dir, CHARGES_AND_COUNTS)


def calendar_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the daily series with month, year, day, weekday and week columns."""
    daily_df = _daily_with_total(spark, sf_dir, CHARGES).drop("n_entities")
    return daily_df.withColumns(to_column_map(**calendar_parts("ds")))


def trim_bounds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each series' usable date range after trimming partial first and last months."""
    bounds = _prepare_dates_only(spark, sf_dir).bounds
    return bounds.select(
        "series_id", "first_day", "last_day", "lo", "hi", "n_kept_days"
    )


def holiday_calendar(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return US holidays and their classes for the panel's years and the following year."""
    return holidays_for_bounds(_prepare_dates_only(spark, sf_dir).bounds)


def future_regressors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each eligible series' next three month-ends with their holiday counts."""
    return future_periods(
        _prepare_dates_only(spark, sf_dir).eligible(), CHARGES, ForecastSpec()
    )


def prepare_monthly_panel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Prepare and save the monthly panel with side measures and holidays, and read it back."""
    return _saved_panel(spark, sf_dir, Grain.MONTHLY)


def prepare_weekly_panel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Save and return the weekly (Monday-to-Sunday) panel. Trimming is still month-based."""
    return _saved_panel(spark, sf_dir, Grain.WEEKLY)


def prepare_daily_panel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Save and return the daily panel."""
    return _saved_panel(spark, sf_dir, Grain.DAILY)


def prepare_mixed_dates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Save and return the monthly panel with lenient date parsing, counting the recovered rows."""
    sources = read_billing_sources(spark, sf_dir)
    extra_columns = (*CHARGES_AND_SIDES.extra_columns, "n_recovered")
    spec = replace(
        CHARGES, extra_columns=extra_columns, date_formats=LENIENT_DATE_FORMATS
    )
    parsed_df = with_parsed_date(sources["charges"], spec.date_column, "standard_day")
    sources["charges"] = parsed_df.withColumn(
        "n_recovered", F.isnull("standard_day").cast("int")
    )
    store = SnapshotStore(spark, new_scratch_path(spark, "project"))
    commit = prepare_and_save(
        sources, spec, store, read_exclusions(spark, sf_dir), sf_dir
    )
    return commit.read("panel").select("series_id", "ds", "y", *extra_columns)


def prepare_unrounded_measures(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Save and return unrounded monthly sums of tax and quantity, per supplier and in total."""
    tax_expr = "l_extendedprice * (1 - l_discount) * l_tax"
    measures = to_column_map(tax=tax_expr, quantity="double(l_quantity)")
    sources = {"lineitem": read_table(spark, sf_dir, "lineitem").withColumns(measures)}
    spec = replace(
        SUPPLIERS, value_column="tax", extra_columns=("quantity",), round_to_cents=False
    )
    store = SnapshotStore(spark, new_scratch_path(spark, "project"))
    commit = prepare_and_save(sources, spec, store, input_path=sf_dir)
    return commit.read("panel").drop(*PARTITION_COLUMNS, *HOLIDAY_COLUMNS)


def prepare_series_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Save and return each series' date range, staleness, size, validity and outlier counts."""
    summary = prepared_billing(spark, sf_dir).summary
    return (
        save_tables(spark, "profile", summary=summary)
        .read("summary")
        .drop(*PARTITION_COLUMNS)
    )


def customer_monthly_panel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return monthly order value per customer and in total: a sparse, high-cardinality panel."""
    return prepared_orders(spark, sf_dir, CUSTOMERS).panel.drop(*PARTITION_COLUMNS)


def customer_series_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return summary statistics of monthly order value, per customer and in total."""
    return prepared_orders(spark, sf_dir, CUSTOMERS).summary.drop(*PARTITION_COLUMNS)


def load_model_input(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load a saved snapshot's eligible series, indexed by period and split into train/holdout."""
    snapshot = SnapshotStore(spark, create_charges_snapshot(spark, sf_dir)).load()
    history = snapshot.history(snapshot.eligible())
    periods = split_holdout(history, CHARGES.saved_keys, ForecastSpec())
    return periods.select(
        "as_of", "series_id", "ds", "position", "segment", "y", *HOLIDAY_COLUMNS
    )


def validate_configs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate each stored configuration's column roles against the source table schemas."""
    configs = read_table(spark, sf_dir, "prep_configs")
    validated_df = with_config_status(configs, read_billing_sources(spark, sf_dir))
    return validated_df.select("config_name", "status", "grain")


def prepare_from_configs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Save a snapshot for every valid configuration, and return the union of their panels."""
    configs = read_table(spark, sf_dir, "prep_configs")
    project_dir = new_scratch_path(spark, "project")
    commits = prepare_configured(
        configs, read_billing_sources(spark, sf_dir), project_dir, sf_dir
    )
    panels = [
        commit.read("panel").select(
            F.col("dataset").alias("config_name"),
            "as_of",
            "series_id",
            "ds",
            "y",
            F.array(*map(column, spec.extra_columns))
            .cast("array<double>")
            .alias("extras"),
            *HOLIDAY_COLUMNS,
        )
        for spec, commit in commits.items()
    ]
    return (
        union_by_name(panels)
        if panels
        else spark.createDataFrame([], _CONFIGURED_COLUMNS)
    )


def prepare_delivery_backfill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill the snapshot of every past monthly delivery, and list the series in each."""
    store = SnapshotStore(spark, new_scratch_path(spark, "project"))
    charges = read_table(spark, sf_dir, "charges")
    backfill_deliveries(charges, CHARGES, store, read_exclusions(spark, sf_dir))
    if not store.log.latest():
        return spark.createDataFrame([], _BACKFILL_COLUMNS)
    return store.read("summary").select(
        "as_of",
        "series_id",
        "delivery",
        "start_date",
        "end_date",
        "n_months",
        "months_missing",
        "total_value",
        (F.col("valid") & (F.col("months_missing") == 0)).alias("eligible"),
    )


def snapshot_restatements(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the months added, removed or changed by the latest delivery's new and late rows."""
    charges = read_table(spark, sf_dir, "charges")
    output_dir = new_scratch_path(spark, "restatements")
    return restate_latest_delivery(
        charges, CHARGES, output_dir, read_exclusions(spark, sf_dir)
    )


def _daily_with_total(spark: SparkSession, sf_dir: str, spec: PanelSpec) -> DataFrame:
    postings = target_postings(read_table(spark, sf_dir, "charges"), spec)
    daily_df = roll_up(postings, spec.keys, Grain.DAILY)
    included_df = materialize(
        drop_excluded_entities(daily_df, spec, read_exclusions(spark, sf_dir))
    )
    return cents_to_dollars(densify_with_total(included_df, spec))


def _prepare_dates_only(spark: SparkSession, sf_dir: str) -> Prepared:
    """Prepare the charges without measures, so only the date and entity columns are read."""
    entity_spans = spans(
        usable_postings(read_table(spark, sf_dir, "charges"), CHARGES), CHARGES.keys
    )
    included_df = drop_excluded_entities(
        entity_spans, CHARGES, read_exclusions(spark, sf_dir)
    )
    return Prepared.from_sums(included_df, CHARGES)


def _saved_panel(spark: SparkSession, sf_dir: str, grain: Grain) -> DataFrame:
    commit = prepare_and_save(
        read_billing_sources(spark, sf_dir),
        replace(CHARGES_AND_SIDES, grain=grain),
        SnapshotStore(spark, new_scratch_path(spark, "project")),
        read_exclusions(spark, sf_dir),
        sf_dir,
    )
    return commit.read("panel").drop(*PARTITION_COLUMNS)

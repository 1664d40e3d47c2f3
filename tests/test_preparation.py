"""Tests for data preparation rules, using small cases with hand-computed results."""

from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import functions as F

from panelcast import Grain, prepare
from panelcast.functions.money import cents_to_dollars
from panelcast.models.families import closed_form_family
from panelcast.operators.densify import join_side_sources
from panelcast.operators.holidays import generate_holidays
from panelcast.operators.postings import roll_up, target_postings
from tests.building import (
    MONTHLY,
    make_charges_df,
    make_monthly_rows,
    make_panel,
    collect_sorted_rows,
)

NO_TOTAL_SPEC = replace(MONTHLY, total_label=None)


def make_tables_from_spans(spark, spans: dict[str, tuple[str, str]]):
    return {
        "charges": make_charges_df(
            spark, [(day, entity, 1.0) for entity in spans for day in spans[entity]]
        )
    }


def test_side_source_is_zero_filled_within_its_date_range_and_null_outside(spark):
    def make_daily_totals(rows):
        charges_df = make_charges_df(
            spark, [(f"2019-01-0{day}", entity, amount) for entity, day, amount in rows]
        )
        return roll_up(target_postings(charges_df, MONTHLY), MONTHLY.keys, Grain.DAILY)

    target_df = make_daily_totals(
        [("A", 1, 10), ("A", 1, 5), ("A", 4, -3), ("B", 2, 7), (None, 2, 99)]
    )
    side_df = make_daily_totals([("A", 2, 4), ("A", 5, 6)]).withColumnRenamed(
        "y_cents", "paid_cents"
    )
    joined_df = cents_to_dollars(join_side_sources(target_df, [side_df], MONTHLY.keys))
    assert collect_sorted_rows(joined_df, "series_id", "ds", "y", "paid") == [
        ("A", "2019-01-01", 15, None),
        ("A", "2019-01-02", 0, 4),
        ("A", "2019-01-03", 0, 0),
        ("A", "2019-01-04", -3, 0),
        ("B", "2019-01-02", 7, None),
    ]


def test_partial_months_are_trimmed_before_eligibility_check(spark):
    spans = {
        "1 on both cut-offs": ("2018-03-10", "2019-06-28"),
        "2 a day past both": ("2018-03-11", "2019-06-27"),
        "3 whole December": ("2017-12-01", "2019-06-30"),
        "4 whole January": ("2018-01-01", "2019-01-31"),
        "5 single month": ("2019-05-01", "2019-05-31"),
        "6 just long enough": ("2018-10-01", "2019-06-30"),
        "7 too short": ("2018-11-01", "2019-06-30"),
    }
    bounds_df = prepare(make_tables_from_spans(spark, spans), NO_TOTAL_SPEC).bounds
    actual = collect_sorted_rows(
        bounds_df, "series_id", "start_date", "end_date", "n_months", "status"
    )
    assert [row[1:] for row in actual] == [
        ("2018-03-10", "2019-06-28", 16, "eligible"),
        ("2018-04-01", "2019-05-31", 14, "stale"),
        ("2018-01-01", "2019-06-30", 18, "eligible"),
        ("2018-01-01", "2018-12-31", 12, "stale"),
        (None, None, None, "trimmed_away"),
        ("2018-10-01", "2019-06-30", 9, "eligible"),
        ("2018-11-01", "2019-06-30", 8, "too_short"),
    ]


def test_total_series_gaps_are_excluded_from_counts_and_zero_filled_in_panel(spark):
    spans = {
        "early": ("2019-02-01", "2019-03-15"),
        "late": ("2019-06-20", "2019-07-31"),
    }
    prepared = prepare(make_tables_from_spans(spark, spans), MONTHLY)
    total_bounds_df = prepared.bounds.filter("series_id = 'ALL'")
    assert collect_sorted_rows(total_bounds_df, "n_months", "n_kept_days") == [
        (4, 28 + 15 + 11 + 31)
    ]
    monthly_totals = collect_sorted_rows(
        prepared.panel.filter("series_id = 'ALL'"), "ds", "y"
    )
    assert [y for _, y in monthly_totals] == [1, 1, 0, 0, 1, 1]


def test_value_on_iqr_fence_is_not_an_outlier(spark):
    summary_df = make_panel(
        spark, {"A": [-5, 10, 11, 12, 13, 14, 15, 21, 22]}, NO_TOTAL_SPEC
    ).summary
    assert collect_sorted_rows(
        summary_df, "outliers_1_5", "outliers_2_0", "negative_count"
    ) == [(2, 1, 1)]


@pytest.mark.parametrize(
    "totals, classes",
    [
        ((1, 2, 4, 8), ["Small", "Medium", "Medium", "Large"]),
        ((5, 5, 5), ["Small"] * 3),
    ],
)
def test_size_classes_follow_interpolated_quartiles(spark, totals, classes):
    series = {f"entity {index}": [total, 0] for index, total in enumerate(totals)}
    actual = collect_sorted_rows(
        make_panel(spark, series, NO_TOTAL_SPEC).summary, "series_id", "size_class"
    )
    assert [size_class for _, size_class in actual] == classes


def test_weekend_holidays_are_observed_on_the_nearest_weekday(spark):
    observed_df = generate_holidays(spark).filter(
        "year(ds) = 1999 AND holiday_class = 'observed'"
    )
    assert collect_sorted_rows(observed_df, "ds", "holiday_name") == [
        ("1999-07-05", "independence"),
        ("1999-12-24", "christmas"),
        ("1999-12-31", "new_year"),
    ]


def test_observed_holidays_can_be_excluded_from_counts(spark):
    sources = make_tables_from_spans(spark, {"A": ("2021-01-01", "2021-12-31")})
    panel_df = prepare(sources, replace(NO_TOTAL_SPEC, count_observed=False)).panel
    counts_df = panel_df.agg(
        *(F.sum(f"{kind}_holiday") for kind in ("minor", "major", "observed"))
    )
    assert tuple(counts_df.first()) == (4, 6, 0)


def test_supports_custom_source_column_names_and_types(spark):
    rows = [(date(2020, 2, 1), 7, 3, 0.5), (date(2020, 3, 30), 7, 4, None)]
    sales_df = spark.createDataFrame(
        rows, "`sold.on` date, `store no` int, `q``ty` int, `a.b` float"
    )
    spec = replace(
        NO_TOTAL_SPEC, target="sales", date_column="sold.on", entity_column="store no"
    )
    spec = replace(spec, value_column="q`ty", extra_columns=["a.b"])
    assert collect_sorted_rows(
        prepare({"sales": sales_df}, spec).panel, "series_id", "ds", "y", "`a.b`"
    ) == [
        ("7", "2020-02-29", 3, 0.5),
        ("7", "2020-03-31", 4, 0),
    ]


@pytest.mark.parametrize(
    "change",
    [
        {"target": "claims"},
        {"value_column": "received_at"},
        {"extra_columns": ["tips"]},
    ],
)
def test_rejects_spec_that_does_not_match_sources(spark, change):
    with pytest.raises(ValueError):
        prepare({"charges": make_charges_df(spark, [])}, replace(MONTHLY, **change))


def test_large_amounts_are_summed_with_cent_precision(spark):
    rows = (
        make_monthly_rows("A", [1e17, 1e17])
        + make_monthly_rows("A", [0.01])
        + make_monthly_rows("A", [-1e17])
    )
    prepared = prepare({"charges": make_charges_df(spark, rows)}, NO_TOTAL_SPEC)
    assert collect_sorted_rows(prepared.panel, "y") == [(0.01,), (1e17,)]
    assert collect_sorted_rows(prepared.summary, "total_value") == [(1e17,)]


def test_unrounded_values_propagate_to_panel_summary_and_forecast(spark):
    values = [0.004 + 0.00001 * month for month in range(24)]
    spec = replace(NO_TOTAL_SPEC, round_to_cents=False)
    prepared = make_panel(spark, {"A": values}, spec)
    assert [y for (y,) in collect_sorted_rows(prepared.panel, "y")] == pytest.approx(
        values, rel=1e-14
    )
    assert prepared.summary.first().total_value == pytest.approx(sum(values))
    best_model = closed_form_family().best(prepared.series()).first()
    assert best_model.future_yhat == pytest.approx([0.00424, 0.00425, 0.00426])

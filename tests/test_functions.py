"""Tests of row-level expressions. The malformed dates and CSV lines are synthetic."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType

from panelcast import Grain, PanelSpec
from panelcast.functions.arrays import mean, elementwise_mean
from panelcast.functions.dates import (
    LENIENT_DATE_FORMATS,
    SPREADSHEET_DATE_FORMATS,
    calendar_parts,
    with_parsed_date,
)
from panelcast.functions.errors import absolute_percentage_errors, to_two_places
from panelcast.functions.money import to_cents


def evaluate_columns(spark, *columns) -> list:
    exprs = [
        F.expr(column) if isinstance(column, str) else column for column in columns
    ]
    return list(spark.range(1).select(*exprs).first())


def test_parses_only_three_date_formats_by_default(spark):
    valid = [
        "2021-03-07",
        " 2021-03-07 ",
        "2021-03-07 23:59:59",
        "3/7/2021",
        "03/07/2021",
    ]
    invalid = [
        "2021-02-29",
        "2021-3-7",
        "2021-03-07 24:00:00",
        "2021-03-07\n",
        "9999-12-31",
        "",
        None,
    ]
    df = spark.range(1).select(F.explode(F.lit(valid + invalid)).alias("text"))
    days = [row.day for row in with_parsed_date(df, "text", "day").collect()]
    assert days == [date(2021, 3, 7)] * len(valid) + [None] * len(invalid)


def test_parses_configured_date_formats_ignoring_time_and_offset(spark):
    valid = [
        "2021-03-07T10:00:00",
        "2021/3/7 23:59-11:00",
        "20210307T00:00:01.25Z",
        "7-MAR-2021",
    ]
    invalid = ["2021-03-07T25:00", "2021-03-07T", "7-Mrz-2021", "13/13/2021"]
    df = spark.range(1).select(
        F.explode(F.lit([*valid, *invalid, "31/12/2020"])).alias("text")
    )
    days = [
        row.day
        for row in with_parsed_date(df, "text", "day", LENIENT_DATE_FORMATS).collect()
    ]
    assert days == [date(2021, 3, 7)] * len(valid) + [None] * len(invalid) + [
        date(2020, 12, 31)
    ]


def test_parses_month_names_and_two_digit_years(spark):
    valid = [
        "March 7, 2021",
        " mARCH 07, 2021 ",
        "7 march 2021",
        "3/7/21",
        "03/07/21",
        "2021-3-7",
    ]
    invalid = [
        "Mar 7, 2021",
        "March 7 2021",
        "February 30, 2021",
        "13/7/21",
        "3/7/21 10:00",
        "3/7/1",
    ]
    df = spark.createDataFrame(
        zip([*valid, *invalid, "1/1/69", "12/31/68"]), "text string"
    )
    days = [
        row.day
        for row in with_parsed_date(
            df, "text", "day", SPREADSHEET_DATE_FORMATS
        ).collect()
    ]
    boundary_dates = [date(1969, 1, 1), date(2068, 12, 31)]
    assert (
        days == [date(2021, 3, 7)] * len(valid) + [None] * len(invalid) + boundary_dates
    )


def test_weeks_end_on_sunday_and_use_iso_numbering(spark):
    days = ["DATE'2019-12-29'", "DATE'2019-12-30'", "DATE'2020-01-05'"]
    period_ends = evaluate_columns(spark, *map(Grain.WEEKLY.period_end, days))
    assert period_ends == [date(2019, 12, 29), date(2020, 1, 5), date(2020, 1, 5)]
    assert evaluate_columns(spark, *calendar_parts(days[1]).values()) == [
        12,
        2019,
        30,
        0,
        "12-2019",
        1,
    ]


def test_monthly_shift_handles_year_boundaries_and_leap_days(spark):
    shifted = [Grain.MONTHLY.shift("DATE'2019-11-30'", str(step)) for step in (1, 2, 3)]
    assert evaluate_columns(spark, *shifted) == [
        date(2019, 12, 31),
        date(2020, 1, 31),
        date(2020, 2, 29),
    ]


def test_to_cents_rounds_half_away_from_zero(spark):
    amounts = [
        0.125,
        -0.125,
        19.99,
        float("nan"),
        float("-inf"),
        None,
        1.005,
        0.285,
        2.675,
        1e17,
    ]
    cents = evaluate_columns(
        spark, *(to_cents(F.lit(amount).cast("double")) for amount in amounts)
    )
    assert cents == [13, -13, 1999, 0, 0, 0, 101, 29, 268, 10**19]
    exact_cents = to_cents(F.lit(Decimal("1.005")), DecimalType(4, 3)), to_cents(
        F.lit(7), LongType()
    )
    assert evaluate_columns(spark, *exact_cents) == [101, 700]


def test_percentage_errors_exclude_zero_actuals(spark):
    errors = absolute_percentage_errors(
        "array(100D, 200D, -50D, 0D)", "array(110D, 180D, -40D, 5D)"
    )
    assert evaluate_columns(spark, errors, to_two_places(mean(errors))) == [
        [10, 10, 20],
        13.33,
    ]


def test_rounds_half_to_even_despite_floating_point_error(spark):
    ties = ["1.015D", "1.025D", "3.125D + 4e-16"]
    assert evaluate_columns(spark, *map(to_two_places, ties)) == [1.02, 1.02, 3.12]


def test_elementwise_mean_averages_overlapping_suffix(spark):
    ragged_mean = elementwise_mean("array(array(9D, 1D, 2D), array(3D, 6D))")
    constant_mean = elementwise_mean("array_repeat(array(1234.56D), 6)")
    assert evaluate_columns(spark, ragged_mean, constant_mean) == [[2, 4], [1234.56]]


@pytest.mark.parametrize(
    "settings",
    [
        {"extra_columns": ["total_charge"]},
        {"extra_columns": ["y"]},
        {"grain": "Hourly"},
        {"date_formats": ["yyyy-MM"]},
        {"date_formats": []},
    ],
)
def test_panel_spec_rejects_invalid_settings(settings):
    with pytest.raises(ValueError):
        PanelSpec(**settings)


def test_panel_spec_round_trips_through_json():
    spec = PanelSpec(
        extra_columns=["a"], excluded=["Ünit 1"], grain="Weekly", total_label=None
    )
    assert PanelSpec.from_json(spec.to_json()) == spec

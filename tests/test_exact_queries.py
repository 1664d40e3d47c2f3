"""Tests of exact queries against their brute-force SQL equivalents."""

import pytest

from panelcast.queries import (
    forecasts,
    forecasts_sql,
)
from tests.comparing import assert_same_rows, run_sql


def get_query_name(query) -> str:
    return query.__name__


def test_resumed_run_matches_uninterrupted_run(spark, awkward_tables):
    resumed = forecasts.forecast_resume_after_stop(spark, awkward_tables).toArrow()
    expected = run_sql(forecasts_sql.CLOSED_FORM_FORECAST, awkward_tables)
    assert_same_rows(resumed.drop_columns("attempt"), expected)
    assert set(resumed["attempt"].to_pylist()) == {1, 2}

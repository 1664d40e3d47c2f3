"""Unit-root tests that decide how often a series is differenced.

The test regressions are laid out with array expressions; only their solution runs in Python.
"""

import math
from collections.abc import Sequence
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.arrays import difference
from panelcast.functions.money import snap_to_cents
from panelcast.functions.sql import to_column_map, to_aliased_columns
from panelcast.kernels.regression import first_slope_tests
from panelcast.models.fitting import to_numpy_arrays

# 5% points of the Dickey-Fuller statistic with a constant and a trend, by sample size.
ADF_CRITICAL_VALUES = (
    (25, -3.60),
    (50, -3.50),
    (100, -3.45),
    (250, -3.43),
    (500, -3.42),
)
MAX_DIFFERENCES = 2

# Whole cents difference exactly, so a straight line leaves no noise to be tested.
_CENTS = (
    f"transform(slice(y, 1, n_obs), amount -> {snap_to_cents('amount', 'abs(amount)')})"
)


def with_differencing_order(stages: DataFrame, season: int | None = None) -> DataFrame:
    """Add ``d`` by repeated augmented Dickey-Fuller tests on the first ``n_obs`` values of ``y``.

    Differencing stops once a unit root is rejected or the test is undefined. ``statistic`` and
    ``critical_value`` belong to the last test. Given a ``season``, rows whose ``sd`` is 1 are
    differenced seasonally first.
    """
    values = f"if(sd = 1, {difference(_CENTS, season)}, {_CENTS})" if season else _CENTS
    levels = [f"_differenced_{d}" for d in range(MAX_DIFFERENCES + 2)]
    frame = stages
    for level in levels:
        frame = _with_generated_columns(frame, **{level: values})
        values = difference(level)
    tests = ", ".join(
        f"""struct({d} AS d, _regressions[{d}].ratio AS statistic,
                   {_adf_critical_value(f"size({level}) - 1")} AS critical_value)"""
        for d, level in enumerate(levels[:-1])
    )
    goes_on = f"test.d < {MAX_DIFFERENCES} AND (test.statistic > test.critical_value) <=> true"
    return (
        _with_regressions(
            frame, [_adf_regression_data(*pair) for pair in pairwise(levels)]
        )
        .withColumns(
            to_column_map(_last=f"filter(array({tests}), test -> NOT ({goes_on}))[0]")
        )
        .select(*stages.columns, "_last.*")
    )


def with_seasonal_differencing_order(
    stages: DataFrame, season: int, max_lags: int = 3
) -> DataFrame:
    """Add ``sd`` by the test of Osborn, Chui, Smith and Birchenhall (1988), at the 5% level.

    It is 1 if a seasonal unit root is not rejected, and 0 if it is or if the test is undefined,
    as it is with fewer than three full seasons. AIC chooses ``n_lags``, up to ``max_lags``.
    """
    n_rows = f"if(n_obs >= {3 * season}, n_obs - {season + 1 + max_lags}, 0)"
    frame = (
        stages.transform(_with_generated_columns, _cents=_CENTS, _n_rows=n_rows)
        .transform(
            _with_generated_columns,
            _plain=difference("_cents"),
            _seasonal=difference("_cents", season),
        )
        .transform(_with_generated_columns, _both=difference("_seasonal"))
    )
    terms = [("_both", 0), ("_plain", season), ("_seasonal", 1)]
    tables = []
    for n_lags in range(max_lags + 1):
        rows = (_lagged_slice(name, str(lag), "_n_rows") for name, lag in terms)
        tables.append(f"array({', '.join(rows)})")
        terms.append(("_both", n_lags + 1))
    best = """array_min(transform(_regressions, (fit, n_lags) -> if(
        fit.rss IS NULL, NULL,
        struct(_n_rows * ln(fit.rss) + 2 * n_lags AS aic,
               n_lags AS n_lags, fit.ratio AS ratio))))"""
    critical_value = f"{_ocsb_critical_value(season)}D"
    results = to_aliased_columns(
        sd=f"if(_best.ratio >= {critical_value}, 1, 0)",
        seasonal_statistic="_best.ratio",
        seasonal_critical_value=critical_value,
        n_lags="_best.n_lags",
    )
    tested = _with_regressions(frame, tables).withColumns(to_column_map(_best=best))
    return tested.select(*stages.columns, *results)


def _with_generated_columns(frame: DataFrame, **expressions: str) -> DataFrame:
    """Add generated columns. Plain ones would be copied into every use, thousands of times."""
    return frame.select(
        "*", F.inline(F.array(F.struct(*to_aliased_columns(**expressions))))
    )


def _lagged_slice(values: str, lag: str, length: str) -> str:
    """The ``length`` values that end ``lag`` places before the end."""
    return f"slice({values}, greatest(size({values}) - ({lag}) - {length} + 1, 1), {length})"


def _adf_regression_data(values: str, changes: str) -> str:
    """Changes, then their regressors: the previous value, a constant, a trend, earlier changes."""
    n_lags = f"greatest(int(cbrt(size({values}) - 0.5D)), 1)"
    n_rows = f"greatest(size({values}) - 1 - {n_lags}, 0)"
    previous = _lagged_slice(values, "1", n_rows)
    return f"""concat(
        array(
            {_lagged_slice(changes, "0", n_rows)},
            {previous},
            array_repeat(1D, {n_rows}),
            transform({previous}, (level, time_index) -> double(time_index))),
        transform(sequence(1, {n_lags}), back -> {_lagged_slice(changes, "back", n_rows)}))"""


def _adf_critical_value(sample_size: str) -> str:
    rises = (
        f"(least(greatest({sample_size}, {low}), {high}) - {low})"
        f" / {high - low} * ({at_high}D - ({at_low}D))"
        for (low, at_low), (high, at_high) in pairwise(ADF_CRITICAL_VALUES)
    )
    return " + ".join([f"{ADF_CRITICAL_VALUES[0][1]}D", *rises])


def _ocsb_critical_value(season: int) -> float:
    """The 5% point by season length, on the curve published in the R package ``forecast``."""
    x = math.log(season) - 0.7656451
    return -0.2937411 * math.exp(-0.2850853 * x - 0.05983644 * x**2) - 1.652202


def _with_regressions(frame: DataFrame, tables: Sequence[str]) -> DataFrame:
    """Add ``_regressions``, the t-ratio and residual sum of squares of each table."""

    @F.arrow_udf("ratio double, rss double")
    def solve(rows: pa.Array) -> pa.Array:
        results = first_slope_tests(to_numpy_arrays(rows)).T
        columns = [pa.array(values, from_pandas=True) for values in results]
        return pa.StructArray.from_arrays(columns, ["ratio", "rss"])

    return frame.withColumn(
        "_regressions", F.array(*(solve(F.expr(table)) for table in tables))
    )

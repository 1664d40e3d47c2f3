"""The output schema shared by all model families, and the prediction and metric tables derived from it.

An *outcome* is one row per series and family, with the series ``y`` and the arrays
``fitted_yhat``, ``holdout_yhat`` and ``future_yhat``.
"""

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.arrays import slice_ending_at, mean, tail
from panelcast.functions.errors import absolute_percentage_errors
from panelcast.functions.sql import to_column_map, to_aliased_columns
from panelcast.models.fitting import Model
from panelcast.operators.series import BACKTEST, REFIT, SeriesSet

_PREDICTION_COLUMNS = ("fitted_yhat", "holdout_yhat", "future_yhat")
_SCORE_COLUMNS = (
    "train_mape",
    "test_mape",
    "train_params",
    "refit_params",
    "member_ids",
    "n_members",
)
_COUNT_COLUMNS = ("n_future_members", "n_candidates", "n_unscored")
_DIAGNOSTIC_COLUMNS = (*_COUNT_COLUMNS, "converged", "refit_error", "error", "seconds")


@dataclass(frozen=True)
class Forecast:
    """The results of one or more model families on a set of series."""

    series: SeriesSet
    outcomes: DataFrame
    candidates: DataFrame
    """Every candidate evaluated, with its scores or its error."""

    @property
    def metrics(self) -> DataFrame:
        """Error metrics, selected parameters, status and fit time in seconds, per series and family.

        ``n_members`` and ``n_future_members`` count the forecasts averaged for the holdout and for
        the future. ``converged`` is false if any of their fits was still improving when it stopped.
        """
        n_train = f"{self.series.n_train} AS n_train"
        return self.outcomes.selectExpr(
            *self.series.keys,
            "model",
            "status",
            n_train,
            *_SCORE_COLUMNS,
            *_DIAGNOSTIC_COLUMNS,
        )

    @property
    def predictions(self) -> DataFrame:
        """The ``fitted``, ``holdout`` and ``future`` predictions, one row per series, family and period.

        A failed series keeps its holdout and future rows, with null predictions.
        """
        holdout = self.series.spec.holdout
        horizon = self.series.spec.horizon
        null_array = f"array_repeat(double(NULL), {holdout + horizon})"
        yhat_array = (
            f"coalesce(concat(fitted_yhat, holdout_yhat, future_yhat), {null_array})"
        )
        is_holdout = f"ahead > -{holdout}"
        return self.series.unpack(self.outcomes, yhat_array, horizon).selectExpr(
            *self.series.keys,
            "model",
            "ds",
            f"if(ahead > 0, 'future', if({is_holdout}, 'holdout', 'fitted')) AS segment",
            f"if(ahead > 0, ahead, if({is_holdout}, ahead + {holdout}, NULL)) AS step",
            "y",
            "yhat",
            "ape",
        )

    @property
    def future(self) -> DataFrame:
        """One row per future step of each successful series, with the columns of its outcome."""
        return self.series.future_steps(self.outcomes, "future_yhat")


class Family(ABC):
    """A named strategy for selecting, backtesting and refitting a model for each series."""

    name: str
    model: Model

    @abstractmethod
    def run(self, series: SeriesSet) -> Forecast:
        """Backtest on the holdout, refit on the full history and forecast."""


def to_outcomes(df: DataFrame, series: SeriesSet, family: str) -> DataFrame:
    """Project rows to the outcome schema. Rows with an ``error`` are marked failed, with null results."""
    return df.withColumn("model", F.lit(family)).selectExpr(
        *series.keys,
        "model",
        "last_ds",
        "y",
        "if(error IS NULL, 'ok', 'failed') AS status",
        *(
            f"if(error IS NULL, {name}, NULL) AS {name}"
            for name in (*_PREDICTION_COLUMNS, *_SCORE_COLUMNS)
        ),
        *_DIAGNOSTIC_COLUMNS,
    )


def training_apes(fitted: str) -> str:
    """Return SQL for the absolute percentage errors of fitted values ending at position ``n_obs`` of ``y``."""
    return absolute_percentage_errors(
        slice_ending_at("y", "n_obs", f"array_size({fitted})"), fitted
    )


def holdout_apes(forecast: str) -> str:
    """Return SQL for the absolute percentage errors of a forecast of the last values of ``y``."""
    return absolute_percentage_errors(tail("y", f"array_size({forecast})"), forecast)


def single_model_outcomes(fits: DataFrame, series: SeriesSet, family: str) -> DataFrame:
    """Build the outcomes of a family that selects a single model per stage.

    ``fits`` has one row per series and stage, with that model's fit, its ``description`` and the
    ``n_candidates`` evaluated.
    """

    def first_for_stage(stage: str, expr: str) -> str:
        return f"first(if(stage = '{stage}', {expr}, NULL), true)"

    aggregations = to_aliased_columns(
        y=first_for_stage(BACKTEST, "y"),
        n_obs=first_for_stage(BACKTEST, "n_obs"),
        n_candidates=first_for_stage(BACKTEST, "int(n_candidates)"),
        fitted_yhat=first_for_stage(BACKTEST, "fitted"),
        holdout_yhat=first_for_stage(BACKTEST, "forecast"),
        train_params=first_for_stage(BACKTEST, "description"),
        future_yhat=first_for_stage(REFIT, "forecast"),
        refit_params=first_for_stage(REFIT, "description"),
        n_future_members=first_for_stage(REFIT, "int(error IS NULL)"),
        converged="bool_and(converged)",
        refit_error=first_for_stage(REFIT, "error"),
        error="min(error)",
        seconds="sum(seconds)",
    )
    scores = to_column_map(
        train_mape=mean(training_apes("fitted_yhat")),
        test_mape=mean(holdout_apes("holdout_yhat")),
        member_ids="CAST(NULL AS array<int>)",
        n_members="1",
        n_unscored="int(NULL)",
    )
    scored = (
        fits.groupBy(*series.keys, "last_ds").agg(*aggregations).withColumns(scores)
    )
    return to_outcomes(scored, series, family)

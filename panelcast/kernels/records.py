"""Input and output records for a single model fit."""

from collections.abc import Mapping, Sequence
from typing import Any, NamedTuple

import numpy as np


class FitTask(NamedTuple):
    """Input to a single fit: a series, a parameter set and a forecast horizon.

    ``regressors`` has a row for each period of ``history`` and each forecast period, and no
    columns if the model uses no regressors. ``starts`` holds previous fits with the same or nested
    parameters, each with its ``params`` and ``coefficients``; a model may warm-start from the best
    of them. If ``search`` is false, the model uses the single start as is, without optimising.
    """

    history: np.ndarray
    regressors: np.ndarray
    params: dict[str, Any]
    steps: int
    starts: Sequence[Mapping[str, Any]] = ()
    search: bool = True


class Fit(NamedTuple):
    """Result of a single fit; a failed fit sets only ``error``.

    ``fitted`` holds one-step predictions for the *last* ``len(fitted)`` periods of the history,
    so a model can omit its warm-up periods. ``estimates`` holds any additional model-specific
    values by name. ``converged`` is false if the optimiser was stopped while still improving.
    """

    fitted: Sequence[float] | None = None
    forecast: Sequence[float] | None = None
    coefficients: Sequence[float] | None = None
    effects: Sequence[float] | None = None
    states: Sequence[float] | None = None
    estimates: dict[str, float] | None = None
    sigma2: float | None = None
    loglik: float | None = None
    aic: float | None = None
    converged: bool | None = None
    error: str | None = None

    @classmethod
    def failure(cls, cause: Exception) -> "Fit":
        return cls(error=f"{type(cause).__name__}: {cause}")

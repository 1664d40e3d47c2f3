"""Two example fit functions for :class:`~panelcast.UserModel`."""

from itertools import accumulate

import numpy as np

from panelcast.kernels.records import Fit, FitTask


def drift(task: FitTask) -> Fit:
    """Forecast by extrapolating the line through the first and last observations."""
    values = task.history
    slope = (values[-1] - values[0]) / (len(values) - 1)
    forecast = values[-1] + slope * np.arange(1, task.steps + 1)
    return Fit(
        fitted=values[:-1] + slope, forecast=forecast, estimates={"slope": slope}
    )


def exponential_smoothing(task: FitTask) -> Fit:
    """Forecast using simple exponential smoothing with smoothing factor ``alpha``."""
    alpha = task.params["alpha"]
    levels = list(
        accumulate(task.history, lambda level, value: level + alpha * (value - level))
    )
    return Fit(fitted=levels[:-1], forecast=[levels[-1]] * task.steps)

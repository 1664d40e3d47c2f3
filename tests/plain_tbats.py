"""Reference implementation of the TBATS recursions of De Livera, Hyndman and Snyder (2011)."""

import cmath
import math

import numpy as np


class ReferenceTbats:
    """TBATS with fixed parameters. The state holds the level, the trend and a pair per harmonic."""

    def __init__(self, estimates: dict[str, float], seasons: tuple[int, int]):
        self.estimates = estimates
        self.power = estimates.get("box_cox_lambda")
        self.has_trend = "beta" in estimates
        self.ar, self.ma = (
            [
                estimates[f"{name}{lag}"]
                for lag in range(1, 99)
                if f"{name}{lag}" in estimates
            ]
            for name in ("ar", "ma")
        )
        short, long = seasons
        harmonics = {
            short: range(1, short),
            long: [j for j in range(1, long) if j * short % long],
        }
        self.waves = [
            (
                cmath.exp(-2j * math.pi * harmonic / season),
                complex(estimates[f"gamma1_{season}"], estimates[f"gamma2_{season}"]),
            )
            for season in seasons
            for harmonic in harmonics[season][: int(estimates[f"harmonics_{season}"])]
        ]

    def run(self, state, values) -> tuple[np.ndarray, list[float]]:
        """Return one-step-ahead predictions and the final state. None marks an unobserved value."""
        level, trend = state[:2]
        seasonal = [complex(*pair) for pair in zip(state[2::2], state[3::2])]
        phi = self.estimates.get("phi", float(self.has_trend))
        residuals, errors, predictions = [], [], []
        for value in values:
            arma_term = sum(
                a * lagged for a, lagged in zip(self.ar, reversed(residuals))
            )
            arma_term += sum(m * lagged for m, lagged in zip(self.ma, reversed(errors)))
            predictions.append(level + phi * trend + sum(seasonal).real + arma_term)
            errors.append(0 if value is None else value - predictions[-1])
            residuals.append(residual := arma_term + errors[-1])
            level += phi * trend + self.estimates["alpha"] * residual
            trend = phi * trend + self.estimates.get("beta", 0) * residual
            seasonal = [
                s * rotation + g * residual
                for s, (rotation, g) in zip(seasonal, self.waves)
            ]
        return np.array(predictions), [level, trend, *np.array(seasonal).view(float)]

    def fit(self, y: np.ndarray, steps: int) -> tuple[float, list[float], np.ndarray]:
        """Fit the initial state by least squares and return the AIC, final state and forecast."""
        values = (
            y if self.power is None else np.expm1(self.power * np.log(y)) / self.power
        )
        n_states = 2 + 2 * len(self.waves)
        baseline = self.run(np.zeros(n_states), values)[0]
        design = np.column_stack(
            [self.run(unit, 0 * values)[0] for unit in np.eye(n_states)]
        )
        initial_state = np.linalg.lstsq(design, values - baseline, rcond=1e-9)[0]
        predictions = self.run(initial_state, [*values, *[None] * steps])[0]

        variance = np.mean((values - predictions[:-steps]) ** 2)
        loglik = -len(y) / 2 * (np.log(2 * np.pi * variance) + 1)
        forecast = predictions[-steps:]
        if self.power is not None:
            loglik += (self.power - 1) * np.log(y).sum()
            forecast = np.exp(np.log1p(self.power * forecast) / self.power)
        n_estimates = sum(not name.startswith("harmonics") for name in self.estimates)
        n_params = n_estimates + n_states - (not self.has_trend) + 1
        return 2 * (n_params - loglik), self.run(initial_state, values)[1], forecast

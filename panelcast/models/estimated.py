"""Models whose parameters are estimated in Python tasks: SARIMA(X) and user-defined models."""

from collections.abc import Callable, Hashable, Mapping
from dataclasses import dataclass
from functools import partial

from panelcast.kernels.likelihood import FACTORS
from panelcast.kernels.records import Fit, FitTask
from panelcast.kernels.sarima import fit_sarima
from panelcast.models.fitting import ArrowModel, Kernel
from panelcast.models.grids import ORDER_FIELDS
from panelcast.operators.holidays import HOLIDAY_COLUMNS


@dataclass(frozen=True)
class Sarima(ArrowModel):
    """Multiplicative SARIMA fitted by exact maximum likelihood; ``params`` has ``p d q sp sd sq s``.

    ``coefficients`` lists the AR, MA, seasonal AR and seasonal MA terms, using the sign convention
    ``1 - aL`` and ``1 + mL``. An order is invalid if its seasonal and non-seasonal lags overlap.

    Attributes:
        uses_holidays: Use holiday counts as exogenous regressors (SARIMAX). Their coefficients are
            returned in ``effects``.
        optional_constant: Expect a ``constant`` field in ``params``; a value of 1 estimates the
            mean of the differenced series.
        max_turns: Optimizer iteration limit. A fit that reaches it is not marked ``converged``.
    """

    uses_holidays: bool = False
    optional_constant: bool = False
    max_turns: int = 500

    burn_in = "params.s + params.d"
    values_per_task = 1_000_000

    @property
    def obstacle(self) -> str:
        p, d, q, sp, sd, sq, s = (
            f"coalesce(params.{name}, -1L)" for name in ORDER_FIELDS
        )
        n_effects = len(HOLIDAY_COLUMNS) if self.uses_holidays else 0
        constant = "params.constant" if self.optional_constant else 0
        return f"""CASE
            WHEN least({p}, {d}, {q}, {sp}, {sd}, {sq}) < 0 OR {s} < 2 THEN 'invalid_order'
            WHEN {p} >= {s} AND {sp} > 0 OR {q} >= {s} AND {sq} > 0 THEN 'invalid_order'
            WHEN n_obs - {d} - {sd} * {s} <= {p} + {q} + {sp} + {sq} + {n_effects} + {constant}
                THEN 'too_short' END"""

    def essence(self, params: Mapping[str, int]) -> Hashable:
        is_nonseasonal = all(params.get(name) == 0 for name in ("sp", "sd", "sq"))
        ignores_season = is_nonseasonal and (params.get("s") or 0) >= 2
        return super().essence({**params, "s": 2} if ignores_season else params)

    def cost(self, params: Mapping[str, int], periods: float) -> float:
        """Estimate the relative cost of a fit.

        More terms mean more iterations and a higher cost per iteration. The season length has a
        negligible effect.
        """
        p, q, sp, sq = _term_counts(params)
        n_iterations = (
            5 + min(p, q) * (p + q) / 1.5 + 1.5 * min(sp, sq) + (p + q + sp + sq) / 3
        )
        iteration_cost = (
            3
            + max(p, q) * (2 if sp or sq else 1)
            + (sp + sq) / 2
            + 2 * self.uses_holidays
        )
        return (periods + 120) * n_iterations * iteration_cost / 300

    def shape(self, params: Mapping[str, int]) -> tuple:
        p, q, sp, sq = _term_counts(params)
        return (params.get("s") or 0) * bool(sp or sq), max(p, q), min(p, q), sq, sp

    def nested(self, params: Mapping[str, int]) -> list[Mapping[str, int]]:
        """Return nested orders: one without seasonal ARMA terms, one with p and q capped at 1."""
        p, q, sp, sq = _term_counts(params)
        if max(sp, sq) < 1 or max(p, q) < 2:
            return []
        return [
            {**params, "sp": 0, "sq": 0},
            {**params, "p": min(p, 1), "q": min(q, 1)},
        ]

    def kernel(self) -> Kernel:
        return partial(fit_sarima, max_turns=self.max_turns)


@dataclass(frozen=True)
class UserModel(ArrowModel):
    """A model defined by a function that fits one :class:`FitTask` and returns a :class:`Fit`."""

    fit_one: Callable[[FitTask], Fit]
    uses_holidays: bool = False
    values_per_task: int = ArrowModel.values_per_task

    def kernel(self) -> Kernel:
        return partial(_fit_sequentially, self.fit_one)


def _term_counts(params: Mapping[str, int]) -> list[int]:
    return [max(params.get(name) or 0, 0) for name in FACTORS]


def _fit_sequentially(
    fit_one: Callable[[FitTask], Fit], tasks: list[FitTask]
) -> list[Fit]:
    fits = []
    for task in tasks:
        try:
            fits.append(fit_one(task))
        except Exception as error:
            fits.append(Fit.failure(error))
    return fits

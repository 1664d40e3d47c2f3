"""Built-in parameter grids. Candidate ids are stable across all subsets of a grid."""

from collections.abc import Sequence
from itertools import product

from panelcast.functions.dates import Grain
from panelcast.models.fitting import Candidates

ORDER_FIELDS = ("p", "d", "q", "sp", "sd", "sq", "s")
TBATS_SWITCHES = ("arma_errors", "box_cox", "trend", "damped")


def sarima_grid(seasons: Sequence[int] = Grain.MONTHLY.seasons) -> Candidates:
    """Return all 1,728 orders with p and q up to 3, sp and sq up to 2, and d and sd up to 1."""
    orders = product(
        range(4), range(2), range(4), range(3), range(2), range(3), seasons
    )
    return {
        candidate_id: dict(zip(ORDER_FIELDS, order))
        for candidate_id, order in enumerate(orders)
    }


def closed_form_grid(seasons: Sequence[int] = Grain.MONTHLY.seasons) -> Candidates:
    """Return the 12 differencing-only orders, which have no coefficients to estimate."""
    return _filter_grid(sarima_grid(seasons), p=0, q=0, sp=0, sq=0)


def reduced_grid(seasons: Sequence[int] = Grain.MONTHLY.seasons) -> Candidates:
    """Return 48 low orders without differencing, for a cheap trial run of the search."""
    return _filter_grid(sarima_grid(seasons), p=1, q=1, sp=1, sq=1, d=0, sd=0)


def tbats_grid() -> Candidates:
    """Return the 16 combinations of the four TBATS flags, ordered with enabled before disabled."""
    combinations = product((1, 0), repeat=len(TBATS_SWITCHES))
    return {
        candidate_id: dict(zip(TBATS_SWITCHES, flags))
        for candidate_id, flags in enumerate(combinations)
    }


def _filter_grid(grid: Candidates, **max_values: int) -> Candidates:
    return {
        candidate_id: params
        for candidate_id, params in grid.items()
        if all(params[name] <= max_value for name, max_value in max_values.items())
    }

"""Formulas on a series held as an array in date order."""


def slice_ending_at(values: str, last: str, length: str) -> str:
    """The ``length`` values up to position ``last``, counted from 1."""
    return f"slice({values}, {last} - ({length}) + 1, {length})"


def tail(values: str, length: str) -> str:
    """The last ``length`` values."""
    return slice_ending_at(values, f"array_size({values})", length)


def total(values: str) -> str:
    """The sum of the values, added in array order."""
    return f"aggregate({values}, 0D, (so_far, term) -> so_far + term)"


def mean(values: str) -> str:
    """The mean of an array without nulls; null if it is empty."""
    return f"try_divide({total(values)}, array_size({values}))"


def quantile(ordered: str, share: float) -> str:
    """A quantile of a sorted array, interpolated linearly."""
    place = f"((size({ordered}) - 1) * {share}D)"
    below, above = (f"{ordered}[int({side}({place}))]" for side in ("floor", "ceil"))
    return f"({below} + ({above} - {below}) * ({place} % 1))"


def difference(values: str, lag: int = 1) -> str:
    """Each value minus the one ``lag`` places before it; the first ``lag`` values drop out."""
    length = f"greatest(array_size({values}) - {lag}, 0)"
    return f"""zip_with(
        slice({values}, {lag + 1}, {length}), slice({values}, 1, {length}),
        (later, earlier) -> later - earlier)"""


def elementwise_mean(paths: str) -> str:
    """Average arrays that end together, over the positions that all of them cover.

    A running mean is used, so equal arrays average to exactly themselves. No arrays give null.
    """
    length = f"array_min(transform({paths}, path -> array_size(path)))"
    return f"""aggregate(
        {paths},
        struct(1 AS turn, array_repeat(0D, {length}) AS means),
        (state, path) -> struct(
            state.turn + 1 AS turn,
            zip_with(
                state.means, {tail("path", "array_size(state.means)")},
                (so_far, term) -> so_far + (term - so_far) / state.turn) AS means),
        state -> state.means)"""

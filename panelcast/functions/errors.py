"""Percentage error metrics. The error is undefined for zero actuals, so all means exclude them."""


def ape(actual: str, predicted: str) -> str:
    """Return the absolute percentage error, or null if the actual is 0 or either input is null."""
    return f"try_divide(100 * abs({actual} - ({predicted})), abs({actual}))"


def absolute_percentage_errors(actuals: str, predictions: str) -> str:
    """Return the non-null absolute percentage errors between two equal-length arrays.

    Nulls are replaced with the sentinel -1 and then removed, because Spark supports codegen for
    removing a value from an array but not for removing nulls.
    """
    error = f"coalesce({ape('actual', 'predicted')}, -1)"
    return f"array_remove(zip_with({actuals}, {predictions}, (actual, predicted) -> {error}), -1)"


def to_two_places(value: str) -> str:
    """Round half to even at two decimal places, ignoring floating-point error around ties."""
    return f"(rint(rint(({value}) * 1e10) / 1e8) / 100)"

"""Exact arithmetic for monetary amounts.

Amounts are stored as integer cents in high-precision decimal columns with a ``_cents`` suffix, so
sums are exact, do not depend on row order and do not overflow. Measures that must not be rounded
use the same columns, stored as doubles scaled by 100.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, DoubleType, IntegralType

from panelcast.functions.sql import quoted

CENTS_SUFFIX = "_cents"

_AMOUNT = DecimalType(30, 2)
_WHOLE = DecimalType(38, 0)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) < float("inf"), value)


def to_cents(
    amount: Column, data_type: DataType = DoubleType(), rounded: bool = True
) -> Column:
    """Convert to cents, rounding the decimal representation half away from zero (1.005 gives 101).

    Null, NaN and infinity become 0. When ``rounded`` is true, so do magnitudes of 1e28 or more.
    """
    if not rounded:
        return F.coalesce(finite_or_null(amount.cast("double")) * 100, F.lit(0.0))
    cents = (amount.try_cast(_AMOUNT) * 100).cast(_WHOLE)
    if not isinstance(data_type, IntegralType | DecimalType):
        # Casting a double to decimal is slow, and only needed near a tie or for very large amounts.
        scaled = amount.cast("double") * 100
        use_fast_path = (F.abs(scaled) < 1e13) & (F.abs(scaled - F.rint(scaled)) < 0.49)
        cents = F.when(
            use_fast_path, F.rint(scaled).cast("long").cast(_WHOLE)
        ).otherwise(cents)
    return F.coalesce(cents, F.lit(0))


def snap_to_cents(amount: str, magnitude: str) -> str:
    """Convert to cents, removing floating-point error for operands of the given ``magnitude``.

    Values within tolerance of an integer number of cents are rounded; others are left unchanged.
    """
    cents = f"({amount}) * 100"
    return f"if(abs({cents} - rint({cents})) <= 1e-12 * ({magnitude}), rint({cents}), {cents})"


def cents_to_dollars(df: DataFrame) -> DataFrame:
    """Convert each ``<name>_cents`` column to a double column ``<name>`` in dollars."""
    return df.selectExpr(
        *(
            (
                f"double({quoted(name)}) / 100 AS {quoted(name.removesuffix(CENTS_SUFFIX))}"
                if name.endswith(CENTS_SUFFIX)
                else quoted(name)
            )
            for name in df.columns
        )
    )

"""Helpers for building small DataFrames of synthetic charges."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from panelcast import Grain, PanelSpec, Prepared, prepare

MONTHLY = PanelSpec(grain=Grain.MONTHLY)
CHARGE_SCHEMA = pa.schema(
    [
        ("posted_date", pa.string()),
        ("billing_entity", pa.string()),
        ("total_charge", pa.float64()),
        ("received_at", pa.timestamp("us")),
    ]
)
_CHARGE_DDL = """
    posted_date string, billing_entity string, total_charge double, received_at timestamp_ntz"""


def make_charge_table(rows: Iterable[tuple]) -> pa.Table:
    """Build a table from (day, entity, amount[, received_at]); received_at defaults to day."""
    records = []
    for day, entity, amount, *received in rows:
        received_at = datetime.fromisoformat(received[0] if received else day)
        records.append(
            dict(zip(CHARGE_SCHEMA.names, (day, entity, amount, received_at)))
        )
    return pa.Table.from_pylist(records, CHARGE_SCHEMA)


def make_charges_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(make_charge_table(rows), _CHARGE_DDL)


def make_monthly_rows(
    entity: str, amounts: Sequence[float], first_month: int = 0
) -> list[tuple]:
    """Build charge rows for complete months with the given totals. Month 0 is January 2019."""
    rows = []
    for index, amount in enumerate(amounts, first_month):
        month = date(2019 + index // 12, index % 12 + 1, 1)
        rows += [
            (str(month), entity, float(amount)),
            (str(month.replace(day=28)), entity, 0.0),
        ]
    return rows


def make_panel(
    spark: SparkSession,
    series: Mapping[str, Sequence[float]],
    spec: PanelSpec = MONTHLY,
) -> Prepared:
    rows = [
        row
        for entity, amounts in series.items()
        for row in make_monthly_rows(entity, amounts)
    ]
    return prepare({"charges": make_charges_df(spark, rows)}, spec)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as sorted tuples, converting dates to strings."""
    rows = [
        tuple(str(value) if isinstance(value, date) else value for value in row)
        for row in df.select(*columns).collect()
    ]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])

"""Configuration for panel preparation and forecasting."""

import json
from dataclasses import asdict, dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelcast.functions.dates import STANDARD_DATE_FORMATS, Grain, date_format_to_regex

SELECT_ALL = "All"
"""Selects every eligible series, or every model family."""

_RESERVED_COLUMNS = {
    "series_id",
    "ds",
    "y",
    "day",
    "first_day",
    "last_day",
    "start_date",
    "end_date",
}


@dataclass(frozen=True)
class PanelSpec:
    """Column roles and the rules for building time series from the source tables.

    Attributes:
        target: The source containing the value to forecast. Other sources are auxiliary.
        date_column: The posting date column in every source: a string, date or timestamp.
        entity_column: The entity column in every source. Cast to string as ``series_id``.
        value_column: The measure to forecast. Renamed to ``y``.
        extra_columns: Additional measures to sum, taken from the target if present there,
            otherwise from an auxiliary source.
        split_columns: Columns that split an entity into multiple series, such as a department.
        scope: Columns that partition the input into independent datasets.
        excluded: Entities to exclude, including from the total.
        total_label: The name of the series that sums all entities, or None for no total.
        total_label_column: A scope column that names each dataset's total, overriding
            ``total_label``.
        grain: The time granularity of the prepared panel.
        start_cutoff: The first month is partial if it starts after this day of the month.
        end_cutoff: The last month is partial if it ends before this day of the month.
        min_months: The minimum months of history required to forecast a series.
        count_observed: Whether to count the observed weekday of a holiday that falls on a weekend.
        name: The dataset name under which snapshots and results are saved. Defaults to the
            values of the scope columns or, if there are none, to the total label.
        date_formats: Accepted formats for date strings, in priority order. See
            :func:`~panelcast.functions.dates.with_parsed_date`.
        round_to_cents: Whether to treat fractional measures as currency, rounded per row and
            summed exactly. Otherwise they are summed without rounding, however small.
    """

    target: str = "charges"
    date_column: str = "posted_date"
    entity_column: str = "billing_entity"
    value_column: str = "total_charge"
    extra_columns: tuple[str, ...] = ()
    split_columns: tuple[str, ...] = ()
    scope: tuple[str, ...] = ()
    excluded: tuple[str, ...] = ()
    total_label: str | None = "ALL"
    total_label_column: str | None = None
    grain: Grain = Grain.DAILY
    start_cutoff: int = 10
    end_cutoff: int = 28
    min_months: int = 9
    count_observed: bool = True
    name: str | None = None
    date_formats: tuple[str, ...] = STANDARD_DATE_FORMATS
    round_to_cents: bool = True

    def __post_init__(self):
        object.__setattr__(self, "grain", Grain(self.grain))
        for name in (
            "extra_columns",
            "split_columns",
            "scope",
            "excluded",
            "date_formats",
        ):
            object.__setattr__(self, name, tuple(getattr(self, name)))
        if not [date_format_to_regex(date_format) for date_format in self.date_formats]:
            raise ValueError("There must be at least one date format")
        passthrough_cols = (*self.extra_columns, *self.split_columns, *self.scope)
        role_cols = [
            self.date_column,
            self.entity_column,
            self.value_column,
            *passthrough_cols,
        ]
        if duplicates := {name for name in role_cols if role_cols.count(name) > 1}:
            raise ValueError(f"Columns with more than one role: {sorted(duplicates)}")
        if reserved := _RESERVED_COLUMNS.intersection(passthrough_cols):
            raise ValueError(
                f"The panel needs these column names itself: {sorted(reserved)}"
            )

    @property
    def entity_keys(self) -> list[str]:
        """The key columns that identify a series within its dataset."""
        return ["series_id", *self.split_columns]

    @property
    def keys(self) -> list[str]:
        """The key columns that identify a series across datasets."""
        return [*self.scope, *self.entity_keys]

    @property
    def saved_keys(self) -> list[str]:
        """The key columns that identify a series across saved snapshots."""
        return list(dict.fromkeys(["dataset", "as_of", *self.keys]))

    @property
    def dataset_name(self) -> Column:
        """The ``dataset`` under which a row is saved."""
        if self.scope and self.name is None:
            return F.concat_ws("/", *self.scope)
        return F.lit(
            self.total_label or self.target if self.name is None else self.name
        )

    @property
    def has_total(self) -> bool:
        return self.total_label is not None or self.total_label_column is not None

    @property
    def total_name(self) -> Column:
        """The ``series_id`` of the total series."""
        if self.total_label_column:
            return F.col(self.total_label_column).cast("string")
        return F.lit(self.total_label).cast("string")

    @property
    def total_keys(self) -> dict[str, Column]:
        """The entity key values for the total series."""
        return dict.fromkeys(self.entity_keys, self.total_name)

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, json_str: str) -> "PanelSpec":
        return cls(**json.loads(json_str))


@dataclass(frozen=True)
class ForecastSpec:
    """The backtest holdout length and the forecast horizon, both in periods."""

    holdout: int = 3
    horizon: int = 3

    def __post_init__(self):
        if self.holdout < 1 or self.horizon < 1:
            raise ValueError(
                "The holdout and the horizon must each be at least one period"
            )

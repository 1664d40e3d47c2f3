"""US holiday calendar and per-period holiday counts by class."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.dates import FIRST_YEAR, LAST_YEAR, Grain
from panelcast.functions.sql import to_column_map, to_aliased_columns

# US federal holidays: name, class, month, day and weekday. Without a weekday the date is fixed;
# with one, the holiday is the first such weekday on or after that day.
HOLIDAYS = (
    ("new_year", "major", 1, 1, None),
    ("king", "minor", 1, 15, "MON"),
    ("washington", "minor", 2, 15, "MON"),
    ("memorial", "major", 5, 25, "MON"),
    ("independence", "major", 7, 4, None),
    ("labor", "major", 9, 1, "MON"),
    ("columbus", "minor", 10, 8, "MON"),
    ("veterans", "minor", 11, 11, None),
    ("thanksgiving", "major", 11, 22, "THU"),
    ("christmas", "major", 12, 25, None),
)
HOLIDAY_CLASSES = ("minor", "major", "observed")
HOLIDAY_COLUMNS = tuple(f"{holiday_class}_holiday" for holiday_class in HOLIDAY_CLASSES)


def generate_holidays(spark: SparkSession, years_ahead: int = 1) -> DataFrame:
    """Generate ``ds``, ``holiday_name`` and ``holiday_class`` rows for every supported year.

    A holiday on a weekend adds an ``observed`` row on the nearest weekday; for New Year that can
    be 31 December. The date range is bounded, so there are about 7,000 rows regardless of the data,
    plus about a dozen for each forecast year in ``years_ahead``.
    """
    rules = ", ".join(_holiday(*rule) for rule in HOLIDAYS)
    observed_date = (
        "CASE weekday(ds) WHEN 5 THEN date_sub(ds, 1) WHEN 6 THEN date_add(ds, 1) END"
    )
    actual_and_observed = f"stack(2, ds, holiday_class, {observed_date}, 'observed') AS (ds, holiday_class)"
    return (
        spark.range(FIRST_YEAR - 1, LAST_YEAR + years_ahead + 2, numPartitions=1)
        .selectExpr("int(id) AS year")
        .selectExpr(
            f"stack({len(HOLIDAYS)}, {rules}) AS (ds, holiday_name, holiday_class)"
        )
        .selectExpr("holiday_name", actual_and_observed)
        .filter("ds IS NOT NULL")
        .select("ds", "holiday_name", "holiday_class")
    )


def holidays_for_bounds(bounds: DataFrame) -> DataFrame:
    """Return holidays from the earliest start year through the year after the latest end date."""
    year_range = bounds.selectExpr(
        "array(year(min(start_date)), year(max(end_date)) + 1)"
    ).scalar()
    return generate_holidays(bounds.sparkSession).filter(
        F.year("ds").between(year_range[0], year_range[1])
    )


def with_holiday_counts(
    periods: DataFrame, grain: Grain, count_observed: bool = True, horizon: int = 0
) -> DataFrame:
    """Add the number of minor, major and observed holidays in the period that ends on ``ds``."""
    calendar = generate_holidays(periods.sparkSession, 1 + horizon // grain.per_year)
    if not count_observed:
        calendar = calendar.filter("holiday_class != 'observed'")
    count_exprs = {
        name: f"int(count_if(holiday_class = '{holiday_class}'))"
        for holiday_class, name in zip(HOLIDAY_CLASSES, HOLIDAY_COLUMNS)
    }
    counts = calendar.groupBy(*to_aliased_columns(_period=grain.period_end("ds"))).agg(
        *to_aliased_columns(**count_exprs)
    )
    return (
        periods.join(F.broadcast(counts), F.expr("ds = _period"), "left")
        .withColumns(
            to_column_map(**{name: f"coalesce({name}, 0)" for name in HOLIDAY_COLUMNS})
        )
        .drop("_period")
    )


def _holiday(
    name: str, holiday_class: str, month: int, day: int, weekday: str | None
) -> str:
    ds = f"make_date(year, {month}, {day})"
    if weekday:
        ds = f"next_day(date_sub({ds}, 1), '{weekday}')"
    return f"{ds}, '{name}', '{holiday_class}'"

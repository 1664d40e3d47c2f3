"""Posting date parsing, calendar periods and month arithmetic."""

import re
from collections.abc import Sequence
from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from panelcast.functions.sql import column

# Dates outside these years are treated as sentinel values, such as 9999-12-31. The range also
# bounds the length of any series: 7,008 months or about 213,000 days.
FIRST_YEAR = 1678
LAST_YEAR = 2261

STANDARD_DATE_FORMATS = ("yyyy-MM-dd[ HH:mm:ss]", "M/d/yyyy")
LENIENT_DATE_FORMATS = tuple(
    f"{date_format}[{separator}HH:mm[:ss[.S]][XXX]]"
    for date_format in (
        "yyyy-M-d",
        "yyyy/M/d",
        "yyyyMMdd",
        "M/d/yyyy",
        "d/M/yyyy",
        "d-MMM-yyyy",
    )
    for separator in " T"
)
SPREADSHEET_DATE_FORMATS = (
    "MMMM d, yyyy",
    "M/d/yy",
    "d MMMM yyyy",
    *LENIENT_DATE_FORMATS,
)

_MONTH_NAMES = """
    january february march april may june july august september october november december""".split()
_MONTHS = [name[:3] for name in _MONTH_NAMES]
# As in POSIX, two-digit years map to 1969 through 2068.
_TWO_DIGIT_YEAR_PIVOT = "69"
_FIELD_PATTERNS = {
    "yyyy": r"(?<year>\d{4})",
    "yy": r"(?<year>\d\d)",
    "MMMM": f"(?<month>(?i:{'|'.join(_MONTH_NAMES)}))",
    "MMM": f"(?<month>(?i:{'|'.join(_MONTHS)}))",
    "MM": r"(?<month>\d\d)",
    "M": r"(?<month>\d\d?)",
    "dd": r"(?<day>\d\d)",
    "d": r"(?<day>\d\d?)",
    "HH": r"(?:[01]\d|2[0-3])",
    "mm": r"[0-5]\d",
    "ss": r"[0-5]\d",
    "S": r"\d+",
    "XXX": r"(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)",
    "[": "(?:",
    "]": ")?",
}


class Grain(StrEnum):
    """Time series granularity. Periods are labeled by their end date; weeks end on Sunday."""

    DAILY = "Daily"
    WEEKLY = "Weekly"
    MONTHLY = "Monthly"

    def period_end(self, date: str) -> str:
        """Return the end date of the period containing ``date``."""
        if self is Grain.MONTHLY:
            return f"last_day({date})"
        if self is Grain.WEEKLY:
            return f"next_day(date_sub({date}, 1), 'SUN')"
        return date

    def shift(self, period_end: str, periods: str) -> str:
        """Shift a period end date forward by ``periods`` periods."""
        if self is Grain.MONTHLY:
            return f"last_day(add_months({period_end}, {periods}))"
        return f"date_add({period_end}, ({periods}) * {self._days})"

    def distance(self, start: str, end: str) -> str:
        """Return the number of periods from the period of ``start`` to that of ``end``."""
        if self is Grain.MONTHLY:
            return (
                f"(12 * (year({end}) - year({start})) + month({end}) - month({start}))"
            )
        days = f"datediff({self.period_end(end)}, {self.period_end(start)})"
        return f"int({days} div {self._days})"

    @property
    def seasons(self) -> tuple[int, int, int]:
        """Candidate season lengths for grid search, in periods, in ascending order."""
        return {"Daily": (7, 14, 28), "Weekly": (13, 26, 52), "Monthly": (3, 6, 12)}[
            self
        ]

    @property
    def per_year(self) -> int:
        return {"Daily": 365, "Weekly": 52, "Monthly": 12}[self]

    @property
    def main_season(self) -> int:
        """The dominant season length: one week for daily data, otherwise one year."""
        return 7 if self is Grain.DAILY else self.per_year

    @property
    def _days(self) -> int:
        return 7 if self is Grain.WEEKLY else 1


def with_parsed_date(
    df: DataFrame,
    input_col: str,
    output_col: str,
    formats: Sequence[str] = STANDARD_DATE_FORMATS,
) -> DataFrame:
    """Add a date parsed from a date, timestamp or string column; null if invalid or out of range.

    Strings are parsed with the first of ``formats`` that yields a valid date, ignoring leading
    and trailing spaces. A format requires a year (``yyyy``, or ``yy`` for 1969 to 2068), a month
    (``M``, ``MM``, or ``MMM`` or ``MMMM`` for case-insensitive English names) and a day (``d`` or
    ``dd``). It may include ``HH``, ``mm``, ``ss``, fractional seconds ``S`` and a UTC offset
    ``XXX``, none of which affect the date. Brackets mark optional sections, and all other
    characters are literals.
    """
    value = column(input_col)
    if isinstance(df.schema[input_col].dataType, StringType):
        candidates = [_parse_date(value, date_format) for date_format in formats]
    else:
        candidates = [value.try_cast("date")]
    # Use explode so the date is parsed once; a plain projection is re-evaluated by each filter.
    parsed_df = df.withColumn(output_col, F.explode(F.array(F.coalesce(*candidates))))
    in_range = f"{output_col} >= DATE'{FIRST_YEAR}-01-01' AND {output_col} <= DATE'{LAST_YEAR}-12-31'"
    return parsed_df.withColumn(
        output_col, F.expr(f"if({in_range}, {output_col}, NULL)")
    )


def date_format_to_regex(date_format: str) -> str:
    """Convert a date format to an anchored regular expression."""
    tokens = re.findall("|".join(map(re.escape, _FIELD_PATTERNS)) + "|.", date_format)
    pattern = "".join(_FIELD_PATTERNS.get(token, re.escape(token)) for token in tokens)
    has_date_parts = all(
        pattern.count(f"<{part}>") == 1 for part in ("year", "month", "day")
    )
    if not has_date_parts or tokens.count("[") != tokens.count("]"):
        raise ValueError(
            f"{date_format!r} needs one year, month and day, and matching brackets"
        )
    return rf"\A *{pattern} *\z"


def _parse_date(text: Column, date_format: str) -> Column:
    """Parse via regex, since Spark's parsers apply UTC offsets and throw on each invalid string."""
    pattern = date_format_to_regex(date_format)
    iso_date = F.regexp_replace(text, pattern, "${year}-${month}-${day}")
    if "yyyy" not in date_format:
        iso_date = F.concat(
            F.when(iso_date < _TWO_DIGIT_YEAR_PIVOT, "20").otherwise("19"), iso_date
        )
    if "MMM" in date_format:
        year, month, day = (F.get(F.split(iso_date, "-"), index) for index in range(3))
        month_num = F.array_position(F.lit(_MONTHS), F.lower(F.substring(month, 1, 3)))
        iso_date = F.concat_ws("-", year, month_num, day)
    elif re.match(r"yyyy-MM?-dd?(\[?[ T]|$)", date_format):
        iso_date = text
    return F.when(text.rlike(pattern), iso_date.try_cast("date"))


def month_label(date: str) -> str:
    """Format a date as its English month name and year, such as ``March-2021``."""
    return f"date_format({date}, 'MMMM-yyyy')"


def calendar_parts(date: str) -> dict[str, str]:
    """Return expressions for month, year, day, weekday (Monday is 0), month-year and ISO week."""
    return {
        "month_num": f"month({date})",
        "year_num": f"year({date})",
        "day_num": f"day({date})",
        "weekday_num": f"weekday({date})",
        "month_year": f"concat(month({date}), '-', year({date}))",
        "week_num": f"weekofyear({date})",
    }

"""Date arithmetic and corrections for misremembered or mistyped dates."""

from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelwright.functions.columns import ColumnOrName, as_column
from panelwright.functions.recode import first_match

DAYS_PER_UNIT = {"days": 1, "weeks": 7, "fortnights": 14}


def to_day(timestamp: ColumnOrName) -> Column:
    return as_column(timestamp).cast("date")


def month_start(timestamp: ColumnOrName) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(to_day(timestamp), "month")


def month_and_day(date_col: ColumnOrName) -> Column:
    """Encode the month and day as a sortable integer, such as 305 for 5 March."""
    return F.month(as_column(date_col)) * 100 + F.dayofmonth(as_column(date_col))


def elapsed(start: ColumnOrName, end: ColumnOrName, unit: str = "days") -> Column:
    """Return the calendar days, weeks or fortnights between two dates or timestamps, rounded down."""
    if unit not in DAYS_PER_UNIT:
        raise ValueError(
            f"The unit must be one of {', '.join(DAYS_PER_UNIT)}, not {unit!r}"
        )
    days = F.datediff(as_column(end), as_column(start))
    return days if unit == "days" else F.floor(days / DAYS_PER_UNIT[unit]).cast("int")


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the fractional hours between two timestamps, at second precision; negative if ``end`` is earlier."""
    return F.timestamp_diff("SECOND", as_column(start), as_column(end)) / 3600


def add_days(timestamp: ColumnOrName, days: int) -> Column:
    """Add days to a timestamp, preserving the time of day."""
    return as_column(timestamp) + F.lit(timedelta(days=days))


def period_start(timestamp: ColumnOrName, anchor: Column, days: int) -> Column:
    """Return the start date of a timestamp's tumbling window. Windows extend from ``anchor`` in both directions."""
    return F.date_sub(
        to_day(timestamp), F.pmod(elapsed(anchor, timestamp), F.lit(days))
    )


def replace_date_parts(
    value: ColumnOrName,
    *,
    year: Column | int | None = None,
    month: Column | int | None = None,
    day: Column | int | None = None,
) -> Column:
    """Replace the given parts of a date, returning null if the result is invalid."""
    value = as_column(value)
    replacements = zip((year, month, day), (F.year, F.month, F.dayofmonth), strict=True)
    parts = [
        extract_part(value) if override is None else F.lit(override)
        for override, extract_part in replacements
    ]
    return F.try_make_timestamp_ntz(*parts, F.lit(0), F.lit(0), F.lit(0)).cast("date")


def timestamp_from_12_hour(
    date_col: Column,
    hour: Column,
    minute: Column,
    am_or_pm: Column,
    second: Column | int = 0,
) -> Column:
    """Build a timestamp from a date and a 12-hour time, or return null if a numeric part is null or out of range."""
    hour_of_day = hour % 12 + F.when(am_or_pm == "PM", 12).otherwise(0)
    is_valid = (
        hour.between(1, 12) & minute.between(0, 59) & F.lit(second).between(0, 59)
    )
    seconds = hour_of_day * 3600 + minute * 60 + second
    return F.when(
        is_valid, F.timestamp_add("SECOND", seconds, date_col.cast("timestamp"))
    )


def coalesce_with_source(candidates: Mapping[str, Column]) -> Column:
    """Return the first non-null candidate as a struct of its ``value`` and ``source`` name."""
    return first_match(
        *(
            (
                value.isNotNull(),
                F.struct(value.alias("value"), F.lit(name).alias("source")),
            )
            for name, value in candidates.items()
        )
    )


def format_date(
    timestamp: ColumnOrName, pattern: str = "ddMMMyyyy", *, lower_case: bool = True
) -> Column:
    """Format a date or timestamp, by default in the style used by statistics packages: ``05mar1981``."""
    text = F.date_format(as_column(timestamp), pattern)
    return F.lower(text) if lower_case else text


def null_if_date_out_of_range(
    reported: ColumnOrName, lower_bound: date, upper_bound: ColumnOrName
) -> Column:
    """Return the date if its start of day is strictly between a fixed date and a timestamp, otherwise null."""
    reported = as_column(reported)
    return F.when(
        (reported > lower_bound) & (reported < as_column(upper_bound)), reported
    )


def correct_implausible_date(
    reported: ColumnOrName, visited_at: ColumnOrName, earliest: date
) -> Column:
    """Correct the most likely month or year error in a date after the visit date or before ``earliest``.

    Use the first candidate on or before the visit date, falling back to the original. The year of ``earliest`` is tried
    only for August to December dates, and subtracting twelve months only for years from ``earliest.year + 2`` onwards.
    """
    reported, visit_date = as_column(reported), to_day(visited_at)
    in_visit_year = replace_date_parts(reported, year=F.year(visit_date))
    in_first_year = F.when(
        F.month(reported) >= 8, replace_date_parts(reported, year=earliest.year)
    )
    year_before = F.when(
        F.year(reported) >= earliest.year + 2, F.add_months(reported, -12)
    )

    def get_first_valid(*candidates: Column) -> Column:
        return first_match(
            *((candidate <= visit_date, candidate) for candidate in candidates),
            otherwise=reported,
        )

    return first_match(
        (
            reported > visit_date,
            get_first_valid(
                F.add_months(reported, -1), year_before, in_visit_year, in_first_year
            ),
        ),
        (
            reported < earliest,
            get_first_valid(in_visit_year, in_first_year, F.add_months(reported, 1)),
        ),
        otherwise=reported,
    )

"""Ages, age bands and school years."""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelwright.functions.columns import ColumnOrName, as_column
from panelwright.functions.dates import elapsed, month_and_day
from panelwright.functions.recode import band, first_match, null_if_out_of_range, recode

DAYS_PER_YEAR = 365.25
LAST_SCHOOL_YEAR = 13

# Inclusive lower bounds of the age bands used for analysis.
FIVE_AGE_BANDS = (2, 12, 20, 50, 70)
SEVEN_AGE_BANDS = (2, 12, 17, 25, 35, 50, 70)
ADULT_AGE_BANDS = (16, 50, 70)
ANTIBODY_AGE_BANDS = (16, 25, 35, 50, 70)
FIVE_YEAR_AGE_BANDS = (2, *range(5, 91, 5))


class SchoolCalendar(NamedTuple):
    """School entry rules. Children born before the cut-off start in the year they turn four; others a year later."""

    cut_off: tuple[int, int]
    first_day: tuple[int, int]
    lower_secondary_age: int


# Dates are (month, day) tuples.
SCHOOL_CALENDARS = {
    "England": SchoolCalendar(cut_off=(9, 1), first_day=(9, 1), lower_secondary_age=15),
    "Wales": SchoolCalendar(cut_off=(9, 1), first_day=(9, 1), lower_secondary_age=15),
    "Scotland": SchoolCalendar(
        cut_off=(3, 1), first_day=(8, 15), lower_secondary_age=14
    ),
    "Northern Ireland": SchoolCalendar(
        cut_off=(7, 2), first_day=(9, 1), lower_secondary_age=14
    ),
}


def age_on(birth_date: ColumnOrName, as_of_date: ColumnOrName) -> Column:
    """Return the age on ``as_of_date`` in whole years of 365.25 days."""
    return F.floor(elapsed(birth_date, as_of_date) / DAYS_PER_YEAR).cast("int")


def day_of_turning(birth_date: ColumnOrName, age: int) -> Column:
    """Return the first date on which ``age_on`` equals ``age``."""
    return F.date_add(as_column(birth_date), math.ceil(age * DAYS_PER_YEAR))


def completed_years(start_date: ColumnOrName, as_of_date: ColumnOrName) -> Column:
    """Return the number of full years between two dates, counted by anniversary."""
    before_anniversary = (month_and_day(as_of_date) < month_and_day(start_date)).cast(
        "int"
    )
    return (
        F.year(as_column(as_of_date))
        - F.year(as_column(start_date))
        - before_anniversary
    )


def age_band(
    age: ColumnOrName, lower_bounds: Sequence[int] = SEVEN_AGE_BANDS
) -> Column:
    """Return the age band label, such as ``25-34`` or ``70+``, or null below the first band."""
    labels = {
        start: f"{start}-{next_start - 1}"
        for start, next_start in zip(lower_bounds, lower_bounds[1:], strict=False)
    }
    return band(age, {**labels, lower_bounds[-1]: f"{lower_bounds[-1]}+"})


def age_band_number(
    age: ColumnOrName, lower_bounds: Sequence[int] = SEVEN_AGE_BANDS
) -> Column:
    """Return the 1-based age band index, or null below the first band."""
    return band(age, {start: index for index, start in enumerate(lower_bounds, 1)})


def school_start(birth_date: ColumnOrName, country: ColumnOrName) -> Column:
    """Return the school start date, or null for countries not in ``SCHOOL_CALENDARS``."""

    def get_start_date(calendar: SchoolCalendar) -> Column:
        month, day = calendar.cut_off
        year = F.year(as_column(birth_date)) + F.when(
            month_and_day(birth_date) < month * 100 + day, 4
        ).otherwise(5)
        return F.make_date(year, *map(F.lit, calendar.first_day))

    return first_match(
        *(
            (as_column(country) == name, get_start_date(calendar))
            for name, calendar in SCHOOL_CALENDARS.items()
        )
    )


def school_year(start_date: ColumnOrName, as_of_date: ColumnOrName) -> Column:
    """Return the school year (0 to 13) on ``as_of_date`` given the school start date, or null outside that range."""
    return null_if_out_of_range(
        completed_years(start_date, as_of_date), 0, LAST_SCHOOL_YEAR
    )


def age_and_school_group(
    age: ColumnOrName, year: ColumnOrName, country: ColumnOrName
) -> Column:
    """Return the analysis group: school stage up to age 24, and age band from 25."""
    age, year = as_column(age), as_column(year)
    age_limits = {
        name: calendar.lower_secondary_age
        for name, calendar in SCHOOL_CALENDARS.items()
    }
    age_limit = recode(country, age_limits, unlisted=None)
    not_past_primary = year.isNull() | (year <= 6)
    return first_match(
        (age >= 25, age_band(age)),
        (age.between(2, 12) & not_past_primary, "02-6SY"),
        (
            year.between(7, 11) | (age.between(12, age_limit) & not_past_primary),
            "07SY-11SY",
        ),
        ((age > age_limit) & (year.isNull() | (year >= 12)), "12SY-24"),
    )

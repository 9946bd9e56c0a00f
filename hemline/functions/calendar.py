"""Date parsing, week-number conversion and calendar features for product launches."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_add,
    date_sub,
    lit,
    make_date,
    next_day,
    quarter,
    regexp_replace,
    trunc,
    when,
)

# Launch months of the spring-summer collection; the other six are autumn-winter.
SUMMER_MONTHS = (3, 4, 5, 6, 7, 8)

_DAY_MONTH_YEAR = r"\A([0-9]{1,2})/([0-9]{1,2})/(?!0000)([0-9]{4})\z"


def parse_day_month_year(text: Column) -> Column:
    """Parse d/M/yyyy dates ('1/2/2023' is 1 February). Return null for other formats or invalid dates."""
    iso_text = regexp_replace(text, _DAY_MONTH_YEAR, "$3-$2-$1")
    return when(text.rlike(_DAY_MONTH_YEAR), iso_text.try_cast("date"))


def _january_date(year: Column, day: int) -> Column:
    return make_date(when(year.between(1, 9999), year), lit(1), lit(day))


def week_date(year: Column, week: Column) -> Column:
    """Return the Monday of a week, where week 1 starts on the year's first Sunday.

    The result is null if that Monday falls outside the year.
    """
    first_sunday = next_day(date_sub(_january_date(year, 1), 1), "SUN")
    monday = date_add(first_sunday, (when(week.between(0, 53), week) - 1) * 7 + 1)
    return when(F.year(monday) == year, monday)


def iso_week_date(year: Column, week: Column) -> Column:
    """Return the Monday of week 0 to 53, where week 1 contains 4 January. It may fall outside the year."""
    first_monday = trunc(_january_date(year, 4), "week")
    return date_add(first_monday, (when(week.between(0, 53), week) - 1) * 7)


def week_key(year: Column, week: Column) -> Column:
    """Return a sortable yyyyww key, or null if the year is null or the week is not between 1 and 53."""
    return when(week.between(1, 53), year.cast("long") * 100 + week)


def calendar_columns(phase_in: Column, phase_out: Column) -> dict[str, Column]:
    """Derive months, quarter and season flags from the first and last selling dates."""
    month = F.month(phase_in)
    is_summer = month.isin(*SUMMER_MONTHS)
    return {
        "phase_in_month": month,
        "phase_in_quarter": quarter(phase_in),
        "phase_out_month": F.month(phase_out),
        "is_summer_season": when(is_summer, 1).otherwise(0),
        "is_winter_season": when(~is_summer, 1).otherwise(0),
    }

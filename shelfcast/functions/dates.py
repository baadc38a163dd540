"""Expressions for sale dates and month numbers. Month number (`date_block_num`) 0 is January of `FIRST_YEAR`."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

FIRST_YEAR = 2013


def parse_day(text: Column) -> Column:
    """Parse `text` strictly as a dd.MM.yyyy date, returning null if it is invalid. Never raises.

    This runs on every sales row in every job, so the fields are reordered for Spark's ISO date cast,
    which is faster than pattern matching and, unlike `to_date`, independent of session settings.
    With fixed field widths, the cast only fails to reject a padded single-digit day and year 0,
    so both are checked explicitly.
    """
    iso = F.concat_ws("-", text.substr(7, 4), text.substr(4, 2), text.substr(1, 2))
    is_well_formed = (
        (F.octet_length(text) == 10)
        & (text.substr(3, 1) == ".")
        & (text.substr(6, 1) == ".")
    )
    return F.when(
        is_well_formed & text.substr(2, 1).between("0", "9") & ~text.endswith("0000"),
        iso.try_cast("date"),
    )


def month_start(month_num_col: str) -> Column:
    """Convert a month number to the first day of that month."""
    return F.add_months(F.lit(date(FIRST_YEAR, 1, 1)), month_num_col)


def month_number(day: str) -> Column:
    """Convert a date to its month number (`date_block_num`)."""
    return (F.year(day) - FIRST_YEAR) * 12 + F.month(day) - 1


def sale_year(month_num_col: str) -> Column:
    """Convert a month number to its calendar year."""
    return (F.floor(F.col(month_num_col) / 12) + FIRST_YEAR).cast("int")


def month_index(month_num_col: str) -> Column:
    """Convert a month number to the zero-based month of the year (0 is January)."""
    return F.pmod(month_num_col, F.lit(12))


def is_business_day(day: Column) -> Column:
    """Return true for Monday through Friday, including holidays."""
    return F.weekday(day) < 5

"""Daily and monthly calendar features. Holidays come from an input table, so any country is supported."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.dates import is_business_day, month_number, month_start

_DATE_FEATURE_FUNCTIONS = {
    "day_of_year": F.dayofyear,
    "day_of_month": F.dayofmonth,
    "days_in_month": lambda day: F.dayofmonth(F.last_day(day)),
    "day_of_week": lambda day: F.weekday(day) + 1,
    "week_of_year": F.weekofyear,
    "month_of_year": F.month,
    "is_week_start": lambda day: F.weekday(day) == 0,
    "is_week_end": lambda day: F.weekday(day) == 6,
    "is_month_start": lambda day: F.dayofmonth(day) == 1,
    "is_month_end": lambda day: day == F.last_day(day),
    "is_year_start": lambda day: F.dayofyear(day) == 1,
    "is_year_end": lambda day: F.dayofyear(F.date_add(day, 1)) == 1,
    "is_business_day": is_business_day,
}
DAY_FEATURES = (*_DATE_FEATURE_FUNCTIONS, "is_holiday")


def add_day_features(df: DataFrame, holidays: DataFrame) -> DataFrame:
    """Add the fourteen `DAY_FEATURES` derived from `sale_date`. Weeks start on Monday; flags are 1 or 0."""
    sale_date = F.col("sale_date")
    return df.join(holidays, sale_date == F.col("holiday_date"), "left").select(
        *df.columns,
        *(
            feature_fn(sale_date).cast("int").alias(name)
            for name, feature_fn in _DATE_FEATURE_FUNCTIONS.items()
        ),
        F.isnotnull("holiday_date").cast("int").alias("is_holiday"),
    )


def build_month_calendar(df: DataFrame, holidays: DataFrame) -> DataFrame:
    """Return one row per month number in `df`, with the month's fractions of business days and holidays."""
    months = (
        df.select("date_block_num").filter(F.isnotnull("date_block_num")).distinct()
    )
    holiday_counts = holidays.groupBy(
        month_number("holiday_date").alias("date_block_num")
    ).count()
    first_day = month_start("date_block_num")
    month_dates = F.sequence(first_day, F.last_day(first_day))
    return months.join(holiday_counts, "date_block_num", "left").select(
        "date_block_num",
        first_day.alias("month_start"),
        F.month(first_day).alias("month_of_year"),
        (F.size(F.filter(month_dates, is_business_day)) / F.size(month_dates)).alias(
            "business_days_percentage"
        ),
        (F.zeroifnull("count") / F.size(month_dates)).alias("holidays_percentage"),
    )

"""Calendar and clock attributes for the two star schemas.

The weather calendar numbers weekdays Monday = 1 .. Sunday = 7 and carries the ISO-8601
week beside the calendar year. The air-quality calendar numbers Sunday = 1 .. Saturday = 7
and has no week. Both use full English month and day names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Periods of the day by hour: 5-11 Morning, 12-16 Afternoon, 17-20 Evening, else Night.
DAY_PERIODS = [(5, 11, "Morning"), (12, 16, "Afternoon"), (17, 20, "Evening")]
NIGHT = "Night"


def date_key(d: Column) -> Column:
    """yyyyMMdd of a date or timestamp as an integer."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def day_period(hour: Column) -> Column:
    expr = None
    for lo, hi, label in DAY_PERIODS:
        cond = hour.between(lo, hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(NIGHT)


def weather_calendar(dates: DataFrame, col: str = "full_date") -> DataFrame:
    """Ten-column weather date dimension for a frame of distinct dates."""
    d = F.col(col)
    return dates.select(
        date_key(d).alias("date_key"),
        d.alias("full_date"),
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.dayofmonth(d).alias("day"),
        F.date_format(d, "EEEE").alias("day_name"),
        (F.weekday(d) + 1).alias("day_of_week"),
        F.weekofyear(d).alias("week_of_year"),
    )


def aqi_calendar(dates: DataFrame, col: str = "date") -> DataFrame:
    """Nine-column air-quality date dimension for a frame of distinct dates."""
    d = F.col(col)
    return dates.select(
        date_key(d).alias("date_key"),
        d.alias("date"),
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.dayofmonth(d).alias("day"),
        F.dayofweek(d).alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
    )


def hour_dimension(hours: DataFrame, col: str = "hour") -> DataFrame:
    """Hour-of-day attributes: 12-hour clock, AM/PM, label such as '5:00 PM', day period."""
    h = F.col(col).cast("int")
    hour_12 = F.when(h % 12 == 0, F.lit(12)).otherwise(h % 12)
    am_pm = F.when(h < 12, F.lit("AM")).otherwise(F.lit("PM"))
    return hours.select(
        h.alias("time_key"),
        h.alias("hour"),
        F.lit(0).alias("minute"),
        hour_12.cast("int").alias("hour_12"),
        am_pm.alias("am_pm"),
        F.format_string("%d:00 %s", hour_12, am_pm).alias("time_label"),
        day_period(h).alias("day_period"),
    )

from datetime import date

import pytest
from pyspark.sql import functions as F

from aerolith.functions import parse
from aerolith.functions.airquality import aqi_category, location_key, source_key
from aerolith.functions.calendar import aqi_calendar, hour_dimension, weather_calendar
from aerolith.functions.parse import decimal_text, local_minute, minute_or_iso_instant
from aerolith.functions.text import clean_text, clean_value


def test_clean_value_cases():
    assert clean_value("  São   Tomé ") == "Sao Tome"
    assert clean_value("ﬁ") == "fi"
    assert clean_value("ø") == "ø"
    assert clean_value("  ") == ""
    assert clean_value(None) is None
    assert clean_value("a\x1f\tb\x1c") == "a b"
    # Devanagari vowel signs have combining class 0 and are kept.
    assert clean_value("धूनकोट") == "धूनकोट"


def test_clean_text_on_spark(spark):
    df = spark.createDataFrame([("  São   Tomé ",), (None,), ("ﬁeld",)], "v string")
    got = [r[0] for r in df.select(clean_text("v")).collect()]
    assert got == ["Sao Tome", None, "field"]


def test_decimal_text(spark):
    values = ["23.4", " 12.5 ", "x", "", "NaN", "1,5", "-3", ".5", "1e3", None, "--", "n/a"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(decimal_text("v")).collect()]
    assert got == [23.4, 12.5, None, None, None, None, -3.0, 0.5, None, None, None, None]


def test_local_minute(spark):
    values = ["2026-08-24T17:00", "yesterday", None, "2026-02-30T10:00", " 2026-08-24T17:00", "2026-08-24T17:00:00"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(local_minute("v")).collect()]
    assert got[0].hour == 17 and got[0].day == 24
    assert got[1:] == [None, None, None, None, None]


def test_upstream_time_fallback(spark):
    df = spark.createDataFrame([("2026-07-03T10:00",), ("2026-07-03T10:00:00+05:30",), ("junk",)], "v string")
    got = [r[0] for r in df.select(minute_or_iso_instant("v").alias("t")).collect()]
    assert got[0].hour == 10
    assert got[1].hour == 4 and got[1].minute == 30
    assert got[2] is None


def test_aqi_bands(spark):
    values = [0.0, 50.0, 50.5, 100.0, 150.0, 200.0, 300.0, 300.1]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r[0] for r in df.select(aqi_category(F.col("v"))).collect()]
    assert got == [
        "Good",
        "Good",
        "Moderate",
        "Moderate",
        "Unhealthy for Sensitive Groups",
        "Unhealthy",
        "Very Unhealthy",
        "Hazardous",
    ]


def test_hash_keys(spark):
    row = spark.range(1).select(
        location_key(F.lit("Delhi"), F.lit(28.6139), F.lit(77.209)).alias("l"),
        source_key(F.lit("open-meteo")).alias("s"),
    ).first()
    assert row["l"] == 5730015548825235745
    assert row["s"] == 167825315


def test_calendars(spark):
    dates = spark.createDataFrame([(date(2021, 1, 3),)], "d date")
    w = weather_calendar(dates, "d").first()
    assert (w.date_key, w.day_of_week, w.week_of_year, w.year, w.day_name, w.month_name) == (
        20210103,
        7,
        53,
        2021,
        "Sunday",
        "January",
    )
    a = aqi_calendar(dates, "d").first()
    assert (a.date_key, a.day_of_week, a.day_name) == (20210103, 1, "Sunday")


@pytest.mark.parametrize(
    "hour,label,period",
    [(0, "12:00 AM", "Night"), (5, "5:00 AM", "Morning"), (12, "12:00 PM", "Afternoon"), (17, "5:00 PM", "Evening"), (21, "9:00 PM", "Night")],
)
def test_hour_dimension(spark, hour, label, period):
    row = hour_dimension(spark.createDataFrame([(hour,)], "hour int")).first()
    assert row.time_label == label and row.day_period == period and row.minute == 0


def test_only_whole_instants_are_times(spark):
    good = ["2026-07-03T10:00:00+05:30", "2026-07-03T04:30:00Z", "2026-07-03 04:30:00.000000+00:00", "2026-07-03T04:30"]
    bad = ["10:00", "2026", "2026-07-03", "T10:00", "2026-13-03T10:00:00Z", "2026-07-03T10:00:00 junk", "", None]
    df = spark.createDataFrame([(t,) for t in good + bad], "t string")
    out = [r.i for r in df.select(parse.iso_instant("t").cast("string").alias("i")).collect()]
    assert out == ["2026-07-03 04:30:00"] * 4 + [None] * len(bad)

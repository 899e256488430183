"""Column helpers: date traps of the inspection rule, time parsing, text folding, ages."""

import datetime as dt

from pyspark.sql import functions as F

from tramlytics.functions.columns import fold_text, full_years, hms_seconds, next_inspection, utc_date


def one(spark, column, schema, row):
    return spark.createDataFrame([row], schema).select(column.alias("v")).collect()[0].v


def test_next_inspection_clamps_the_day_twice(spark):
    # Leap-day inspection, produced under five years earlier, three failures.
    v = one(spark, next_inspection("last", "made", "n"), "last date, made date, n int", (dt.date(2000, 2, 29), dt.date(1999, 6, 1), 3))
    assert v == dt.date(2004, 11, 28)


def test_next_inspection_counts_year_boundaries_for_age(spark):
    schema = "last date, made date, n int"
    # 31 Dec 2014 to 1 Jan 2020 crosses six year boundaries: two months earlier.
    assert one(spark, next_inspection("last", "made", "n"), schema, (dt.date(2020, 1, 1), dt.date(2014, 12, 31), 0)) == dt.date(2024, 11, 1)
    # 31 Dec 2016 to 1 Jan 2020 crosses four: no change; a null failure count is zero.
    assert one(spark, next_inspection("last", "made", "n"), schema, (dt.date(2020, 1, 1), dt.date(2016, 12, 31), None)) == dt.date(2025, 1, 1)


def test_departure_times_parse_only_valid_clock_text(spark):
    col = hms_seconds("t")
    assert one(spark, col, "t string", ("7:05:09",)) == 25509
    assert one(spark, col, "t string", ("23:59:59",)) == 86399
    for bad in ("24:00:00", "07:60:00", "7:5:00", "noon", None):
        assert one(spark, col, "t string", (bad,)) is None


def test_fold_text_ignores_case_and_trailing_spaces_only(spark):
    assert one(spark, fold_text("s"), "s string", ("Plac Niepodległości  ",)) == "plac niepodległości"
    assert one(spark, fold_text("s"), "s string", (" Rynek",)) == " rynek"


def test_full_years_counts_a_birthday_on_the_day(spark):
    schema = "b date, d date"
    assert one(spark, full_years("b", "d"), schema, (dt.date(1990, 5, 20), dt.date(2020, 5, 20))) == 30
    assert one(spark, full_years("b", "d"), schema, (dt.date(1990, 5, 21), dt.date(2020, 5, 20))) == 29


def test_utc_date_does_not_depend_on_session_zone(spark):
    moment = dt.datetime(2024, 3, 1, 23, 30, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(moment,)], "t timestamp")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        assert df.select(utc_date("t").alias("d")).collect()[0].d == dt.date(2024, 3, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)

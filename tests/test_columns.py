"""Column rules on small hand-made values, including the awkward ones."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from civicstar.functions import columns as C


def one(spark, expr, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(expr.alias("r")).first()["r"]


def test_blank_and_upper(spark):
    assert one(spark, C.upper_text("v"), "\t ab \t") == "AB"
    for v in ("", "   ", None, "\t\n"):
        assert one(spark, C.blank_to_null("v"), v) is None
    assert one(spark, C.upper_text("v"), "straße") == "STRASSE"


def test_truncate_keeps_case_and_counts_code_points(spark):
    text = "é" * 300
    out = one(spark, C.truncate_text("v", 255), text)
    assert out == "é" * 255
    assert one(spark, C.truncate_text("v"), "  Mixed Case  ") == "Mixed Case"


def test_zipcode(spark):
    assert one(spark, C.pad_zipcode("v"), "2134") == "02134"
    assert one(spark, C.pad_zipcode("v"), "123456") == "123456"
    assert one(spark, C.pad_zipcode("v"), None) is None
    assert one(spark, C.is_valid_int32("v"), "02134-1234") is False
    assert one(spark, C.is_valid_int32("v"), "  ") is True


def test_coordinates(spark):
    d = one(spark, C.round_coordinate(C.parse_coordinate("v")), "42.35940005")
    assert d == Decimal("42.3594001")
    d = one(spark, C.round_coordinate(C.parse_coordinate("v")), "-71.05870005")
    assert d == Decimal("-71.0587001")
    for bad in ("NaN", "Infinity", "1000", "1.5d", "abc"):
        assert one(spark, C.is_valid_coordinate("v"), bad) is False, bad


def test_timestamps(spark):
    for bad in ("2024-02-30 10:00:00", "2024-01-01 24:00:00", "2024-1-1 10:00:00", "2024-01-15T08:30:05"):
        assert one(spark, C.is_valid_timestamp("v"), bad) is False, bad
    ts = one(spark, C.parse_timestamp("v"), "2024-01-15 08:30:05")
    assert ts == dt.datetime(2024, 1, 15, 8, 30, 5)
    assert one(spark, C.millis_of_day(C.parse_timestamp("v")), "2024-01-15 08:30:05") == 30605000


def test_daylight_saving_gap_is_kept(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        ts = one(spark, C.parse_timestamp("v"), "2024-03-10 02:30:00")
        assert ts == dt.datetime(2024, 3, 10, 2, 30)
        assert one(spark, C.time_key_from_millis(C.millis_of_day(C.parse_timestamp("v"))), "2024-03-10 02:30:00") == 23000
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_combine_datetime(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 2), None), (None, 5000)], "d date, ms bigint")
    out = [r[0] for r in df.select(C.combine_datetime("d", "ms")).collect()]
    assert out == [dt.datetime(2024, 1, 2), None]


def test_intersections(spark):
    def split(v):
        s1, s2 = C.split_intersection(F.col("v"))
        r = spark.createDataFrame([(v,)], "v string").select(s1, s2, C.intersection_flag(s2)).first()
        return tuple(r)

    assert split("INTERSECTION A & B & C") == ("A", "B", 1)
    assert split("INTERSECTION A &") == ("A", None, 0)
    assert split("INTERSECTION & B") == ("UNKNOWN", "B", 1)
    assert split("A & B") == ("A & B", None, 0)
    assert split("INTERSECT") == ("INTERSECT", None, 0)
    assert split(None) == ("UNKNOWN", None, 0)


def test_districts(spark):
    for v, want in (("03", 3), ("+7", 7), ("1.5", -1), ("3000000000", -1), (None, -1), ("N/A", -1)):
        assert one(spark, C.int_or_default("v"), v) == want, v
    assert one(spark, C.normalize_ward("v"), "WARD 3") == 3
    assert one(spark, C.normalize_ward("v"), "WARD3") == -1
    assert one(spark, C.district_code("v"), "E13X") == "E13"
    assert one(spark, C.district_code("v"), "UNKNOWN") == "UNKNOWN"
    assert one(spark, C.district_code("v"), None) == "UNKNOWN"


def test_calendar_keys(spark):
    df = spark.createDataFrame([(dt.date(2040, 12, 31),), (dt.date(2041, 1, 1),), (None,)], "d date")
    keys = [r[0] for r in df.select(C.date_key("d", "2015-01-01", "2040-12-31")).collect()]
    assert keys == [20401231, -1, -1]
    df = spark.createDataFrame([(0,), (None,), (86399000,)], "ms bigint")
    assert [r[0] for r in df.select(C.time_key_from_millis("ms")).collect()] == [0, -1, 235959]


def test_time_key_conversions_and_calendars(spark):
    from civicstar.operators import calendar as cal

    df = spark.createDataFrame([(0,), (83005,), (235959,), (-1,)], "k bigint")
    rows = df.select(C.time_text_from_key("k"), C.millis_from_time_key("k")).collect()
    assert [tuple(r) for r in rows][:3] == [("00:00:00", 0), ("08:30:05", 30605000), ("23:59:59", 86399000)]
    assert rows[3][1] is None
    dates = cal.dim_date(spark)
    assert dates.count() == 9497
    first, last = dates.agg(F.min("date_key"), F.max("date_key")).first()
    assert (first, last) == (20150101, 20401231)
    times = cal.dim_time(spark)
    assert times.count() == 86400 and times.filter("time_key = 235959 AND time = '23:59:59'").count() == 1


def test_decode_epoch_day_and_millis(spark):
    df = spark.createDataFrame([(19737, 30605000), (None, None), (-1, 0)], "d int, ms bigint")
    rows = df.select(C.date_from_epoch_day("d"), C.time_text_from_millis("ms")).collect()
    assert [tuple(r) for r in rows] == [
        (dt.date(2024, 1, 15), "08:30:05"), (None, None), (dt.date(1969, 12, 31), "00:00:00"),
    ]


def test_a_named_column_is_trimmed_like_any_expression(spark):
    texts = [None, "", " ", "\t", "a", " a", "a\t", "\n a b \x00", "!", "é ", " a", "a b", "\x1f€\x1f"]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", C.trim_blank("text").alias("found"))
    blank = "".join(map(chr, range(33)))
    assert [r.found for r in rows.collect()] == [t if t is None else t.strip(blank) for t in texts]

"""Column rules: built-in Spark expressions that standardize one export field at a time.

Every function takes and returns a ``Column``, so the rules run inside whole-stage code
generation and compose freely in ``select``. None of them throws on bad input: parse failures
give NULL (or the documented default), and validation is a separate ``is_valid_*`` predicate.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 to U+0020: what "blank" means and what trimming removes.
BLANK_CHARS = "".join(chr(i) for i in range(0x21))

# Exact shapes accepted before a cast; Spark's casts alone are more lenient
# (they accept unpadded dates, a 'T' separator, or a trailing 'd' on doubles).
TIMESTAMP_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
INTEGER_SHAPE = r"^[+-]?[0-9]+$"
DECIMAL_SHAPE = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"

NOT_AVAILABLE = "Not Available"
UNKNOWN = "UNKNOWN"

MS_PER_DAY = 86_400_000


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_blank(c: Column | str) -> Column:
    """Trim characters up to U+0020 from both ends (plain ``trim`` keeps tabs)."""
    return F.btrim(col_(c), F.lit(BLANK_CHARS))


def blank_to_null(c: Column | str) -> Column:
    """Trim, and turn an empty result into NULL."""
    return F.nullif(trim_blank(c), F.lit(""))


def upper_text(c: Column | str) -> Column:
    """Trim, blank to NULL, then upper case."""
    return F.upper(blank_to_null(c))


def truncate_text(c: Column | str, n: int = 255) -> Column:
    """Trim, blank to NULL, then keep the first ``n`` code points; letter case is kept."""
    return F.substring(blank_to_null(c), 1, n)


def timestamp_of_trimmed(t: Column | str) -> Column:
    """``parse_timestamp`` for text that is already trimmed."""
    t = col_(t)
    return F.when(t.rlike(TIMESTAMP_SHAPE), t.try_cast("timestamp_ntz"))


def int32_of_trimmed(t: Column | str) -> Column:
    """``parse_int32`` for text that is already trimmed."""
    t = col_(t)
    return F.when(t.rlike(INTEGER_SHAPE), t.try_cast("int"))


def coordinate_of_trimmed(t: Column | str) -> Column:
    """``parse_coordinate`` for text that is already trimmed."""
    t = col_(t)
    d = F.when(t.rlike(DECIMAL_SHAPE), t.try_cast("double"))
    return F.when(~F.isnan(d) & (F.abs(d) < 1000), d)


def zipcode_of_int(n: Column | str) -> Column:
    """Zero-pad a parsed zip code to at least five digits; NULL stays NULL."""
    n = col_(n)
    return F.when(n.isNotNull(), F.format_string("%05d", n))


def parse_timestamp(c: Column | str) -> Column:
    """Parse trimmed ``yyyy-MM-dd HH:mm:ss`` text as a zone-less timestamp, else NULL.

    Impossible dates and times (February 30, 24:00:00) give NULL. The value is cast straight
    to TIMESTAMP_NTZ, so no session time zone or daylight-saving gap can move it.
    """
    return timestamp_of_trimmed(trim_blank(c))


def is_valid_timestamp(c: Column | str) -> Column:
    """True when the field is blank or a real ``yyyy-MM-dd HH:mm:ss`` time."""
    return blank_to_null(c).isNull() | parse_timestamp(c).isNotNull()


def parse_int32(c: Column | str) -> Column:
    """Trimmed text read as an optionally signed 32-bit decimal integer, else NULL."""
    t = trim_blank(c)
    return F.when(t.rlike(INTEGER_SHAPE), t.try_cast("int"))


def is_valid_int32(c: Column | str) -> Column:
    return blank_to_null(c).isNull() | parse_int32(c).isNotNull()


def pad_zipcode(c: Column | str) -> Column:
    """Parse an integer zip code and zero-pad it to at least five digits; blank gives NULL."""
    n = parse_int32(c)
    return F.when(n.isNotNull(), F.format_string("%05d", n))


def parse_coordinate(c: Column | str) -> Column:
    """Trimmed decimal text as a finite double below 1000 in magnitude, else NULL."""
    t = trim_blank(c)
    d = F.when(t.rlike(DECIMAL_SHAPE), t.try_cast("double"))
    return F.when(~F.isnan(d) & (F.abs(d) < 1000), d)


def is_valid_coordinate(c: Column | str) -> Column:
    return blank_to_null(c).isNull() | parse_coordinate(c).isNotNull()


def round_coordinate(c: Column | str) -> Column:
    """Round a double half up to seven decimal places as DECIMAL(10,7)."""
    return col_(c).try_cast("decimal(10,7)")


def date_part(ts: Column) -> Column:
    return ts.cast("date")


def millis_of_day(ts: Column) -> Column:
    """Milliseconds since midnight of a timestamp, from its wall-clock fields."""
    return (
        (F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)).cast("long") * 1000
    )


def combine_datetime(d: Column | str, ms: Column | str) -> Column:
    """A date plus milliseconds of day as TIMESTAMP_NTZ; NULL time is midnight, NULL date NULL."""
    return F.timestamp_add(
        "MILLISECOND", F.coalesce(col_(ms), F.lit(0)), col_(d).cast("timestamp_ntz")
    )


def date_key(d: Column | str, first: str, last: str) -> Column:
    """``yyyyMMdd`` key of a date inside the calendar range [first, last], else -1."""
    d = col_(d)
    inside = d.between(F.lit(first).cast("date"), F.lit(last).cast("date"))
    key = (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("long")
    return F.when(d.isNotNull() & inside, key).otherwise(F.lit(-1).cast("long"))


def time_key_from_millis(ms: Column | str) -> Column:
    """``HHmmss`` key of milliseconds since midnight; -1 when NULL. Midnight is key 0."""
    s = F.floor(col_(ms) / 1000).cast("long")
    key = F.floor(s / 3600) * 10000 + F.floor((s % 3600) / 60) * 100 + s % 60
    return F.coalesce(key.cast("long"), F.lit(-1).cast("long"))


def date_from_epoch_day(days: Column | str) -> Column:
    """A date from days since 1970-01-01, with no time zone involved."""
    return F.date_from_unix_date(col_(days).cast("int"))


def time_text_from_millis(ms: Column | str) -> Column:
    """``HH:mm:ss`` text of milliseconds since midnight; NULL stays NULL."""
    s = F.floor(col_(ms) / 1000)
    return F.when(
        s.isNotNull(),
        F.format_string("%02d:%02d:%02d", F.floor(s / 3600), F.floor((s % 3600) / 60), s % 60),
    )


def time_text_from_key(k: Column | str) -> Column:
    """``HH:mm:ss`` text of an ``HHmmss`` key."""
    k = col_(k)
    return F.format_string(
        "%02d:%02d:%02d", F.floor(k / 10000), F.floor((k % 10000) / 100), k % 100
    )


def millis_from_time_key(k: Column | str) -> Column:
    """Milliseconds since midnight of an ``HHmmss`` key; -1 and NULL give NULL."""
    k = col_(k)
    ms = (F.floor(k / 10000) * 3600 + F.floor((k % 10000) / 100) * 60 + k % 100) * 1000
    return F.when(k >= 0, ms.cast("long"))


def fill_default(c: Column | str, default) -> Column:
    return F.coalesce(col_(c), F.lit(default))


def split_intersection(street: Column | str) -> tuple[Column, Column]:
    """Split an ``INTERSECTION a & b`` street into (street_name1, street_name2).

    When the text holds ``INTERSECTION``, it is split on ``&``: street 1 is the first part
    without its first 12 characters, street 2 the second part, later parts are ignored.
    Otherwise street 1 is the whole text. Both are trimmed; an empty or missing street 1 is
    ``UNKNOWN`` and an empty street 2 is NULL.
    """
    s = col_(street)
    is_x = F.coalesce(s.contains("INTERSECTION"), F.lit(False))
    first = F.split_part(s, F.lit("&"), F.lit(1))
    second = F.split_part(s, F.lit("&"), F.lit(2))
    raw1 = F.when(is_x, F.substring(first, 13, 1 << 30)).otherwise(s)
    raw2 = F.when(is_x, second)
    street1 = F.coalesce(blank_to_null(raw1), F.lit(UNKNOWN))
    street2 = blank_to_null(raw2)
    return street1, street2


def intersection_flag(street2: Column | str) -> Column:
    """1 exactly when street 2 is present."""
    return col_(street2).isNotNull().cast("long")


def int_or_default(c: Column | str, default: int = -1) -> Column:
    """Optionally signed 32-bit integer as BIGINT; NULL or any other text gives ``default``."""
    return F.coalesce(parse_int32(c), F.lit(default)).cast("long")


def normalize_ward(c: Column | str) -> Column:
    """Remove every ``WARD `` (with the space), trim, then read as an integer or -1."""
    return int_or_default(F.replace(col_(c), F.lit("WARD "), F.lit("")))


def district_code(c: Column | str) -> Column:
    """First three characters of a district code; NULL and ``UNKNOWN`` give ``UNKNOWN``."""
    c = col_(c)
    return F.when(c.isNull() | (c == F.lit(UNKNOWN)), F.lit(UNKNOWN)).otherwise(
        F.substring(c, 1, 3)
    )

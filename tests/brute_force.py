"""Plain-Python restatements of the cleaning and key rules, row by row, used as test oracles.

They share no code with the library: each rule is written again from its definition, so a
match between the two is evidence that both say the same thing.
"""

from __future__ import annotations

import datetime as dt
import math
import re

BLANK = "".join(chr(i) for i in range(33))
TS = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}")
INT = re.compile(r"[+-]?[0-9]+")
DEC = re.compile(r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?")

FIELDS = (
    "case_enquiry_id", "open_dt", "sla_target_dt", "closed_dt", "on_time", "case_status",
    "closure_reason", "case_title", "subject", "reason", "type", "queue", "department",
    "submitted_photo", "closed_photo", "location", "fire_district", "pwd_district",
    "city_council_district", "police_district", "neighborhood", "neighborhood_services_district",
    "ward", "precinct", "location_street_name", "location_zipcode", "latitude", "longitude",
    "geom_4326", "source",
)
UPPER = (
    "on_time", "case_status", "case_title", "subject", "reason", "type", "queue", "department",
    "location", "fire_district", "pwd_district", "city_council_district", "police_district",
    "neighborhood", "neighborhood_services_district", "ward", "precinct", "location_street_name",
    "source",
)


def blank(v):
    if v is None:
        return None
    t = v.strip(BLANK)
    return t or None


def ts(v):
    t = blank(v)
    if t is None or not TS.fullmatch(t):
        return None
    try:
        return dt.datetime.strptime(t, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def int32(v):
    t = blank(v)
    if t is None or not INT.fullmatch(t):
        return None
    n = int(t)
    return n if -(2**31) <= n < 2**31 else None


def coord(v):
    t = blank(v)
    if t is None or not DEC.fullmatch(t):
        return None
    x = float(t)
    return x if math.isfinite(x) and abs(x) < 1000 else None


def reason(row: dict):
    for name, parse in (
        ("open_dt", ts), ("sla_target_dt", ts), ("closed_dt", ts),
        ("location_zipcode", int32), ("latitude", coord), ("longitude", coord),
    ):
        if blank(row[name]) is not None and parse(row[name]) is None:
            return name
    return None


def is_header(row: dict) -> bool:
    v = row["case_enquiry_id"]
    return v is not None and v.lower() == "case_enquiry_id"


def silver(row: dict) -> dict:
    out = {"case_enquiry_id": row["case_enquiry_id"] if row["case_enquiry_id"] is not None else ""}
    for f, d, t in (("open_dt", "open_date", "open_time"), ("sla_target_dt", "sla_target_date", "sla_target_time"),
                    ("closed_dt", "closed_date", "closed_time")):
        v = ts(row[f])
        out[d] = v.date() if v else None
        out[t] = (v.hour * 3600 + v.minute * 60 + v.second) * 1000 if v else None
    for c in UPPER:
        b = blank(row[c])
        out[c] = b.upper() if b is not None else None
    cr = blank(row["closure_reason"])
    out["closure_reason"] = cr[:255] if cr is not None else None
    z = int32(row["location_zipcode"])
    out["location_zipcode"] = None if z is None else "%05d" % z
    out["latitude"] = coord(row["latitude"])
    out["longitude"] = coord(row["longitude"])
    return out


# ---- dimension attributes -------------------------------------------------------------


def request_nk(s: dict) -> tuple:
    return tuple(
        s[c] if s[c] is not None else "Not Available"
        for c in ("case_title", "subject", "reason", "type", "department", "queue")
    )


def location_nk(s: dict) -> tuple:
    st = s["location_street_name"]
    if st is not None and "INTERSECTION" in st:
        parts = st.split("&")
        p1 = parts[0][12:]
        p2 = parts[1] if len(parts) > 1 else None
    else:
        p1, p2 = st, None
    s1 = blank(p1) or "UNKNOWN"
    s2 = blank(p2)
    from decimal import ROUND_HALF_UP, Decimal

    def r(x):
        if x is None:
            return None
        return Decimal(repr(x)).quantize(Decimal("0.0000001"), rounding=ROUND_HALF_UP)

    hood = s["neighborhood"] if s["neighborhood"] is not None else "Not Available"
    return (s1, s2, hood, s["location_zipcode"], r(s["latitude"]), r(s["longitude"]))


def _int_or(v):
    n = int32(v)
    return -1 if n is None else n


def _code(v):
    return "UNKNOWN" if v is None or v == "UNKNOWN" else v[:3]


def district_nk(s: dict) -> tuple:
    ward = s["ward"].replace("WARD ", "") if s["ward"] is not None else None
    return (
        _int_or(s["neighborhood_services_district"]),
        _code(s["police_district"]),
        _int_or(s["fire_district"]),
        _code(s["pwd_district"]),
        _int_or(s["city_council_district"]),
        _int_or(ward),
        s["precinct"] if s["precinct"] is not None else "UNKNOWN",
    )


def sort_key_nulls_last(values: tuple) -> tuple:
    return tuple((v is None, v if v is not None else 0) for v in values)

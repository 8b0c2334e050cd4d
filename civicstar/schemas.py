"""Declared schemas of the bronze export, the silver table and the star schema.

Schemas are fixed and written once here; nothing is inferred from the data.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 30 fields of the service-request export, in export order.
BRONZE_FIELDS = (
    "case_enquiry_id", "open_dt", "sla_target_dt", "closed_dt", "on_time", "case_status",
    "closure_reason", "case_title", "subject", "reason", "type", "queue", "department",
    "submitted_photo", "closed_photo", "location", "fire_district", "pwd_district",
    "city_council_district", "police_district", "neighborhood", "neighborhood_services_district",
    "ward", "precinct", "location_street_name", "location_zipcode", "latitude", "longitude",
    "geom_4326", "source",
)

BRONZE_SCHEMA = T.StructType([T.StructField(name, T.StringType()) for name in BRONZE_FIELDS])

SILVER_DDL = (
    "case_enquiry_id STRING, open_date DATE, open_time BIGINT, sla_target_date DATE, "
    "sla_target_time BIGINT, closed_date DATE, closed_time BIGINT, on_time STRING, "
    "case_status STRING, closure_reason STRING, case_title STRING, subject STRING, reason STRING, "
    "type STRING, queue STRING, department STRING, location STRING, fire_district STRING, "
    "pwd_district STRING, city_council_district STRING, police_district STRING, "
    "neighborhood STRING, neighborhood_services_district STRING, ward STRING, precinct STRING, "
    "location_street_name STRING, location_zipcode STRING, latitude DOUBLE, longitude DOUBLE, "
    "source STRING, db_created_datetime TIMESTAMP, db_modified_datetime TIMESTAMP, "
    "created_by STRING, modified_by STRING, process_id INT"
)

SILVER_COLUMNS = tuple(part.strip().split(" ")[0] for part in SILVER_DDL.split(","))

# What a case looked like; the five columns after these say when and how a row was loaded.
STATE_COLUMNS = SILVER_COLUMNS[: SILVER_COLUMNS.index("source") + 1]

# Upper-cased text fields of silver, copied from the export field of the same name.
UPPER_TEXT_COLUMNS = (
    "on_time", "case_status", "case_title", "subject", "reason", "type", "queue", "department",
    "location", "fire_district", "pwd_district", "city_council_district", "police_district",
    "neighborhood", "neighborhood_services_district", "ward", "precinct", "location_street_name",
    "source",
)

# Export timestamp fields and the silver (date, milliseconds-of-day) pair each becomes.
TIMESTAMP_FIELDS = (
    ("open_dt", "open_date", "open_time"),
    ("sla_target_dt", "sla_target_date", "sla_target_time"),
    ("closed_dt", "closed_date", "closed_time"),
)

DIM_DATE_DDL = "date_key BIGINT, date DATE, year BIGINT, month BIGINT, day BIGINT"
DIM_TIME_DDL = "time_key BIGINT, time STRING, hour BIGINT, minute BIGINT, second BIGINT"
DIM_SOURCE_DDL = "source_key BIGINT, source STRING"
DIM_REQUEST_DTL_DDL = (
    "request_dtl_key BIGINT, case_title STRING, subject STRING, reason STRING, type STRING, "
    "department STRING, queue STRING"
)
DIM_LOCATION_DDL = (
    "location_key BIGINT, is_intersection BIGINT, street_name1 STRING, street_name2 STRING, "
    "neighborhood STRING, city STRING, state STRING, zipcode STRING, latitude DECIMAL(10,7), "
    "longitude DECIMAL(10,7)"
)
DIM_LOCATION_DTL_DDL = (
    "location_dtl_key BIGINT, neighborhood_services_district BIGINT, police_district STRING, "
    "fire_district BIGINT, pwd_district STRING, city_council_district BIGINT, ward BIGINT, "
    "precinct STRING"
)
FACT_REQUEST_DDL = (
    "request_id BIGINT, case_enquiry_id STRING, open_date DATE, sla_date TIMESTAMP_NTZ, "
    "close_date TIMESTAMP_NTZ, open_date_key BIGINT, open_time_key BIGINT, sla_date_key BIGINT, "
    "sla_time_key BIGINT, close_date_key BIGINT, close_time_key BIGINT, request_dtl_key BIGINT, "
    "source_key BIGINT, location_key BIGINT, location_dtl_key BIGINT, closure_reason STRING, "
    "status STRING, on_time STRING"
)

FACT_KEY_COLUMNS = (
    "open_date_key", "open_time_key", "sla_date_key", "sla_time_key", "close_date_key",
    "close_time_key", "request_dtl_key", "source_key", "location_key", "location_dtl_key",
)


def ddl_columns(ddl: str) -> tuple[str, ...]:
    """Column names of a DDL string, in order."""
    return tuple(part.strip().split(" ")[0] for part in _split_ddl(ddl))


def _split_ddl(ddl: str) -> list[str]:
    # DECIMAL(10,7) holds a comma, so split only on commas outside parentheses.
    parts, depth, start = [], 0, 0
    for i, ch in enumerate(ddl):
        if ch == "(":
            depth += 1
        elif ch == ")":
            depth -= 1
        elif ch == "," and depth == 0:
            parts.append(ddl[start:i])
            start = i + 1
    parts.append(ddl[start:])
    return parts


FACT_COLUMNS = ddl_columns(FACT_REQUEST_DDL)

"""Staging: classify bronze export records and clean the valid ones into the silver table.

A bronze frame holds the 30 export fields as text (``schemas.BRONZE_FIELDS``) plus any
provenance columns (landing file, line number). ``classify`` keeps every input row and adds

* ``record_kind``: ``empty``, ``header``, ``rejected`` or ``silver``;
* ``reject_reason``: the first failing check, in a fixed order, for rejected records;

so one pass over the input can feed silver, the quarantine and the reconciliation reports.

The work is laid out as successive projections so that each expensive step runs once per
value: every field is trimmed once (``_b_<field>``, blank as NULL), the typed values are
parsed once from the trimmed text (``_p_<field>``), the reason is computed once from those,
and silver is assembled from the prepared columns. Catalyst does not merge projections that
would repeat a non-trivial expression, so the layout survives optimization. There is no UDF
and no shuffle in staging.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicstar.functions import columns as C
from civicstar.schemas import BRONZE_FIELDS, SILVER_COLUMNS, TIMESTAMP_FIELDS, UPPER_TEXT_COLUMNS

FIELD_COUNT = "field_count"

TIMESTAMP_CHECKS = tuple(f for f, _, _ in TIMESTAMP_FIELDS)
# Fields checked on every non-header record, in the order that names the first failure.
CHECKED_FIELDS = TIMESTAMP_CHECKS + ("location_zipcode", "latitude", "longitude")
REJECT_REASONS = (FIELD_COUNT,) + CHECKED_FIELDS

KIND_EMPTY, KIND_HEADER, KIND_REJECTED, KIND_SILVER = "empty", "header", "rejected", "silver"

_PARSERS = {
    **{f: C.timestamp_of_trimmed for f in TIMESTAMP_CHECKS},
    "location_zipcode": C.int32_of_trimmed,
    "latitude": C.coordinate_of_trimmed,
    "longitude": C.coordinate_of_trimmed,
}

# Export fields silver reads (the photo links and geometry code are not used).
_USED_FIELDS = tuple(f for f in BRONZE_FIELDS if f not in ("submitted_photo", "closed_photo", "geom_4326"))
_TRIMMED_FIELDS = tuple(f for f in _USED_FIELDS if f != "case_enquiry_id")
_PREPARED = "_prepared"


def blank(field: str) -> str:
    """Name of a field's trimmed value, NULL when blank."""
    return f"_b_{field}"


def parsed(field: str) -> str:
    """Name of a checked field's typed value, NULL when blank or malformed."""
    return f"_p_{field}"


def header_flag(first_field: Column | str = "case_enquiry_id") -> Column:
    """True for a header record: its first field is ``case_enquiry_id`` in any letter case."""
    return F.coalesce(F.lower(C.col_(first_field)) == F.lit("case_enquiry_id"), F.lit(False))


def prepare(bronze: DataFrame) -> DataFrame:
    """Add the trimmed (``_b_*``) and parsed (``_p_*``) columns of the used export fields."""
    if _PREPARED in bronze.columns:
        return bronze
    trimmed = bronze.withColumns({f"_t_{f}": C.trim_blank(f) for f in _TRIMMED_FIELDS})
    blanked = trimmed.withColumns(
        {blank(f): F.nullif(F.col(f"_t_{f}"), F.lit("")) for f in _TRIMMED_FIELDS}
    ).drop(*[f"_t_{f}" for f in _TRIMMED_FIELDS])
    return blanked.withColumns(
        {parsed(f): rule(blank(f)) for f, rule in _PARSERS.items()}
    ).withColumn(_PREPARED, F.lit(True))


def reject_reason(field_count_ok: Column | None = None) -> Column:
    """The first failing check of a prepared record, or NULL when it passes them all."""
    checks = []
    if field_count_ok is not None:
        checks.append((FIELD_COUNT, F.coalesce(field_count_ok, F.lit(False))))
    checks += [
        (f, F.col(blank(f)).isNull() | F.col(parsed(f)).isNotNull()) for f in CHECKED_FIELDS
    ]
    expr = None
    for name, ok in checks:
        expr = F.when(~ok, F.lit(name)) if expr is None else expr.when(~ok, F.lit(name))
    return expr


def classify(
    bronze: DataFrame,
    field_count_ok: Column | None = None,
    is_empty: Column | None = None,
) -> DataFrame:
    """Add ``record_kind`` and ``reject_reason`` to a bronze frame.

    ``field_count_ok`` is the CSV parser's verdict on the number of fields (Parquet bronze
    has no such check); ``is_empty`` marks empty physical lines, which are skipped.
    """
    prepared = prepare(bronze)
    with_reason = prepared.withColumns(
        {
            "_reason": reject_reason(field_count_ok),
            "_header": header_flag(),
            "_empty": is_empty if is_empty is not None else F.lit(False),
        }
    )
    kind = (
        F.when(F.col("_empty"), F.lit(KIND_EMPTY))
        .when(F.col("_header"), F.lit(KIND_HEADER))
        .when(F.col("_reason").isNotNull(), F.lit(KIND_REJECTED))
        .otherwise(F.lit(KIND_SILVER))
    )
    out = with_reason.withColumn("record_kind", kind)
    return out.withColumn(
        "reject_reason", F.when(F.col("record_kind") == KIND_REJECTED, F.col("_reason"))
    ).drop("_reason", "_header", "_empty")


def load_time_literal(load_time: _dt.datetime | None) -> Column:
    """The audit time of one load: a fixed value, or the query's start time."""
    if load_time is None:
        return F.current_timestamp()
    if load_time.tzinfo is None:
        load_time = load_time.replace(tzinfo=_dt.timezone.utc)
    return F.lit(load_time).cast("timestamp")


def silver_columns(load_time: _dt.datetime | None = None) -> list[Column]:
    """Expressions that turn a prepared bronze frame into the 35 silver columns, in order."""
    exprs: dict[str, Column] = {
        # The case id passes through verbatim; a missing one is empty text.
        "case_enquiry_id": F.coalesce(F.col("case_enquiry_id"), F.lit("")),
    }
    for field, date_col, time_col in TIMESTAMP_FIELDS:
        ts = F.col(parsed(field))
        exprs[date_col] = C.date_part(ts)
        exprs[time_col] = C.millis_of_day(ts)
    for name in UPPER_TEXT_COLUMNS:
        exprs[name] = F.upper(F.col(blank(name)))
    exprs["closure_reason"] = F.substring(F.col(blank("closure_reason")), 1, 255)
    exprs["location_zipcode"] = C.zipcode_of_int(parsed("location_zipcode"))
    exprs["latitude"] = F.col(parsed("latitude"))
    exprs["longitude"] = F.col(parsed("longitude"))
    exprs["db_created_datetime"] = load_time_literal(load_time)
    exprs["db_modified_datetime"] = F.lit(None).cast("timestamp")
    exprs["created_by"] = F.lit("system")
    exprs["modified_by"] = F.lit("")
    exprs["process_id"] = F.lit(1).cast("int")
    return [exprs[name].alias(name) for name in SILVER_COLUMNS]


def to_silver(
    classified: DataFrame, load_time: _dt.datetime | None = None, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Silver rows of a classified bronze frame; ``keep`` carries extra columns along."""
    return classified.filter(F.col("record_kind") == KIND_SILVER).select(
        *silver_columns(load_time), *[F.col(c) for c in keep]
    )


def stage_bronze(
    bronze: DataFrame, load_time: _dt.datetime | None = None, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Silver rows of an already-split bronze frame with no field-count check (Parquet)."""
    return to_silver(classify(bronze), load_time, keep)

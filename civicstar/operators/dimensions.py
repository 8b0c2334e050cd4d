"""Dimensions with stable surrogate keys: specs, candidate members, new members and lookups.

A ``DimensionSpec`` says how to derive a dimension's attributes from a silver row, which of
them form the natural key, and what its unknown (-1) member is. The dimension load and the
fact lookup both use the same spec, so a fact row always resolves to the member its own
attributes would have created.

Natural keys stay typed columns compared with ``<=>`` (NULL equals NULL); they are never
concatenated into one string, so no separator inside a value can shift a field.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicstar import schemas
from civicstar.functions import columns as C
from civicstar.operators.keys import ascending_nulls_last, number_rows


# A dimension of so many members takes about 100 MB of each executor's memory.
BROADCAST_MEMBERS = 200_000


@dataclass(frozen=True)
class DimensionSpec:
    name: str
    key: str
    ddl: str
    natural_key: tuple[str, ...]
    unknown: tuple
    attributes: Callable[..., dict[str, Column]]
    # When True a row whose natural key is all NULL is not a candidate and resolves to -1.
    null_is_unknown: bool = False

    @property
    def columns(self) -> tuple[str, ...]:
        return schemas.ddl_columns(self.ddl)

    @property
    def attribute_columns(self) -> tuple[str, ...]:
        return tuple(c for c in self.columns if c != self.key)

    def attribute_frame(self, silver: DataFrame, **params) -> DataFrame:
        """One row of attributes per silver row, in stored column order (without the key)."""
        exprs = self.attributes(**params)
        return standardized(silver).select(*[exprs[c].alias(c) for c in self.attribute_columns])

    def unknown_member(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame([self.unknown], self.ddl)


# Silver text that attributes are derived from.
_TEXT = (
    "source", "case_title", "subject", "reason", "type", "department", "queue", "location_street_name",
    "neighborhood", "neighborhood_services_district", "police_district", "fire_district",
    "pwd_district", "city_council_district", "ward", "precinct",
)


def standardized(silver: DataFrame) -> DataFrame:
    """Silver with the text behind the attributes trimmed and in upper case.

    This is a projection of its own, so that attributes which use a text several times don't
    evaluate these rules as often.
    """
    return silver.withColumns({c: C.upper_text(c) for c in _TEXT if c in silver.columns})


# The attributes below are derived from ``standardized`` silver.


def _source_attributes() -> dict[str, Column]:
    return {"source": F.col("source")}


def _request_attributes() -> dict[str, Column]:
    cols = ("case_title", "subject", "reason", "type", "department", "queue")
    return {c: C.fill_default(c, C.NOT_AVAILABLE) for c in cols}


DEFAULT_CITY = "Harborton"
DEFAULT_STATE = "MA"


def _location_attributes(city: str = DEFAULT_CITY, state: str = DEFAULT_STATE) -> dict[str, Column]:
    street1, street2 = C.split_intersection("location_street_name")
    return {
        "is_intersection": C.intersection_flag(street2),
        "street_name1": street1,
        "street_name2": street2,
        "neighborhood": C.fill_default("neighborhood", C.NOT_AVAILABLE),
        "city": F.lit(city),
        "state": F.lit(state),
        "zipcode": F.col("location_zipcode"),
        "latitude": C.round_coordinate("latitude"),
        "longitude": C.round_coordinate("longitude"),
    }


def _district_attributes() -> dict[str, Column]:
    return {
        "neighborhood_services_district": C.int_or_default("neighborhood_services_district"),
        "police_district": C.district_code("police_district"),
        "fire_district": C.int_or_default("fire_district"),
        "pwd_district": C.district_code("pwd_district"),
        "city_council_district": C.int_or_default("city_council_district"),
        "ward": C.normalize_ward("ward"),
        "precinct": C.fill_default("precinct", C.UNKNOWN),
    }


DIM_SOURCE = DimensionSpec(
    name="dim_source",
    key="source_key",
    ddl=schemas.DIM_SOURCE_DDL,
    natural_key=("source",),
    unknown=(-1, C.NOT_AVAILABLE),
    attributes=_source_attributes,
    null_is_unknown=True,
)

DIM_REQUEST_DTL = DimensionSpec(
    name="dim_request_dtl",
    key="request_dtl_key",
    ddl=schemas.DIM_REQUEST_DTL_DDL,
    natural_key=("case_title", "subject", "reason", "type", "department", "queue"),
    unknown=(-1,) + (C.NOT_AVAILABLE,) * 6,
    attributes=_request_attributes,
)

DIM_LOCATION = DimensionSpec(
    name="dim_location",
    key="location_key",
    ddl=schemas.DIM_LOCATION_DDL,
    natural_key=("street_name1", "street_name2", "neighborhood", "zipcode", "latitude", "longitude"),
    unknown=(-1, 0, C.UNKNOWN, None, C.NOT_AVAILABLE, DEFAULT_CITY, DEFAULT_STATE, None, None, None),
    attributes=_location_attributes,
)

DIM_LOCATION_DTL = DimensionSpec(
    name="dim_location_dtl",
    key="location_dtl_key",
    ddl=schemas.DIM_LOCATION_DTL_DDL,
    natural_key=(
        "neighborhood_services_district", "police_district", "fire_district", "pwd_district",
        "city_council_district", "ward", "precinct",
    ),
    unknown=(-1, -1, C.UNKNOWN, -1, C.UNKNOWN, -1, -1, C.UNKNOWN),
    attributes=_district_attributes,
)

MEMBER_DIMENSIONS = (DIM_SOURCE, DIM_REQUEST_DTL, DIM_LOCATION, DIM_LOCATION_DTL)


def null_safe_on(left: DataFrame, right: DataFrame, columns) -> Column:
    cond = None
    for c in columns:
        term = left[c].eqNullSafe(right[c])
        cond = term if cond is None else cond & term
    return cond


def candidates(spec: DimensionSpec, silver: DataFrame, **params) -> DataFrame:
    """Distinct candidate members of the silver rows (a partial, then final aggregate).

    Attributes outside the natural key follow from it, so whole rows are compared: Spark does that
    by hashing, while picking one row for each key would sort all of them first.
    """
    attrs = spec.attribute_frame(silver, **params)
    if spec.null_is_unknown:
        present = None
        for c in spec.natural_key:
            term = F.col(c).isNotNull()
            present = term if present is None else present | term
        attrs = attrs.filter(present)
    return attrs.distinct()


def new_members(spec: DimensionSpec, cands: DataFrame, stored: DataFrame) -> DataFrame:
    """Candidates whose natural key is not stored yet (the -1 member counts as stored)."""
    stored_keys = stored.select(*spec.natural_key)
    return cands.join(stored_keys, null_safe_on(cands, stored_keys, spec.natural_key), "left_anti")


def largest_key(stored: DataFrame, key: str) -> int:
    """Largest stored key, 0 when no key is positive."""
    top = stored.agg(F.max(key)).first()[0]
    return max(int(top or 0), 0)


def assign_keys(spec: DimensionSpec, members: DataFrame, start: int):
    """Number new members start+1, start+2, ... in ascending natural-key order, NULL last."""
    return number_rows(members, ascending_nulls_last(spec.natural_key), spec.key, start)


def unique_members(spec: DimensionSpec, dimension: DataFrame) -> DataFrame:
    """One key per natural key (the smallest), so a lookup can never multiply rows."""
    return dimension.groupBy(*spec.natural_key).agg(F.min(spec.key).alias(spec.key))


def lookup_key(
    rows: DataFrame, spec: DimensionSpec, dimension: DataFrame, prefix: str = "_nk_"
) -> DataFrame:
    """Add ``spec.key`` to rows holding the natural-key columns ``prefix + name``.

    A left join on the natural key, NULL equal to NULL (except for dimensions whose NULL
    means unknown); no match gives -1 and the row count never changes. Up to
    ``BROADCAST_MEMBERS`` members are sent to the rows, so that these needn't be shuffled.
    """
    dim = unique_members(spec, dimension)
    dim = dim.select(*[F.col(c).alias(prefix + c) for c in spec.natural_key], spec.key)
    if dimension.count() <= BROADCAST_MEMBERS:
        dim = F.broadcast(dim)
    cond = None
    for c in spec.natural_key:
        left, right = rows[prefix + c], dim[prefix + c]
        term = (left == right) if spec.null_is_unknown else left.eqNullSafe(right)
        cond = term if cond is None else cond & term
    joined = rows.join(dim, cond, "left")
    out = [rows[c] for c in rows.columns if c != spec.key]
    return joined.select(*out, F.coalesce(dim[spec.key], F.lit(-1)).cast("long").alias(spec.key))

"""Declared schemas of the input tables.

Every job reads its inputs with these schemas rather than inferring them,
so a file with a different column type fails loudly instead of silently
changing results.  ZIP codes stay text on load (leading zeros matter).
"""

from __future__ import annotations

from pyspark.sql import types as T

_DDL = {
    "buildings": (
        "id bigint, source_id bigint, latitude double, longitude double, zip string, state string, "
        "year_built int, units int, website string, enrollment_status string, territory string, "
        "building_activation_date date, landlord_source_id bigint, walk_score int, transit_score int, "
        "bike_score int"
    ),
    "vendor_matches": (
        "building_source_id bigint, vendor_id bigint, last_date_updated timestamp_ntz, "
        "pricing_tier string, building_class string"
    ),
    "landlords": "source_id bigint, state string, phone_number string",
    "deals": (
        "source_id bigint, building_id bigint, deal_status string, us_citizen_deal boolean, "
        "deal_creation_date timestamp_ntz, monthly_rent double, gross_monthly_rent double, "
        "months_covered int, landlord_security_deposit double, cotenants_for_allocation int, "
        "claims_paid double"
    ),
    "applications": (
        "id bigint, deal_source_id bigint, applicant_annual_income_stated double, "
        "applicant_annual_income_actual double, applicant_age int, credit_score int, "
        "applicant_employment string"
    ),
    "claims": "claim_id bigint, deal_source_id bigint, claim_date timestamp_ntz, claim_amount double",
    "colleges": (
        "unitid bigint, instnm string, latitude double, longitude double, zip string, highdeg int, "
        "ccsizset int, costt4_a double, costt4_p double, c150_4 double, curroper int"
    ),
    "hospitals": (
        "hospital_id bigint, latitude double, longitude double, zip string, type string, owner string, "
        "beds int, status string"
    ),
    "police_stations": "station_id bigint, latitude double, longitude double, zip string, status string",
    "schools": (
        "school_id bigint, sector string, latitude double, longitude double, zip string, enrollment int, "
        "ft_teacher int, level string"
    ),
    "zip_facts": (
        "zip string, msa_code bigint, cbsa_code bigint, median_household_income string, "
        "median_family_income string, median_age double, population bigint, population_density double"
    ),
    "metro_stats": "area_code bigint, measure string, rent_area string, year int, month int, value double",
}

_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "double": T.DoubleType(),
    "string": T.StringType(),
    "boolean": T.BooleanType(),
    "date": T.DateType(),
    "timestamp_ntz": T.TimestampNTZType(),
}


def _struct(ddl: str) -> T.StructType:
    fields = []
    for item in ddl.split(","):
        name, type_name = item.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


SCHEMAS: dict[str, T.StructType] = {name: _struct(ddl) for name, ddl in _DDL.items()}


def schema_of(name: str) -> T.StructType:
    try:
        return SCHEMAS[name]
    except KeyError:
        raise KeyError(f"unknown table {name!r}; known: {sorted(SCHEMAS)}") from None

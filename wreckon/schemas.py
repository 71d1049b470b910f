"""Schemas and keys of the crash tables.

Types are declared explicitly: schema inference needs an extra scan, drops leading zeros by reading
ZIP codes as numbers, and can produce different types for each delivery.
"""

from pyspark.sql.types import (
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_INT = IntegerType()
_LONG = LongType()
_TEXT = StringType()
_TIME = TimestampNTZType()


def _schema(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


_VEHICLE_FIELD_TYPES = {
    "veh_body_styl_id": _TEXT,
    "vin": _TEXT,
    "veh_make_id": _TEXT,
    "veh_dmag_scl_1_id": _TEXT,
    "veh_dmag_scl_2_id": _TEXT,
    "fin_resp_type_id": _TEXT,
    "veh_lic_state_id": _TEXT,
    "veh_color_id": _TEXT,
    "veh_mod_year": _INT,
    "contrib_factr_id": _TEXT,
}

TABLE_SCHEMAS = {
    "primary_person": _schema(
        crash_id=_LONG,
        unit_nbr=_INT,
        prsn_injry_sev_id=_TEXT,
        prsn_gndr_id=_TEXT,
        drvr_lic_state_id=_TEXT,
        prsn_ethnicity_id=_TEXT,
        prsn_alc_rslt_id=_TEXT,
        drvr_zip=_TEXT,
        drvr_lic_type_id=_TEXT,
        prsn_nbr=_INT,
        prsn_age=_INT,
        prsn_rest_id=_TEXT,
    ),
    "units": _schema(crash_id=_LONG, unit_nbr=_INT, **_VEHICLE_FIELD_TYPES),
    "charges": _schema(
        crash_id=_LONG, unit_nbr=_INT, charge=_TEXT, filed_ts=_TIME, offense_class=_TEXT
    ),
    "damages": _schema(crash_id=_LONG, damaged_property=_TEXT),
    "crashes": _schema(
        crash_id=_LONG,
        crash_ts=_TIME,
        reported_ts=_TIME,
        county=_TEXT,
        road_id=_LONG,
        east_m=_INT,
        north_m=_INT,
        speed_limit=_INT,
    ),
    "unit_amendments": _schema(
        amendment_id=_LONG,
        crash_id=_LONG,
        unit_nbr=_INT,
        change_type=_TEXT,
        amended_ts=_TIME,
        received_ts=_TIME,
        **_VEHICLE_FIELD_TYPES,
    ),
    "delivery_lines": _schema(
        line_id=_LONG,
        feed=_TEXT,
        file_name=_TEXT,
        line_nbr=_INT,
        received_ts=_TIME,
        line_text=_TEXT,
    ),
    "zip_areas": _schema(zip_code=_TEXT, county=_TEXT, population=_INT),
}

# The four inputs of the crash report, limited to the leading columns it needs. Delivered CSV
# lines contain exactly these columns, in this order.
FEED_SCHEMAS = {
    "primary_person": TABLE_SCHEMAS["primary_person"][:9],
    "units": TABLE_SCHEMAS["units"][:10],
    "charges": TABLE_SCHEMAS["charges"][:3],
    "damages": TABLE_SCHEMAS["damages"][:2],
}

# Schemas for quarantined lines and the log of loaded files.
QUARANTINE_SCHEMA = _schema(
    line_id=_LONG,
    file_name=_TEXT,
    line_nbr=_INT,
    reason=_TEXT,
    feed=_TEXT,
    line_text=_TEXT,
)
LOADED_FILES_SCHEMA = _schema(
    feed=_TEXT, file_name=_TEXT, good_lines=_LONG, new_rows=_LONG
)

CRASH_KEY = ["crash_id"]
UNIT_KEY = ["crash_id", "unit_nbr"]
VEHICLE_FIELDS = list(_VEHICLE_FIELD_TYPES)

# Sort order for a unit's amendments. The last one takes precedence.
AMENDMENT_ORDER = ["amended_ts", "amendment_id"]

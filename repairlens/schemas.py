"""Schemas and keys of the tables that the library reads and writes.

Non-nullable fields are required in every record of a text input.
"""

from pyspark.sql.types import (
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

LABEL_COLUMN = "dh_failure"

# Identifies a unit within a return. The only join key between the shop floor and the portal.
UNIT_KEY = ("serial_number", "rma_number")
# Identifies a unit's step. Join key between parameter entries and steps.
STEP_KEY = ("serial_number", "trans_seq")
# Expected unique key of the step history.
STEP_ROW_KEY = ("serial_number", "trans_seq", "sn_attr_code")
# Join key between a portal record and its logistics and repair histories.
RECORD_KEY = ("rma_dim_id",)


def _id(name: str) -> StructField:
    return StructField(name, LongType(), nullable=False)


def _integer(name: str) -> StructField:
    return StructField(name, LongType())


def _text(name: str) -> StructField:
    return StructField(name, StringType())


def _time(name: str) -> StructField:
    return StructField(name, TimestampNTZType())


_RAW_STEP_SCHEMA = StructType(
    [
        _id("step_id"),
        _text("serial_no"),
        _text("workorder"),
        _id("trans_seq"),
        _id("sn_attr_code"),
        _text("operation"),
        _text("status"),
        _time("datetime_checkin"),
        _time("datetime_checkout"),
    ]
)

EXTRACT_SCHEMAS = {
    "process_steps": _RAW_STEP_SCHEMA,
    "current_operations": _RAW_STEP_SCHEMA,
    "operations_mapping": StructType([_text("operation"), _text("opn_map")]),
    "parameter_entries": StructType(
        [
            _id("parameter_id"),
            _text("serial_no"),
            _id("trans_seq"),
            _id("sn_attr_code"),
            _id("attribute_code"),
            _text("parameter_name"),
            _text("parameter_value"),
            _time("datetime_script"),
        ]
    ),
    "rma_dim": StructType(
        [
            _id("id"),
            _integer("rma_number"),
            _text("fa_location"),
            _id("serial_detail_id"),
            _text("created_from"),
        ]
    ),
    "serialship": StructType([_id("id"), _text("serial_number")]),
    "rma_operations": StructType(
        [
            _integer("id"),
            _text("process_status"),
            _time("event_date"),
            _id("rma_dim_id"),
        ]
    ),
    "repair_status": StructType(
        [
            _integer("id"),
            _text("status"),
            _time("event_date"),
            _text("event_time"),
            _id("rma_dim_id"),
        ]
    ),
}

# Extracts that receive incremental change files between full exports.
DELIVERED_FEEDS = ("process_steps", "parameter_entries", "rma_dim")

DELIVERY_SCHEMAS = {
    "landed_files": StructType(
        [_id("file_id"), _text("feed"), _time("landed_at"), _text("header_text")]
    ),
    "landed_lines": StructType([_id("line_id"), _id("file_id"), _text("line_text")]),
}

# Historical rows exported from shop floor stations, formatted in each station's locale.
STATION_EXPORT_SCHEMAS = {
    name.replace("landed", "station"): schema
    for name, schema in DELIVERY_SCHEMAS.items()
}

TABLE_SCHEMAS = EXTRACT_SCHEMAS | DELIVERY_SCHEMAS | STATION_EXPORT_SCHEMAS

REJECTED_RECORD_SCHEMA = StructType(
    [
        _id("line_id"),
        _id("file_id"),
        _text("reason"),
        _text("column_name"),
        _text("line_text"),
    ]
)

STEP_SCHEMA = StructType(
    [
        _id("step_id"),
        _text("serial_number"),
        _integer("rma_number"),
        _text("workorder"),
        _id("trans_seq"),
        _id("sn_attr_code"),
        _text("operation"),
        _text("opn_map"),
        _text("status"),
        _time("datetime_checkin"),
        _time("datetime_checkout"),
    ]
)
UNIT_SCHEMA = StructType(
    [_id("rma_dim_id"), _text("serial_number"), _integer("rma_number")]
)

STEP_FINDING_SCHEMA = StructType([*STEP_SCHEMA, _text(LABEL_COLUMN)])
RMA_FINDING_SCHEMA = StructType([*UNIT_SCHEMA, _text(LABEL_COLUMN)])
DATED_CASE_SCHEMA = StructType(
    [*STEP_FINDING_SCHEMA, StructField("file_date", DateType())]
)

"""Independent DuckDB SQL reference implementations of the load queries, over the raw tables."""

from repairlens.schemas import DELIVERED_FEEDS, EXTRACT_SCHEMAS

SERIAL_NUMBER_EXPR = "string_split(serial_no, '.')[1]"
WORKORDER_SUFFIX_EXPR = """CASE WHEN contains(workorder, 'RMA')
    THEN string_split(substr(workorder, instr(workorder, 'RMA') + 3), chr(10))[1] END"""
_RMA_TEXT_EXPR = f"string_split(string_split({WORKORDER_SUFFIX_EXPR}, '-')[1], 'T')[1]"
_RMA_NUMBER_EXPR = f"""CASE WHEN regexp_full_match({_RMA_TEXT_EXPR}, '[0-9]+')
    THEN try_cast({_RMA_TEXT_EXPR} AS BIGINT) END"""
TIME_SECONDS_EXPR = """CASE WHEN regexp_full_match(event_time, '[0-9][0-9]?:[0-5][0-9]:[0-5][0-9]')
    THEN split_part(event_time, ':', 1)::INT * 3600 + split_part(event_time, ':', 2)::INT * 60
        + split_part(event_time, ':', 3)::INT END"""


def _keyed_steps_sql(table: str) -> str:
    return f"SELECT *, {SERIAL_NUMBER_EXPR} AS serial_number, {_RMA_NUMBER_EXPR} AS rma_number FROM {table}"


def _build_named_steps_sql(table: str) -> str:
    return f"""
SELECT step_id, serial_number, rma_number, workorder, trans_seq, sn_attr_code, s.operation,
    opn_map, status, datetime_checkin, datetime_checkout
FROM ({_keyed_steps_sql(table)}) s
LEFT JOIN operations_mapping m ON s.operation IS NOT DISTINCT FROM m.operation
"""


RAW_STEPS_SQL = "SELECT * FROM process_steps"
STEPS_SQL = _keyed_steps_sql("process_steps")
CURRENT_STEPS_SQL = _keyed_steps_sql("current_operations")
NAMED_STEPS_SQL = _build_named_steps_sql("process_steps")
NAMED_CURRENT_STEPS_SQL = _build_named_steps_sql("current_operations")

ENTRIES_SQL = f"""
SELECT parameter_id, {SERIAL_NUMBER_EXPR} AS serial_number, trans_seq, sn_attr_code, attribute_code,
    parameter_name, parameter_value, datetime_script
FROM parameter_entries
"""

ALL_UNITS_SQL = """
SELECT d.id AS rma_dim_id, string_split(s.serial_number, '.')[1] AS serial_number, rma_number
FROM rma_dim d LEFT JOIN serialship s ON s.id = d.serial_detail_id
"""

UNITS_SQL = f"""{ALL_UNITS_SQL}
WHERE fa_location IN ('FBN', 'FPT') AND created_from IS DISTINCT FROM 'NONRMA'
"""

LOGISTICS_SQL = "SELECT id, process_status, event_date, rma_dim_id FROM rma_operations"

REPAIRS_SQL = f"""
SELECT id, status, event_date + to_seconds(coalesce({TIME_SECONDS_EXPR}, 0)) AS status_at, rma_dim_id
FROM repair_status
"""

_CSV_FIELD_PATTERN = r'("([^"]|"")*"|[^",\r\n]*)'


def _build_csv_split_sql(text: str) -> str:
    return f"""CASE WHEN regexp_full_match({text} || ',', '({_CSV_FIELD_PATTERN},)+') THEN [
        if(f[1] = '"', replace(f[2:-2], '""', '"'), f)
        FOR f IN regexp_extract_all({text} || ',', '{_CSV_FIELD_PATTERN},', 1)] END"""


_PARSE_TEMPLATES = {
    "string": "{0}",
    "bigint": r"""CASE WHEN regexp_full_match({0}, '[-+]?\d+(\.0+)?')
        THEN try_cast(regexp_replace({0}, '\.0+', '') AS BIGINT) END""",
    "timestamp_ntz": r"""CASE
        WHEN regexp_full_match({0}, '\d\d/\d\d/\d{{4}} \d\d:\d\d')
            THEN try_strptime({0}, '%m/%d/%Y %H:%M')
        WHEN regexp_full_match({0},
                '\d{{4}}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{{1,6}})?)?')
            THEN try_cast({0} AS TIMESTAMP) END""",
}


def _build_split_records_sql(feed: str) -> str:
    return f"""
SELECT *, {_build_csv_split_sql("header_text")} AS names,
    [if(t IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'None'), NULL, t)
        FOR t IN ({_build_csv_split_sql("line_text")})] AS texts
FROM landed_lines JOIN landed_files USING (file_id) WHERE feed = '{feed}'
"""


def build_delivered_field_sql(feed: str, column: str) -> str:
    """Build SQL for a column's non-null raw text and parsed value in a feed's well-formed rows."""
    parse_expr = _PARSE_TEMPLATES[
        EXTRACT_SCHEMAS[feed][column].dataType.simpleString()
    ].format("raw_text")
    return f"""
SELECT line_id, file_id, '{column}' AS column_name,
    texts[list_position(names, '{column}')] AS raw_text, {parse_expr} AS parsed
FROM ({_build_split_records_sql(feed)}) WHERE len(texts) = len(names) AND raw_text IS NOT NULL
"""


def _build_validated_records_sql(feed: str) -> str:
    """Build SQL for a feed's delivered records with typed columns and any rejection reason."""
    schema = EXTRACT_SCHEMAS[feed]
    dtypes = {field.name: field.dataType.simpleString() for field in schema}
    raw_exprs = ", ".join(
        f"texts[list_position(names, '{name}')] AS {name}_text" for name in dtypes
    )
    parse_exprs = ", ".join(
        f"{_PARSE_TEMPLATES[dtype].format(f'{c}_text')} AS {c}"
        for c, dtype in dtypes.items()
    )

    def build_first_invalid_column_sql(dtype: str) -> str:
        cases = " ".join(
            f"WHEN {name} IS NULL AND ({name}_text IS NOT NULL OR {not schema[name].nullable}) "
            f"THEN '{name}'"
            for name in dtypes
            if dtypes[name] == dtype
        )
        return f"CASE WHEN false THEN '' {cases} END"

    return f"""
WITH split AS ({_build_split_records_sql(feed)}),
typed AS (SELECT *, {parse_exprs} FROM (SELECT *, {raw_exprs} FROM split)),
faults AS (
    SELECT *, {build_first_invalid_column_sql("bigint")} AS bad_integer, {build_first_invalid_column_sql("timestamp_ntz")} AS bad_timestamp
    FROM typed)
SELECT line_id, file_id, landed_at, line_text, {", ".join(dtypes)},
    CASE WHEN names IS NULL OR NOT list_has_all(names, {schema.names}) THEN 'bad_header'
        WHEN len(texts) IS DISTINCT FROM len(names) THEN 'malformed'
        WHEN bad_integer IS NOT NULL THEN 'bad_integer'
        WHEN bad_timestamp IS NOT NULL THEN 'bad_timestamp' END AS reason,
    CASE reason WHEN 'bad_integer' THEN bad_integer WHEN 'bad_timestamp' THEN bad_timestamp
        END AS column_name
FROM faults
"""


def _build_accepted_records_sql(feed: str) -> str:
    return f"""
SELECT * EXCLUDE (line_text, reason, column_name) FROM ({_build_validated_records_sql(feed)})
WHERE reason IS NULL
"""


DELIVERED_STEPS_SQL = _build_accepted_records_sql("process_steps")
DELIVERED_ENTRIES_SQL = _build_accepted_records_sql("parameter_entries")
DELIVERED_RMAS_SQL = _build_accepted_records_sql("rma_dim")

TYPED_STEP_RECORDS_SQL = f"SELECT * EXCLUDE (landed_at) FROM ({DELIVERED_STEPS_SQL})"

REJECTED_RECORDS_SQL = f"""
SELECT line_id, file_id, 'unknown_feed' AS reason, NULL::VARCHAR AS column_name, line_text
FROM landed_lines
WHERE file_id NOT IN (SELECT file_id FROM landed_files WHERE feed IN {DELIVERED_FEEDS})
""" + "".join(
    f"""UNION ALL
SELECT line_id, file_id, reason, column_name, line_text FROM ({_build_validated_records_sql(feed)})
WHERE reason IS NOT NULL
""" for feed in DELIVERED_FEEDS
)

_REQUIRED_COLUMNS_SQL = ", ".join(
    f"('{feed}', {EXTRACT_SCHEMAS[feed].names})" for feed in DELIVERED_FEEDS
)

HEADER_AUDIT_SQL = f"""
SELECT file_id, feed,
    coalesce(array_to_string([c FOR c IN required IF NOT list_contains(names, c)], ','), '')
        AS missing_columns,
    coalesce(array_to_string([c FOR c IN names IF NOT list_contains(required, c)], ','), '')
        AS extra_columns,
    list_has_all(names, required) AS is_valid,
    (SELECT count(*) FROM landed_lines l WHERE l.file_id = h.file_id) AS record_count
FROM (SELECT *, coalesce({_build_csv_split_sql("header_text")}, []) AS names FROM landed_files) h
JOIN (VALUES {_REQUIRED_COLUMNS_SQL}) feeds(feed, required) USING (feed)
"""

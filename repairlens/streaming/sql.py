"""DuckDB reference queries for each streaming job's output after all input has been processed."""

from repairlens.checks.sql import ABSENT_UNITS_SQL, STEP_FINDINGS_SQL
from repairlens.plans.sql import ORDER_BY_LATEST_ARRIVAL
from repairlens.sources.sql import (
    DELIVERED_ENTRIES_SQL,
    ENTRIES_SQL,
    SERIAL_NUMBER_EXPR,
    STEPS_SQL,
)

LATEST_DELIVERED_ENTRIES_SQL = f"""
SELECT parameter_id, {SERIAL_NUMBER_EXPR} AS serial_number, trans_seq, sn_attr_code, attribute_code,
    parameter_name, parameter_value, datetime_script, line_id
FROM ({DELIVERED_ENTRIES_SQL})
QUALIFY row_number() OVER (PARTITION BY parameter_id {ORDER_BY_LATEST_ARRIVAL}) = 1
"""

ARRIVAL_FINDINGS_SQL = f"""
SELECT * FROM ({STEP_FINDINGS_SQL})
WHERE dh_failure IN ('Unknown operation', 'RMA not found in Portal', 'Incorrect workorder format',
    'Oracle shipped units still in WIP')
"""

STEP_HISTORY_CASES_SQL = f"""
SELECT DISTINCT *, DATE '2023-08-24' AS file_date FROM ({STEP_FINDINGS_SQL})
WHERE dh_failure <> 'Repair Close status incorrect'
"""

LATE_ENTRIES_SQL = f"""
SELECT DISTINCT step_id, parameter_id, serial_number, trans_seq, datetime_checkout, datetime_script
FROM ({STEPS_SQL}) JOIN ({ENTRIES_SQL}) USING (serial_number, trans_seq)
WHERE operation IN ('RMA08', 'RMA09') AND datetime_script > datetime_checkout
"""

DISTINCT_ABSENT_UNITS_SQL = f"SELECT DISTINCT * FROM ({ABSENT_UNITS_SQL})"

DUPLICATE_KEYS_SQL = f"""
SELECT serial_number, trans_seq, sn_attr_code, count(*) AS key_count,
    min(step_id) AS min_step_id, max(step_id) AS max_step_id
FROM ({STEPS_SQL}) GROUP BY ALL HAVING count(*) > 1
"""

HOURLY_ACTIVITY_SQL = """
SELECT date_trunc('hour', datetime_script) AS hour_start, count(*) AS entry_rows,
    count(*) - count(serial_no) AS null_serials, count(*) - count(parameter_value) AS null_values,
    max(datetime_script) AS last_entry
FROM parameter_entries GROUP BY ALL
"""

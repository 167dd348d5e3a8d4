"""Independent DuckDB reference queries over the raw tables for the probes."""

from repairlens.history.sql import CURRENT_REPAIR_STATUS_SQL, UNIT_JOIN_CONDITION
from repairlens.sources.sql import (
    ENTRIES_SQL,
    NAMED_CURRENT_STEPS_SQL,
    NAMED_STEPS_SQL,
    STEPS_SQL,
    WORKORDER_SUFFIX_EXPR,
    TIME_SECONDS_EXPR,
    build_delivered_field_sql,
)

PARSED_SERIALS_SQL = f"""
SELECT serial_no, serial_number, count(*) AS row_count FROM ({STEPS_SQL}) GROUP BY ALL
"""

WORKORDER_RMA_NUMBERS_SQL = f"""
SELECT workorder, rma_number, count(*) AS row_count FROM ({STEPS_SQL}) GROUP BY ALL
"""

WORKORDER_PARTS_SQL = f"""
SELECT workorder, items[1] AS wo_rma_number, items[2] AS wo_serial_number, count(*) AS row_count
FROM (SELECT workorder, string_split({WORKORDER_SUFFIX_EXPR}, '-') AS items FROM process_steps) GROUP BY ALL
"""

NON_NUMERIC_WORKORDERS_SQL = f"""
SELECT * FROM ({WORKORDER_PARTS_SQL})
WHERE regexp_full_match(wo_rma_number, '[0-9]+') IS NOT TRUE OR wo_serial_number IS NULL
"""

REPAIR_EVENT_TIMES_SQL = f"""
SELECT *, event_date + to_seconds(coalesce({TIME_SECONDS_EXPR}, 0)) AS status_at FROM repair_status
"""

DELIVERED_RMA_NUMBERS_SQL = f"""
SELECT raw_text, parsed AS rma_number, count(*) AS row_count
FROM ({build_delivered_field_sql("rma_dim", "rma_number")}) GROUP BY ALL
"""

DELIVERED_TIMESTAMPS_SQL = f"""
SELECT line_id, file_id, column_name, raw_text, parsed AS parsed_at FROM (
    {build_delivered_field_sql("process_steps", "datetime_checkin")}
    UNION ALL {build_delivered_field_sql("process_steps", "datetime_checkout")}
    UNION ALL {build_delivered_field_sql("parameter_entries", "datetime_script")})
"""

DIAGNOSIS_STEPS_SQL = (
    f"SELECT * FROM ({NAMED_STEPS_SQL}) WHERE operation IN ('RMA08', 'RMA09')"
)

RETURN_RECORDS_SQL = (
    "SELECT * FROM rma_dim WHERE created_from IS DISTINCT FROM 'NONRMA'"
)

SHIPMENT_EVENTS_SQL = """
SELECT id, process_status AS status, event_date AS status_at, rma_dim_id
FROM rma_operations WHERE process_status = 'Shipped'
"""

OPEN_STEPS_SQL = f"""
SELECT * FROM ({NAMED_STEPS_SQL}) WHERE datetime_checkin IS NOT NULL AND datetime_checkout IS NULL
"""

REVERSED_STEPS_SQL = (
    f"SELECT * FROM ({NAMED_STEPS_SQL}) WHERE datetime_checkout < datetime_checkin"
)

WORK_IN_PROGRESS_SQL = f"""
SELECT * FROM ({NAMED_CURRENT_STEPS_SQL})
WHERE status IS NULL OR upper(status) NOT IN ('SALVAGE', 'SHIPPED', 'SCRAPED')
"""

SHOP_FLOOR_UNITS_SQL = f"SELECT DISTINCT serial_number, rma_number FROM ({STEPS_SQL})"

LAST_ENTRY_TIMES_SQL = f"""
SELECT serial_number, trans_seq, max(datetime_script) AS max_parameter_entry_datetime
FROM ({ENTRIES_SQL}) WHERE serial_number IS NOT NULL GROUP BY ALL
"""

PORTAL_RECORDS_SQL = """
SELECT d.*, serial_number FROM rma_dim d LEFT JOIN serialship s ON s.id = d.serial_detail_id
"""

STEPS_OF_CLOSED_REPAIRS_SQL = f"""
SELECT * FROM ({NAMED_STEPS_SQL}) a
SEMI JOIN ({CURRENT_REPAIR_STATUS_SQL}) b ON {UNIT_JOIN_CONDITION} AND current_repair_status = 'Repair Close'
"""

ORPHAN_ENTRIES_SQL = f"""
SELECT * FROM ({ENTRIES_SQL}) e ANTI JOIN ({STEPS_SQL}) s
    ON e.serial_number IS NOT DISTINCT FROM s.serial_number AND e.trans_seq = s.trans_seq
"""

ENTRIES_AFTER_CHECKOUT_SQL = f"""
SELECT * FROM ({ENTRIES_SQL}) JOIN (
    SELECT serial_number, trans_seq, max(datetime_checkout) AS last_checkout
    FROM ({STEPS_SQL}) GROUP BY ALL
) USING (serial_number, trans_seq)
WHERE datetime_script > last_checkout
"""

"""Independent reference implementations of the checks in DuckDB SQL over the raw tables."""

from repairlens.history.sql import (
    CURRENT_REPAIR_STATUS_SQL,
    UNIT_JOIN_CONDITION,
    SHIPPED_DATES_SQL,
)
from repairlens.schemas import STEP_SCHEMA, STEP_FINDING_SCHEMA
from repairlens.sources.sql import (
    CURRENT_STEPS_SQL,
    ENTRIES_SQL,
    NAMED_CURRENT_STEPS_SQL,
    NAMED_STEPS_SQL,
    REPAIRS_SQL,
    STEPS_SQL,
    WORKORDER_SUFFIX_EXPR,
    TIME_SECONDS_EXPR,
    UNITS_SQL,
)

STEP_COLUMNS = ", ".join(STEP_SCHEMA.names)
FINDING_COLUMNS = ", ".join(STEP_FINDING_SCHEMA.names)

CHECK_LIST_SQL = """
SELECT * FROM (VALUES
    (1, 'check_unknown_operation', 'Unknown operation'),
    (2, 'check_rma_portal_match', 'RMA not found in Portal'),
    (3, 'check_workorder_format', 'Incorrect workorder format'),
    (4, 'check_repair_close_status', 'Repair Close status incorrect'),
    (5, 'check_missing_parameters', 'trans_seq not found in Parameter'),
    (6, 'check_late_parameters', 'Parameter entry made after process checkout'),
    (7, 'check_shipped_in_wip', 'Oracle shipped units still in WIP'),
    (8, 'check_open_rma_present', 'Absent from shop floor')
) checks(check_order, check_name, dh_failure)
"""

UNKNOWN_OPERATION_SQL = f"""
SELECT *, 'Unknown operation' AS dh_failure FROM ({NAMED_STEPS_SQL}) WHERE opn_map IS NULL
"""

NOT_IN_PORTAL_SQL = f"""
SELECT *, 'RMA not found in Portal' AS dh_failure
FROM ({NAMED_STEPS_SQL}) a ANTI JOIN ({UNITS_SQL}) b ON {UNIT_JOIN_CONDITION}
"""

BAD_WORKORDER_SQL = f"""
SELECT *, string_split({WORKORDER_SUFFIX_EXPR}, '-')[1] AS wo_rma_number,
    string_split({WORKORDER_SUFFIX_EXPR}, '-')[2] AS wo_serial_number, 'Incorrect workorder format' AS dh_failure
FROM ({NAMED_STEPS_SQL})
WHERE (regexp_full_match(wo_rma_number, '[0-9]+') AND wo_serial_number = serial_number) IS NOT TRUE
"""

WRONGLY_CLOSED_SQL = f"""
SELECT *, 'Repair Close status incorrect' AS dh_failure
FROM ({NAMED_CURRENT_STEPS_SQL}) a
SEMI JOIN ({CURRENT_REPAIR_STATUS_SQL}) b ON {UNIT_JOIN_CONDITION} AND current_repair_status = 'Repair Close'
WHERE status IS NULL OR upper(status) NOT IN ('SALVAGE', 'SHIPPED', 'SCRAPED')
"""

WRONGLY_CLOSED_UNLESS_EXEMPT_SQL = f"""
SELECT * FROM ({WRONGLY_CLOSED_SQL})
WHERE (operation = 'RMA11' AND upper(status) = 'CHECKIN') IS NOT TRUE
"""

MISSING_PARAMETERS_SQL = f"""
SELECT *, 'trans_seq not found in Parameter' AS dh_failure
FROM ({NAMED_STEPS_SQL}) s ANTI JOIN ({ENTRIES_SQL}) e
    ON s.serial_number IS NOT DISTINCT FROM e.serial_number AND s.trans_seq = e.trans_seq
WHERE operation IN ('RMA08', 'RMA09')
"""

LATE_PARAMETERS_SQL = f"""
SELECT s.*, max_parameter_entry_datetime,
    'Parameter entry made after process checkout' AS dh_failure
FROM ({NAMED_STEPS_SQL}) s JOIN (
    SELECT serial_number, trans_seq, max(datetime_script) AS max_parameter_entry_datetime
    FROM ({ENTRIES_SQL}) GROUP BY ALL
) USING (serial_number, trans_seq)
WHERE operation IN ('RMA08', 'RMA09') AND max_parameter_entry_datetime > datetime_checkout
"""

SHIPPED_IN_WIP_SQL = f"""
SELECT *, 'Oracle shipped units still in WIP' AS dh_failure
FROM ({NAMED_STEPS_SQL}) a
SEMI JOIN ({SHIPPED_DATES_SQL}) b ON {UNIT_JOIN_CONDITION} AND shipped_date IS NOT NULL
"""

ABSENT_UNITS_SQL = f"""
SELECT * EXCLUDE (status_at), 'Absent from shop floor' AS dh_failure
FROM ({CURRENT_REPAIR_STATUS_SQL}) a ANTI JOIN ({STEPS_SQL}) b ON {UNIT_JOIN_CONDITION}
WHERE current_repair_status <> 'Repair Close'
"""

ABSENT_PAST_GRACE_SQL = f"""
SELECT a.* EXCLUDE (dh_failure), received_at, dh_failure
FROM ({ABSENT_UNITS_SQL}) a JOIN (
    SELECT rma_dim_id, min(event_date) AS received_at
    FROM rma_operations WHERE process_status = 'Receipt' GROUP BY ALL
) USING (rma_dim_id)
WHERE received_at <= TIMESTAMP '2023-08-21 15:17:00'
"""

MISSING_CHECKIN_SQL = f"""
SELECT *, 'Check-in missing' AS dh_failure FROM ({NAMED_STEPS_SQL}) WHERE datetime_checkin IS NULL
"""

PARAMETER_FINDINGS_SQL = f"""
{MISSING_PARAMETERS_SQL} UNION ALL SELECT {FINDING_COLUMNS} FROM ({LATE_PARAMETERS_SQL})
"""

STEP_FINDINGS_SQL = "UNION ALL\n".join(
    f"SELECT {FINDING_COLUMNS} FROM ({check})\n"
    for check in (
        UNKNOWN_OPERATION_SQL,
        NOT_IN_PORTAL_SQL,
        BAD_WORKORDER_SQL,
        WRONGLY_CLOSED_SQL,
        MISSING_PARAMETERS_SQL,
        LATE_PARAMETERS_SQL,
        SHIPPED_IN_WIP_SQL,
    )
)

RMA_FINDINGS_SQL = f"SELECT * EXCLUDE (current_repair_status) FROM ({ABSENT_UNITS_SQL})"

ALL_FINDINGS_SQL = (
    f"SELECT * FROM ({STEP_FINDINGS_SQL}) UNION ALL BY NAME {RMA_FINDINGS_SQL}"
)


def as_of(day: str, sql: str) -> str:
    """Wrap a query so it reads the input tables as of the 15:17 cutoff (exclusive) on ``day``."""
    cutoff = f"TIMESTAMP '{day} 15:17:00'"
    steps_template = f"""SELECT * REPLACE (if(datetime_checkout < {cutoff}, datetime_checkout, NULL)
        AS datetime_checkout) FROM {{}} WHERE (datetime_checkin >= {cutoff}) IS NOT TRUE"""
    return f"""
WITH process_steps AS ({steps_template.format("process_steps")}),
current_operations AS ({steps_template.format("current_operations")}),
parameter_entries AS (FROM parameter_entries WHERE (datetime_script >= {cutoff}) IS NOT TRUE),
rma_operations AS (FROM rma_operations WHERE (event_date >= {cutoff}) IS NOT TRUE),
repair_status AS (
    FROM repair_status
    WHERE (event_date + to_seconds(coalesce({TIME_SECONDS_EXPR}, 0)) >= {cutoff}) IS NOT TRUE)
SELECT * FROM ({sql})
"""


def replacing(sql: str, **tables: str) -> str:
    """Wrap a query in CTEs that override the named input tables with other queries' results."""
    materialized_ctes = ", ".join(
        f"new_{name} AS MATERIALIZED ({query})" for name, query in tables.items()
    )
    alias_ctes = ", ".join(f"{name} AS (FROM new_{name})" for name in tables)
    return f"WITH {materialized_ctes} SELECT * FROM (WITH {alias_ctes} SELECT * FROM ({sql}))"


EARLIER_FINDINGS_SQL = as_of("2023-08-17", ALL_FINDINGS_SQL)
EARLIER_STEP_FINDINGS_SQL = as_of("2023-08-17", STEP_FINDINGS_SQL)
EARLIER_RMA_FINDINGS_SQL = as_of("2023-08-17", RMA_FINDINGS_SQL)

SHARED_KEYS_SQL = f"""
SELECT step_id, serial_no, serial_number, trans_seq, sn_attr_code,
    count(*) OVER (PARTITION BY serial_number, trans_seq, sn_attr_code) AS key_count
FROM ({STEPS_SQL}) QUALIFY key_count > 1
"""

UNITS_WITHOUT_CURRENT_STEP_SQL = f"""
SELECT * FROM ({UNITS_SQL}) a ANTI JOIN ({CURRENT_STEPS_SQL}) b ON {UNIT_JOIN_CONDITION}
"""

DAILY_ACTIVITY_SQL = f"""
WITH activity(feed, active_at) AS (
    SELECT 'process_steps', greatest(datetime_checkin, datetime_checkout) FROM process_steps
    UNION ALL SELECT 'current_operations', greatest(datetime_checkin, datetime_checkout)
        FROM current_operations
    UNION ALL SELECT 'parameter_entries', datetime_script FROM parameter_entries
    UNION ALL SELECT 'rma_operations', event_date FROM rma_operations
    UNION ALL SELECT 'repair_status', status_at FROM ({REPAIRS_SQL})),
per_day AS (
    SELECT feed, active_at::DATE AS active_on, count(*) AS n, max(active_at) AS latest
    FROM activity GROUP BY ALL),
calendar AS (
    SELECT d::DATE AS run_date, unnest(['process_steps', 'current_operations',
        'parameter_entries', 'rma_operations', 'repair_status']) AS feed
    FROM generate_series(DATE '2023-02-01', DATE '2023-08-25', INTERVAL 1 DAY) t(d))
SELECT c.feed, run_date, coalesce(max(n) FILTER (active_on = run_date), 0) AS rows_on_day,
    max(latest) AS last_activity, rows_on_day = 0 AS is_stale
FROM calendar c LEFT JOIN per_day p ON p.feed = c.feed AND active_on <= run_date
GROUP BY c.feed, run_date
"""

VOLUME_DROPS_SQL = f"""
WITH days AS ({DAILY_ACTIVITY_SQL})
SELECT a.feed, a.run_date, a.rows_on_day, median(b.rows_on_day) AS usual_rows
FROM days a JOIN days b ON a.feed = b.feed AND a.run_date - b.run_date IN (7, 14, 21, 28)
WHERE a.run_date >= DATE '2023-03-01'
GROUP BY ALL HAVING a.rows_on_day < usual_rows / 2
"""

"""Independent DuckDB reference SQL for the history queries, over the raw tables."""

from repairlens.sources.sql import CURRENT_STEPS_SQL, REPAIRS_SQL, STEPS_SQL, UNITS_SQL

# Null-safe join on the unit key between tables aliased ``a`` and ``b``.
UNIT_JOIN_CONDITION = """a.serial_number IS NOT DISTINCT FROM b.serial_number
    AND a.rma_number IS NOT DISTINCT FROM b.rma_number"""

LATEST_REPAIR_EVENTS_SQL = f"""
SELECT rma_dim_id, id, status, status_at FROM ({REPAIRS_SQL})
QUALIFY row_number() OVER (PARTITION BY rma_dim_id ORDER BY status_at DESC NULLS FIRST, id DESC) = 1
"""

CURRENT_REPAIR_STATUS_SQL = f"""
SELECT u.*, status AS current_repair_status, status_at
FROM ({UNITS_SQL}) u LEFT JOIN ({LATEST_REPAIR_EVENTS_SQL}) USING (rma_dim_id)
"""

CURRENT_RMA_STATUS_SQL = f"""
SELECT u.*, process_status AS current_rma_status, event_date AS status_at
FROM ({UNITS_SQL}) u LEFT JOIN (
    SELECT * FROM rma_operations QUALIFY row_number() OVER (
        PARTITION BY rma_dim_id ORDER BY event_date DESC NULLS FIRST, id DESC) = 1
) USING (rma_dim_id)
"""

SHIPPED_DATES_SQL = f"""
SELECT u.*, event_date AS shipped_date
FROM ({UNITS_SQL}) u
LEFT JOIN rma_operations o ON o.rma_dim_id = u.rma_dim_id AND process_status = 'Shipped'
"""

_UNIT_EVENTS = f"SELECT * FROM ({REPAIRS_SQL}) JOIN ({UNITS_SQL}) USING (rma_dim_id)"

STATUS_BY_UNIT_KEY_SQL = f"""
SELECT step_id, a.serial_number, a.rma_number, a.status, b.status AS current_repair_status,
    status_at
FROM ({CURRENT_STEPS_SQL}) a LEFT JOIN (
    {_UNIT_EVENTS} QUALIFY row_number() OVER (
        PARTITION BY serial_number, rma_number ORDER BY status_at DESC NULLS FIRST, id DESC) = 1
) b ON {UNIT_JOIN_CONDITION}
"""

LOGISTICS_BY_UNIT_KEY_SQL = f"""
SELECT step_id, a.serial_number, a.rma_number, status, process_status AS current_rma_status,
    event_date AS status_at
FROM ({CURRENT_STEPS_SQL}) a LEFT JOIN (
    FROM rma_operations JOIN ({UNITS_SQL}) USING (rma_dim_id) QUALIFY row_number() OVER (
        PARTITION BY serial_number, rma_number ORDER BY event_date DESC NULLS FIRST, id DESC) = 1
) b ON {UNIT_JOIN_CONDITION}
"""

SORTED_HISTORY_SQL = f"""
SELECT row_number() OVER (ORDER BY status_at NULLS LAST, id) AS sort_position, *
FROM ({REPAIRS_SQL})
"""

STATUS_AT_CHECKIN_SQL = f"""
SELECT step_id, a.serial_number, a.rma_number, datetime_checkin, b.status AS portal_status,
    status_at, b.status IS NOT DISTINCT FROM 'Repair Close' AS was_closed
FROM (SELECT *, row_number() OVER () AS row_id FROM ({STEPS_SQL})) a
LEFT JOIN ({_UNIT_EVENTS}) b ON {UNIT_JOIN_CONDITION} AND status_at <= datetime_checkin
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY status_at DESC, id DESC) = 1
"""

UNIT_MILESTONES_SQL = f"""
SELECT *, date_diff('microsecond', received_at, shipped_at) / 86400e6 AS turnaround_days,
    coalesce(received_at < created_at OR shipped_at < greatest(created_at, received_at), false)
        AS out_of_order
FROM (
    SELECT rma_dim_id, serial_number, rma_number,
        min(event_date) FILTER (process_status = 'Created') AS created_at,
        min(event_date) FILTER (process_status = 'Receipt') AS received_at,
        min(event_date) FILTER (process_status = 'Shipped') AS shipped_at
    FROM ({UNITS_SQL}) LEFT JOIN rma_operations USING (rma_dim_id)
    GROUP BY ALL)
"""

RETURNING_UNITS_SQL = f"""
SELECT rma_dim_id, serial_number, rma_number, received_at,
    lag(rma_dim_id) OVER stays AS previous_rma_dim_id,
    date_diff('microsecond', lag(shipped_at) OVER stays, received_at) / 86400e6 AS days_away,
    coalesce(days_away < 0, true) AS never_left
FROM (
    SELECT min(rma_dim_id) AS rma_dim_id, serial_number, rma_number,
        min(received_at) AS received_at, max(shipped_at) AS shipped_at
    FROM ({UNIT_MILESTONES_SQL}) m WHERE serial_number <> ''
    GROUP BY serial_number, rma_number, if(rma_number IS NULL, m.rma_dim_id, NULL))
WHERE received_at IS NOT NULL
WINDOW stays AS (PARTITION BY serial_number ORDER BY received_at, rma_dim_id)
QUALIFY previous_rma_dim_id IS NOT NULL
"""

STATUS_SPANS_SQL = f"""
WITH events AS (SELECT DISTINCT * FROM ({REPAIRS_SQL}) WHERE status_at IS NOT NULL),
starts AS (
    SELECT *, row_number() OVER w = 1 OR status IS DISTINCT FROM lag(status) OVER w AS is_start
    FROM events WINDOW w AS (PARTITION BY rma_dim_id ORDER BY status_at, id)),
numbered AS (
    SELECT *, sum(is_start::INT) OVER (PARTITION BY rma_dim_id ORDER BY status_at, id)::BIGINT
        AS span_no
    FROM starts)
SELECT rma_dim_id, span_no, status, min(status_at) AS valid_from,
    lead(min(status_at)) OVER (PARTITION BY rma_dim_id ORDER BY span_no) AS valid_to,
    count(*) AS event_count
FROM numbered GROUP BY rma_dim_id, span_no, status
"""

DAILY_OPEN_BACKLOG_SQL = f"""
WITH days AS (
    SELECT d::DATE AS report_date
    FROM generate_series(DATE '2023-02-01', DATE '2023-08-24', INTERVAL 1 DAY) t(d)),
statuses AS (
    SELECT report_date, rma_dim_id, serial_number, rma_number, status
    FROM days JOIN ({_UNIT_EVENTS}) ON status_at::DATE <= report_date
    QUALIFY row_number() OVER (
        PARTITION BY report_date, rma_dim_id ORDER BY status_at DESC, id DESC) = 1),
seen AS (
    SELECT serial_number, rma_number, min(datetime_checkin)::DATE AS first_day
    FROM ({STEPS_SQL}) GROUP BY ALL)
SELECT report_date, status, count(*) AS open_units,
    count(*) FILTER (first_day IS NULL OR first_day > report_date) AS absent_units
FROM statuses a LEFT JOIN seen b ON {UNIT_JOIN_CONDITION}
WHERE status <> 'Repair Close' GROUP BY ALL
"""

CLOSE_OUTLOOK_SQL = f"""
WITH RECURSIVE spans AS ({STATUS_SPANS_SQL}),
shares AS (
    SELECT a.status, b.status AS target,
        count(*) / sum(count(*)) OVER (PARTITION BY a.status) AS share
    FROM spans a JOIN spans b ON a.rma_dim_id = b.rma_dim_id AND b.span_no = a.span_no + 1
    WHERE a.status <> 'Repair Close' AND b.status IS NOT NULL GROUP BY a.status, b.status
    UNION ALL
    SELECT DISTINCT status, status, (status = 'Repair Close')::DOUBLE
    FROM spans WHERE status IS NOT NULL),
outlook AS (
    SELECT DISTINCT status, 0 AS max_changes, (status = 'Repair Close')::DOUBLE AS close_probability
    FROM shares
    UNION ALL
    SELECT s.status, max_changes + 1, sum(share * close_probability)
    FROM shares s JOIN outlook o ON o.status = s.target WHERE max_changes < 20 GROUP BY ALL)
SELECT * FROM outlook WHERE max_changes > 0
"""

OVERRULED_STATUSES_SQL = f"""
SELECT rma_dim_id, c.status AS current_status, c.status_at AS current_at,
    e.status AS entered_status, e.status_at AS entered_at,
    if(c.status_at IS NULL, 'undated_event', 'back_dated') AS cause
FROM ({LATEST_REPAIR_EVENTS_SQL}) c JOIN (
    FROM ({REPAIRS_SQL}) QUALIFY row_number() OVER (PARTITION BY rma_dim_id ORDER BY id DESC) = 1
) e USING (rma_dim_id)
WHERE c.status IS DISTINCT FROM e.status
"""

DUPLICATE_RECORDS_SQL = f"""
SELECT serial_number, rma_number, count(*) AS records, min(rma_dim_id) AS first_rma_dim_id,
    count(*) FILTER (current_repair_status <> 'Repair Close') AS open_records,
    count(*) FILTER (current_repair_status = 'Repair Close') AS closed_records,
    open_records > 0 AND closed_records > 0 AS is_contradictory
FROM (SELECT DISTINCT * FROM ({CURRENT_REPAIR_STATUS_SQL}))
WHERE serial_number IS NOT NULL AND rma_number IS NOT NULL
GROUP BY serial_number, rma_number HAVING records > 1
"""

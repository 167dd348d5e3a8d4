"""Independent DuckDB reference queries over the raw tables for the jobs that write output."""

from repairlens.cases.sql import FINDING_COUNTS_SQL, build_impact_sql
from repairlens.checks.sql import (
    ALL_FINDINGS_SQL,
    CHECK_LIST_SQL,
    STEP_FINDINGS_SQL,
    as_of,
    replacing,
)
from repairlens.sources.sql import (
    DELIVERED_ENTRIES_SQL,
    DELIVERED_RMAS_SQL,
    DELIVERED_STEPS_SQL,
    NAMED_STEPS_SQL,
    SERIAL_NUMBER_EXPR,
    STEPS_SQL,
)

ORDER_BY_LATEST_ARRIVAL = "ORDER BY landed_at DESC, file_id DESC, line_id DESC"

REPORT_ROWS_SQL = f"""
SELECT check_name AS report, f.*
FROM ({ALL_FINDINGS_SQL}) f JOIN ({CHECK_LIST_SQL}) USING (dh_failure)
"""

REPORT_LISTING_SQL = f"""
SELECT check_name, dh_failure, NOT is_empty OR check_name = 'check_open_rma_present' AS written,
    finding_count AS row_count, unit_count
FROM ({FINDING_COUNTS_SQL}) JOIN ({CHECK_LIST_SQL}) USING (dh_failure)
"""

FIRST_DATED_LEDGER_SQL = (
    f"SELECT *, DATE '2023-08-24' AS file_date FROM ({STEP_FINDINGS_SQL})"
)

_RUN_DATES = ["2023-08-03", "2023-08-10", "2023-08-17", "2023-08-24"]
_RUNS = " UNION ALL ".join(
    f"SELECT DATE '{day}' AS run_date, dh_failure, f FROM ({as_of(day, ALL_FINDINGS_SQL)}) f"
    for day in _RUN_DATES
)

WEEKLY_TURNOVER_SQL = f"""
WITH runs AS MATERIALIZED ({_RUNS}),
previous AS (SELECT * REPLACE (run_date + 7 AS run_date) FROM runs),
events AS (
    SELECT run_date, dh_failure, 'found' AS event FROM runs
    UNION ALL
    SELECT run_date, dh_failure, 'new' FROM runs a ANTI JOIN previous b ON a IS NOT DISTINCT FROM b
    UNION ALL
    SELECT run_date, dh_failure, 'cleared'
    FROM previous a ANTI JOIN runs b ON a IS NOT DISTINCT FROM b)
SELECT run_date, dh_failure, count(*) FILTER (event = 'found') AS found_rows,
    count(*) FILTER (event = 'new') AS new_rows, count(*) FILTER (event = 'cleared') AS cleared_rows
FROM (SELECT unnest({_RUN_DATES})::DATE AS run_date, dh_failure FROM ({CHECK_LIST_SQL}))
LEFT JOIN events USING (run_date, dh_failure)
GROUP BY ALL
"""

MERGED_STEPS_SQL = f"""
SELECT step_id, serial_number, workorder, trans_seq, sn_attr_code, operation, status,
    datetime_checkin, datetime_checkout, file_id
FROM (
    SELECT *, {SERIAL_NUMBER_EXPR} AS serial_number FROM ({DELIVERED_STEPS_SQL}) UNION ALL BY NAME {STEPS_SQL})
QUALIFY rank() OVER (PARTITION BY serial_number, trans_seq, sn_attr_code {ORDER_BY_LATEST_ARRIVAL}) = 1
"""

MERGED_RMAS_SQL = f"""
WITH winners AS (
    SELECT id, rma_number, fa_location, serial_detail_id, created_from FROM ({DELIVERED_RMAS_SQL})
    QUALIFY row_number() OVER (PARTITION BY id {ORDER_BY_LATEST_ARRIVAL}) = 1)
SELECT w.*, CASE WHEN d.id IS NULL THEN 'inserted' WHEN w IS DISTINCT FROM d THEN 'updated'
    ELSE 'unchanged' END AS outcome
FROM winners w LEFT JOIN rma_dim d ON d.id = w.id
UNION ALL
SELECT *, 'unchanged' FROM rma_dim ANTI JOIN winners USING (id)
"""

_MERGED_ENTRIES = f"""
FROM (FROM ({DELIVERED_ENTRIES_SQL}) UNION ALL BY NAME FROM parameter_entries)
QUALIFY rank() OVER (PARTITION BY parameter_id {ORDER_BY_LATEST_ARRIVAL}) = 1
"""

MERGED_FINDINGS_SQL = replacing(
    ALL_FINDINGS_SQL,
    process_steps=f"SELECT * RENAME (serial_number AS serial_no) FROM ({MERGED_STEPS_SQL})",
    parameter_entries=_MERGED_ENTRIES,
    rma_dim=MERGED_RMAS_SQL,
)

DELIVERY_IMPACT_SQL = build_impact_sql(MERGED_FINDINGS_SQL)

_RANKED_RECORDS = " UNION ALL ".join(
    f"SELECT line_id, row_number() OVER (PARTITION BY {merge_key} {ORDER_BY_LATEST_ARRIVAL}) AS age FROM ({records_sql})"
    for records_sql, merge_key in (
        (DELIVERED_STEPS_SQL, f"{SERIAL_NUMBER_EXPR}, trans_seq, sn_attr_code"),
        (DELIVERED_ENTRIES_SQL, "parameter_id"),
        (DELIVERED_RMAS_SQL, "id"),
    )
)

DELIVERY_SUMMARY_SQL = f"""
SELECT file_id, feed, landed_at, count(line_id) - count(age) AS refused_records,
    count(age) AS accepted_records, count(*) FILTER (age = 1) AS winning_records
FROM landed_files LEFT JOIN landed_lines USING (file_id)
LEFT JOIN ({_RANKED_RECORDS}) USING (line_id)
WHERE feed IN ('process_steps', 'parameter_entries', 'rma_dim')
GROUP BY ALL
"""

_STEP_RECORD = """struct_pack(step_id, serial_number, rma_number, workorder, trans_seq,
    sn_attr_code, operation, status, datetime_checkin, datetime_checkout) AS r"""

GATED_STEPS_SQL = f"""
WITH records AS (SELECT {_STEP_RECORD}, count(*) AS copies FROM ({STEPS_SQL}) GROUP BY ALL),
names AS (SELECT {_STEP_RECORD}, min(opn_map) AS opn_map FROM ({NAMED_STEPS_SQL}) GROUP BY ALL),
faults AS (
    SELECT DISTINCT {_STEP_RECORD}, dh_failure, check_order
    FROM ({STEP_FINDINGS_SQL}) JOIN ({CHECK_LIST_SQL}) USING (dh_failure)
    WHERE dh_failure <> 'Repair Close status incorrect'
    UNION ALL (
        SELECT r, 'Conflicting key', 9 FROM records
        QUALIFY count(*) OVER (PARTITION BY r.serial_number, r.trans_seq, r.sn_attr_code) > 1)),
listed AS (
    SELECT r, string_agg(dh_failure, ' | ' ORDER BY check_order) AS reasons FROM faults GROUP BY r)
SELECT r.step_id, r.serial_number, r.rma_number, r.workorder, r.trans_seq, r.sn_attr_code,
    r.operation, opn_map, r.status, r.datetime_checkin, r.datetime_checkout, copies,
    if(reasons IS NULL, 'trusted', 'quarantine') AS destination, reasons
FROM records JOIN names USING (r) LEFT JOIN listed USING (r)
"""

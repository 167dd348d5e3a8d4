"""Independent DuckDB reference SQL for the corrections and their impact, over the raw tables."""

from repairlens.cases.sql import build_impact_sql
from repairlens.checks.sql import ALL_FINDINGS_SQL, BAD_WORKORDER_SQL, replacing
from repairlens.sources.sql import (
    ALL_UNITS_SQL,
    ENTRIES_SQL,
    SERIAL_NUMBER_EXPR,
    STEPS_SQL,
    UNITS_SQL,
)

PROPOSED_WORKORDERS_SQL = f"""
WITH used AS (
    SELECT serial_number, workorder, rma_number, count(*) AS step_rows,
        min(datetime_checkin) AS first_checkin
    FROM ({STEPS_SQL}) WHERE serial_number <> '' GROUP BY ALL),
opened AS (
    SELECT u.*, min(event_date) AS opened_at,
        min(event_date) FILTER (process_status = 'Shipped') AS shipped_at
    FROM ({UNITS_SQL}) u JOIN rma_operations USING (rma_dim_id)
    WHERE rma_number IS NOT NULL GROUP BY ALL),
clues AS (
    SELECT *,
        (SELECT max(p.rma_number) FROM ({ALL_UNITS_SQL}) p
            WHERE p.serial_number = w.serial_number AND p.rma_number = w.rma_number) AS own_number,
        (SELECT last(o ORDER BY opened_at, rma_dim_id) FROM opened o
            WHERE o.serial_number = w.serial_number AND opened_at <= first_checkin) AS latest_return
    FROM used w)
SELECT serial_number, workorder, step_rows,
    'RMA' || coalesce(own_number, latest_return.rma_number) || '-' || serial_number
        AS proposed_workorder,
    CASE WHEN own_number IS NOT NULL THEN 'own_number'
        WHEN latest_return.shipped_at < first_checkin THEN 'shipped_return'
        WHEN latest_return IS NOT NULL THEN 'latest_return' END AS basis
FROM clues c
WHERE own_number IS NULL OR EXISTS (
    FROM ({BAD_WORKORDER_SQL}) b
    WHERE b.serial_number = c.serial_number AND b.workorder = c.workorder)
"""

PROPOSED_STEPS_SQL = f"""
WITH steps AS (
    SELECT serial_number, trans_seq, min(datetime_checkin) AS began, max(datetime_checkout) AS ended
    FROM ({STEPS_SQL}) GROUP BY ALL),
stray AS (
    SELECT DISTINCT parameter_id, serial_number, trans_seq, datetime_script
    FROM ({ENTRIES_SQL}) e ANTI JOIN steps s
        ON s.serial_number IS NOT DISTINCT FROM e.serial_number AND s.trans_seq = e.trans_seq),
begun AS (
    SELECT e, s.*, if((datetime_script > ended) IS TRUE, NULL, s.trans_seq) AS under_way
    FROM stray e LEFT JOIN steps s
        ON s.serial_number = e.serial_number AND began <= datetime_script)
SELECT e.*, proposed_trans_seq FROM (
    SELECT e, coalesce(
        last(under_way ORDER BY began, trans_seq),
        last(under_way ORDER BY ended NULLS LAST, trans_seq)) AS proposed_trans_seq
    FROM begun GROUP BY e)
"""


def _with_proposed_workorders(table: str) -> str:
    return f"""
SELECT s.* REPLACE (coalesce(proposed_workorder, s.workorder) AS workorder)
FROM {table} s LEFT JOIN ({PROPOSED_WORKORDERS_SQL}) p
    ON serial_number = {SERIAL_NUMBER_EXPR} AND p.workorder IS NOT DISTINCT FROM s.workorder
    AND basis <> 'shipped_return'
"""


_WITH_PROPOSED_STEPS = f"""
SELECT e.* EXCLUDE (serial_number) REPLACE (coalesce(proposed_trans_seq, e.trans_seq) AS trans_seq)
FROM (SELECT *, {SERIAL_NUMBER_EXPR} AS serial_number FROM parameter_entries) e
LEFT JOIN ({PROPOSED_STEPS_SQL}) USING (parameter_id, serial_number, trans_seq, datetime_script)
"""

CORRECTION_IMPACT_SQL = build_impact_sql(
    replacing(
        ALL_FINDINGS_SQL,
        process_steps=_with_proposed_workorders("process_steps"),
        current_operations=_with_proposed_workorders("current_operations"),
        parameter_entries=_WITH_PROPOSED_STEPS,
    )
)

"""Independent DuckDB SQL reference implementations of the finding summaries."""

from repairlens.checks.sql import (
    ALL_FINDINGS_SQL,
    CHECK_LIST_SQL,
    EARLIER_RMA_FINDINGS_SQL,
    EARLIER_STEP_FINDINGS_SQL,
    RMA_FINDINGS_SQL,
    STEP_COLUMNS,
    STEP_FINDINGS_SQL,
)


def build_new_cases_sql(known_sql: str, findings_sql: str) -> str:
    """Build a null-safe anti join of findings to known cases; both must have the same columns."""
    return f"SELECT * FROM ({findings_sql}) f ANTI JOIN ({known_sql}) k ON f IS NOT DISTINCT FROM k"


NEW_STEP_CASES_SQL = build_new_cases_sql(EARLIER_STEP_FINDINGS_SQL, STEP_FINDINGS_SQL)
NEW_RMA_CASES_SQL = build_new_cases_sql(EARLIER_RMA_FINDINGS_SQL, RMA_FINDINGS_SQL)

FOLDED_FINDINGS_SQL = f"""
SELECT {STEP_COLUMNS}, string_agg(dh_failure, ' | ' ORDER BY check_order) AS dh_failure
FROM ({STEP_FINDINGS_SQL}) JOIN ({CHECK_LIST_SQL}) USING (dh_failure)
GROUP BY {STEP_COLUMNS}
"""

FINDING_COUNTS_SQL = f"""
SELECT dh_failure, coalesce(sum(n), 0)::BIGINT AS finding_count, count(n) AS unit_count,
    count(n) = 0 AS is_empty
FROM ({CHECK_LIST_SQL}) LEFT JOIN (
    SELECT dh_failure, serial_number, rma_number, count(*) AS n
    FROM ({ALL_FINDINGS_SQL}) GROUP BY ALL
) USING (dh_failure)
GROUP BY dh_failure
"""

FIRST_FINDINGS_SQL = (
    f"SELECT * FROM ({STEP_FINDINGS_SQL}) ORDER BY ALL NULLS LAST LIMIT 100"
)

DISTINCT_CASES_SQL = (
    f"SELECT *, count(*) AS copies FROM ({STEP_FINDINGS_SQL}) GROUP BY ALL"
)

DISTINCT_RMA_CASES_SQL = (
    f"SELECT *, count(*) AS copies FROM ({RMA_FINDINGS_SQL}) GROUP BY ALL"
)

DATED_FINDINGS_SQL = (
    f"SELECT *, DATE '2023-08-24' AS file_date FROM ({ALL_FINDINGS_SQL})"
)

UNIT_FINDINGS_SQL = (
    f"SELECT serial_number, rma_number, dh_failure FROM ({ALL_FINDINGS_SQL})"
)

WORST_RMAS_SQL = f"""
SELECT dh_failure, row_number() OVER (
        PARTITION BY dh_failure ORDER BY serial_count DESC, finding_count DESC, rma_number
    )::INT AS place, rma_number, serial_count, finding_count
FROM (
    SELECT dh_failure, rma_number, count(DISTINCT serial_number) AS serial_count,
        count(*) AS finding_count
    FROM ({ALL_FINDINGS_SQL}) WHERE rma_number IS NOT NULL GROUP BY ALL)
QUALIFY place <= 10
"""


def _group_by_step_and_label_sql(findings_sql: str) -> str:
    return f"""
SELECT step_id, dh_failure, count(*) AS n, list_sort(list(DISTINCT f)) AS cases
FROM ({findings_sql}) f GROUP BY step_id, dh_failure
"""


CASE_CHANGES_SQL = f"""
SELECT step_id, dh_failure,
    CASE WHEN a.n IS NULL THEN 'opened' WHEN b.n IS NULL THEN 'cleared' ELSE 'changed'
        END AS outcome,
    coalesce(a.n, 0) AS rows_before, coalesce(b.n, 0) AS rows_after
FROM ({_group_by_step_and_label_sql(EARLIER_STEP_FINDINGS_SQL)}) a
FULL JOIN ({_group_by_step_and_label_sql(STEP_FINDINGS_SQL)}) b USING (step_id, dh_failure)
WHERE a.cases IS DISTINCT FROM b.cases
"""


def build_impact_sql(findings_sql: str) -> str:
    """Build a query comparing ``findings_sql`` with the baseline findings for each label."""
    return f"""
WITH was AS MATERIALIZED ({ALL_FINDINGS_SQL}), now AS MATERIALIZED ({findings_sql}),
events AS (
    SELECT dh_failure, 'found' AS event FROM now
    UNION ALL SELECT dh_failure, 'new' FROM now ANTI JOIN was ON now IS NOT DISTINCT FROM was
    UNION ALL SELECT dh_failure, 'cleared' FROM was ANTI JOIN now ON was IS NOT DISTINCT FROM now)
SELECT dh_failure, count(*) FILTER (event = 'found') AS found_rows,
    count(*) FILTER (event = 'new') AS new_rows, count(*) FILTER (event = 'cleared') AS cleared_rows
FROM ({CHECK_LIST_SQL}) LEFT JOIN events USING (dh_failure)
GROUP BY ALL
"""

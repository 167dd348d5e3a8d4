"""Independent reference implementations of the audits in DuckDB SQL over the raw tables."""

from repairlens.checks.sql import (
    CHECK_LIST_SQL,
    NOT_IN_PORTAL_SQL,
    STEP_COLUMNS,
    STEP_FINDINGS_SQL,
    UNKNOWN_OPERATION_SQL,
)
from repairlens.history.sql import UNIT_JOIN_CONDITION, SHIPPED_DATES_SQL
from repairlens.schemas import EXTRACT_SCHEMAS
from repairlens.sources.sql import (
    ALL_UNITS_SQL,
    CURRENT_STEPS_SQL,
    ENTRIES_SQL,
    NAMED_STEPS_SQL,
    SERIAL_NUMBER_EXPR,
    STEPS_SQL,
    WORKORDER_SUFFIX_EXPR,
    TIME_SECONDS_EXPR,
    UNITS_SQL,
)

COLUMN_PROFILE_SQL = "UNION ALL".join(f"""
SELECT '{table}' AS table_name, '{column}' AS column_name,
    replace(lower(typeof(min({column}))), 'varchar', 'string') AS data_type,
    count(*) AS row_count, count({column}) AS non_null_count
FROM {table}
""" for table, schema in EXTRACT_SCHEMAS.items() for column in schema.names)

KEY_AUDIT_SQL = "UNION ALL".join(f"""
SELECT '{table}' AS table_name, coalesce(sum(n), 0)::BIGINT AS row_count,
    coalesce(sum(different), 0)::BIGINT AS distinct_rows, count(*) AS distinct_keys,
    count(*) FILTER (n > 1) AS repeated_keys, count(*) FILTER (different > 1) AS conflicting_keys,
    coalesce(max(n), 0) AS max_rows_per_key
FROM (SELECT count(*) AS n, count(DISTINCT t) AS different FROM {table} t GROUP BY {schema[0].name})
""" for table, schema in EXTRACT_SCHEMAS.items())

VALUE_DOMAIN_SQL = "UNION ALL".join(
    f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, code_value, sum(n)::BIGINT AS row_count,
    min(n) = 0 AS is_required
FROM (
    SELECT {column} AS code_value, 1 AS n FROM {table}
    UNION ALL SELECT unnest({required_values}::VARCHAR[]), 0)
GROUP BY code_value
"""
    for table, column, required_values in (
        ("process_steps", "operation", ["RMA08", "RMA09"]),
        ("process_steps", "status", []),
        ("rma_dim", "fa_location", ["FBN", "FPT"]),
        ("rma_dim", "created_from", []),
        ("rma_operations", "process_status", ["Created", "Receipt", "Shipped"]),
        ("repair_status", "status", ["Repair Close"]),
    )
)

ORPHANS_SQL = f"""
SELECT relation, serial_number, key_value, count(*) AS row_count FROM (
    SELECT 'entry_step' AS relation, serial_number, trans_seq AS key_value
    FROM ({ENTRIES_SQL}) e ANTI JOIN ({STEPS_SQL}) s
        ON e.serial_number IS NOT DISTINCT FROM s.serial_number AND e.trans_seq = s.trans_seq
    UNION ALL SELECT 'unit_serial', NULL, serial_detail_id
    FROM rma_dim WHERE serial_detail_id NOT IN (SELECT id FROM serialship)
    UNION ALL SELECT 'logistics_unit', NULL, rma_dim_id
    FROM rma_operations WHERE rma_dim_id NOT IN (SELECT id FROM rma_dim)
    UNION ALL SELECT 'repair_unit', NULL, rma_dim_id
    FROM repair_status WHERE rma_dim_id NOT IN (SELECT id FROM rma_dim))
GROUP BY ALL
"""

WORKORDER_SHAPES_SQL = f"""
SELECT regexp_replace(regexp_replace(tail, '[A-Za-z]+', 'A', 'g'), '[0-9]+', '9', 'g') AS shape,
    count(*) AS row_count, count(DISTINCT workorder) AS workorder_count, min(workorder) AS example
FROM (SELECT workorder, {WORKORDER_SUFFIX_EXPR} AS tail FROM process_steps)
WHERE NOT regexp_full_match(tail, '[0-9]+') GROUP BY ALL
"""

TIME_CLASSES_SQL = f"""
SELECT date_trunc('month', event_date)::DATE AS month_start,
    CASE WHEN event_time IS NULL THEN 'missing' WHEN {TIME_SECONDS_EXPR} IS NULL THEN 'unreadable'
        WHEN {TIME_SECONDS_EXPR} < 86399 THEN 'within_day' ELSE 'past_limit' END AS time_class,
    count(*) AS row_count
FROM repair_status GROUP BY ALL
"""

SUSPECT_VALUES_SQL = r"""
WITH filled AS (
    SELECT *, CASE WHEN regexp_full_match(parameter_value, '-?\d{1,12}(\.\d{1,6})?')
        THEN parameter_value::DECIMAL(30, 6) END AS x
    FROM parameter_entries WHERE parameter_name IS NOT NULL AND parameter_value IS NOT NULL),
quartiles AS (
    SELECT parameter_name, list(x ORDER BY x NULLS LAST)[ceil(count(x) / 4)::BIGINT] AS low,
        list(x ORDER BY x NULLS LAST)[ceil(3 * count(x) / 4)::BIGINT] AS high
    FROM filled GROUP BY parameter_name HAVING 10 * count(x) >= 9 * count(*))
SELECT parameter_id, parameter_name, parameter_value, low::DOUBLE AS q1, high::DOUBLE AS q3,
    if(x IS NULL, 'not_a_number', 'outlier') AS problem
FROM filled JOIN quartiles USING (parameter_name)
WHERE x IS NULL OR low - x > 3 * (high - low) OR x - high > 3 * (high - low)
"""

UNIT_RECONCILIATION_SQL = f"""
SELECT coalesce(a.serial_number, b.serial_number) AS serial_number,
    coalesce(a.rma_number, b.rma_number) AS rma_number,
    CASE WHEN a.n IS NULL THEN 'floor_only' WHEN b.n IS NULL THEN 'portal_only' ELSE 'both'
        END AS presence,
    coalesce(a.n, 0) AS portal_records, coalesce(b.n, 0) AS step_rows, last_checkin
FROM (
    SELECT serial_number, rma_number, count(DISTINCT rma_dim_id) AS n
    FROM ({UNITS_SQL}) GROUP BY ALL
) a FULL JOIN (
    SELECT serial_number, rma_number, count(*) AS n, max(datetime_checkin) AS last_checkin
    FROM ({STEPS_SQL}) GROUP BY ALL
) b ON {UNIT_JOIN_CONDITION}
"""

MISMATCH_REASONS_SQL = f"""
WITH records AS ({ALL_UNITS_SQL})
SELECT serial_number, rma_number,
    CASE WHEN EXISTS (FROM records b WHERE {UNIT_JOIN_CONDITION}) THEN 'out_of_scope'
        WHEN serial_number IS NULL THEN 'no_serial'
        WHEN rma_number IS NULL THEN 'no_rma_number'
        WHEN serial_number IN (SELECT serial_number FROM records) THEN 'serial_on_other_rma'
        WHEN rma_number IN (SELECT rma_number FROM records) THEN 'serial_not_on_rma'
        ELSE 'unknown' END AS reason,
    finding_count
FROM (
    SELECT serial_number, rma_number, count(*) AS finding_count
    FROM ({NOT_IN_PORTAL_SQL}) GROUP BY ALL) a
"""

# DuckDB measures edit distance in bytes, so this query is only correct for ASCII serials.
SERIAL_SUGGESTIONS_SQL = f"""
SELECT serial_number, rma_number, first(candidate ORDER BY d, candidate) AS suggested_serial,
    min(d)::INT AS distance, count(*) AS candidate_count
FROM (
    SELECT DISTINCT a.serial_number, rma_number, b.serial_number AS candidate,
        levenshtein(a.serial_number, b.serial_number) AS d
    FROM ({NOT_IN_PORTAL_SQL}) a JOIN ({UNITS_SQL}) b USING (rma_number))
WHERE d <= 2 GROUP BY ALL
"""

CURRENT_STEP_DRIFT_SQL = f"""
SELECT a.serial_number, a.rma_number, history_seq, max(b.trans_seq) AS feed_seq,
    count(b.trans_seq) AS feed_rows,
    CASE WHEN feed_rows = 0 THEN 'missing' WHEN feed_seq < history_seq THEN 'behind'
        WHEN feed_seq > history_seq THEN 'ahead' WHEN feed_rows > 1 THEN 'several_rows'
        END AS problem
FROM (
    SELECT serial_number, rma_number, max(trans_seq) AS history_seq FROM ({STEPS_SQL}) GROUP BY ALL
) a LEFT JOIN ({CURRENT_STEPS_SQL}) b ON {UNIT_JOIN_CONDITION}
GROUP BY a.serial_number, a.rma_number, history_seq HAVING problem IS NOT NULL
"""

MIXED_UP_SERIALS_SQL = f"""
WITH RECURSIVE pairs AS (
    SELECT {SERIAL_NUMBER_EXPR} AS a, string_split(string_split({WORKORDER_SUFFIX_EXPR}, '-')[2], '.')[1] AS b
    FROM process_steps WHERE a <> '' AND b <> '' AND a <> b),
links AS (SELECT DISTINCT unnest([a, b]) AS a, unnest([pairs.b, pairs.a]) AS b FROM pairs),
reach AS (
    SELECT a, a AS b FROM links
    UNION SELECT reach.a, links.b FROM reach JOIN links ON links.a = reach.b)
SELECT a AS serial_number, min(b) AS group_serial, count(*) AS group_size FROM reach GROUP BY a
"""

UNMAPPED_OPERATIONS_SQL = f"""
SELECT *,
    EXISTS (FROM operations_mapping m WHERE m.operation IS NOT DISTINCT FROM u.operation)
        AS in_mapping,
    (SELECT min(opn_map) FROM operations_mapping m
        WHERE trim(upper(m.operation), ' ') = trim(upper(u.operation), ' ')) AS suggested_name
FROM (
    SELECT operation, count(*) AS finding_count, count(DISTINCT serial_number) AS serial_count,
        min(datetime_checkin) AS first_checkin, max(datetime_checkin) AS last_checkin
    FROM ({UNKNOWN_OPERATION_SQL}) GROUP BY operation) u
"""

STEPS_AFTER_SHIPMENT_SQL = f"""
SELECT a.*, shipped_at,
    CASE WHEN datetime_checkin > shipped_at THEN 'started_after'
        WHEN datetime_checkout IS NULL THEN 'still_open'
        WHEN datetime_checkout > shipped_at THEN 'ended_after' END AS problem
FROM ({NAMED_STEPS_SQL}) a JOIN (
    SELECT serial_number, rma_number, min(shipped_date) AS shipped_at
    FROM ({SHIPPED_DATES_SQL}) WHERE shipped_date IS NOT NULL GROUP BY ALL
) b ON {UNIT_JOIN_CONDITION}
WHERE problem IS NOT NULL
"""

SEQUENCE_FAULTS_SQL = f"""
SELECT serial_number, trans_seq, lag(trans_seq) OVER w AS previous_seq,
    trans_seq - previous_seq - 1 AS missing_steps,
    coalesce(min(datetime_checkin) < lag(max(datetime_checkout)) OVER w, false) AS overlaps_previous
FROM ({STEPS_SQL}) WHERE serial_number IS NOT NULL GROUP BY serial_number, trans_seq
WINDOW w AS (PARTITION BY serial_number ORDER BY trans_seq)
QUALIFY missing_steps > 0 OR overlaps_previous
"""

_LAST_VALUES = ", ".join(
    f"""first(parameter_value
        ORDER BY datetime_script DESC NULLS LAST, parameter_id DESC, parameter_value DESC)
        FILTER (parameter_name = '{name}' AND parameter_value IS NOT NULL) AS {name}"""
    for name in ("symptom", "cause", "remedy", "verdict")
)

DIAGNOSIS_SHEET_SQL = f"""
SELECT serial_number, trans_seq, count(parameter_id) AS entry_count, {_LAST_VALUES}
FROM (
    SELECT DISTINCT serial_number, trans_seq FROM ({STEPS_SQL})
    WHERE operation IN ('RMA08', 'RMA09') AND serial_number IS NOT NULL
) LEFT JOIN ({ENTRIES_SQL}) USING (serial_number, trans_seq)
GROUP BY serial_number, trans_seq
"""

FAILURE_RATES_SQL = f"""
WITH flagged AS (
    SELECT DISTINCT {STEP_COLUMNS} FROM ({STEP_FINDINGS_SQL})
    WHERE dh_failure <> 'Repair Close status incorrect'),
judged AS (
    SELECT date_trunc('month', s.datetime_checkin)::DATE AS month_start, s.operation,
        f.step_id AS flagged_id
    FROM ({NAMED_STEPS_SQL}) s LEFT JOIN flagged f ON s IS NOT DISTINCT FROM f)
SELECT ['month_operation', 'month', 'operation', 'total'][grouping(month_start, operation) + 1]
        AS grain,
    month_start, operation, count(*) AS step_rows, count(flagged_id) AS flagged_rows,
    count(flagged_id) / nullif(count(*), 0) AS flagged_share
FROM judged GROUP BY CUBE (month_start, operation)
"""

FAILURE_HOTSPOTS_SQL = f"""
WITH counted AS (
    SELECT s.*, dh_failure, 1 AS judged, 0 AS flagged
    FROM ({NAMED_STEPS_SQL}) s JOIN ({CHECK_LIST_SQL})
        ON operation IN ('RMA08', 'RMA09') OR check_name NOT LIKE '%parameters'
    UNION ALL SELECT *, 0, 1 FROM ({STEP_FINDINGS_SQL})),
traits AS (
    SELECT *, unnest(['operation', 'unit_kind', 'month', 'weekday', 'hour']) AS trait,
        unnest([operation, sn_attr_code::VARCHAR, strftime(datetime_checkin, '%Y-%m-01'),
            strftime(datetime_checkin, '%a'), hour(datetime_checkin)::VARCHAR]) AS trait_value
    FROM counted WHERE dh_failure <> 'Repair Close status incorrect'),
slices AS (
    SELECT dh_failure, trait, trait_value, sum(judged)::BIGINT AS step_rows,
        sum(flagged)::BIGINT AS flagged_rows, sum(step_rows) OVER whole AS all_rows,
        sum(flagged_rows) OVER whole / all_rows AS rate
    FROM traits GROUP BY dh_failure, trait, trait_value
    WINDOW whole AS (PARTITION BY dh_failure, trait))
SELECT * EXCLUDE (all_rows, rate), flagged_rows / nullif(step_rows * rate, 0) AS lift,
    (flagged_rows - step_rows * rate)
        / nullif(sqrt(step_rows * rate * (1 - rate) * (1 - step_rows / all_rows)), 0) AS score
FROM slices WHERE lift >= 1.5 AND score >= 4
"""

OMITTED_PARAMETERS_SQL = f"""
WITH filled AS (
    SELECT serial_number, trans_seq, operation, list(DISTINCT attribute_code) AS codes,
        count(*) OVER (PARTITION BY operation) AS steps
    FROM ({STEPS_SQL}) JOIN ({ENTRIES_SQL}) USING (serial_number, trans_seq)
    WHERE datetime_checkout IS NOT NULL GROUP BY serial_number, trans_seq, operation),
usual AS (
    SELECT operation, attribute_code, count(*) / max(steps) AS usual_share
    FROM (SELECT *, unnest(codes) AS attribute_code FROM filled) GROUP BY ALL)
SELECT serial_number, trans_seq, operation, attribute_code, usual_share
FROM filled JOIN usual USING (operation)
WHERE usual_share >= 0.8 AND NOT list_contains(codes, attribute_code)
"""

UNUSUAL_MOVES_SQL = f"""
WITH visits AS (
    SELECT serial_number, rma_number, trans_seq, min(operation) AS operation FROM ({STEPS_SQL})
    WHERE serial_number IS NOT NULL AND operation IS NOT NULL GROUP BY ALL),
moves AS (
    SELECT *, lag(trans_seq) OVER unit AS previous_seq,
        lag(operation) OVER unit AS previous_operation
    FROM visits WINDOW unit AS (PARTITION BY serial_number, rma_number ORDER BY trans_seq))
SELECT *, count(*) OVER (PARTITION BY previous_operation, operation)
    / count(*) OVER (PARTITION BY previous_operation) AS usual_share
FROM moves WHERE previous_seq IS NOT NULL QUALIFY usual_share < 0.01
"""

VALUE_DRIFT_SQL = r"""
WITH numbers AS (
    SELECT parameter_name, try_cast(parameter_value AS DECIMAL(18, 6)) AS number,
        datetime_script >= TIMESTAMP '2023-08-17 15:17:00' AS is_recent
    FROM parameter_entries
    WHERE parameter_name IS NOT NULL
        AND regexp_full_match(parameter_value, '-?[0-9]{1,12}(\.[0-9]{1,6})?')),
cumulative AS (
    SELECT parameter_name, count(*) FILTER (NOT is_recent) OVER whole AS earlier_values,
        count(*) FILTER (is_recent) OVER whole AS recent_values,
        count(*) FILTER (NOT is_recent) OVER so_far / earlier_values
            - count(*) FILTER (is_recent) OVER so_far / recent_values AS gap
    FROM numbers
    WINDOW whole AS (PARTITION BY parameter_name),
        so_far AS (PARTITION BY parameter_name ORDER BY number))
SELECT parameter_name, earlier_values, recent_values, max(abs(gap)) AS distance,
    2 * exp(-2 * distance ** 2 / (1 / earlier_values + 1 / recent_values)) < 0.001 AS has_drifted
FROM cumulative WHERE earlier_values > 0 AND recent_values > 0
GROUP BY parameter_name, earlier_values, recent_values
"""

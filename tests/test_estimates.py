"""Validate sketches, samples and case keys against exact results."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from repairlens import Extracts
from repairlens.audits import estimates, queries
from repairlens.cases.queries import case_keys, fetch_sample, rma_case_keys
from repairlens.cases.sql import DISTINCT_CASES_SQL, DISTINCT_RMA_CASES_SQL
from repairlens.checks.sql import LATE_PARAMETERS_SQL, STEP_FINDINGS_SQL
from repairlens.sources.sql import SERIAL_NUMBER_EXPR, STEPS_SQL
from tests.support import assert_matches_sql, collect_multiset, run_sql, collect_tuples


@pytest.fixture(params=["large_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_key_counts(spark, data_dir):
    estimated = {
        row[:2]: row[2:]
        for row in collect_tuples(queries.approx_key_counts(spark, data_dir))
    }
    exact = {}
    for table in estimates.SHOP_FLOOR_TABLES:
        timestamp_col = (
            "datetime_script" if table == "parameter_entries" else "datetime_checkin"
        )
        statement = f"""
            SELECT period_name, count(*), count(DISTINCT serial),
                count(DISTINCT (serial, trans_seq)) FILTER (serial IS NOT NULL)
            FROM (SELECT trans_seq, {SERIAL_NUMBER_EXPR} AS serial,
                unnest([coalesce(strftime({timestamp_col}, '%Y-%m'), 'undated'), 'all']) AS period_name
                FROM {table})
            GROUP BY ALL"""
        exact |= {(table, row[0]): row[1:] for row in run_sql(statement, data_dir)[1]}
    assert estimated.keys() == exact.keys()
    for key, (row_count, *distinct_counts) in exact.items():
        assert estimated[key][0] == row_count
        assert list(estimated[key][1:]) == pytest.approx(distinct_counts, rel=0.03)


def test_serial_overlap(spark, data_dir):
    def get_serials(table):
        column = "serial_number" if table == "serialship" else "serial_no"
        _, rows = run_sql(
            f"SELECT {column} FROM {table} WHERE {column} NOT NULL", data_dir
        )
        return {serial.partition(".")[0] for (serial,) in rows}

    overlaps = collect_tuples(queries.approx_serial_overlap(spark, data_dir))
    assert len({(a, b) for a, b, *_ in overlaps if a < b}) == len(overlaps) == 6
    for feed_a, feed_b, union_size, intersection_size in overlaps:
        union = get_serials(feed_a) | get_serials(feed_b)
        intersection = get_serials(feed_a) & get_serials(feed_b)
        assert (union_size, intersection_size) == pytest.approx(
            (len(union), len(intersection)), abs=0.03 * len(union)
        )


def test_serial_overlap_above_exact_sketch_capacity(spark):
    def make_table(name):
        start = 100_000 if name == "serialship" else 0
        serial = F.col("id").cast("string")
        return spark.range(start, start + 300_000).withColumns(
            {"serial_no": serial, "serial_number": serial}
        )

    overlaps = estimates.estimate_serial_overlap(Extracts(make_table)).where(
        "feed_b = 'serialship'"
    )
    for *_, union_size, intersection_size in collect_tuples(overlaps):
        assert (union_size, intersection_size) == pytest.approx(
            (400_000, 200_000), abs=12_000
        )


def test_entry_delays(spark, data_dir):
    delays = defaultdict(list)
    statement = f"""SELECT operation, max_parameter_entry_datetime - datetime_checkout
        FROM ({LATE_PARAMETERS_SQL}) ORDER BY 2"""
    for operation, delay in run_sql(statement, data_dir)[1]:
        delays[operation].append(delay.total_seconds())
    estimated = collect_tuples(queries.approx_entry_delay(spark, data_dir))
    assert {row[:2] for row in estimated} == {
        (op, len(op_delays)) for op, op_delays in delays.items()
    }
    for operation, count, *quantiles in estimated:
        for probability, quantile in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = max(math.floor((probability - 0.005) * count), 1)
            max_rank = min(math.ceil((probability + 0.005) * count) + 1, count)
            assert (
                delays[operation][min_rank - 1]
                <= quantile
                <= delays[operation][max_rank - 1]
            )


def test_heavy_keys(spark, data_dir):
    estimated = collect_tuples(queries.approx_heavy_keys(spark, data_dir))
    statements = {
        "entry_serial": f"SELECT {SERIAL_NUMBER_EXPR} FROM parameter_entries",
        "step_serial": f"SELECT {SERIAL_NUMBER_EXPR} FROM process_steps",
        "step_rma": f"SELECT rma_number FROM ({STEPS_SQL})",
        "repair_record": "SELECT rma_dim_id FROM repair_status",
    }
    for name, statement in statements.items():
        _, rows = run_sql(statement, data_dir)
        counts = Counter(str(key) for (key,) in rows if key is not None)
        heavy_hitters = {
            value: estimate
            for key_name, value, estimate in estimated
            if key_name == name
        }
        assert {
            key for key, count in counts.items() if count >= 0.01 * len(rows)
        } <= set(heavy_hitters)
        for value, estimate in heavy_hitters.items():
            assert counts[value] >= 0.005 * len(rows)
            assert abs(estimate - counts[value]) <= 0.001 * len(rows)


def test_findings_are_sampled_uniformly(spark, medium_dir):
    _, findings = run_sql(STEP_FINDINGS_SQL, medium_dir)
    sample = collect_multiset(fetch_sample(spark, medium_dir))
    assert sample.total() == 200 and sample <= Counter(findings)
    sample_label_counts = Counter(row[-1] for row in sample.elements())
    for label, count in Counter(row[-1] for row in findings).items():
        assert sample_label_counts[label] / 200 == pytest.approx(
            count / len(findings), abs=0.1
        )


@pytest.mark.parametrize(
    ("query", "statement"),
    [(case_keys, DISTINCT_CASES_SQL), (rma_case_keys, DISTINCT_RMA_CASES_SQL)],
    ids=["steps", "rmas"],
)
def test_distinct_cases_have_unique_non_null_keys(spark, awkward_dir, query, statement):
    cases = query(spark, awkward_dir)
    assert_matches_sql(cases.drop("case_key"), statement, awkward_dir)
    key_counts = collect_multiset(cases.select("case_key"))
    assert (None,) not in key_counts and set(key_counts.values()) == {1}

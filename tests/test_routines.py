"""Test that the statistical audits detect exactly the anomalies injected into synthetic data."""

import random
from datetime import datetime, timedelta

import pytest

from repairlens.audits import queries
from repairlens.period import PREVIOUS_RUN_TIME
from tests.support import collect_tuples, write_tables

NUM_UNITS = 1_200
ROUTE = {1: "RMA01", 2: "RMA08", 3: "RMA20"}
SKIPS_DIAGNOSIS = 17
LACKS_AMPS = 23
NIGHT_HOUR = 3


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    rng = random.Random(5)
    steps, entries = [], []
    for unit in range(NUM_UNITS):
        checkin_time = datetime(2023, 8, 1) + timedelta(
            days=rng.randrange(24), hours=rng.randrange(24)
        )
        checkout_time = checkin_time + timedelta(minutes=10)
        serial_and_workorder = str(unit), f"RMA7-{unit}"
        for seq, operation in ROUTE.items():
            if (unit, seq) != (SKIPS_DIAGNOSIS, 2):
                steps.append(
                    (
                        len(steps),
                        *serial_and_workorder,
                        seq,
                        1,
                        operation,
                        "PASS",
                        checkin_time,
                        checkout_time,
                    )
                )

        is_late = rng.random() < (0.6 if checkin_time.hour == NIGHT_HOUR else 0.05)
        entry_time = checkout_time + timedelta(minutes=1 if is_late else -1)
        readings = {1: ("volts", rng.gauss(12 + (entry_time >= PREVIOUS_RUN_TIME)))}
        if unit != LACKS_AMPS:
            readings[2] = "amps", rng.gauss(5)
        for code, (name, value) in readings.items():
            entries.append(
                (len(entries), str(unit), 2, 1, code, name, f"{value:.2f}", entry_time)
            )
    tables = {"process_steps": steps, "parameter_entries": entries}
    return write_tables(tmp_path_factory.mktemp("plant"), tables)


def test_failure_hotspots_flags_only_night_hour(spark, data_dir):
    hotspots_df = queries.failure_hotspots(spark, data_dir)
    assert collect_tuples(hotspots_df.select("dh_failure", "trait", "trait_value")) == [
        ("Parameter entry made after process checkout", "hour", str(NIGHT_HOUR))
    ]


def test_parameter_drift_flags_only_shifted_parameter(spark, data_dir):
    drift_df = queries.parameter_drift(spark, data_dir).select(
        "parameter_name", "has_drifted"
    )
    assert dict(collect_tuples(drift_df)) == {"volts": True, "amps": False}


def test_omitted_parameters_flags_only_missing_reading(spark, data_dir):
    omitted_df = queries.omitted_parameters(spark, data_dir)
    assert collect_tuples(omitted_df.select("serial_number", "attribute_code")) == [
        (str(LACKS_AMPS), 2)
    ]


def test_unusual_routes_flags_only_skipped_diagnosis(spark, data_dir):
    transitions_df = queries.unusual_routes(spark, data_dir)
    assert collect_tuples(transitions_df) == [
        (str(SKIPS_DIAGNOSIS), 7, 3, "RMA20", 1, "RMA01", 1 / NUM_UNITS)
    ]

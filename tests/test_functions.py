"""Edge case tests for column expressions. The malformed strings are synthetic."""

import csv
import io
import random
from datetime import datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from repairlens.functions import keys, parsing, times
from repairlens.functions.csv_records import split_record
from repairlens.settings import overriding
from tests.support import frame, collect_tuples


def evaluate(spark, function, inputs, data_type="string"):
    df = frame(spark, [(value,) for value in inputs], f"value {data_type}")
    return dict(
        collect_tuples(df.select("value", function(F.col("value")).alias("result")))
    )


EXAMPLES = {
    keys.clean_serial: {
        "0012.0": "0012",
        ".5": "",
        "a.b.c": "a",
        " 7 ": " 7 ",
        None: None,
    },
    keys.rma_number_of: {
        "XRMA007T1-5": 7,
        "RMA7\n-5": 7,
        "first line\nRMA7": 7,
        "RMA9223372036854775807": 2**63 - 1,
        "RMA9223372036854775808": None,
        "RMAx-RMA7-5": None,
        "RMA7RMA": None,
        "RMA7\r": None,
        "RMA 7": None,
        "RMA７": None,
        "rma7": None,
        None: None,
    },
    parsing.parse_integer: {
        "0012": 12,
        "+12.000": 12,
        "-9223372036854775808": -(2**63),
        "0" * 40 + "5": 5,
        "9223372036854775808": None,
        "12.": None,
        "12.5": None,
        "12\n": None,
        " 12": None,
        "1e3": None,
    },
    parsing.parse_timestamp: {
        "2023-08-24": datetime(2023, 8, 24),
        "2023-03-12T02:30:00.25": datetime(2023, 3, 12, 2, 30, 0, 250000),
        "08/24/2023 15:17": datetime(2023, 8, 24, 15, 17),
        "24/08/2023 15:17": None,
        "2023-02-29": None,
        "0000-01-01": None,
        "2023-8-24": None,
        "2023-08-24 24:00:00": None,
        "2023-08-24 23:59:60": None,
        "2023-08-24 10:00:00Z": None,
    },
    parsing.parse_duration_seconds: {
        "8:05:00": 29_100,
        "25:10:00": 90_600,
        "08:30": None,
        "08:60:00": None,
        "100:00:00": None,
        " 08:30:00": None,
    },
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("function", EXAMPLES, ids=lambda function: function.__name__)
def test_examples(spark, function, ansi):
    with overriding(spark, {"spark.sql.ansi.enabled": ansi}):
        assert evaluate(spark, function, EXAMPLES[function]) == EXAMPLES[function]


def test_workorder_items(spark):
    expected = {
        "XRMA007-5-2": ["007", "5"],
        "RMA7-": ["7", ""],
        "RMA7\n-5": ["7", None],
        "😀RMA": ["", None],
        "WO-5": [None, None],
    }
    assert (
        evaluate(
            spark, lambda workorder: F.array(*keys.workorder_items(workorder)), expected
        )
        == expected
    )


def test_as_whole_number_casts_strings_and_floats(spark):
    assert evaluate(spark, keys.as_whole_number, ["0012", "12.0", None]) == {
        "0012": 12,
        "12.0": 12,
        None: None,
    }
    assert evaluate(spark, keys.as_whole_number, [3e9], "double") == {
        3e9: 3_000_000_000
    }


@pytest.mark.parametrize("text", ["12.5", "twelve", "9" * 19])
def test_as_whole_number_raises_on_invalid_ids(spark, text):
    with pytest.raises(PySparkException, match="Not a whole number"):
        frame(spark, [(text,)], "id string").select(
            keys.as_whole_number(F.col("id"))
        ).collect()


def test_split_record_round_trips_csv_writer_output(spark):
    rng = random.Random(3)
    expected = {}
    for _ in range(500):
        fields = [
            "".join(rng.choices('a,"\r\n \\😀', k=rng.randrange(4))) for _ in range(3)
        ]
        csv.writer(buffer := io.StringIO()).writerow(fields)
        expected[buffer.getvalue().removesuffix("\r\n")] = fields
    assert evaluate(spark, split_record, expected) == expected


def test_split_record_detects_malformed_quoting_and_preserves_long_fields(spark):
    long_field = 'log "line",\n' * 50_000
    expected = dict.fromkeys(['"open', 'a"b', '"a"b', ' "a"', "a\nb"]) | {
        "": [""],
        '"' + long_field.replace('"', '""') + '",': [long_field, ""],
    }
    assert evaluate(spark, split_record, expected) == expected


def test_row_keys_distinguish_near_duplicates_and_ignore_time_zone(spark):
    dst_gap_time = datetime(2023, 3, 12, 2, 30)
    string_pairs = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("a", "null"),
        ("a,", "b"),
        ("a", ",b"),
    ]
    rows = [(*pair, dst_gap_time) for pair in string_pairs] + [
        ("a", None, dst_gap_time.replace(microsecond=1))
    ]

    def compute_row_keys():
        df = frame(spark, rows, "x string, y string, at timestamp_ntz")
        return collect_tuples(df.select(keys.row_key(df.columns)))

    new_york_keys = compute_row_keys()
    assert len(set(new_york_keys)) == len(rows)
    with overriding(spark, {"spark.sql.session.timeZone": "Asia/Bangkok"}):
        assert compute_row_keys() == new_york_keys


def test_time_arithmetic_ignores_daylight_saving(spark):
    interval = (datetime(2023, 3, 12, 1, 30), datetime(2023, 3, 12, 2, 45, 0, 1))
    df = frame(spark, [interval], "start timestamp_ntz, end timestamp_ntz").select(
        times.seconds_between(F.col("start"), F.col("end")),
        times.hour_start(F.col("end")),
        times.combine_date_time(F.col("start"), F.lit("1:00:00")),
    )
    assert collect_tuples(df) == [
        (4500.000001, datetime(2023, 3, 12, 2), datetime(2023, 3, 12, 2, 30))
    ]

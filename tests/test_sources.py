"""Test the file readers and writers. The corrupt records in these tests are synthetic."""

import random
from collections import Counter
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from repairlens import CsvOptions
from repairlens.schemas import EXTRACT_SCHEMAS
from repairlens.settings import overriding
from repairlens.sources import queries
from repairlens.sources.csv_files import read_csv, stream_csv, write_csv
from repairlens.sources.date_layouts import parse_with_inferred_layout
from repairlens.sources.extracts import read_table
from repairlens.sources.sql import TYPED_STEP_RECORDS_SQL
from repairlens.streaming.runner import StreamJob
from tests.support import (
    to_arrow_table,
    collect_multiset,
    frame,
    get_physical_plan,
    run_sql,
    collect_tuples,
    values,
)
from tests.worked_example import write_exports

SERIALSHIP_EXTRACT = EXTRACT_SCHEMAS["serialship"]


def read_text(spark, tmp_path, text, schema=SERIALSHIP_EXTRACT, **options):
    path = tmp_path / "input.csv"
    path.write_bytes(text.encode())
    return read_csv(spark, str(path), schema, CsvOptions(**options))


@pytest.fixture(params=[False, True], ids=["whole files", "in blocks"])
def split(request, spark):
    with overriding(spark, {"spark.sql.files.maxPartitionBytes": "9001"}):
        yield request.param


def test_csv_round_trip_preserves_arbitrary_text_and_microseconds(
    spark, tmp_path, split
):
    rng = random.Random(5)
    tokens = [
        "a",
        " ",
        '"',
        ",",
        "\n",
        "\r",
        "\\",
        "\0",
        "\t",
        "#",
        "\ufeff",
        "😀",
        "NA",
        "null",
    ]

    def generate_text():
        return (
            None
            if rng.random() < 0.1
            else "".join(rng.choices(tokens, k=rng.randrange(5)))
        )

    rows = [
        (generate_text(), n, datetime(2023, 3, 12, 2, 30, 0, n), generate_text())
        for n in range(5_000)
    ]
    rows += [
        (None, None, None, None),
        ("x" * 100_000, -1, datetime(1, 1, 1), "log\n" * 20_000),
    ]
    df = frame(spark, rows, "first string, n bigint, at timestamp_ntz, last string")
    write_csv(df.coalesce(1) if split else df, str(tmp_path / "out"))
    path = next((tmp_path / "out").glob("*.csv")) if split else tmp_path / "out"
    options = CsvOptions(split_files=split)
    assert collect_multiset(read_csv(spark, str(path), df.schema, options)) == Counter(
        rows
    )


@pytest.mark.parametrize("ending", ["\n", "\r\n", "\r"])
def test_whole_file_split_and_streaming_reads_return_same_records(
    spark, tmp_path, ending
):
    fields = {
        '3.5" disk': '3.5" disk',
        '"two\nlines"': "two\nlines",
        '"a ""b"",\n\n"",c"': 'a "b",\n\n",c',
        '5" or 6"': '5" or 6"',
        '"\n"': "\n",
        '""': "",
        "": None,
    }
    rows = list(enumerate([*fields] * 30))
    text = "id,serial_number\n\n" + "".join(
        f"{row_id},{field}\n" for row_id, field in rows
    )
    text = text.replace("\n", ending)
    expected = Counter((n, fields[field]) for n, field in rows)
    assert collect_multiset(read_text(spark, tmp_path, text)) == expected
    small_partition_config = {
        "spark.sql.files.maxPartitionBytes": "301",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "5",
    }
    with overriding(spark, small_partition_config):
        assert (
            collect_multiset(read_text(spark, tmp_path, text, split_files=True))
            == expected
        )
    streamed_rows = Counter()
    writer = stream_csv(spark, str(tmp_path / "*.csv"), SERIALSHIP_EXTRACT).writeStream
    writer = writer.foreachBatch(
        lambda batch_df, _: streamed_rows.update(collect_multiset(batch_df))
    )
    StreamJob(spark, str(tmp_path / "stream"), writer, lambda: None).catch_up()
    assert streamed_rows == expected


def test_split_read_shuffles_only_records_crossing_block_boundaries(spark, tmp_path):
    plan = get_physical_plan(
        read_text(spark, tmp_path, "id,serial_number\n1,a\n", split_files=True)
    )
    assert plan.count("Exchange") == 1
    assert "Filter isnotnull(origin" in plan.split("Exchange")[1]


def test_parses_common_timestamp_formats_and_supports_per_table_overrides(
    spark, tmp_path
):
    raw_timestamps = [
        "2023-08-01 07:05",
        "8/1/2023 7:05",
        "08/01/2023 07:05:00",
        "08/01/2023",
    ]
    lines = "".join(
        f"{row_id},,{text},1\n" for row_id, text in enumerate(raw_timestamps)
    )
    (tmp_path / "rma_operations.csv").write_text(
        "id,process_status,date,rma_dim_id\n" + lines
    )

    def load_event_dates(*formats):
        options = CsvOptions(timestamp_layouts=formats)
        return values(
            read_table(spark, str(tmp_path), "rma_operations", options), "event_date"
        )

    august = [datetime(2023, 8, 1), *[datetime(2023, 8, 1, 7, 5)] * 3]
    assert load_event_dates() == load_event_dates("repair_status=d/M/yyyy") == august
    day_first_format = "rma_operations=d/M/yyyy[ H:mm[:ss]]"
    january = [datetime(2023, 1, 8), *[datetime(2023, 1, 8, 7, 5)] * 2, august[-1]]
    assert (
        load_event_dates(
            "M/d/yyyy", day_first_format, "rma_operations=yyyy-MM-dd HH:mm"
        )
        == january
    )
    with pytest.raises(Exception, match="not a valid timestamp_ntz: 2023-08-01 07:05"):
        load_event_dates(day_first_format)


def test_resolves_columns_by_name_and_ignores_extra_columns(spark, tmp_path, split):
    text = '\ufeffserial_number,,note,"id"\r\n007,0,x,12.0\r\n'
    assert collect_tuples(read_text(spark, tmp_path, text, split_files=split)) == [
        (12, "007")
    ]


def test_null_markers_in_string_columns_are_opt_in(spark, tmp_path):
    text = "id,serial_number\n1,NA\n"
    assert collect_tuples(read_text(spark, tmp_path, text)) == [(1, "NA")]
    assert collect_tuples(read_text(spark, tmp_path, text, text_markers=True)) == [
        (1, None)
    ]


def test_queries_use_rules_and_csv_options_from_session_config(spark, tmp_path):
    input_dir = write_exports(
        tmp_path / "in", ("Receipt,2023-08-05", "NA,05/08/2023 07:00")
    )
    settings = {
        "spark.repairlens.sites": "OTH,FPT",
        "spark.repairlens.text_markers": "true",
        "spark.repairlens.timestamp_layouts": "ISO,dd/MM/yyyy HH:mm",
    }
    with overriding(spark, settings):
        units_df = queries.load_rma_data(spark, input_dir)
        events_df = queries.load_rma_operations(spark, input_dir).where(
            "rma_dim_id = 1"
        )
    assert values(units_df, "rma_dim_id") == [2, 4]
    assert collect_tuples(events_df) == [
        (1, "Created", datetime(2023, 8, 1), 1),
        (2, None, datetime(2023, 8, 5, 7), 1),
    ]


def test_parses_quotes_nulls_and_empty_strings_with_multiline_disabled(spark, tmp_path):
    text = 'id,serial_number\n1,"a,""b"""\n2,\n3,""\n'
    df = read_text(spark, tmp_path, text, line_breaks=False)
    assert sorted(collect_tuples(df)) == [(1, 'a,"b"'), (2, None), (3, "")]


@pytest.mark.parametrize("text", ["id,Serial_Number\n1,a\n", "id\n1\n", ""])
def test_missing_column_error_includes_column_name(spark, tmp_path, text):
    with pytest.raises(ValueError, match="serial_number"):
        read_text(spark, tmp_path, text)


@pytest.mark.parametrize("bad_id", ["", "NA", "1.5", "x1"])
def test_invalid_id_raises_even_when_not_selected(spark, tmp_path, bad_id):
    df = read_text(spark, tmp_path, f"id,serial_number\n1,a\n{bad_id},b\n")
    with pytest.raises(Exception, match="id is not a valid bigint"):
        df.where("serial_number = 'a'").select("serial_number").collect()


def test_invalid_date_raises(spark, tmp_path):
    text = "id,process_status,event_date,rma_dim_id\n,Shipped,2023-02-30,1\n"
    with pytest.raises(
        Exception, match="event_date is not a valid timestamp_ntz: 2023-02-30"
    ):
        read_text(spark, tmp_path, text, EXTRACT_SCHEMAS["rma_operations"]).collect()


@pytest.mark.parametrize(
    "part", ["serial_number,id\n3,4\n", "id,serial_number\n3,4,5\n"]
)
def test_header_or_field_count_mismatch_across_files_raises(
    spark, tmp_path, split, part
):
    (tmp_path / "a.csv").write_text("id,serial_number\n1,2\n")
    (tmp_path / "b.csv").write_text(part)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(
            spark, str(tmp_path), SERIALSHIP_EXTRACT, CsvOptions(split_files=split)
        ).collect()


def test_record_with_extra_fields_in_single_file_raises(spark, tmp_path, split):
    with pytest.raises(Exception, match="FAILED_READ_FILE|MALFORMED_RECORD"):
        read_text(
            spark, tmp_path, "id,serial_number\n3,4,5\n", split_files=split
        ).collect()


def test_parquet_schema_is_revalidated_after_overwrite(spark, tmp_path):
    path = tmp_path / "serialship.parquet"
    reordered_schema = StructType.fromDDL("serial_number string, id int")
    pq.write_table(to_arrow_table([("a", 1)], reordered_schema), path)
    df = read_table(spark, str(tmp_path), "serialship")
    assert df.dtypes == [("id", "bigint"), ("serial_number", "string")]
    assert collect_tuples(df) == [(1, "a")]
    pq.write_table(to_arrow_table([(1,)], StructType.fromDDL("id bigint")), path)
    with pytest.raises(ValueError, match="serial_number"):
        read_table(spark, str(tmp_path), "serialship")


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="rma_dim"):
        read_table(spark, str(tmp_path), "rma_dim")


def test_logs_count_of_unparseable_times(spark, tmp_path, caplog):
    queries.load_repair_status(
        spark, write_exports(tmp_path / "in", (",10:00:00,", ",noon,"))
    )
    assert "Unreadable times: 2" in caplog.text


def test_every_landed_step_is_parsed_or_counted_as_rejected(spark, awkward_dir, caplog):
    parsed_count = queries.scan_csv_typed(spark, awkward_dir).count()
    _, [(landed_count,)] = run_sql(
        "SELECT count(*) FROM landed_lines NATURAL JOIN landed_files WHERE feed = 'process_steps'",
        awkward_dir,
    )
    assert 0 < parsed_count < landed_count
    assert (
        f"Refused process_steps records: {landed_count - parsed_count}" in caplog.text
    )


def test_infers_day_month_order_from_other_values_in_file(spark):
    march = datetime(2023, 3, 4)
    april = datetime(2023, 4, 3)
    expected = [
        (1, "03/04/2023", "MM/dd/yyyy", march, "file_layout"),
        (1, "3/28/2023 7:05", "MM/dd/yyyy", datetime(2023, 3, 28, 7, 5), "file_layout"),
        (1, "2023-04-03", "MM/dd/yyyy", april, "other_layout"),
        (1, "02/30/2023", "MM/dd/yyyy", None, "unreadable"),
        (2, "03.04.2023", "dd.MM.yyyy", april, "file_layout"),
        (2, "28.03.2023", "dd.MM.yyyy", datetime(2023, 3, 28), "file_layout"),
        (3, "03/04/2023", "MM/dd/yyyy", None, "ambiguous"),
        (3, "04/04/2023", "MM/dd/yyyy", datetime(2023, 4, 4), "file_layout"),
        (
            4,
            "2023-03-04T00:00:00.5",
            "yyyy-MM-dd",
            march + timedelta(seconds=0.5),
            "file_layout",
        ),
        (5, "########", None, None, "unreadable"),
        *[(6, "2023-04-03", "yyyy-MM-dd", april, "file_layout")] * 3,
        (6, "03/28/2023", "yyyy-MM-dd", datetime(2023, 3, 28), "other_layout"),
        (6, "03/04/2023", "yyyy-MM-dd", march, "other_layout"),
    ]
    raw_df = frame(
        spark, [row[:2] for row in expected], "file_id bigint, raw_text string"
    )
    assert collect_multiset(parse_with_inferred_layout(raw_df, "file_id")) == Counter(
        expected
    )


def test_inferred_date_formats_match_declared_formats(spark, medium_dir):
    inferred_df = queries.infer_date_formats(spark, medium_dir)
    checkins_df = inferred_df.where("column_name = 'datetime_checkin'").select(
        "line_id", "parsed_at"
    )
    _, expected = run_sql(
        f"SELECT line_id, datetime_checkin AS t FROM ({TYPED_STEP_RECORDS_SQL}) WHERE t NOT NULL",
        medium_dir,
    )
    assert len(expected) > 1_000
    assert set(expected) <= set(collect_tuples(checkins_df))
    assert set(collect_tuples(inferred_df.select("date_layout"))) == {
        ("yyyy-MM-dd",),
        ("MM/dd/yyyy",),
    }


def test_station_exports_in_regional_formats_parse_within_expected_date_range(
    spark, medium_dir
):
    inferred_df = queries.infer_date_formats(spark, medium_dir, source="station")
    days = [
        time.date()
        for time in values(inferred_df.dropna(subset="parsed_at"), "parsed_at")
    ]
    assert len(days) > 0.9 * inferred_df.count()
    assert sum(
        not date(2023, 1, 25) < day < date(2023, 9, 1) for day in days
    ) < 0.01 * len(days)
    assert {
        date_format[:2] for date_format in values(inferred_df.dropna(), "date_layout")
    } == {"yy", "MM", "dd"}

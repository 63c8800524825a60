"""Tests for parsing and type casting of JSON payloads and CSV lines. All malformed input is synthetic."""

from datetime import datetime

import pytest
from pyspark.errors import PySparkException

from gaugeline import schemas
from gaugeline.functions.readings import clean_metric_name, health_flag
from gaugeline.functions.times import (
    from_epoch_micros,
    truncate_to_hour,
    to_epoch_micros,
)
from gaugeline.operators import audits, bronze, repair, units
from gaugeline.sources import csv_files
from gaugeline.sources.csv_files import read_csv, read_lines
from gaugeline.sources.topic import kafka_records_to_messages
from gaugeline.storage.folders import Folder, list_files
from tests.comparison import assert_rows_equal
from tests.samples import (
    BAD_NUMBERS,
    BAD_PAYLOADS,
    BAD_TIMES,
    NAN,
    at,
    make_df,
    messages,
    payload,
)


def test_quarantine_assigns_reason_to_each_invalid_payload(spark):
    malformed_json = [
        '{"a": 1}]',
        '{"sensor_id": "a",}',
        '{"sensor_id": "a", "b": {"c": 1}',
        '{"sensor_id": "a", "b": "}',
    ]
    cases = {text: "not_object" for text in BAD_PAYLOADS + malformed_json} | {
        None: "no_payload"
    }
    cases |= {
        payload("a", value, "junk"): "bad_value"
        for value in [*BAD_NUMBERS, "", "1\n", True, [1], {"raw": 1}]
    }
    cases |= {
        payload("a", 1, time): "bad_time"
        for time in [*BAD_TIMES, "", 5, "2024-03-09 01:00:00.1234567"]
    }
    assert (
        dict(
            bronze.quarantine(messages(spark, cases))
            .select("payload", "reason")
            .collect()
        )
        == cases
    )


def test_valid_payloads_are_cast_to_reading_schema(spark):
    dst_gap_time = datetime(2024, 3, 10, 2, 30, 0, 500_000)
    escaped_and_nested = ' {"sensor\\u005fid": " a\\n", "METRIC_VALUE": "junk", "in": {"metric_value": 3}}\n'
    cases = {
        "{}": (None, None, None, None),
        payload(17, "-1.5e2", "2024-03-10T02:30:00.5", None): (
            "17",
            None,
            -150.0,
            dst_gap_time,
        ),
        escaped_and_nested: (" a\n", None, None, None),
        '{"sensor_id": "first", "sensor_id": "last"}': ("last", None, None, None),
    }
    typed_df = bronze.to_typed_messages(messages(spark, cases))
    assert_rows_equal(typed_df.select(*schemas.READING.names), cases.values())


def test_field_profile_covers_all_objects_and_deduplicates_keys(spark):
    payloads = [
        '{"a": 1, "a": 2}',
        '{"b": {"x": 1, "x": 2}}',
        '{"a": 1e999, "c": null, "d": [], "e": "1"}',
        "{}",
        "[1]",
    ]
    profile_df = audits.profile_payload_fields(messages(spark, payloads)).select(
        "field_name", "json_type", "share"
    )
    json_types = {"b": "object", "c": "null", "d": "array", "e": "string"}
    assert_rows_equal(
        profile_df,
        [
            ("a", "number", 0.5),
            *((name, json_type, 0.25) for name, json_type in json_types.items()),
        ],
    )


def test_strict_mode_raises_on_invalid_value_even_if_column_is_unused(spark):
    assert (
        bronze.to_typed_messages(
            messages(spark, [payload("a", 1, None), "ping"]), strict=True
        ).count()
        == 1
    )
    with pytest.raises(PySparkException, match="bad_value in partition 0 at offset 1"):
        bronze.to_typed_messages(
            messages(spark, ["{}", payload("a", "ERR", None)]), strict=True
        ).count()


def test_repairs_only_unambiguous_errors(spark):
    cases = {
        "-1,5": -1.5,
        " 7 ": 7.0,
        "[2.5]": 2.5,
        "1,234": None,
        "[1,5]": None,
        "ERR": None,
    }
    payloads = [
        payload("a", 3, "clock not set"),
        *(payload("a", value, at(9)) for value in cases),
    ]
    repaired_df = repair.repair_readings(bronze.quarantine(messages(spark, payloads)))
    assert_rows_equal(
        repaired_df.select(
            "metric_value", "ingestion_timestamp", "value_repaired", "time_estimated"
        ),
        [
            (3.0, at(0), False, True),
            *((value, at(9), True, False) for value in cases.values() if value),
        ],
    )


def test_converts_known_units_and_returns_null_otherwise(spark):
    cases = {
        ("Temperature (°F)", 212.0): ("F", 100.0, "C"),
        ('PRESSURE(BAR, 2" line)', 1.5): ("BAR", 1500.0, "hPa"),
        ("Pressure (psi)", 9999.0): ("psi", None, "hPa"),
        ("Speed (rpm)", 9.0): ("rpm", None, None),
        ("Pressure ()", 9.0): (None, None, None),
    }
    converted_df = units.convert_to_standard_units(
        make_df(spark, [("a", *case) for case in cases], schemas.READING)
    )
    assert_rows_equal(
        converted_df.select("sent_unit", "standard_value", "standard_unit"),
        cases.values(),
    )


def test_clean_metric_name_strips_unit(spark):
    cases = {
        "Vibration (Hz) (axis X)": "VIBRATION",
        "Temperature (C) inlet": "TEMPERATURE INLET",
        "Pressure(hPa)": "PRESSURE(HPA)",
        "Vibration  (Hz)": "VIBRATION ",
        "é (a)\nb (c\rd)": "É\nB",
        None: None,
    }
    names_df = make_df(spark, [(None, name) for name in cases], schemas.READING)
    assert dict(names_df.select("metric_name", clean_metric_name()).collect()) == cases


def test_health_thresholds_are_exclusive(spark):
    cases = [
        (75.0, "HEALTHY"),
        (75.01, "WARNING"),
        (90.0, "WARNING"),
        (90.01, "CRITICAL"),
    ]
    cases += [(NAN, "CRITICAL"), (None, "HEALTHY")]
    values_df = make_df(
        spark, [(None, None, value) for value, _ in cases], schemas.READING
    )
    assert_rows_equal(values_df.select("metric_value", health_flag()), cases)


def test_time_functions_ignore_session_time_zone(spark):
    dst_gap_time = datetime(2024, 3, 10, 2, 30)
    pre_epoch_time = datetime(1969, 12, 31, 23, 59, 59, 999_999)
    times_df = make_df(
        spark,
        [(dst_gap_time,), (pre_epoch_time,)],
        schemas.build_schema(time=schemas.TIME),
    )
    assert_rows_equal(
        times_df.select(
            truncate_to_hour("time"),
            to_epoch_micros("time"),
            from_epoch_micros(to_epoch_micros("time")),
        ),
        [
            (datetime(2024, 3, 10, 2), 1_710_037_800_000_000, dst_gap_time),
            (datetime(1969, 12, 31, 23), -1, pre_epoch_time),
        ],
    )


def test_kafka_records_convert_to_messages_with_utc_timestamps(spark):
    records_df = spark.range(1).selectExpr(
        "3 AS partition",
        "7L AS offset",
        "timestamp_seconds(1710037800) AS timestamp",
        "X'61' key",
        "X'7B7D' value",
    )
    assert_rows_equal(
        kafka_records_to_messages(records_df),
        [(3, 7, datetime(2024, 3, 10, 2, 30), "a", "{}")],
    )


def test_read_csv_validates_rows_and_reports_line_numbers(spark, tmp_path):
    lines = ["header", '" a","2"" line, left","1e1",', "", ',"",,']
    lines += [" ", 'a"b,m,1,', "a,m,1,,", "a,m,NaN,junk", "a,m,1,junk"]
    (tmp_path / "file.csv").write_bytes("\r\n".join(lines).encode())
    folder = Folder.at(spark, tmp_path)
    reasons = {
        5: "bad_shape",
        6: "bad_shape",
        7: "bad_shape",
        8: "bad_value",
        9: "bad_time",
    }
    with read_csv(folder, list_files(spark, folder), schemas.READING) as result:
        assert_rows_equal(
            result.good.drop("file_name"),
            [(" a", '2" line, left', 10.0, None), (None, None, None, None)],
        )
        assert_rows_equal(
            result.bad,
            [
                ("file.csv", number, reason, lines[number - 1])
                for number, reason in reasons.items()
            ],
        )


@pytest.mark.parametrize("split_bytes", [13, 4000])
def test_large_csv_result_is_independent_of_split_size(
    spark, tmp_path, monkeypatch, split_bytes
):
    monkeypatch.setattr(csv_files, "SPLIT_BYTES", split_bytes)
    lines = [
        f"é,m,{'ERR' if number % 97 == 0 else number},{at(number)}"
        for number in range(1, 1001)
    ]
    (tmp_path / "large.csv").write_bytes("\r\n".join(lines).encode())
    folder = Folder.at(spark, tmp_path)
    assert (
        read_lines(folder, list_files(spark, folder))
        .select("split_start")
        .distinct()
        .count()
        > 5
    )
    with read_csv(folder, list_files(spark, folder), schemas.READING) as result:
        assert_rows_equal(
            result.bad.select("line_number"),
            [(number,) for number in range(97, 1001, 97)],
        )
        assert_rows_equal(
            result.good.select("metric_value"),
            [(float(n),) for n in range(2, 1001) if n % 97],
        )

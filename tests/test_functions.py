from datetime import date, timedelta

from pyspark.sql.functions import col, struct

from barwright.functions import clock, parsing
from barwright.functions.fingerprint import fingerprint
from barwright.functions.naming import storable_name
from barwright.sources.tables import create_small_table
from tests.tables import collect_tuples, utc


def evaluate(spark, sql_type, values, column_fn):
    """Apply ``column_fn`` to a column of ``values`` and return a mapping from each input to its result."""
    df = create_small_table(spark, [(value,) for value in values], f"x {sql_type}")
    return dict(collect_tuples(df.select("x", column_fn(col("x")).alias("y"))))


def test_calendar_functions_use_utc_before_and_after_epoch(spark):
    start_times = [
        utc("1969-12-26 21:59:59.999999"),
        utc("2024-03-08 22:00"),
        utc("2024-12-27 00:00:30.5"),
    ]
    timestamps = [
        start + timedelta(hours=hours) for start in start_times for hours in range(200)
    ]

    def build_calendar_fields(ts):
        minute = clock.epoch_minute(ts)
        parts = [
            clock.day_of_week(clock.day_number(ts)),
            clock.hour_of_day(minute),
            clock.is_trading_minute(minute),
        ]
        formatted = [clock.format_iso(ts), clock.format_with_offset(ts)]
        return struct(
            *parts, clock.utc_date(ts), *formatted, clock.bucket_start(ts, 15)
        )

    for ts, actual in evaluate(
        spark, "TIMESTAMP", timestamps, build_calendar_fields
    ).items():
        assert list(actual.values()) == [
            ts.weekday(),
            ts.hour,
            (ts + timedelta(hours=2)).weekday() < 5,
            ts.date(),
            f"{ts:%Y-%m-%dT%H:%M:%S}Z",
            ts.isoformat(" "),
            ts.replace(minute=ts.minute // 15 * 15, second=0, microsecond=0),
        ]


def test_subtract_years_handles_leap_day():
    assert clock.subtract_years(date(2024, 2, 29), 1) == date(2023, 2, 28)
    assert clock.subtract_years(date(2024, 2, 29), 4) == date(2020, 2, 29)
    assert clock.subtract_years(date(2025, 11, 22), 5) == date(2020, 11, 22)


def test_supported_timestamp_formats_parse_to_same_instant(spark):
    texts = [
        "2021-01-03 22:00:00",
        "2021-01-03 22:00:00Z",
        "2021-01-04 00:00:00+02:00",
        "2021-01-03 04:00:00.0-18:00",
        "2021-01-03T22:00:00",
        "2021-01-04T03:30:00.000000+05:30",
        "03.01.2021 22:00:00.000",
        "03.01.2021 22:00:00 Z",
        "04.01.2021 00:00:00 +02:00",
        "03/01/2021 22:00",
        "03/01/2021 22:00:00",
    ]
    parsed = evaluate(
        spark,
        "STRING",
        texts,
        lambda text: parsing.parse_time(text, parsing.detect_time_layout(text)),
    )
    assert parsed == dict.fromkeys(texts, utc("2021-01-03 22:00"))


def test_invalid_timestamps_parse_to_null(spark):
    # Synthetic, deliberately malformed timestamp strings.
    texts = [
        "junk",
        "2021",
        "22:00:00",
        "2021-01-03",
        "2021-1-3 22:00:00",
        "2021-02-29 00:00:00",
        "2021-13-01 00:00:00",
        "2021-01-03 24:00:00",
        "2021-01-03 22:00:00.1234567",
        "2021-01-03 22:00:00+0200",
        "2021-01-03 22:00:00+18:30",
        "2021-01-03 22:00:00\n",
        "03.01.2021 22:00:00+02:00",
        "01/13/2021 22:00",
        "２０２１-01-03 22:00:00",
    ]
    parsed = evaluate(
        spark,
        "STRING",
        texts,
        lambda text: parsing.parse_time(text, parsing.detect_time_layout(text)),
    )
    assert parsed == dict.fromkeys(texts)


def test_parse_number_accepts_only_decimal_numbers(spark):
    valid = {
        "1": 1.0,
        "-1.5": -1.5,
        "+.5": 0.5,
        "5.": 5.0,
        "1.0786E+02": 107.86,
        "1e-3": 0.001,
    }
    invalid = dict.fromkeys(
        [
            ".",
            "e5",
            "1e",
            "1d",
            "0x1p3",
            "Infinity",
            "nan",
            "1 000",
            "--1",
            "9" * 50_000 + "x",
        ]
    )
    assert evaluate(spark, "STRING", [*valid, *invalid], parsing.parse_number) == {
        **valid,
        **invalid,
    }


def test_parses_json_fields_without_type_coercion(spark):
    # Synthetic JSON documents, both valid and malformed.
    invalid_objects = [
        '{"n": 5',
        '{"n": 5} x',
        "{},{}",
        "{}]",
        "[{}]",
        "null",
        "5",
        "",
        "{'n': 5}",
    ]
    expected = {
        '{"n": 5, "s": "\\u00f6"}': [True, 5, "ö"],
        ' {"n": "5", "s": 5} ': [True, None, None],
        '{"n": 5.0, "s": {"s": "x"}, "S": "y"}': [True, None, None],
        '{"n": 9223372036854775808, "s": ""}': [True, None, ""],
        '{"n": -9223372036854775808, "s": null}': [True, -(2**63), None],
        '{"n": 1, "n": 2, "other": {"a": 1, "a": [2]}}': [True, 2, None],
        "{}": [True, None, None],
        **dict.fromkeys(invalid_objects, [False, None, None]),
    }

    def parse_fields(text):
        document = parsing.parse_json_object(text, ["n", "s"])
        field_columns = [
            parsing.get_json_field(document, "n", "BIGINT"),
            parsing.get_json_field(document, "s", "STRING"),
        ]
        return struct(document.isNotNull(), *field_columns)

    actual = evaluate(spark, "STRING", expected, parse_fields)
    assert {text: list(fields.values()) for text, fields in actual.items()} == expected


def test_storable_name_prevents_hidden_files_and_path_traversal(spark):
    expected = {
        "AAABBB_1m.csv": "AAABBB_1m.csv",
        "../x": "%2E.%2Fx",
        "_x": "%5Fx",
        "a:b*": "a%3Ab%2A",
    }
    assert evaluate(spark, "STRING", expected, storable_name) == expected


def test_fingerprint_detects_changes_and_ignores_row_order(spark):
    variants = {
        "original": [(1, 1.0, None), (2, 2.0, 3.0)],
        "reordered": [(2, 2.0, 3.0), (1, 1.0, None)],
        "null as zero": [(1, 1.0, 0.0), (2, 2.0, 3.0)],
        "null moved": [(1, None, 1.0), (2, 2.0, 3.0)],
        "swapped in a row": [(1, 1.0, None), (2, 3.0, 2.0)],
        "swapped between rows": [(1, 2.0, None), (2, 1.0, 3.0)],
        "row dropped": [(1, 1.0, None)],
    }
    rows = [
        (name, *row) for name, variant_rows in variants.items() for row in variant_rows
    ]
    df = create_small_table(spark, rows, "name STRING, key INT, a DOUBLE, b DOUBLE")
    fingerprints = dict(
        collect_tuples(df.groupBy("name").agg(fingerprint("key", "a", "b")))
    )
    assert fingerprints.pop("reordered") == fingerprints["original"]
    assert len(set(fingerprints.values())) == len(fingerprints)

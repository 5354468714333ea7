from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import col

from footing.functions import text, times
from footing.session import session_settings
from tests.records import b64, make_typed_df


@pytest.fixture
def check(spark):
    def assert_outputs(column_fn, cases: dict, input_type: str = "string") -> None:
        input_df = make_typed_df(spark, enumerate(cases), f"no int, given {input_type}")
        results = input_df.orderBy("no").select(column_fn(col("given"))).toArrow()
        assert dict(zip(cases, results[0].to_pylist(), strict=True)) == cases

    return assert_outputs


def test_utf8_text_decodes_only_valid_utf8(check):
    cases = {
        b"": "",
        "é".encode(): "é",
        b"\xc3": None,
        b"\xed\xa0\x80": None,
        None: None,
    }
    check(text.utf8_text, cases, "binary")


def test_base64_text_decodes_only_padded_standard_base64(check):
    invalid_inputs = [
        "a",
        "YQ",
        "!!!!",
        "YQ==YQ==",
        "Y Q=",
        "YQ=\n",
        "====",
        "-_-_",
        "/w==",
        None,
    ]
    check(
        text.base64_text,
        {"": "", "YQ==": "a", "YWI=": "ab", **dict.fromkeys(invalid_inputs)},
    )


def test_to_base64_does_not_wrap_lines(check):
    check(text.to_base64, {b"x" * 200: b64(b"x" * 200)}, "binary")


def test_birth_year_is_extracted_without_validation(check):
    cases = {
        "2001-01-03": "2001",
        "1963": "1963",
        "": "",
        "-5": "",
        "3/1/01": "3/1/01",
        None: None,
    }
    check(text.birth_year, cases)


def test_year_number_requires_four_ascii_digits(check):
    check(
        text.year_number,
        {"0950": 950, **dict.fromkeys(["950", "+950", "1950\n", "١٩٥٠"])},
    )


def test_email_normalization_only_trims_spaces_and_lowercases_ascii(check):
    check(text.folded_email, {" Ab@C.test ": "ab@c.test", "\tÉ@c.test": "\tÉ@c.test"})


def test_iso_instant_requires_valid_date_time_and_zone(check):
    expected = datetime(2024, 3, 5, 10, 15, 30, 250_000, UTC)
    valid_inputs = ["2024-03-05T10:15:30.25Z", "2024-03-05T12:15:30.250000+02:00"]
    invalid_inputs = [
        "2024-03-05",
        "2024-03-05T10:15:30",
        "2024-03-05T10:15Z",
        "2024-03-05T10:15:60Z",
        "2024-03-05T10:15:30.1234567Z",
        "2023-02-29T10:15:30Z",
        " 2024-03-05T10:15:30Z",
    ]
    check(
        times.iso_instant,
        dict.fromkeys(valid_inputs, expected) | dict.fromkeys(invalid_inputs),
    )


def test_utc_date_and_week_start_ignore_session_time_zone(spark, check):
    sunday_night = datetime(2024, 3, 10, 23, 59, tzinfo=UTC)
    before_epoch = datetime(1969, 12, 31, 23, 59, tzinfo=UTC)
    with session_settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        expected_dates = {
            sunday_night: date(2024, 3, 10),
            before_epoch: date(1969, 12, 31),
        }
        check(times.utc_date, expected_dates, "timestamp")
        expected_mondays = {
            sunday_night: date(2024, 3, 4),
            before_epoch: date(1969, 12, 29),
        }
        check(times.utc_monday, expected_mondays, "timestamp")

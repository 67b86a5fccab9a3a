"""Tests for the time, MAC address and name functions. All malformed inputs are synthetic."""

import pytest
from pyspark.sql import functions as F

from storetide.functions import addresses, names, times
from tests.odd_rows import EDGE_CASE_STORES
from tests.tables import day, moment


@pytest.fixture
def apply(frame):
    """Return a helper that evaluates an expression over a column named ``value``."""

    def evaluate(expression, values, data_type="string"):
        result_df = frame(f"value {data_type}", [(value,) for value in values]).select(
            expression
        )
        return [row[0] for row in result_df.collect()]

    return evaluate


def test_parse_timestamp_accepts_space_padding_and_dst_gap(apply):
    parsed = apply(times.parse_timestamp("value"), ["  2024-03-10 02:30:00 "])
    assert parsed == [moment("2024-03-10 02:30")]


def test_parse_timestamp_returns_null_for_malformed_input(apply):
    invalid_timestamps = [
        *(
            None,
            "",
            "garbage",
            "2024-03-10",
            "2024-13-40 00:00:00",
            "2023-02-29 10:00:00",
        ),
        *("\t2024-03-10 10:00:00", "2024-03-10 10:00:00\n", "2024-03-10T10:00:00"),
        *("2024-03-10 24:00:00", "2024-03-10 10:00:00.1", "2024-3-10 10:00:00"),
    ]
    assert set(apply(times.parse_timestamp("value"), invalid_timestamps)) == {None}


def test_parse_date_returns_null_for_space_padded_or_invalid_input(apply):
    dates = ["2024-02-29", " 2024-02-29", "2024-2-29", "2023-02-29"]
    assert apply(times.parse_date("value"), dates) == [
        day("2024-02-29"),
        None,
        None,
        None,
    ]


def test_time_buckets_ignore_session_timezone(apply):
    dst_gap_times = [moment("2024-03-10 02:47:09")]
    assert apply(times.hour_start("value"), dst_gap_times, "timestamp_ntz") == [
        moment("2024-03-10 02")
    ]
    assert apply(times.ten_minute_slot("value"), dst_gap_times, "timestamp_ntz") == [
        "02:40"
    ]
    round_trip = times.from_epoch_seconds(times.epoch_seconds("value"))
    assert apply(round_trip, dst_gap_times, "timestamp_ntz") == dst_gap_times


def test_minutes_between_truncates_elapsed_time_toward_zero(apply):
    start = F.lit("2024-03-10 01:00:59").cast("timestamp_ntz")
    ends = [
        moment(f"2024-03-10 {end}")
        for end in ("01:01:01", "01:01:59", "00:59:00", "04:00:59")
    ]
    assert apply(times.minutes_between(start, "value"), ends, "timestamp_ntz") == [
        0,
        1,
        -1,
        180,
    ]


def test_weeks_start_on_sunday_or_monday(apply):
    _, sunday, monday = days = [day("2024-03-09"), day("2024-03-10"), day("2024-03-11")]
    assert apply(times.week_start_sunday("value"), days, "date") == [
        day("2024-03-03"),
        sunday,
        sunday,
    ]
    assert apply(times.week_start_monday("value"), [sunday, monday], "date") == [
        day("2024-03-04"),
        monday,
    ]


def test_normalize_mac_ignores_case_separators_and_padding(apply):
    mac_variants = ["AA:0B:CC:DD:EE:FF", "aa-0b-cc-dd-ee-ff", " aa0bCCddeeff "]
    assert set(apply(addresses.normalize_mac("value"), mac_variants)) == {
        "AA0BCCDDEEFF"
    }


def test_normalize_mac_requires_twelve_ascii_hex_digits(apply):
    invalid_macs = [
        None,
        "",
        "AA:BB",
        "AA0BCCDDEEFG",
        "AA0BCCDDEEFF\n",
        "AA0BCCDDEEﬀ",
        "ＡA0BCCDDEEFF",
    ]
    assert set(apply(addresses.normalize_mac("value"), invalid_macs)) == {None}


def test_pseudonymize_mac_requires_secret():
    with pytest.raises(ValueError, match="secret"):
        addresses.pseudonymize_mac("")


def test_path_segments_are_safe_and_unique(apply):
    raw_names = [None, "plain_name-1", *EDGE_CASE_STORES]
    segments = apply(names.to_path_segment(F.col("value")), raw_names)
    assert segments[1] == "plain_name-1"
    assert len(set(segments)) == len(raw_names)
    assert all(
        "/" not in name and name[0] not in "._" and len(name) <= 80 for name in segments
    )


def test_escaped_names_round_trip(apply):
    escaped = apply(names.escape_name(F.col("value")), EDGE_CASE_STORES)
    segments = [segment for name in escaped for segment in name.split("/")]
    assert all(segment[0] not in "._" and len(segment) < 255 for segment in segments)
    assert apply(names.unescape_name(F.col("value")), escaped) == EDGE_CASE_STORES

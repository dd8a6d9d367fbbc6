import hashlib
from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Decimal
from math import isnan

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import struct, unix_seconds

from tests.builders import table
from tripmart.functions import amounts, keys, times
from tripmart.functions.casts import lenient_cast
from tripmart.periods import Period

NAN, INFINITY = float("nan"), float("inf")
DST_GAP_TIMESTAMP = datetime(2019, 3, 10, 2, 30, 10)

few_examples = settings(max_examples=15, deadline=None, derandomize=True, database=None)
decimal_amounts = st.lists(
    st.decimals(-10_000, 10_000, places=4), min_size=1, max_size=60
)


def evaluate(spark, expression, schema, *rows):
    return [
        value for (value,) in table(spark, schema, *rows).select(expression).collect()
    ]


def assert_maps(spark, expression, schema, cases):
    rows = [case if isinstance(case, tuple) else (case,) for case in cases]
    assert evaluate(spark, expression, schema, *rows) == list(cases.values())


def test_minutes_between_counts_minute_boundaries_and_ignores_dst(spark):
    cases = {
        (datetime(2019, 1, 1, 10, 0, 59), datetime(2019, 1, 1, 10, 1, 1)): 1,
        (datetime(2019, 3, 10, 1, 59, 30), DST_GAP_TIMESTAMP): 31,
        (datetime(2019, 1, 2), datetime(2019, 1, 1, 23, 59, 59)): -1,
        (datetime(2019, 1, 1), datetime(9019, 1, 1)): 3_681_643_680,
        (datetime(2019, 1, 1), None): None,
    }
    assert_maps(
        spark,
        times.minutes_between("a", "b"),
        "a timestamp_ntz, b timestamp_ntz",
        cases,
    )


def test_day_band_spans_6am_to_10pm_and_week_starts_on_sunday(spark):
    bands = {(5, 59): "night", (6, 0): "day", (21, 59): "day", (22, 0): "night"}
    cases = {
        datetime(2019, 1, 6, *hour_minute): (0, band)
        for hour_minute, band in bands.items()
    }
    expression = struct(times.day_of_week("t"), times.day_band("t"))
    assert_maps(spark, expression, "t timestamp_ntz", cases)


def test_load_timestamps_parse_as_utc_with_strict_format(spark):
    epoch_seconds = datetime(2025, 3, 9, 2, 30, tzinfo=UTC).timestamp()
    invalid_values = [
        "2025-03-09",
        "2025-03-09T02:30:00",
        "2025-02-30 00:00:00",
        "2025-03-09 24:00:00",
        "",
        None,
    ]
    invalid_values += [
        " 2025-9-01 10:00:05",
        "2025-09-01 10:00:5.",
        "2025-09-01 10:00:5Z",
    ]
    cases = {"2025-03-09 02:30:00": epoch_seconds, **dict.fromkeys(invalid_values)}
    assert_maps(
        spark, times.parse_timestamp_ntz("t"), "t string", dict.fromkeys(invalid_values)
    )
    assert_maps(spark, unix_seconds(times.parse_utc("t")), "t string", cases)


@few_examples
@given(st.lists(st.datetimes(datetime(1900, 1, 1), datetime(2200, 1, 1)), max_size=40))
def test_epoch_micros_round_trip(spark, timestamps):
    timestamps = [DST_GAP_TIMESTAMP, *timestamps]
    df = table(spark, "t timestamp_ntz", *zip(timestamps))
    restored_df = df.select(times.epoch_micros("t").alias("m")).select(
        times.from_epoch_micros("m")
    )
    assert [timestamp for (timestamp,) in restored_df.collect()] == timestamps


def test_period_end_is_exclusive_unless_end_included(spark):
    december = Period.of_month(2019, 12)
    closed_period = Period(december.start, december.end, end_included=True)
    cases = {
        datetime(2019, 11, 30, 23, 59, 59, 999999): (False, False),
        datetime(2019, 12, 1): (True, True),
        datetime(2019, 12, 31, 23, 59, 59, 999999): (True, True),
        datetime(2020, 1, 1): (False, True),
    }
    expression = struct(december.contains("t"), closed_period.contains("t"))
    assert_maps(spark, expression, "t timestamp_ntz", cases)


@few_examples
@given(decimal_amounts)
def test_decimal_sum_matches_decimal_arithmetic(spark, values):
    (total,) = evaluate(
        spark, amounts.decimal_sum("x"), "x double", *zip(map(float, values))
    )
    assert Decimal(f"{total:.8f}") == sum(values)


def test_decimal_sum_is_exact_in_any_order_and_returns_nan_on_overflow(spark):
    def sum_values(*values):
        return evaluate(spark, amounts.decimal_sum("x"), "x double", *zip(values))[0]

    assert sum_values(0.1, 0.2, None) == 0.3
    assert sum_values(0.1, 0.2, -0.3) == 0
    assert (
        sum_values(1e15, 0.01, -1e15)
        == sum_values(1e15, -1e15, 0.01)
        == sum_values(9e19, 0.01, -9e19)
        == 0.01
    )
    assert (
        isnan(sum_values(1e307, 5.0))
        and isnan(sum_values(9e19, 9e19))
        and isnan(sum_values(1e20, -1e20))
    )
    assert sum_values(None) is None


@few_examples
@given(decimal_amounts)
def test_to_cents_rounds_half_away_from_zero(spark, values):
    values = [Decimal("1.005"), Decimal("-2.675"), *values]
    cases = {float(value): (value * 100).quantize(1, ROUND_HALF_UP) for value in values}
    assert_maps(spark, amounts.to_cents("x"), "x double", cases)


def test_rounded_ratio_rounds_decimal_quotient(spark):
    cases = {
        (1.005, 100.0): 1.01,
        (-1.005, 100.0): -1.01,
        (1.0, 0.0): None,
        (1e19, 4e19): 25.0,
    }
    cases |= {
        (1.005e16, 1e18): 1.01,
        (1004999999999999.0, 1e17): 1.0,
        (2.0, -3.0): -66.67,
    }
    assert_maps(
        spark, amounts.rounded_ratio("a", "b", 100), "a double, b double", cases
    )


@pytest.mark.parametrize(
    "source, target, cases",
    [
        ("double", "int", {2.0: 2, 2.5: None, 3e9: None, NAN: None, INFINITY: None}),
        ("double", "bigint", {-(2.0**63): -(2**63), 2.0**63: None}),
        ("bigint", "int", {7: 7, 2**40: None}),
        (
            "string",
            "bigint",
            {"242.0": 242, " 243": 243, "2.5": None, "x": None, "1e30": None},
        ),
        ("string", "bigint", {"9007199254740993": 9007199254740993}),
        ("double", "double", {NAN: None, INFINITY: INFINITY}),
        ("date", "timestamp_ntz", {date(2019, 3, 10): datetime(2019, 3, 10)}),
        ("int", "timestamp_ntz", {5: None}),
        (
            "timestamp",
            "timestamp_ntz",
            {DST_GAP_TIMESTAMP.replace(tzinfo=UTC): DST_GAP_TIMESTAMP},
        ),
        (
            "timestamp_ntz",
            "timestamp_ntz",
            {DST_GAP_TIMESTAMP.replace(microsecond=999999): DST_GAP_TIMESTAMP},
        ),
        (
            "string",
            "timestamp_ntz",
            {"2019-03-10T02:30:10.99": DST_GAP_TIMESTAMP, "2019-03-10": None},
        ),
    ],
)
def test_lenient_cast(spark, source, target, cases):
    assert_maps(spark, lenient_cast("x", source, target), f"x {source}", cases)


def test_surrogate_key_hashes_canonical_string(spark):
    canonical_strings = {
        (
            1,
            DST_GAP_TIMESTAMP.replace(microsecond=5),
            1e7,
        ): "1-2019-03-10 02:30:10-10000000.000000",
        (None, None, 0.0000005): "--0.000001",
        (None, None, -0.0000004): "--0.000000",
        (None, None, 1e35): f"--1{'0' * 35}.000000",
        (None, None, None): "--",
    }
    cases = {
        row: hashlib.md5(text.encode()).hexdigest()
        for row, text in canonical_strings.items()
    }
    key = keys.surrogate_key({"n": "int", "t": "timestamp_ntz", "x": "double"})
    assert_maps(spark, key, "n int, t timestamp_ntz, x double", cases)


def test_fingerprint_distinguishes_null_positions_and_adjacent_doubles(spark):
    rows = [
        (1.0, None),
        (None, 1.0),
        (None, None),
        (1.0, 1.0),
        (1.0, 1.0000000000000002),
    ]
    fingerprints = evaluate(
        spark, keys.fingerprint(["a", "b"]), "a double, b double", *rows
    )
    assert len(set(fingerprints)) == len(rows)
    assert {len(fingerprint) for fingerprint in fingerprints} == {32}

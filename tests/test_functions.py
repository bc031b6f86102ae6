from __future__ import annotations

import random
from datetime import datetime
from decimal import Decimal
from fractions import Fraction
from zoneinfo import ZoneInfo

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from pyspark.sql.types import DataType

from tests.support.awkward import MAX_PRICE, SYMBOLS
from tests.support.compare import collect_rows
from tests.support.data import frame
from tests.support.sessions import session_with
from tickloom.functions import arrays, clock, decimals, parsing, text
from tickloom.functions.decimals import PRICE_TYPE

hypothesis_settings = settings(database=None, deadline=None, derandomize=True)


@pytest.fixture(scope="module", params=["true", "false"], ids=["ansi", "legacy"])
def session(request, spark):
    return session_with(spark, {"spark.sql.ansi.enabled": request.param})


def evaluate(spark, function, types, arguments):
    columns = {f"argument_{index}": data_type for index, data_type in enumerate(types)}
    result = frame(spark, columns, arguments).select(function(*map(col, columns)))
    return [value for (value,) in collect_rows(result)]


def test_floor_time_truncates_dst_gap_and_pre_epoch_timestamps(session):
    times = [
        (datetime(2024, 3, 10, 2, 30, 5, 999999),),
        (datetime(1969, 12, 31, 23, 59, 59, 5),),
    ]
    assert evaluate(session, clock.floor_time, ["timestamp_ntz"], times) == [
        datetime(2024, 3, 10, 2, 30, 5),
        datetime(1969, 12, 31, 23, 59, 59),
    ]


@pytest.mark.parametrize(
    "zone", [clock.COLLECTOR_ZONE, ZoneInfo("Europe/Berlin")], ids=str
)
def test_epoch_conversion_uses_given_time_zone(spark, zone):
    times = [datetime(2024, 3, 10, 2, 30, 5), datetime(2024, 7, 1)]
    epochs = [int(time.replace(tzinfo=zone).timestamp()) for time in times]
    df = frame(spark, {"time": "timestamp_ntz", "epoch": "bigint"}, zip(times, epochs))
    converted = df.select(
        clock.from_epoch_seconds("epoch", zone), clock.epoch_seconds("time", zone)
    )
    assert collect_rows(converted) == collect_rows(df)


def test_mean_price_avoids_double_rounding(session):
    under_half = (Decimal("0.0005"), 100_001)
    exactly_half = (Decimal("-0.0005"), 100_000)
    means = evaluate(
        session, decimals.mean_price, [PRICE_TYPE, "bigint"], [under_half, exactly_half]
    )
    assert means == [0, Decimal("-0.00000001")]


def test_mean_market_value_is_exact_for_large_groups(session):
    count = 3_000_000_000
    total = Decimal("2999999999999999999969.99999999")
    (value,) = evaluate(
        session,
        lambda total, count: decimals.mean_market_value(total, count, 19_000_000),
        ["decimal(30,8)", "bigint"],
        [(total, count)],
    )
    assert Fraction(value) == round(Fraction(total) * 19_000_000 / count, 12)


def test_percent_rounds_once_and_is_null_on_zero_base_or_overflow(session):
    cases = {
        ("2000000.00000001", "2000001.00000001"): Decimal("0.0000"),
        ("2000000", "2000001"): Decimal("0.0001"),
        ("2000000", "1999999"): Decimal("-0.0001"),
        ("0", "5"): None,
        ("0.01", "200"): None,
    }
    prices = [tuple(map(Decimal, pair)) for pair in cases]
    assert evaluate(
        session, decimals.rounded_percent, [PRICE_TYPE] * 2, prices
    ) == list(cases.values())


def test_ratios_compare_exactly(session):
    step = Decimal("0.00000001")
    pairs = [
        (MAX_PRICE - 2 * step, MAX_PRICE - step),
        (MAX_PRICE - step, MAX_PRICE),
        (Decimal("0.1"), Decimal("0.3")),
        (Decimal("111111111111.11111111"), Decimal("333333333333.33333333")),
    ]
    lower, higher, one_third, scaled_one_third = evaluate(
        session, decimals.exact_ratio, [PRICE_TYPE] * 2, pairs
    )
    assert one_third == scaled_one_third < lower < higher


def test_parse_amount_accepts_only_in_range_decimal_strings(session):
    cases = {
        **{
            "+5.": 5,
            ".5": 1,
            "-1e3": -1000,
            " -2.5 ": -3,
            "0e99": 0,
            "1e-999999999": 0,
        },
        **{"0." + "4" * 60: 0, "0" * 60 + "7": 7, "-9223372036854775808.4": -(2**63)},
        **dict.fromkeys(
            ["9223372036854775807.5", "1e999999999", "5\n", "5f", "NaN", "", None]
        ),
    }
    parsed = evaluate(
        session, parsing.parse_amount, ["string"], [(case,) for case in cases]
    )
    assert parsed == list(cases.values())


def test_format_value_avoids_scientific_notation(session):
    def format_values(ddl_type, values):
        data_type = DataType.fromDDL(ddl_type)
        return evaluate(
            session, lambda v: text.format_value(v, data_type), [ddl_type], zip(values)
        )

    assert format_values(PRICE_TYPE, [Decimal(0), Decimal("-1e-8")]) == [
        "0.00000000",
        "-0.00000001",
    ]
    doubles = [0.0, -1.25e-7, 3e9, 12.5]
    assert format_values("double", doubles) == [
        "0.0",
        "-0.000000125",
        "3000000000.0",
        "12.5",
    ]
    extremes = [
        1.7976931348623157e308,
        -2.2250738585072014e-308,
        1e-21,
        12345678.9,
        1e7,
        1e-4,
    ]
    for value, formatted in zip(
        extremes, format_values("double", extremes), strict=True
    ):
        assert set(formatted) <= set("-.0123456789") and float(formatted) == value


def test_field_escaping_round_trips(spark):
    rng = random.Random(0)
    tokens = [
        "\\",
        "\\",
        "\t",
        "\n",
        "\r",
        "t",
        "n",
        "m",
        "/",
        "NULL",
        "\N{BYTE ORDER MARK}",
    ]
    texts = [
        *SYMBOLS,
        *("".join(rng.choices(tokens, k=rng.randrange(5))) for _ in range(2000)),
    ]
    escaped = evaluate(spark, text.escape_field, ["string"], zip(texts))
    assert not any(field == "NULL" or set(field) & set("\t\n\r") for field in escaped)
    assert evaluate(spark, text.unescape_field, ["string"], zip(escaped)) == texts


def test_unscaled_prices_round_trip_beyond_64_bits():
    for prices in (
        [Decimal("-1.5"), Decimal("0.00000001")],
        [MAX_PRICE, Decimal(2)],
        [],
    ):
        unscaled = arrays.to_unscaled_prices(pa.array(prices, arrays.ARROW_PRICE))
        assert arrays.prices_from_units(unscaled).to_pylist() == prices


@hypothesis_settings
@given(st.lists(st.integers(0, 20), max_size=70), st.integers(0, 21))
def test_first_at_least_matches_linear_scan(values, target):
    starts = np.arange(len(values) + 1)
    actual = arrays.first_at_least(
        np.array(values), starts, np.full(len(starts), target)
    )
    padded = [*values, target]
    expected = [
        next(i for i in starts[start:] if padded[i] >= target) for start in starts
    ]
    assert list(actual) == expected


@hypothesis_settings
@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19)), max_size=30))
def test_component_labels_are_minimum_reachable_node_ids(edges):
    expected = list(range(20))
    for left, right in edges * 20:
        expected[left] = expected[right] = min(expected[left], expected[right])
    left, right = np.array(edges, dtype=int).reshape(-1, 2).T
    assert list(arrays.component_labels(20, left, right)) == expected

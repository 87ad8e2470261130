"""Test column functions against hand-computed and Python results. Edge-case text is synthetic."""

from __future__ import annotations

import csv
import io
import math
import random
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import given
from hypothesis import strategies as st

from kerbside.functions import dates, measures, numbers, text
from kerbside.functions.lookups import map_values
from kerbside.rules import FIXED, PERCENTAGE, PromoRule
from kerbside.schemas import DECIMAL_TYPE
from tests.datasets import exact, create_df


def evaluate(spark, expression, rows, **columns):
    rows = [row if isinstance(row, tuple) else (row,) for row in rows]
    return create_df(spark, rows, **columns).select(expression).toArrow()[0].to_pylist()


def round_half_away(value: Fraction, precision: int, scale: int) -> Decimal | None:
    unscaled = math.floor(abs(value) * 10**scale + Fraction(1, 2))
    return (
        Decimal(unscaled if value > 0 else -unscaled).scaleb(-scale)
        if unscaled < 10**precision
        else None
    )


@pytest.mark.parametrize("scale", [2, 4])
def test_rounded_quotient_avoids_double_rounding(spark, scale):
    rng = random.Random(scale)
    unscaled_pairs = [(0, 5), (10**18 - 1, 1), (10**18 - 1, 1 - 10**18)]
    while len(unscaled_pairs) < 6000:
        denominator = rng.choice([-1, 1]) * rng.randrange(1, 10 ** rng.randint(1, 18))
        if rng.random() < 0.5:
            denominator *= 2 * 10**scale
        unscaled_quotient = rng.choice(
            [rng.randrange(10 ** rng.randint(0, 10)), 10**10 - 1]
        )
        tie = (
            rng.choice([-1, 1])
            * denominator
            * (2 * unscaled_quotient + 1)
            // (2 * 10**scale)
        )
        if max(abs(tie) + 1, abs(denominator)) < 10**18:
            unscaled_pairs += [(tie + offset, denominator) for offset in (-1, 0, 1)]
    rows = [(Decimal(n).scaleb(-6), Decimal(d).scaleb(-6)) for n, d in unscaled_pairs]
    expected = [round_half_away(Fraction(n, d), 10, scale) for n, d in unscaled_pairs]

    def evaluate_function(function):
        return evaluate(
            spark, function("n", "d", 10, scale), rows, n=DECIMAL_TYPE, d=DECIMAL_TYPE
        )

    assert evaluate_function(numbers.rounded_quotient) == expected
    assert evaluate_function(numbers.quotient_overflows) == [
        value is None for value in expected
    ]


def test_speed_is_null_for_zero_duration_or_null_input(spark):
    rows = [(10, 0), (10, None), (None, 20), (10, -20)]
    decimal_rows = [tuple(map(exact, row)) for row in rows]
    expected = [None, None, None, -30]
    assert (
        evaluate(spark, measures.speed_kmh("k", "m"), rows, k="double", m="double")
        == expected
    )
    fact_speed = measures.fact_speed_kmh("k", "m")
    assert (
        evaluate(spark, fact_speed, decimal_rows, k=DECIMAL_TYPE, m=DECIMAL_TYPE)
        == expected
    )


def test_only_fact_long_ride_returns_false_for_null_distance(spark):
    distances = [40.0, 40.1, None]
    assert evaluate(spark, measures.long_ride("k"), distances, k="double") == [
        False,
        True,
        None,
    ]
    fact_flags = evaluate(spark, measures.fact_long_ride("k"), distances, k="double")
    assert fact_flags == [False, True, False]


def test_discount_amount_treats_fare_as_already_discounted(spark):
    cases = {
        ("18", "DISCOUNT10"): "2.00",
        ("100", "DISCOUNT10"): "11.11",
        ("10.02", "SAVE20"): "2.51",
        ("-10.02", "SAVE20"): "-2.51",
        (None, "SAVE20"): None,
        (None, "WELCOME5"): "5",
        ("40", "save20"): "0",
        ("40", None): "0",
        ("400000000", "SAVE20"): None,
    }
    rows = [(exact(fare), code) for fare, code in cases]
    actual = evaluate(
        spark, measures.fact_discount_amount("f", "c"), rows, f=DECIMAL_TYPE, c="string"
    )
    assert actual == [exact(amount) for amount in cases.values()]


def test_discount_amount_accepts_custom_promo_rules(spark):
    rules = {
        "SPRING": PromoRule(PERCENTAGE, Decimal("0.15")),
        "TWO": PromoRule(FIXED, discount_fixed_amount=Decimal(2)),
    }
    rows = [(17.0, "SPRING"), (17.0, "TWO"), (17.0, "SAVE20")]
    discount = measures.discount_amount("f", "c", rules)
    assert evaluate(spark, discount, rows, f="double", c="string") == [3, 2, 0]


@pytest.mark.parametrize(
    "terms", [("HALF",), (PERCENTAGE, Decimal(1)), (PERCENTAGE, Decimal(-1))]
)
def test_invalid_promo_rule_raises_value_error(terms):
    with pytest.raises(ValueError):
        PromoRule(*terms)


def test_parse_month_day_year_accepts_only_valid_dates(large_scale):
    cases = {
        "1/5/2024": date(2024, 1, 5),
        "11/03/2024": date(2024, 11, 3),
        "2/29/2024": date(2024, 2, 29),
        "10/10/1582": date(1582, 10, 10),
        **dict.fromkeys(
            ["2/29/2023", "13/1/2024", "1/1/0000", "1/5/24", "2024-11-05", "", None]
        ),
        **dict.fromkeys(["1/5/2024\n", " 1/5/2024", "1/5/2024/1"]),
    }
    parsed = evaluate(large_scale, dates.parse_month_day_year("t"), cases, t="string")
    assert parsed == list(cases.values())


def test_hour_start_ignores_session_time_zone_dst_gap(large_scale):
    timestamps = [datetime(2025, 3, 9, 2, 30, 15, 5)]
    hour_starts = evaluate(
        large_scale, dates.hour_start("t"), timestamps, t="timestamp_ntz"
    )
    assert hour_starts == [datetime(2025, 3, 9, 2)]


def test_numbers_are_parsed_strictly(spark):
    integers = {"7": 7, "+7": 7, "-9223372036854775808": -(2**63)}
    integers.update(
        dict.fromkeys(["9223372036854775808", "7.0", "1e3", "7\n", "7L", ""])
    )
    actual = evaluate(spark, numbers.parse_integer("t"), integers, t="string")
    assert actual == list(integers.values())

    decimals = {"7.": 7, ".5": 0.5, "-1.5E+2": -150}
    decimals.update(
        dict.fromkeys(["NaN", "Infinity", "1e400", "12d", "0x1p3", "1,5", ".", "e3"])
    )
    actual = evaluate(spark, numbers.parse_number("t"), decimals, t="string")
    assert actual == list(decimals.values())


def test_floor_to_multiple_rounds_negative_values_down(spark):
    values = map(exact, ["-0.000001", "-5", "4.999999", "5", None])
    actual = evaluate(spark, numbers.floor_to_multiple("v", 5), values, v=DECIMAL_TYPE)
    assert actual == [-5, -5, 0, 5, None]


@given(
    st.lists(
        st.lists(st.text('a ,"\\\t'), min_size=1, max_size=6), min_size=30, max_size=60
    )
)
def test_split_csv_line_round_trips_csv_writer_output(spark, records):
    lines = []
    for index, fields in enumerate(records):
        buffer = io.StringIO()
        quoting = csv.QUOTE_ALL if index % 2 else csv.QUOTE_MINIMAL
        csv.writer(buffer, quoting=quoting, lineterminator="").writerow(fields)
        lines.append(buffer.getvalue())
    assert evaluate(spark, text.split_csv_line("line"), lines, line="string") == records


def test_split_csv_line_handles_very_long_quoted_field(spark):
    field = 'a, "b" ' * 200_000
    line = '1,"' + field.replace('"', '""') + '",2'
    assert evaluate(spark, text.split_csv_line("line"), [line], line="string") == [
        ["1", field, "2"]
    ]


def test_snake_case_matches_in_spark_and_python(spark):
    cases = {
        "Ride_ID": "ride_id",
        "depotFee (USD)": "depot_fee_usd",
        "aBcD": "a_bc_d",
        " %": "x",
    }
    assert evaluate(spark, text.snake_case("h"), cases, h="string") == list(
        cases.values()
    )
    assert list(map(text.snake_case_name, cases)) == list(cases.values())


def test_map_values_returns_default_for_empty_mapping(spark):
    assert (
        evaluate(spark, map_values("k", {}, "other"), ["a", None], k="string")
        == ["other"] * 2
    )

import random
import re
from contextlib import suppress
from datetime import date
from decimal import ROUND_HALF_UP, Context, Decimal

from pyspark.sql import functions as F

from cartloom.functions import dates, file_names, json_values, money
from cartloom.sources.literals import create_literal_df


def apply(spark, function, texts):
    df = create_literal_df(spark, "text string", [[text] for text in texts])
    return dict(df.select("text", function(F.col("text"))).collect())


def convert(spark, function, texts):
    df = create_literal_df(spark, "text string", [[text] for text in texts])
    parsed_df = json_values.with_parsed_json(
        df, "value", json_values.parse_json_value(F.col("text"))
    )
    return dict(parsed_df.select("text", function(F.col("value"), "$")).collect())


def test_money_matches_decimal_arithmetic(spark):
    rng = random.Random(3)
    decimal_ctx = Context(prec=60)
    prices = [
        1.005,
        -1.005,
        2.675,
        0.1 + 0.2,
        1.0049999999999997,
        0.004999,
        99999999.995,
        0.0,
    ]
    cases = [(price, 1, 1) for price in prices] + [(0.015, 10**12 + 1, 3), (0.01, 1, 2)]
    # Boundary cases on both sides of the limits for exact representation in integer millionths.
    cases += [
        (999999999.999999, 3, 1),
        (1000000000.005, 1, 1),
        (1e-6, 5000, 1),
        (1e-7, 50000, 1),
    ]
    cases += [(5000.125, 2 * 10**9 + 1, 1)]
    cases += [
        (rng.randrange(-5000, 5000) / 1000, rng.randrange(-3, 9), rng.randrange(1, 9))
        for _ in range(500)
    ]
    df = create_literal_df(spark, "unit_price double, quantity bigint, n bigint", cases)
    share = money.round_to_cents(money.line_amount(), per=F.col("n"))
    for price, quantity, n, actual_share, actual_amount in df.select(
        "*", share, money.to_dollars(money.line_amount())
    ).collect():
        amount = decimal_ctx.multiply(Decimal(repr(price)), quantity)
        assert actual_share == float(
            decimal_ctx.divide(amount, n).quantize(Decimal("0.01"), ROUND_HALF_UP)
        )
        assert actual_amount == float(amount)


def test_money_division_by_zero_returns_null(spark):
    share = money.round_to_cents(money.to_amount(F.lit(5.0)), per=F.lit(0))
    assert spark.range(1).select(share).first()[0] is None


def test_format_currency(spark):
    expected = {
        "1234.5": "$1,234.50",
        "-7": "$-7.00",
        "0.125": "$0.13",
        "-0.001": "$0.00",
    }
    expected[None] = None
    assert (
        apply(
            spark,
            lambda t: money.format_currency(money.to_amount(t.cast("double"))),
            expected,
        )
        == expected
    )


def test_written_day_parses_date_without_timezone_conversion(spark):
    expected = {
        "2026-03-02": date(2026, 3, 2),
        "2026-03-02T00:00:00.000Z": date(2026, 3, 2),
        "2024-02-29T23:30:00-05:00": date(2024, 2, 29),
        **dict.fromkeys(
            ["2026-02-29", "2026-3-2", " 2026-03-02", "2026", "0000-01-01", "", None]
        ),
    }
    assert apply(spark, dates.written_day, expected) == expected


def test_written_day_matches_strict_parsing_on_fuzzed_input(spark):
    def parse_strict(text):
        with suppress(ValueError):
            if re.match(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
                return date.fromisoformat(text[:10])
        return None

    rng, texts = random.Random(6), set()
    for _ in range(20_000):
        characters = list("2024-02-19T00:00Z")
        for _ in range(rng.randrange(4)):
            characters[rng.randrange(11)] = rng.choice(["", "00", *"0139-+ T\t٣"])
        texts.add("".join(characters))
    assert apply(spark, dates.written_day, texts) == {
        text: parse_strict(text) for text in texts
    }


def test_pull_day_parses_date_after_first_underscore(spark):
    expected = {
        "carts_20260302_010203_000001.json": date(2026, 3, 2),
        "_202603021": date(2026, 3, 2),
        **dict.fromkeys(
            ["carts_20261302_1", "carts_x_20260302", "20260302", "carts_2026030"]
        ),
    }
    assert apply(spark, file_names.pull_day, expected) == expected


def test_parse_json_array_accepts_only_well_formed_arrays(spark):
    # Synthetic malformed JSON, most of which Spark's built-in JSON functions accept.
    malformed = [
        "[1] x",
        "[1][2]",
        "[1]]",
        "[1],[2]",
        "[1,]",
        "['a']",
        "[NaN]",
        "[01]",
        '["a\tb"]',
    ]
    expected_sizes = {"[]": 0, ' [null, 5, {"a": 1, "a": 2}]\n': 3}
    expected_sizes |= dict.fromkeys(
        [*malformed, "[1", "", " ", "null", "{}", '"[1]"', None]
    )
    df = create_literal_df(spark, "text string", [[text] for text in expected_sizes])
    parsed_df = json_values.with_parsed_json(
        df, "records", json_values.parse_json_array(F.col("text"))
    )
    assert (
        dict(parsed_df.select("text", F.array_size("records")).collect())
        == expected_sizes
    )


def test_duplicate_json_key_uses_last_value(spark):
    expected = {'{"a": 1, "a": 2}': 2, '{"a": 1, "a": "x"}': None, '{"A": 1}': None}
    actual = convert(
        spark, lambda value, _: json_values.whole_number_at(value, "$.a"), expected
    )
    assert actual == expected


def test_json_integer_conversion(spark):
    expected = {
        "3": 3,
        '"3"': 3,
        "2.5": 3,
        '"-2.5"': -3,
        "2.49": 2,
        "1e2": 100,
        '"007"': 7,
    }
    expected |= {"9007199254740993.0": 9007199254740993, "9223372036854775808": None}
    expected |= dict.fromkeys(['"1e2"', '" 3"', '"3\\n"', '"+3"', '"3."', '""'])
    expected |= dict.fromkeys(["true", "[3]", "null"])
    assert convert(spark, json_values.whole_number_at, expected) == expected


def test_json_double_conversion(spark):
    expected = {"22.3": 22.3, '"22.3"': 22.3, "109": 109.0, "1e-30": 1e-30}
    expected |= dict.fromkeys(['"NaN"', '"Infinity"', "1e400", '"n/a"', '"1d"', "{}"])
    assert convert(spark, json_values.real_number_at, expected) == expected


def test_text_at_preserves_strings_and_returns_other_values_as_json(spark):
    expected = {
        '" 0010"': " 0010",
        "23522": "23522",
        "18.0": "18.0",
        "true": "true",
        "null": None,
    }
    expected |= {'{"a": [1, "b"]}': '{"a":[1,"b"]}', '"\\u00e9"': "é", '"null"': "null"}
    assert convert(spark, json_values.text_at, expected) == expected

import pytest
from pyspark.sql import functions as F

from roster_analytics.functions.numbers import (
    count_distinct_remainders,
    ceil_divide,
    parse_rounded_int,
    safe_divide,
)
from tests.support.tables import evaluate

PARSING_CASES = {
    "7": 7,
    "\xa0+07\t": 7,
    "0" * 60 + "7": 7,
    "6.0": 6,
    "6.5": 6,
    "7.5": 8,
    "-2.5": -2,
    "-0.4": 0,
    "2.7": 3,
    "6.5" + "0" * 60: 6,
    "6.5" + "0" * 60 + "1": 7,
    "7.4" + "9" * 60: 7,
    "2147483647.4": 2**31 - 1,
    "-2147483648.5": -(2**31),
    **dict.fromkeys(
        ["2147483647.5", "9" * 60, "7.", ".5", "1e1", "1 0", "7 kursi", "NaN"]
    ),
    **dict.fromkeys(["\N{ARABIC-INDIC DIGIT SEVEN}", "-", "", None]),
}


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_rounded_int_rounds_half_to_even(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    assert evaluate(spark, parse_rounded_int, PARSING_CASES) == list(
        PARSING_CASES.values()
    )


def test_safe_divide_returns_null_for_zero_or_null_denominator(spark):
    actual = evaluate(
        spark, lambda seats: safe_divide(F.lit(3), seats), [4, 0, None], "int"
    )
    assert actual == [0.75, None, None]


def test_ceil_divide_is_exact_up_to_max_bigint(spark):
    numbers = [0, 1, 3, 4, 2**63 - 1]
    actual = evaluate(spark, lambda number: ceil_divide(number, 3), numbers, "bigint")
    assert actual == [-(-number // 3) for number in numbers]


@pytest.mark.parametrize(("end", "expected"), [(0, 0), (33, 33), (200, 64)])
def test_count_distinct_remainders_uses_all_64_bits(spark, end, expected):
    assert (
        spark.range(end).agg(count_distinct_remainders(F.col("id"), 64)).first()[0]
        == expected
    )

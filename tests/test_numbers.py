from decimal import ROUND_HALF_UP, Decimal, localcontext
from random import Random

import pytest
from pyspark.sql.functions import col, lit

from claimlake.functions.numbers import parse_decimal, rounded_quotient
from claimlake.operators.shaping import create_literal_df
from claimlake.schemas import AMOUNT

PARSEABLE_NUMBERS = {
    "12.345": "12.35",
    "-0.005": "-0.01",
    "0.00499999999999999999999999999999999999999999": "0",
    " 7 ": "7",
    "+.5": "0.5",
    "5.": "5",
    "1.5E2": "150",
    "1e-9999": "0",
    "7e-123456789012": "0",
    "0e999999": "0",
    "0e99": "0",
    "0" * 50 + "1": "1",
    "9999999999.994": "9999999999.99",
}
UNPARSEABLE_NUMBERS = ["1,234.56", "$41.20", "NA", "*", ""]
UNPARSEABLE_NUMBERS += [".", "1e", "--1", "1 2", "7\n", "\t7", "١٢", "NaN"]
OVERFLOW_NUMBERS = ["9999999999.995", "1e10", "1e9999", "1e999999999"]


def test_parse_decimal_rounds_exactly_and_returns_null_for_invalid_or_overflow(spark):
    input_df = create_literal_df(
        spark,
        zip([*PARSEABLE_NUMBERS, *UNPARSEABLE_NUMBERS, *OVERFLOW_NUMBERS]),
        "text string",
    )
    actual = dict(input_df.select("text", parse_decimal(col("text"), AMOUNT)).collect())
    expected_decimals = {
        text: Decimal(number) for text, number in PARSEABLE_NUMBERS.items()
    }
    assert actual == expected_decimals | dict.fromkeys(
        UNPARSEABLE_NUMBERS + OVERFLOW_NUMBERS
    )


@pytest.mark.parametrize("places", [1, 2, 3])
def test_rounded_quotient_avoids_double_rounding_near_ties(spark, places):
    rng = Random(places)
    quantum = Decimal(1).scaleb(-places)
    pairs = []
    for _ in range(200):
        divisor = Decimal(
            rng.choice([-1, 1]) * rng.randint(1, 10 ** rng.randint(1, 12))
        )
        tie = (rng.randint(-999, 999) + Decimal("0.5")) * quantum
        pairs += [
            (tie * divisor + Decimal(offset).scaleb(-4), divisor)
            for offset in (-1, 0, 1)
        ]
    input_df = create_literal_df(
        spark, pairs, "dividend decimal(35,4), divisor decimal(22,2)"
    )
    quotient = rounded_quotient(col("dividend"), col("divisor"), places)
    with localcontext(prec=60):
        for dividend, divisor, actual in input_df.select("*", quotient).collect():
            assert actual == (dividend / divisor).quantize(quantum, ROUND_HALF_UP)


def test_division_by_zero_returns_null(spark):
    assert spark.range(1).select(rounded_quotient(lit(5), 0, 2)).first()[0] is None

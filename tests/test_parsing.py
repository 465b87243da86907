"""Tests for parsing numbers, dates and timestamps. The malformed values are synthetic."""

from __future__ import annotations

import random
import re
from datetime import date
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from pyspark.sql import functions as F

from stockwarden.functions import parsing
from tests.support import parse_datetime, create_df, values


def parse(spark, parser, texts):
    rows = [{"line": line, "text": text} for line, text in enumerate(texts)]
    df = create_df(spark, {"line": "int", "text": "string"}, rows).repartition(2)
    return values(df.withColumn("value", parser(F.col("text"))), "value", order="line")


CASES = {
    parsing.parse_quantity: {
        "12": 12,
        "12 Units": 12,
        " 3\tUNITS\n": 3,
        "7units": 7,
        "2.5 units": 3,
        "-2.5": -3,
        "1e2": 100,
        "9223372036854775807": 2**63 - 1,
        "9223372036854775807.5": None,
        "4 units units": None,
        "4 unit": None,
        "units 4": None,
        "many units": None,
        "4\n": None,
        "": None,
        None: None,
    },
    parsing.parse_whole: {
        " +4.0 ": 4,
        "0.49999999999999999999999999999999999999999": 0,
        "-2147483648": -(2**31),
        "2147483648": None,
        "0e99": 0,
        "1e-999999999": 0,
        "1e999999999": None,
        "4 units": None,
        "٤": None,
    },
    parsing.parse_decimal_comma: {
        "0,75": 0.75,
        " -1.5E1 ": -15.0,
        "1.204,75": None,
        "NaN": None,
        "Infinity": None,
        "1e400": None,
        "2d": None,
        "0x1p3": None,
    },
    parsing.parse_time: {
        "2026-03-08 02:30:00": parse_datetime("2026-03-08 02:30"),
        " 2026-01-05T10:20:30.25 ": parse_datetime("2026-01-05 10:20:30.25"),
        "2026-01-05": parse_datetime("2026-01-05"),
        "2026-01-05 10:20:30.1234567": None,
        "2026-01-05 10:20:30Z": None,
        "2026-01-05 10:20": None,
        "2026-01-05 23:59:60": None,
        "2026-02-29": None,
        "0000-01-01": None,
        "2026-01-05\n": None,
        "now": None,
    },
    parsing.parse_date: {
        " 2024-02-29": date(2024, 2, 29),
        "2024-02-29 00:00:00": None,
        "2024": None,
    },
}


@pytest.mark.parametrize("reader", CASES, ids=lambda parser: parser.__name__)
def test_parser_edge_cases(spark, reader):
    assert (
        dict(zip(CASES[reader], parse(spark, reader, CASES[reader]))) == CASES[reader]
    )


@pytest.fixture(scope="module")
def spellings():
    """Map random number-like strings to their exact Decimal value, or None if invalid."""
    rng = random.Random(7)
    tokens = [
        "0",
        "00",
        "1",
        "5",
        "49",
        "995",
        "2147483647",
        ".",
        ".",
        "-",
        "+",
        " ",
        "e-2",
        "E1",
    ]
    texts = {"".join(rng.choices(tokens, k=rng.randint(1, 5))) for _ in range(6000)}
    number_pattern = re.compile(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *")
    bounded_texts = (
        text for text in sorted(texts) if not re.search(r"[eE]-?\d{3}", text)
    )
    return {
        text: Decimal(text) if number_pattern.fullmatch(text) else None
        for text in bounded_texts
    }


def round_within_limit(value, step, limit):
    if value is None:
        return None
    with localcontext(prec=200):
        result = value.quantize(Decimal(step), ROUND_HALF_UP)
    return result if -limit <= result < limit else None


def test_integer_parsing_matches_exact_arithmetic(spark, spellings):
    expected = [round_within_limit(value, "1", 2**31) for value in spellings.values()]
    assert parse(spark, parsing.parse_whole, spellings) == expected


def test_decimal_parsing_matches_exact_arithmetic(spark, spellings):
    expected = [
        round_within_limit(value, "0.01", 10**16) for value in spellings.values()
    ]
    assert (
        parse(spark, lambda col: parsing.parse_decimal(col, 18, 2), spellings)
        == expected
    )


def test_exceeds_decimals_uses_exact_value(spark, spellings):
    numbers = {text: value for text, value in spellings.items() if value is not None}
    numbers |= {
        text: Decimal(text) for text in ("4.5" + "0" * 60, "4.5" + "0" * 60 + "1")
    }
    expected = [
        round_within_limit(value, "0.01", 10**150) != value
        for value in numbers.values()
    ]
    assert (
        parse(spark, lambda col: parsing.exceeds_decimals(col, 2), numbers) == expected
    )

"""Error-tolerant parsers for numbers, dates and timestamps in string columns.

Surrounding spaces are ignored and invalid input becomes null. Spark's own casts are both too
lenient (``NaN``, ``1d``, ``2026-1``, zone suffixes) and too strict (``4.0`` as an integer), so each
parser validates the format before casting.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL_PATTERN = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"
_NUMBER_PATTERN = rf"\A *+{_DECIMAL_PATTERN} *+\z"
_QUANTITY_PATTERN = rf"\A *+{_DECIMAL_PATTERN}(?: *+|\s*+(?i:units)\s*+)\z"
_SHORT_INTEGER_PATTERN = r"\A-?+[0-9]{1,9}+\z"
_SUFFIX_CHARACTERS = "unitsUNITS \t\n\v\f\r"
_DAY_PATTERN = r"(?!0000)[0-9]{4}-[0-9][0-9]-[0-9][0-9]"
_TIME_OF_DAY_PATTERN = r"[0-9][0-9]:[0-9][0-9]:[0-9][0-9](?:\.[0-9]{1,6}+)?+"
_DATE_PATTERN = rf"\A *+{_DAY_PATTERN} *+\z"
_TIMESTAMP_PATTERN = rf"\A *+{_DAY_PATTERN}(?:[ T]{_TIME_OF_DAY_PATTERN})?+ *+\z"

# Smaller magnitudes round to zero in every decimal type.
_ZERO_THRESHOLD = 1e-40


def is_number(text: Column) -> Column:
    """Check whether the text is an ASCII decimal with optional sign, fraction and exponent."""
    return text.rlike(_NUMBER_PATTERN)


def normalize_decimal_commas(text: Column) -> Column:
    """Replace decimal commas with points. Thousands separators are intentionally unsupported."""
    return F.replace(text, F.lit(","), F.lit("."))


def parse_double(text: Column) -> Column:
    """Parse a finite double."""
    value = text.try_cast("double")
    return F.when(is_number(text) & (F.abs(value) < math.inf), value)


def parse_decimal_comma(text: Column) -> Column:
    """Parse a finite double that uses a decimal point or a decimal comma."""
    return parse_double(normalize_decimal_commas(text))


def parse_decimal(text: Column, precision: int, scale: int) -> Column:
    """Parse a decimal, rounding half away from zero; null on overflow."""
    return F.when(is_number(text), _to_decimal(text, precision, scale))


def _to_decimal(numeric_text: Column, precision: int, scale: int) -> Column:
    # Rounding 1e-999999999 digit by digit would stall the task, so replace tiny values with 0.
    sanitized = F.when(
        F.abs(numeric_text.try_cast("double")) < _ZERO_THRESHOLD, "0"
    ).otherwise(numeric_text)
    return sanitized.try_cast(f"decimal({precision},{scale})")


def parse_whole(text: Column, whole_type: str = "int") -> Column:
    """Parse an ``int`` or ``bigint``, rounding half away from zero; null on overflow."""
    return _parse_integer(text, _NUMBER_PATTERN, text, whole_type)


def parse_quantity(text: Column) -> Column:
    """Parse a manually entered quantity with an optional "units" suffix as a ``bigint``."""
    return _parse_integer(
        text, _QUANTITY_PATTERN, F.rtrim(text, F.lit(_SUFFIX_CHARACTERS)), "bigint"
    )


def _parse_integer(
    text: Column, pattern: str, numeric_text: Column, whole_type: str
) -> Column:
    """Cast plain integers directly, falling back to a decimal cast for less common formats."""
    return F.when(text.rlike(_SHORT_INTEGER_PATTERN), text.try_cast(whole_type)).when(
        text.rlike(pattern), _to_decimal(numeric_text, 20, 0).try_cast(whole_type)
    )


def parse_time(text: Column) -> Column:
    """Parse a valid date and optional time (up to six fractional digits) as ``timestamp_ntz``."""
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def parse_date(text: Column) -> Column:
    """Parse a valid date in ``yyyy-MM-dd`` format."""
    return F.when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def parse_as(text: Column, type_name: str) -> Column:
    """Parse text as the given SQL type."""
    if type_name in ("int", "bigint"):
        return parse_whole(text, type_name)
    parsers = {"double": parse_double, "timestamp_ntz": parse_time, "date": parse_date}
    return (
        parsers[type_name](text) if type_name in parsers else text.try_cast(type_name)
    )


def exceeds_decimals(text: Column, max_scale: int) -> Column:
    """Check whether a number needs more than ``max_scale`` decimal places to be exact.

    The check operates on the digit string, so it works beyond the precision of any decimal type.
    """
    digits = F.replace(F.regexp_extract(text, r"[0-9.]++", 0), F.lit("."))
    significant = F.rtrim(digits, F.lit("0"))
    fraction = F.regexp_extract(text, r"\.([0-9]*+)", 1)
    exponent = F.regexp_substr(text, F.lit(r"(?<=[eE])[+-]?+[0-9]++")).try_cast(
        "double"
    )
    mantissa_scale = F.length(fraction) - (F.length(digits) - F.length(significant))
    may_exceed = text.rlike(rf"\.[0-9]{{{max_scale + 1}}}|[eE]")
    return (
        may_exceed
        & (significant != "")
        & (mantissa_scale - F.coalesce(exponent, F.lit(0)) > max_scale)
    )

"""Safe casts from state vector string fields to their SQL types. Invalid values become null instead of raising."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Epoch seconds of 0001-01-01 00:00:00 and 9999-12-31 23:59:59, the range of a SQL timestamp.
FIRST_SECOND = -62_135_596_800
LAST_SECOND = 253_402_300_799

# Any letter except the exponent marker. Spark's cast would otherwise accept "NaN", "inf", "12f" and "0x1p3".
_NON_EXPONENT_LETTER_PATTERN = "[a-df-zA-DF-Z]"
# Digits from roughly the 14th significant digit onward. For any valid int or timestamp these are fractional, and
# parsing them as a double could round the value up to the next integer.
_EXCESS_DIGIT_PATTERN = r"(?<=[1-9][\d.]{13,14})\d"


def epoch_timestamp(seconds: Column) -> Column:
    """Convert integer epoch seconds to a timestamp, or null if out of range."""
    return F.timestamp_seconds(
        F.when(seconds.between(FIRST_SECOND, LAST_SECOND), seconds)
    )


def cast_string(text: Column, sql_type: str) -> Column:
    """Cast ``text`` to string, boolean, double, int or timestamp. Int and timestamp casts truncate fractions."""
    if sql_type in ("string", "boolean"):
        return text.try_cast(sql_type)
    if sql_type == "double":
        return _parse_finite_number(text)
    number = _parse_finite_number(F.regexp_replace(text, _EXCESS_DIGIT_PATTERN, "0"))
    if sql_type == "int":
        return number.try_cast(sql_type)
    if sql_type == "timestamp":
        return epoch_timestamp(number.try_cast("long"))
    raise ValueError(f"No conversion to {sql_type}.")


def _parse_finite_number(text: Column) -> Column:
    number = F.when(~text.rlike(_NON_EXPONENT_LETTER_PATTERN), text.try_cast("double"))
    # Modulo infinity preserves finite values and turns an overflow into NaN. A comparison would make Spark parse
    # the string twice, pushing the generated code for a full state vector past the JVM's compilation size limit.
    return F.nanvl(number % math.inf, F.lit(None))

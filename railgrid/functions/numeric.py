"""Exact percentage rounding.

Reports show ``100 * part / whole`` rounded half up to two decimals from the
exact value. Rounding a binary double can land on the wrong side of a tie
(201 of 20,000 is 1.005 exactly, which a double holds as 1.00499...), so the
rounding is done in 64-bit integers: ``floor((20000 * part + whole) / (2 * whole))``
hundredths, then divided by 100 once.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_div(num: Column, den: Column) -> Column:
    """Integer division rounding toward minus infinity, for a positive divisor."""
    return F.call_function("div", num - F.pmod(num, den), den)


def percent_half_up(part: Column | str, whole: Column | str) -> Column:
    """``100 * part / whole`` rounded half up to 2 decimals, as a double.

    NULL when ``whole`` is 0 or NULL.
    """
    p = _col(part).cast("bigint")
    w = _col(whole).cast("bigint")
    hundredths = floor_div(p * F.lit(20000) + w, w * F.lit(2))
    return F.when(w > 0, hundredths.cast("double") / F.lit(100.0))


# A decimal number: sign, digits, fraction and exponent, between optional spaces.
NUMBER_PATTERN = r"^ *([+-]?)(?=\.?[0-9])([0-9]*)\.?([0-9]*)(?:[eE]([+-]?[0-9]+))? *\z"


def decimal_number(text: Column | str) -> Column:
    """The double that a decimal number's text stands for; NULL for any other text, such as ``NaN`` or ``1,5``."""
    t = _col(text)
    return F.when(t.rlike(NUMBER_PATTERN), F.trim(t).try_cast("double"))


def whole_number(text: Column | str) -> Column:
    """The 64-bit whole number that a text stands for, however written: ``7``, ``+07``, ``7.0`` and ``0.7e1`` give 7.

    Worked out on the digits, so no rounding can turn a fraction into a whole
    number. Other text, fractions and larger numbers give NULL.
    """
    t = _col(text)
    sign, whole, part, power = (F.regexp_extract(t, NUMBER_PATTERN, i) for i in range(1, 5))
    digits = F.concat(whole, part)
    leading = F.regexp_replace(digits, r"0+\z", "")
    exponent = F.when(power == "", F.lit(0)).otherwise(power.try_cast("int")).cast("bigint")
    zeros = exponent - F.length(part) + F.length(digits) - F.length(leading)
    # Twenty zeros after any digit are beyond 64 bits already.
    written = F.concat(sign, leading, F.repeat(F.lit("0"), F.least(zeros, F.lit(20)).cast("int")))
    uncommon = F.when(leading == "", F.lit(0).cast("bigint")).when(zeros >= 0, written.try_cast("bigint"))
    return F.when(t.rlike(r"^[0-9]+\z"), t.try_cast("bigint")).when(t.rlike(NUMBER_PATTERN), uncommon)

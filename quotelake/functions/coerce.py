"""Type coercion with the published table's rules: unusable values become NULL."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal or exponent number as text: '12', '-1.5', '.5', '1e3', '2.5E-3'.
NUMBER_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Its sign, whole digits, fraction digits and exponent.
WHOLE_AND_FRACTION = r"^([+-]?)([0-9]*)\.?([0-9]*)(?:[eE]([+-]?[0-9]+))?"
# Infinity as the provider spells it, as a bare token or as text.
INFINITY_TEXT = r"^[+]?Infinity\z"
NEG_INFINITY_TEXT = r"^-Infinity\z"


def nan_to_null(c: Column) -> Column:
    """NaN becomes NULL; Spark keeps the two apart, the published table does not."""
    return F.nanvl(c, F.lit(None).cast("double"))


def text_to_double(text: Column) -> Column:
    """A number from text: decimal or exponent numbers and Infinity; anything else is NULL.

    NaN, empty text, 'N/A' and comma decimals ('1,5') give NULL.
    """
    return (
        F.when(text.rlike(NUMBER_TEXT), text.try_cast("double"))
        .when(text.rlike(INFINITY_TEXT), F.lit(float("inf")))
        .when(text.rlike(NEG_INFINITY_TEXT), F.lit(float("-inf")))
    )


def text_to_bigint(text: Column) -> Column:
    """A whole number from text; non-integral, out-of-range or non-numeric text is NULL.

    Read digit by digit, without rounding: an integral decimal or exponent ('5.0', '1.5e3') is accepted too.
    """
    def part(i: int) -> Column:
        return F.regexp_extract(text, WHOLE_AND_FRACTION, i)

    digits = F.concat(part(2), part(3))
    leading = F.rtrim(digits, F.lit("0"))
    # Zeros to put behind the last other digit; fewer than none means a fraction.
    zeros = F.when(part(4) == "", 0).otherwise(part(4).try_cast("int")) - F.length(part(3)) + F.length(digits) - F.length(leading)
    significant = F.ltrim(leading, F.lit("0"))
    value = F.concat(part(1), significant, F.repeat(F.lit("0"), F.least(zeros, F.lit(20)))).try_cast("bigint")
    return F.when(text.rlike(NUMBER_TEXT), F.when(significant == "", F.lit(0).cast("bigint")).when(zeros >= 0, value))


def coerce_string(c: Column, null_as: str | None = "None") -> Column:
    """A column as text; a missing value becomes `null_as` (the published table stores 'None')."""
    text = c.cast("string")
    return text if null_as is None else F.coalesce(text, F.lit(null_as))

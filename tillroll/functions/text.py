"""Conversions between strings and numbers, and formatting of display labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_PATTERN = r"\A[+-]?\d+\z"
_DECIMAL_PATTERN = r"\A[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?\z"


def parse_number(text: Column, data_type: str) -> Column:
    """Strictly parse a string as an ``int``, ``bigint`` or ``double``; return null if invalid.

    A plain cast would also accept padding, ``NaN``, ``Infinity`` and suffixes such as ``2.5d``.
    """
    if data_type != "double":
        return F.when(text.rlike(_INTEGER_PATTERN), text).try_cast(data_type)
    number = F.when(text.rlike(_DECIMAL_PATTERN), text).try_cast(data_type)
    # This is NaN only on overflow to infinity. Unlike a conditional, it parses the string only once.
    return F.nanvl(number + number * 0, F.lit(None))


def plain_number(number: Column) -> Column:
    """Format a double in plain notation (``12500000.5``, not ``1.25000005E7``) where lossless."""
    formatted = F.regexp_replace(
        number.try_cast("decimal(38,18)").cast("string"), r"\.?0*$", ""
    )
    return F.when(formatted.try_cast("double") == number, formatted).otherwise(
        number.cast("string")
    )


def words(text: Column) -> Column:
    """Split a string into words on any Unicode whitespace."""
    return F.regexp_extract_all(text, F.lit(r"\P{IsWhite_Space}+"), 0)


def title_case(text: Column) -> Column:
    """Convert a string to title case, joining the words with single spaces."""

    def capitalise(word: Column) -> Column:
        return F.concat(
            F.upper(F.substring(word, 1, 1)), F.lower(F.substr(word, F.lit(2)))
        )

    return F.array_join(F.transform(words(text), capitalise), " ")


def to_label(value: Column) -> Column:
    """Cast a value to a string, replacing null with an empty string."""
    return F.coalesce(value.cast("string"), F.lit(""))

"""Category name normalization and localized number parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional minus sign, digits, and an optional fractional part after a decimal comma.
DECIMAL_COMMA_NUMBER = "-?[0-9]+(?:,[0-9]+)?"


def clean_category(text: Column | str) -> Column:
    """Uppercase and trim trailing spaces to match how the source systems compare names.

    Accents and leading spaces remain significant.
    """
    return F.upper(F.rtrim(text))


def cast_decimal_comma(text: Column) -> Column:
    """Cast text known to match ``DECIMAL_COMMA_NUMBER`` to double, e.g. ``1,5`` to 1.5."""
    return F.replace(text, F.lit(","), F.lit(".")).cast("double")


def parse_decimal_comma(text: Column, exponent: bool = False) -> Column:
    """Parse a decimal-comma number such as ``1,5``. With ``exponent``, also accept ``1,5E-7``.

    Any other format returns null, since a dot could be a decimal or a thousands separator.
    """
    pattern = DECIMAL_COMMA_NUMBER + "(?:[eE][-+]?[0-9]+)?" * exponent
    return F.when(text.rlike(rf"\A{pattern}\z"), cast_decimal_comma(text))

"""Column expressions that format quantities as chart labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# SI prefixes for the powers of 1000 from 1e-30 to 1e30.
SI_PREFIXES = (*"qryzafpnµm", "", *"kMGTPEZYRQ")


def thousands_label(quantity: Column) -> Column:
    """Round half to even and use dots as thousands separators: 1234567.5 gives ``1.234.568``."""
    formatted = F.format_number(F.abs(quantity), 0)
    return F.concat(_sign(quantity), F.replace(formatted, F.lit(","), F.lit(".")))


def compact_label(quantity: Column) -> Column:
    """Format a quantity to two significant digits with an SI prefix.

    Examples: ``500m``, ``5.0``, ``130``, ``1.0k``, ``12k``. Rounds half away from zero.
    Magnitudes outside the SI prefix range fall back to scientific notation.
    """
    scientific = F.format_string("%.1e", F.abs(quantity).cast("double"))
    first_digit = scientific.substr(1, 1)
    second_digit = scientific.substr(3, 1)
    exponent = F.substring_index(scientific, "e", -1).try_cast("int")
    digits = F.get(
        F.array(
            F.concat(first_digit, F.lit("."), second_digit),
            F.concat(first_digit, second_digit),
            F.concat(first_digit, second_digit, F.lit("0")),
        ),
        F.pmod(exponent, F.lit(3)),
    )
    power = F.floor(exponent / 3).cast("int")
    prefix = F.get(F.lit(list(SI_PREFIXES)), power + SI_PREFIXES.index(""))
    return F.concat(_sign(quantity), F.coalesce(F.concat(digits, prefix), scientific))


def _sign(quantity: Column) -> Column:
    """Return the sign prefix, or null for a null quantity so that the whole label is null."""
    return F.when(quantity < 0, "-").when(quantity >= 0, "")

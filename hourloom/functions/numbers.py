"""Lenient numbers: sheet cells read as hours or minutes.

A cell is a number only when, after removing every comma and surrounding
ASCII white space, it is an optional sign, digits with an optional
fraction (or a fraction starting with '.'), and an optional exponent.
Anything else -- '', 'n/a', 'NaN', 'inf', '8h', '95%', '#REF!' -- reads as 0.
Values are exact decimals rounded half up to six places; more than
fourteen integer digits do not fit and read as 0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hourloom.functions.text import _col, strip_ascii

# Plain decimal number with optional exponent (after comma removal and trim).
NUMBER_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"

# Exact type of a parsed measure: 14 integer digits, 6 decimals.
MEASURE_TYPE = "decimal(20,6)"


def number_text(c: Column | str) -> Column:
    """The cell with commas removed and ASCII white space trimmed."""
    return strip_ascii(F.replace(F.coalesce(_col(c), F.lit("")), F.lit(","), F.lit("")))


def is_number(c: Column | str) -> Column:
    """True when the cell reads as a plain number."""
    return number_text(c).rlike(NUMBER_PATTERN)


def lenient_decimal(c: Column | str) -> Column:
    """The cell as ``decimal(20,6)``, 0 when it is not a plain number."""
    text = number_text(c)
    parsed = F.when(text.rlike(NUMBER_PATTERN), text.try_cast(MEASURE_TYPE))
    return F.coalesce(parsed, F.lit(0).cast(MEASURE_TYPE))


def lenient_number(c: Column | str) -> Column:
    """The cell as a double, 0 when it is not a plain number."""
    return lenient_decimal(c).cast("double")


def decimal_from_text(text: Column) -> Column:
    """``decimal(20,6)`` of already comma-free, trimmed text; 0 when not a number."""
    parsed = F.when(text.rlike(NUMBER_PATTERN), text.try_cast(MEASURE_TYPE))
    return F.coalesce(parsed, F.lit(0).cast(MEASURE_TYPE))


def with_lenient_decimals(df, mapping: dict[str, Column | str]):
    """Add each ``mapping`` key as the lenient decimal of its source cell.

    The cleaned text is computed in its own projection so the regex work
    runs once per cell even though the text is tested and then cast.
    """
    temps = {f"__nt_{out}": number_text(src) for out, src in mapping.items()}
    df = df.withColumns(temps)
    df = df.withColumns({out: decimal_from_text(F.col(f"__nt_{out}")) for out in mapping})
    return df.drop(*temps)

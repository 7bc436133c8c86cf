"""Text keys and white-space handling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property.
UNICODE_SPACE_CHARS = (
    "\t\n\x0b\f\r \x85\xa0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)
# ASCII white space: space, tab, newline, carriage return, form feed, vertical tab.
ASCII_SPACE_CHARS = " \t\n\r\f\x0b"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def key_text(c: Column | str) -> Column:
    """A sheet cell as a join/group key: the exact text, ``''`` when null."""
    return F.coalesce(_col(c).cast("string"), F.lit(""))


def strip_unicode(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (tabs included).

    Spark's one-argument ``trim`` only removes the space character, so the
    whole set is passed to ``btrim``, a character-set trim without regex.
    """
    return F.btrim(_col(c), F.lit(UNICODE_SPACE_CHARS))


def strip_ascii(c: Column | str) -> Column:
    """Remove leading and trailing ASCII white space."""
    return F.btrim(_col(c), F.lit(ASCII_SPACE_CHARS))


def fold_key(c: Column | str) -> Column:
    """Case- and padding-insensitive form of a key: stripped, then upper-cased."""
    return F.upper(strip_unicode(key_text(c)))


def is_blank(c: Column | str) -> Column:
    """True for null, ``''`` or text made only of Unicode white space."""
    return strip_unicode(key_text(c)) == F.lit("")

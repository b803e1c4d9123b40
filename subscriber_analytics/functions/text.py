"""Text clean-up expressions for raw subscriber fields.

All functions map a Column to a Column and stay inside Spark's generated
code: no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 29 characters that count as white space for trimming: ASCII tab, line
# feed, vertical tab, form feed, carriage return, the four information
# separators U+001C-U+001F, space, next line U+0085, no-break space U+00A0,
# ogham space U+1680, the spaces U+2000-U+200A, line separator U+2028,
# paragraph separator U+2029, narrow no-break space U+202F, medium
# mathematical space U+205F and ideographic space U+3000.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0 "
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "    　"
)


def strip_text(c: Column | str) -> Column:
    """Remove Unicode white space at both ends of a string."""
    return F.trim(F.col(c) if isinstance(c, str) else c, F.lit(WHITESPACE))


def normalize_name(c: Column | str) -> Column:
    """Strip and upper-case a person's name (full Unicode case mapping)."""
    return F.upper(strip_text(c))


def normalize_email(c: Column | str) -> Column:
    """Strip and lower-case an email address. It is not validated."""
    return F.lower(strip_text(c))


def capitalize_label(c: Column | str) -> Column:
    """Upper-case the first character and lower-case the rest, without stripping."""
    col = F.col(c) if isinstance(c, str) else c
    return F.concat(F.upper(F.substring(col, 1, 1)), F.lower(F.substring(col, 2, 2147483647)))


def null_if_empty(c: Column | str) -> Column:
    """Read an empty field as a missing value, as a typed CSV reader does."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col != F.lit(""), col)

"""Text cleaning as the point-of-sale forms apply it.

Form fields are trimmed with PHP's default character set before they are
checked or matched, and a field that was not posted reads as empty.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters PHP's trim() strips by default: space, tab, line feed,
# carriage return, NUL and vertical tab.
PHP_TRIM_CHARS = " \t\n\r\x00\x0b"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def php_trim(c: Column | str) -> Column:
    """Trim both ends with PHP's default set; NULL stays NULL."""
    return F.btrim(_col(c), F.lit(PHP_TRIM_CHARS))


def clean(c: Column | str) -> Column:
    """A posted text field as the forms see it: NULL reads as empty, then trimmed."""
    return php_trim(F.coalesce(_col(c), F.lit("")))


def clean_lower(c: Column | str) -> Column:
    """Match key for typed text: cleaned, then lower-cased."""
    return F.lower(clean(c))


def utf8_bytes(c: Column | str) -> Column:
    """Length in bytes of the UTF-8 encoding."""
    return F.octet_length(_col(c))

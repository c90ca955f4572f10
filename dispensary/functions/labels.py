"""Display labels and HTML escaping used on reports and invoices."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def html_escape(c: Column | str) -> Column:
    """htmlspecialchars with quotes: '&' first, then '<', '>', '"' and "'"."""
    out = F.replace(_col(c), F.lit("&"), F.lit("&amp;"))
    for raw, esc in (("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#039;")):
        out = F.replace(out, F.lit(raw), F.lit(esc))
    return out


def day_label(c: Column | str) -> Column:
    """'25 May': two-digit day and English three-letter month."""
    return F.date_format(_col(c), "dd MMM")


def stamp_label(c: Column | str) -> Column:
    """'31 May 2024, 09:05 PM'."""
    return F.date_format(_col(c), "dd MMM yyyy, hh:mm a")


def month_label(c: Column | str) -> Column:
    """'May 2024'."""
    return F.date_format(_col(c), "MMMM yyyy")


def date_label(c: Column | str) -> Column:
    """'31 May 2024'."""
    return F.date_format(_col(c), "dd MMM yyyy")


def short_date(c: Column | str) -> Column:
    """'31-05-2024', as printed on invoices."""
    return F.date_format(_col(c), "dd-MM-yyyy")


def money_text(c: Column | str) -> Column:
    """Two decimals with thousands commas, halves rounded away from zero ('1,234.50')."""
    return F.format_number(F.round(_col(c), 2), 2)


def label_pair(first: Column | str, second: Column | str, sep: str) -> Column:
    """'name | id' and 'id - username' style pick-list labels."""
    return F.concat_ws(sep, _col(first), _col(second))


def or_default(c: Column | str, default: str) -> Column:
    """The value, or ``default`` when it is NULL or empty text."""
    return F.coalesce(F.nullif(_col(c), F.lit("")), F.lit(default))

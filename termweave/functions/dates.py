"""Column functions that read dates written as text in several layouts.

Each layout is paired with an anchored shape pattern. A value is only handed to the parser
when it has the layout's exact shape (two-digit month and day, one- or two-digit day before
a month name, four-digit year, nothing before or after); the parser then rejects dates that
do not exist, such as 31/02/2021. Guarding with the shape keeps the rules explicit and spares
the parser from failing on values that cannot match.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

OUTPUT_LAYOUT = "MM/dd/yyyy"

# Value written where an article has no usable date.
DEFAULT_DATE_TEXT = "01/01/1900"

# Anchored shape of each layout the cleaners read. ``$`` would also match before a final line break.
LAYOUT_SHAPES = {
    "d MMMM yyyy": r"^[0-9]{1,2} [A-Za-z]+ [0-9]{4}\z",
    "yyyy-MM-dd": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z",
    "MM/dd/yyyy": r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z",
    "MM-dd-yyyy": r"^[0-9]{2}-[0-9]{2}-[0-9]{4}\z",
    "dd/MM/yyyy": r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z",
}

# Layouts tried in order by the table cleaner: long form, ISO, month-first, then day-first.
CLEANER_LAYOUTS = ("d MMMM yyyy", "yyyy-MM-dd", "MM/dd/yyyy", "MM-dd-yyyy", "dd/MM/yyyy")

# Layouts of the alternative cleaner that falls back to a default: no day-first reading.
DEFAULT_CLEANER_LAYOUTS = ("MM/dd/yyyy", "yyyy-MM-dd", "MM-dd-yyyy", "d MMMM yyyy")

ISO_LAYOUT = "yyyy-MM-dd"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_layout(c: Column | str, layout: str) -> Column:
    """DATE read from ``c`` in exactly ``layout``; null when the shape or the date is wrong."""
    c = _col(c)
    return F.when(c.rlike(LAYOUT_SHAPES[layout]), F.try_to_date(c, layout))


def parse_first_layout(c: Column | str, layouts: Sequence[str] = CLEANER_LAYOUTS) -> Column:
    """DATE from the first layout of ``layouts`` that reads the whole value; else null."""
    return F.coalesce(*[parse_layout(c, layout) for layout in layouts])


def normalize_date(c: Column | str, layouts: Sequence[str] = CLEANER_LAYOUTS) -> Column:
    """Text ``MM/dd/yyyy`` of the first readable layout, or null."""
    return F.date_format(parse_first_layout(c, layouts), OUTPUT_LAYOUT)


def normalize_date_with_default(
    c: Column | str,
    layouts: Sequence[str] = DEFAULT_CLEANER_LAYOUTS,
    default: str = DEFAULT_DATE_TEXT,
) -> Column:
    """Like :func:`normalize_date` over ``layouts``, with ``default`` for anything unreadable."""
    return F.coalesce(normalize_date(c, layouts), F.lit(default))


def is_iso_shaped(c: Column | str) -> Column:
    return _col(c).rlike(LAYOUT_SHAPES[ISO_LAYOUT])


def rewrite_iso_date(c: Column | str) -> Column:
    """Rewrite ISO-shaped text to ``MM/dd/yyyy`` (null if no such day); pass anything else through."""
    c = _col(c)
    return F.when(
        is_iso_shaped(c), F.date_format(F.try_to_date(c, ISO_LAYOUT), OUTPUT_LAYOUT)
    ).otherwise(c)


def fill_default(c: Column | str, default: str = DEFAULT_DATE_TEXT) -> Column:
    """Replace a null with the fixed default text."""
    return F.coalesce(_col(c), F.lit(default))


def usable_date(c: Column | str, fill_value: str = DEFAULT_DATE_TEXT) -> Column:
    """DATE of cleaned text that is exactly ``MM/dd/yyyy`` and not the fill value; else null."""
    c = _col(c)
    return F.when(c != F.lit(fill_value), parse_layout(c, OUTPUT_LAYOUT))


def is_blank(c: Column | str) -> Column:
    """True for an empty or whitespace-only value."""
    return _col(c).rlike(r"^\s*$")

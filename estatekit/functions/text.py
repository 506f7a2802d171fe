"""Text cleaning and display labels.

Only the space character (U+0020) is trimmed: tabs and the ideographic space
U+3000 are data, as in the source systems.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Display words used by the area hierarchy: the catch-all area name ("other")
# and the placeholder for a street that has not been assigned ("unassigned").
CATCH_ALL_AREA = "其他"
UNASSIGNED_STREET = "未劃分"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c) -> Column:
    """Remove leading and trailing spaces (spaces only)."""
    return F.trim(_col(c))


def rtrim_spaces(c) -> Column:
    """Remove trailing spaces; fixed-width codes are compared this way."""
    return F.rtrim(_col(c))


def is_blank(c) -> Column:
    """True for empty or all-space text, NULL for NULL."""
    return F.rtrim(_col(c)) == F.lit("")


def estate_chinese_name(estate, phase) -> Column:
    """Estate name then phase with no separator; NULL if either part is NULL."""
    return F.ltrim(F.concat(trim_spaces(estate), trim_spaces(phase)))


def estate_english_name(estate, phase) -> Column:
    """Estate name, one space, phase; an empty phase leaves a trailing space."""
    return F.ltrim(F.concat(trim_spaces(estate), F.lit(" "), trim_spaces(phase)))


def _with_district(word: str, district) -> Column:
    return F.concat(F.lit(word + "("), _col(district), F.lit(")"))


def street_label(street, hma, district) -> Column:
    """Street shown in the dimension.

    A blank or unassigned street shows as ``未劃分(<district>)``; otherwise a
    catch-all area shows as ``其他(<district>)``; otherwise the area name is
    shown (the street name itself is never displayed).
    """
    s = rtrim_spaces(street)
    return (F.when((s == F.lit("")) | (s == F.lit(UNASSIGNED_STREET)),
                   _with_district(UNASSIGNED_STREET, district))
            .when(_col(hma) == F.lit(CATCH_ALL_AREA), _with_district(CATCH_ALL_AREA, district))
            .otherwise(_col(hma)))


def street_label_keep_street(street, hma, district) -> Column:
    """Variant of :func:`street_label` that shows the real street name."""
    s = rtrim_spaces(street)
    return (F.when((s == F.lit("")) | (s == F.lit(UNASSIGNED_STREET)),
                   _with_district(UNASSIGNED_STREET, district))
            .when(_col(hma) == F.lit(CATCH_ALL_AREA), _with_district(CATCH_ALL_AREA, district))
            .otherwise(trim_spaces(street)))


def area_label(hma, district) -> Column:
    """Catch-all areas are told apart by district: ``其他(<district>)``."""
    return (F.when(_col(hma) == F.lit(CATCH_ALL_AREA), _with_district(CATCH_ALL_AREA, district))
            .otherwise(_col(hma)))


def clean_label(label) -> Column:
    """Make a choice label usable as a column name.

    Each run of characters that are neither Unicode letters nor digits becomes
    one ``_``; leading and trailing ``_`` are removed. CJK text and case stay.
    """
    runs = F.regexp_replace(_col(label), r"[^\p{L}\p{Nd}]+", "_")
    return F.regexp_replace(runs, r"^_+|_+$", "")

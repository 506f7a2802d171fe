"""Date helpers for weekly reporting and annotations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def week_start(ts) -> Column:
    """The Monday on or before the timestamp's date, as a DATE."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.trunc(F.to_date(c), "week")


def iso_date(d) -> Column:
    """Format a date as ``yyyy-MM-dd``."""
    c = F.col(d) if isinstance(d, str) else d
    return F.date_format(c, "yyyy-MM-dd")

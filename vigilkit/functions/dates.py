"""Date parsing for uploads, old exports and search bounds.

Uploaded dates come in a fixed list of layouts. Each is tried in turn and the
first full, valid parse wins; impossible dates (``2024-02-30``) and other text
give null. Results are zone-less wall-clock timestamps (``TIMESTAMP_NTZ``).
"""

from __future__ import annotations

import datetime as dt
import warnings

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted layouts of an uploaded date, tried in this order (Spark datetime patterns).
UPLOAD_DATE_FORMATS = (
    "yyyy-MM-dd",
    "yyyy-MM-dd HH:mm:ss",
    "yyyy-MM-dd'T'HH:mm:ss",
    "MM/dd/yyyy",
    "dd MMM yyyy",
)
# The same layouts for Python-side parsing of search bounds.
PY_DATE_FORMATS = ("%Y-%m-%d", "%Y-%m-%d %H:%M:%S", "%Y-%m-%dT%H:%M:%S", "%m/%d/%Y", "%d %b %Y")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_with(text, fmt: str) -> Column:
    """Parse ``text`` with one pattern to TIMESTAMP_NTZ; null when it does not fit."""
    t = _col(text)
    fits = F.try_to_timestamp(t, F.lit(fmt)).isNotNull()
    return F.when(fits, F.to_timestamp_ntz(t, F.lit(fmt)))


def parse_report_date(text, formats=UPLOAD_DATE_FORMATS) -> Column:
    """Parse an uploaded date with the first layout that fits; else null."""
    return F.coalesce(*[parse_with(text, f) for f in formats])


def parse_iso_date(text) -> Column:
    """Parse ``yyyy-MM-dd`` text at midnight; anything else gives null."""
    t = _col(text)
    shaped = t.rlike(r"^\d{4}-\d{2}-\d{2}$")
    return F.when(shaped, parse_with(t, "yyyy-MM-dd"))


def parse_bound(text: str | None) -> dt.datetime | None:
    """Parse a search bound given as text; empty means no bound.

    An unparseable bound is ignored with a warning, so a bad bound never hides
    every row. A date without a time means midnight.
    """
    if text is None or text == "":
        return None
    for fmt in PY_DATE_FORMATS:
        try:
            return dt.datetime.strptime(text, fmt)
        except ValueError:
            continue
    warnings.warn(f"ignoring unparseable date bound {text!r}", stacklevel=2)
    return None

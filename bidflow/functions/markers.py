"""Predicates on the HU field, which holds either a price or an error message."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from bidflow.schemas import ERROR_MARKER


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_error(hu: Column | str = "HU", marker: str = ERROR_MARKER) -> Column:
    """True when the field contains the marker anywhere (case-sensitive); NULL for NULL."""
    return _col(hu).contains(marker)


def is_error_regex(hu: Column | str = "HU", pattern: str = ERROR_MARKER) -> Column:
    """Unanchored regular-expression match of the marker (NULL for NULL)."""
    return _col(hu).rlike(pattern)


def is_error_like(hu: Column | str = "HU", pattern: str = f"%{ERROR_MARKER}%") -> Column:
    """SQL LIKE match; ``%ERROR%`` finds a substring, a bare word only the whole value."""
    return _col(hu).like(pattern)


def error_flag(hu: Column | str = "HU", marker: str = ERROR_MARKER) -> Column:
    """Boolean error flag that is False (never NULL) when the field is NULL."""
    return F.coalesce(is_error(hu, marker), F.lit(False))


def is_priced(hu: Column | str = "HU", marker: str = ERROR_MARKER, keep_null_marker: bool = False) -> Column:
    """A row that carries prices: HU lacks the marker; NULL HU counts only when asked."""
    hu = _col(hu)
    lacks = hu.isNotNull() & ~hu.contains(marker)
    return (lacks | hu.isNull()) if keep_null_marker else lacks

"""Airline and airport code normalisation as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space plus the four ASCII separator controls, which are also
# stripped as white space.
_EDGE_SPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"
_ALNUM = r"\A[\p{L}\p{N}]+\z"


def strip_unicode(value: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(value, _EDGE_SPACE, "")


def normalized_code(value: Column) -> Column:
    """Trimmed and upper-cased (full Unicode case mapping) code."""
    return F.upper(strip_unicode(value))


def code_is_valid(normalized: Column) -> Column:
    """Non-empty and made of Unicode letters and digits only."""
    return F.coalesce(normalized.rlike(_ALNUM), F.lit(False))


def code_length(value: Column) -> Column:
    """Length in Unicode code points, white space included."""
    return F.length(value)

"""Expressions that name and bound derived sessions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clicktrail.config import Gaps
from clicktrail.functions.time import add_micros

# Name of the group formed by pageviews whose source is NULL.
UNKNOWN_SOURCE = "unknown"


def source_key(source: Column) -> Column:
    """Grouping key of a source: the source itself, or 'unknown' when it is NULL."""
    return F.coalesce(source, F.lit(UNKNOWN_SOURCE))


def derived_session_id(user_id: Column, source: Column, index: Column) -> Column:
    """'<user>_<source or unknown>_<index>', unique per user, source and sequence number."""
    return F.concat_ws("_", user_id.cast("string"), source_key(source), index.cast("string"))


def look_forward(end: Column, source: Column, gaps: Gaps) -> Column:
    """Session end plus the inactivity limit of its source."""
    return add_micros(end, gaps.limit_micros(source))


def converted(conversion_count: Column) -> Column:
    """1 when a session has any conversion event, otherwise 0 (also for NULL counts)."""
    return F.when(conversion_count > 0, F.lit(1)).otherwise(F.lit(0)).cast("int")

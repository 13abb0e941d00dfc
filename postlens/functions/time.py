"""Parsing of ISO-8601 date-times sent as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date, 'T' or a space, time with optional seconds and fraction, optional offset.
ISO_INSTANT_PATTERN = (
    r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})?\z"
)
_OFFSET_SUFFIX = r"(Z|[+-]\d{2}:\d{2})\z"
# A time given to the minute: seconds are added as ':00' before parsing.
_NO_SECONDS = r"^(\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2})(Z|[+-]\d{2}:\d{2})?\z"


def parse_iso_instant(col: Column, offset_required: bool = False) -> Column:
    """Parse ISO-8601 text to a UTC instant, null when it is not one.

    A missing offset is read as UTC, unless ``offset_required`` is set, in which
    case such text gives null. Impossible dates ('2026-02-30') give null, never
    an error, whatever the ANSI setting.
    """
    text = F.regexp_replace(col, _NO_SECONDS, "$1:00$2")
    has_offset = text.rlike(_OFFSET_SUFFIX)
    shaped = text.rlike(ISO_INSTANT_PATTERN)
    if offset_required:
        usable = shaped & has_offset
        as_utc = text
    else:
        usable = shaped
        as_utc = F.when(has_offset, text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(usable, as_utc.try_cast("timestamp")).otherwise(F.lit(None).cast("timestamp"))

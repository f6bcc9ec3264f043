"""Review timestamp parsing. Timestamps are ``timestamp_ntz`` values in UTC, regardless of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_HOUR = "(?:[01][0-9]|2[0-3])"
_MINUTE_OR_SECOND = "[0-5][0-9]"
_TIMESTAMP_PATTERN = rf"^(?!0000)\d{{4}}-\d\d-\d\d {_HOUR}:{_MINUTE_OR_SECOND}:{_MINUTE_OR_SECOND} [+-]{_HOUR}{_MINUTE_OR_SECOND}\z"


def posted_at(date_text: Column) -> Column:
    """Parse a timestamp like ``2019-03-21 17:05:09 +0000 UTC``, returning null for other formats or invalid dates."""
    text = F.replace(date_text, F.lit(" UTC"), F.lit(""))
    local_ts = text.substr(1, 19).try_cast("timestamp_ntz")
    offset_minutes = text.substr(22, 2).try_cast("int") * 60 + text.substr(
        24, 2
    ).try_cast("int")
    offset_sign = F.when(text.substr(21, 1) == "-", -1).otherwise(1)
    return F.when(
        text.rlike(_TIMESTAMP_PATTERN),
        local_ts - F.make_dt_interval(mins=offset_sign * offset_minutes),
    )


def year_label(timestamp: Column) -> Column:
    """Return the year as a four-digit string, or ``unknown`` for null."""
    return F.coalesce(
        F.lpad(F.year(timestamp).cast("string"), 4, "0"), F.lit("unknown")
    )

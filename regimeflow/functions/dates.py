"""Date and time expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_BARE_DATE = r"^\d{4}-\d{2}-\d{2}$"
_HAS_OFFSET = r"[+-]\d{2}:\d{2}$"


def parse_utc_timestamp(c) -> Column:
    """Parse a text time stamp into an instant.

    Accepts ISO date-times with 'T' or a space, with an offset such as
    +05:30, with Z or without a zone (taken as UTC), and bare yyyy-MM-dd dates
    (midnight UTC).  Empty or unparsable text gives NULL.
    """
    s = F.trim(c if not isinstance(c, str) else F.col(c))
    s = F.when(F.regexp_like(s, F.lit(_BARE_DATE)), F.concat(s, F.lit("T00:00:00"))).otherwise(s)
    s = F.regexp_replace(s, r"^(\d{4}-\d{2}-\d{2}) ", "$1T")
    s = F.regexp_replace(s, r"Z$", "+00:00")
    s = F.when(F.regexp_like(s, F.lit(_HAS_OFFSET)), s).otherwise(F.concat(s, F.lit("+00:00")))
    return F.try_to_timestamp(s, F.lit("yyyy-MM-dd'T'HH:mm:ssXXX"))


def utc_date(ts) -> Column:
    """UTC calendar date of an instant, whatever the session time zone."""
    col = ts if not isinstance(ts, str) else F.col(ts)
    return epoch_seconds_to_date(F.unix_seconds(col))


def epoch_seconds_to_date(seconds) -> Column:
    """UTC calendar date of epoch seconds."""
    col = seconds if not isinstance(seconds, str) else F.col(seconds)
    return F.date_from_unix_date(F.floor(col / F.lit(86400)).cast("int"))

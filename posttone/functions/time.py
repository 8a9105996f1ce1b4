"""Event-time parsing and formatting for the wire format.

Wire timestamps are ISO-8601 strings: ``yyyy-MM-ddTHH:mm:ss``, an optional
``.`` plus exactly six fraction digits, then ``Z`` or an offset ``+HH:MM`` /
``-HH:MM``.  Some producers append a ``Z`` after the offset; that ``Z`` is
ignored.  Anything else parses to null and the record is kept.

The session time zone should be UTC (see :mod:`posttone.session`); parsed
values are instants, so the zone only affects how they print.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The accepted shape, checked before parsing so that other fraction lengths
# and zone-less strings are rejected rather than guessed at.
WIRE_TIME_SHAPE = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}"
    r"(\.[0-9]{6})?(Z|[+-][0-9]{2}:[0-9]{2}Z?)$"
)
WIRE_TIME_PARSE = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"
WIRE_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_event_time(raw: Column | str) -> Column:
    """Parse a wire timestamp string to a UTC timestamp, null when invalid."""
    s = _col(raw)
    # An offset followed by 'Z' counts as the offset alone.
    zoned = F.regexp_replace(s, r"([+-][0-9]{2}:[0-9]{2})Z$", "$1")
    return F.when(
        s.rlike(WIRE_TIME_SHAPE),
        F.try_to_timestamp(zoned, F.lit(WIRE_TIME_PARSE)),
    )


def format_event_time(ts: Column | str) -> Column:
    """Format a timestamp as UTC ``yyyy-MM-ddTHH:mm:ss.ffffffZ``.

    Always six fraction digits and a final ``Z``; parsing the result with
    :func:`parse_event_time` gives the instant back.  Uses the UTC wall
    clock regardless of the session time zone.
    """
    utc = F.to_utc_timestamp(_col(ts), F.current_timezone())
    return F.date_format(utc, WIRE_TIME_FORMAT)

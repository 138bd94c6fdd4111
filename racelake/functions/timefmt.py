"""ISO 8601 instants as landed by the feed.

The feed sends ``2024-05-03T14:10:00.123456+00:00``, ``...Z``, a local offset
such as ``+02:00``, or no offset at all (read as UTC). Anything else, including
``2024-05-03 14:10`` and the empty string, is not an instant and becomes NULL.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F



def iso_shape(t: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss`` at the start: the date-time separator and seconds are required.

    Bytes are compared, which are found at once; characters are counted from the start each time.
    """
    b = t.cast("binary")
    return (
        (F.octet_length(t) >= 19)
        & (F.substring(b, 5, 1) == F.lit(b"-")) & (F.substring(b, 8, 1) == F.lit(b"-")) & (F.substring(b, 11, 1) == F.lit(b"T"))
        & (F.substring(b, 14, 1) == F.lit(b":")) & (F.substring(b, 17, 1) == F.lit(b":"))
    )


def has_zone(t: Column) -> Column:
    """Ends in ``Z`` or a ``+HH:MM`` / ``-HH:MM`` offset; the usual one is looked for first."""
    return t.endswith("+00:00") | t.endswith("Z") | ((F.substring(t, -3, 1) == ":") & F.substring(t, -6, 1).isin("+", "-"))


def parse_instant(text: Column | str) -> Column:
    """Parse landed ISO 8601 text into a timestamp; malformed or empty gives NULL.

    The fixed positions of the date-time shape are checked with plain string
    functions (no regular expression per row); Spark's timestamp parser then
    rejects anything else malformed. Text without a zone gets ``Z`` appended,
    so the result never depends on the session time zone.
    """
    t = F.trim(F.col(text) if isinstance(text, str) else text)
    zoned = F.when(has_zone(t), t).otherwise(F.concat(t, F.lit("Z")))
    return F.when(iso_shape(t), F.try_to_timestamp(zoned))


def as_of_literal(as_of: str | datetime) -> Column:
    """A fixed instant as a timestamp literal (UTC when no zone is given)."""
    if isinstance(as_of, datetime):
        moment = as_of if as_of.tzinfo else as_of.replace(tzinfo=timezone.utc)
        text = moment.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%fZ")
    else:
        text = as_of
    return parse_instant(F.lit(text))


def finished_before(date_end: Column, as_of: str | datetime | None = None) -> Column:
    """True when the session ended strictly before ``as_of``; never NULL.

    A missing, empty or malformed end counts as not finished. Without ``as_of``
    the statement's current time is used.
    """
    moment = F.current_timestamp() if as_of is None else as_of_literal(as_of)
    return F.coalesce(date_end < moment, F.lit(False))

"""Comparison helpers: rows as sorted, normalised tuples."""

from __future__ import annotations

import datetime
import math
from decimal import Decimal


def norm(v, places: int = 6):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, places)
    if isinstance(v, Decimal):
        return round(float(v), places)
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, places) for x in v)
    return v


def rows(seq) -> list[str]:
    return sorted(repr(tuple(norm(v) for v in r)) for r in seq)


def as_dicts(df) -> list[dict]:
    return [r.asDict() for r in df.collect()]

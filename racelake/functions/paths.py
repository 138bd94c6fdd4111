"""Landing paths: ``{entity}/year={Y}/[round={NN}/]{yyyyMMddTHHmmss}.json``.

The round level holds the meeting key with at least two digits and is absent
for sessions. Values are read from the path text, never from partition
discovery, so a record's own fields are never overridden by its directory.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STAMP_FORMAT = "yyyyMMdd'T'HHmmss"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def landing_year(path: Column | str) -> Column:
    return F.regexp_extract(_col(path), r"(^|/)year=(\d+)(/|$)", 2).try_cast("int")


def landing_round(path: Column | str) -> Column:
    """The round text as written (``'07'``, ``'50012'``); NULL when absent."""
    text = F.regexp_extract(_col(path), r"(^|/)round=([^/]+)/", 2)
    return F.when(text != "", text)


def batch_stamp(path: Column | str) -> Column:
    """The batch stamp in the path (its last ``yyyyMMddTHHmmss``), a UTC instant."""
    text = F.regexp_extract(_col(path), r".*(\d{8}T\d{6})", 1)
    return F.when(text != "", F.try_to_timestamp(text, F.lit(STAMP_FORMAT)))


def season_predicate(path: Column | str, entity: str, season: int) -> Column:
    """Rows landed under ``{entity}/year={season}/``; a prefix, so that Parquet row groups of other seasons are skipped."""
    return _col(path).startswith(f"{entity}/year={int(season)}/")


def round_label(meeting_key: Column | str) -> Column:
    """Partition label of a meeting: at least two digits, 0 when unknown."""
    return F.format_string("%02d", F.coalesce(_col(meeting_key).cast("bigint"), F.lit(0).cast("bigint")))

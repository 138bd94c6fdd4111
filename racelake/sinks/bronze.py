"""Land raw records as JSON Lines under ``{entity}/year=Y/[round=NN/]batch=STAMP/``.

Each record is written as the JSON text it arrived with, so unknown and nested
fields and non-ASCII text survive. The round level holds the meeting key with
at least two digits (``00`` when unknown) and is absent for sessions; the batch
level holds the run's UTC stamp. A batch that lands again replaces its own files and
no others, so a run can be repeated, and an empty batch writes nothing, not even a folder. Callers pass materialised
(checkpointed) records, so the emptiness check costs no second fetch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from racelake.functions.paths import round_label


def land_records(records: DataFrame, root: str, entity: str, batch: str | Column) -> None:
    """Land ``records`` (columns ``record``, ``year`` and, except sessions, ``meeting_key``) as one batch, or as one for each value."""
    cols = [F.col("record"), F.col("year").cast("int").alias("year")]
    parts = ["year"]
    if entity != "sessions":
        cols.append(round_label("meeting_key").alias("round"))
        parts.append("round")
    cols.append((F.lit(batch) if isinstance(batch, str) else batch).alias("batch"))
    parts.append("batch")
    out = records.select(*cols)
    if out.isEmpty():
        return
    out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*parts).option("compression", "none").text(f"{root.rstrip('/')}/{entity}")

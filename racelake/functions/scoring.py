"""Championship points by finishing position."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Points for finishing positions 1..10 of a grand prix.
RACE_POINTS = [25, 18, 15, 12, 10, 8, 6, 4, 2, 1]
# Points for finishing positions 1..8 of a sprint.
SPRINT_POINTS = [8, 7, 6, 5, 4, 3, 2, 1]


def _lookup(position: Column, table: list[int]) -> Column:
    arr = F.array(*[F.lit(p) for p in table])
    return F.when(
        position.between(1, len(table)), F.element_at(arr, position.cast("int"))
    ).otherwise(F.lit(0))


def race_points(position: Column, is_sprint: Column) -> Column:
    """Points scored: the sprint scale for sprints, the race scale otherwise."""
    return F.when(is_sprint, _lookup(position, SPRINT_POINTS)).otherwise(
        _lookup(position, RACE_POINTS)
    ).cast("bigint")

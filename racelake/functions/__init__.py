"""Column functions: instants, numbers, landing paths and scoring tables.

All of them build Spark expressions, so they run inside whole-stage codegen.
"""

from racelake.functions.numeric import (
    half_up_div,
    mean_r2,
    mean_r3_millis,
    nan_to_null,
    r3,
    to_millis,
    whole_number,
)
from racelake.functions.paths import batch_stamp, landing_round, landing_year, season_predicate
from racelake.functions.scoring import race_points
from racelake.functions.timefmt import finished_before, parse_instant

__all__ = [
    "batch_stamp",
    "finished_before",
    "half_up_div",
    "landing_round",
    "landing_year",
    "mean_r2",
    "mean_r3_millis",
    "nan_to_null",
    "parse_instant",
    "r3",
    "race_points",
    "season_predicate",
    "to_millis",
    "whole_number",
]

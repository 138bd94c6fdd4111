"""A lazily built view of one landing root: raw, silver and gold DataFrames.

Nothing here runs a Spark action; every attribute is a logical plan that
Catalyst prunes to what a caller finally selects. Jobs that publish tables
(``racelake.jobs``) read these plans once and write them.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from racelake.plans import gold, silver
from racelake.sources.landing import read_raw


class Lake:
    """Raw landings under ``root`` (optionally one season) and the tables built on them."""

    def __init__(self, spark: SparkSession, root: str, season: int | None = None):
        self.spark = spark
        self.root = root
        self.season = season

    def raw(self, entity: str) -> DataFrame:
        return read_raw(self.spark, self.root, entity, self.season)

    # silver -----------------------------------------------------------------
    @cached_property
    def sessions(self) -> DataFrame:
        return silver.silver_table(self.raw("sessions"), "sessions")

    @cached_property
    def drivers(self) -> DataFrame:
        return silver.silver_table(self.raw("drivers"), "drivers")

    @cached_property
    def laps(self) -> DataFrame:
        return silver.silver_table(self.raw("laps"), "laps")

    @cached_property
    def pit_stops(self) -> DataFrame:
        return silver.silver_table(self.raw("pit_stops"), "pit_stops")

    @cached_property
    def positions(self) -> DataFrame:
        return silver.silver_table(self.raw("positions"), "positions")

    # silver of race sessions, cut before copies are compared: the session is part of every key
    def _of_races(self, entity: str) -> DataFrame:
        return silver.silver_table(gold.of_races(self.raw(entity), self.races), entity)

    @cached_property
    def race_laps(self) -> DataFrame:
        return self._of_races("laps")

    @cached_property
    def race_pit_stops(self) -> DataFrame:
        return self._of_races("pit_stops")

    @cached_property
    def race_positions(self) -> DataFrame:
        return self._of_races("positions")

    # gold -------------------------------------------------------------------
    @cached_property
    def races(self) -> DataFrame:
        return gold.races(self.sessions)

    @cached_property
    def dim_drivers(self) -> DataFrame:
        return gold.dim_drivers(self.drivers)

    @cached_property
    def final_positions(self) -> DataFrame:
        return gold.final_positions(self.race_positions)

    @cached_property
    def race_results(self) -> DataFrame:
        return gold.fct_race_results(self.sessions, self.race_positions, self.race_laps, self.race_pit_stops, self.dim_drivers, races_only=True)

    @cached_property
    def pit_stop_analysis(self) -> DataFrame:
        return gold.fct_pit_stop_analysis(self.sessions, self.race_pit_stops, self.dim_drivers)

    @cached_property
    def driver_performance(self) -> DataFrame:
        return gold.agg_driver_performance(self.race_results)

"""Reusable keyed operators over any DataFrame: column names are arguments."""

from racelake.operators.dedup import latest_per_key
from racelake.operators.ranking import first_per_group, top_n_per_group

__all__ = ["first_per_group", "latest_per_key", "top_n_per_group"]

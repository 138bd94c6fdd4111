"""Silver: typed, deduplicated, validated entity tables.

For every entity the same three steps run, driven by its spec:

1. conform: select the spec's columns with their types; ISO text becomes an
   instant; integers sent as ``3.0`` read as 3;
2. deduplicate on the typed key, newest batch first (``latest_per_key``);
3. validate: NaN counts as NULL, then the entity's rule drops rows.

Dedup runs before validation, so an invalid newest copy removes its key rather
than resurrecting an older valid one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from racelake.functions.numeric import nan_to_null, whole_number
from racelake.functions.timefmt import parse_instant
from racelake.operators.dedup import latest_per_key
from racelake.specs import ENTITIES, LINEAGE, Entity

_INTEGRAL = (T.LongType, T.IntegerType, T.ShortType)


def typed_columns(raw: DataFrame, entity: Entity, keep_extras: bool = False) -> list[Column]:
    """The entity's columns with their types, from raw records; absent fields become typed NULLs."""
    present = set(raw.columns)
    raw_types = {f.name: f.dataType for f in raw.schema.fields}
    cols = []
    wanted = entity.columns + (entity.raw_extra if keep_extras else [])
    for name, dtype in wanted:
        if name not in present:
            cols.append(F.lit(None).cast(dtype).alias(name))
        elif name in entity.instants:
            cols.append(parse_instant(name).alias(name) if isinstance(raw_types[name], T.StringType)
                        else F.col(name).cast(dtype).alias(name))
        elif isinstance(dtype, _INTEGRAL) and not isinstance(raw_types[name], _INTEGRAL):
            cols.append(whole_number(name, dtype.simpleString()).alias(name))
        elif raw_types[name] == dtype:
            cols.append(F.col(name))
        else:
            cols.append(F.col(name).try_cast(dtype).alias(name))
    return cols


def conform(raw: DataFrame, entity: Entity, keep_extras: bool = False, lineage: bool = True, also: Sequence[Column] = ()) -> DataFrame:
    """Typed projection of raw records, and the columns ``also``; absent fields become typed NULLs."""
    cols = typed_columns(raw, entity, keep_extras)
    if lineage:
        cols += [F.col(c) for c in LINEAGE]
    return raw.select(*cols, *also)


def cluster_columns(entity: Entity) -> list[str]:
    """The key prefix silver rows are partitioned on: session and driver where both exist."""
    return [c for c in ("session_key", "driver_number") if c in entity.key]


def latest_copies(raw: DataFrame, entity: Entity, keep_extras: bool = False, cluster: bool = False) -> DataFrame:
    """Newest copy per typed key, lineage kept, no value filter.

    Every copy crosses the network, typed, as instants are much smaller than
    their text. By default rows are dealt out by the whole key; with
    ``cluster=True`` by session and driver, which per-driver models reuse.
    """
    typed = conform(raw, entity, keep_extras=keep_extras)
    return latest_per_key(typed, entity.key, LINEAGE, cluster=cluster_columns(entity) if cluster else None)


def normalise(df: DataFrame, entity: Entity) -> DataFrame:
    """NaN becomes NULL in every double column."""
    cols = []
    for name, dtype in entity.columns:
        cols.append(nan_to_null(name).alias(name) if isinstance(dtype, T.DoubleType) else F.col(name))
    extras = [c for c in df.columns if c not in entity.names]
    return df.select(*cols, *extras)


def validated(latest: DataFrame, entity: Entity) -> DataFrame:
    """Apply the entity's rule to deduplicated rows; lineage columns are kept."""
    return normalise(latest, entity).filter(entity.valid())


def silver_table(raw: DataFrame, entity: Entity | str, cluster: bool = False) -> DataFrame:
    """The silver table of one entity from its raw landings; with ``cluster``, partitioned by session and driver."""
    spec = ENTITIES[entity] if isinstance(entity, str) else entity
    return validated(latest_copies(raw, spec, cluster=cluster), spec).select(*spec.names)


def silver_with_lineage(raw: DataFrame, entity: Entity | str) -> DataFrame:
    """Silver rows plus the chosen copy's ``ingested_at`` and ``source_file``."""
    spec = ENTITIES[entity] if isinstance(entity, str) else entity
    return validated(latest_copies(raw, spec), spec).select(*spec.names, *LINEAGE)


def rejected(raw: DataFrame, entity: Entity | str) -> DataFrame:
    """Deduplicated rows that fail the entity's rule (the quarantine)."""
    spec = ENTITIES[entity] if isinstance(entity, str) else entity
    return normalise(latest_copies(raw, spec), spec).filter(~spec.valid())

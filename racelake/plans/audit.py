"""Landing audits: row counts, copies, repeats, late rows, partitions, completeness.

Each audit is one or two aggregations per entity over the raw landings, unioned
into one small report. Keys are the silver keys computed on typed raw values
(positions by parsed instant), with NULL key parts grouping together.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from racelake.functions.paths import batch_stamp, landing_round, landing_year
from racelake.operators.stats import join_groups
from racelake.plans import silver
from racelake.specs import ENTITIES, LINEAGE


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def raw_row_audit(raw: dict[str, DataFrame]) -> DataFrame:
    """Rows per entity: landed, distinct typed keys, and surviving silver."""
    frames = []
    for name, df in raw.items():
        spec = ENTITIES[name]
        latest = silver.latest_copies(df, spec)
        keyed = latest.filter(F.col("session_key").isNotNull()) if name == "sessions" else latest
        zero = F.lit(0).cast("bigint")
        counts = silver.normalise(keyed, spec).agg(
            zero.alias("raw_rows"), F.count(F.lit(1)).alias("deduplicated_rows"),
            F.count_if(spec.valid()).alias("silver_rows"),
        )
        raw_n = df.agg(F.count(F.lit(1)).alias("raw_rows"), zero.alias("deduplicated_rows"), zero.alias("silver_rows"))
        frames += [f.withColumn("entity", F.lit(name)) for f in (raw_n, counts)]
    return _union(frames).groupBy("entity").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("raw_rows", "deduplicated_rows", "silver_rows")]
    )


def snapshot_copies(raw: dict[str, DataFrame]) -> DataFrame:
    """Per entity: keys, distinct copies, keys landed by several batches, keys whose values changed."""
    frames = []
    for name, df in raw.items():
        spec = ENTITIES[name]
        # Exact repeats are judged on the landed text; keys and values on typed values.
        # Rows are dealt out by typed key once, which serves both the repeats and the keys.
        keys = [f"_key_{k}" for k in spec.key]
        typed = silver.conform(df, spec, lineage=False, also=[F.struct(*df.columns).alias("_row")])
        landed = typed.select("_row.*", *[F.col(k).alias(a) for k, a in zip(spec.key, keys, strict=True)])
        copies = silver.conform(landed.repartition(*keys).distinct(), spec, keep_extras=True, also=[F.col(k) for k in keys])
        values = [c for c in copies.columns if c not in (*spec.key, *keys, *LINEAGE)]
        per_key = copies.groupBy(*keys).agg(
            F.count(F.lit(1)).alias("_copies"),
            (F.min("ingested_at") != F.max("ingested_at")).alias("_again"),
            (F.min(F.struct(*values)) != F.max(F.struct(*values))).alias("_changed"),
        )
        # a session without a key is a copy of nothing, but a landed row all the same
        keyed = F.col("_key_session_key").isNotNull() if name == "sessions" else F.lit(True)
        frames.append(per_key.agg(
            F.count_if(keyed).alias("keys"),
            F.sum("_copies").cast("bigint").alias("copies"),
            F.count_if(keyed & F.col("_again")).alias("multi_copy_keys"),
            F.count_if(keyed & F.col("_changed")).alias("changed_keys"),
        ).select(F.lit(name).alias("entity"), "keys", "copies", "multi_copy_keys", "changed_keys"))
    return _union(frames)


def exact_duplicate_rows(raw: dict[str, DataFrame]) -> DataFrame:
    """Rows landed twice verbatim (lineage included) and the files holding them."""
    frames = []
    for name, df in raw.items():
        grouped = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        frames.append(grouped.agg(
            F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("duplicate_rows"),
            F.count_distinct(F.when(F.col("_n") > 1, F.col("source_file"))).alias("affected_files"),
        ).select(F.lit(name).alias("entity"), "duplicate_rows", "affected_files"))
    return _union(frames)


def late_arrivals(raw: dict[str, DataFrame], entities: tuple[str, ...] = ("laps", "positions")) -> DataFrame:
    """Keys first landed after their session's first landing, per entity and session."""
    frames = []
    for name in entities:
        spec = ENTITIES[name]
        typed = silver.conform(raw[name], spec)
        first_key = typed.groupBy(*spec.key).agg(F.min("ingested_at").alias("_key_first"))
        first_session = first_key.groupBy("session_key").agg(F.min("_key_first").alias("_session_first"))
        delay = F.unix_timestamp("_key_first") - F.unix_timestamp("_session_first")
        late = join_groups(first_key, first_session, ["session_key"]).filter(
            F.col("_key_first") > F.col("_session_first")
        )
        frames.append(late.groupBy("session_key").agg(
            F.count(F.lit(1)).alias("late_keys"), F.max(delay).cast("bigint").alias("max_delay_seconds")
        ).select(F.lit(name).alias("entity"), "session_key", "late_keys", "max_delay_seconds"))
    return _union(frames)


def with_lineage_parts(df: DataFrame) -> DataFrame:
    """Add ``year``, ``round`` and ``batch_stamp`` parsed from ``source_file``."""
    return df.withColumns({
        "year": landing_year("source_file"),
        "round": landing_round("source_file"),
        "batch_stamp": batch_stamp("source_file"),
    })


def bronze_lineage(raw_positions: DataFrame) -> DataFrame:
    """Every landed position row with the batch lineage read from its path."""
    return with_lineage_parts(raw_positions).select(
        "session_key", "driver_number", "position", "date", "year", "round", "batch_stamp"
    )


def bronze_partitions(raw: dict[str, DataFrame]) -> DataFrame:
    """Landing partitions and batches per entity, with their row counts."""
    frames = []
    for name, df in raw.items():
        parts = with_lineage_parts(df.select("source_file"))
        frames.append(parts.groupBy("year", "round", "batch_stamp").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("entity"), "year", "round", "batch_stamp", "rows"
        ))
    return _union(frames)


def session_completeness(sessions: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Which silver sessions have drivers, laps, pit stops and positions in silver."""
    out = sessions.select("session_key", "session_type")
    for name in ("drivers", "laps", "pit_stops", "positions"):
        present = tables[name].select("session_key").distinct().withColumn(f"has_{name}", F.lit(True))
        out = out.join(present, "session_key", "left").withColumn(
            f"has_{name}", F.coalesce(F.col(f"has_{name}"), F.lit(False))
        )
    pits_needed = F.coalesce(F.col("session_type") != "Qualifying", F.lit(True))
    complete = (
        F.col("has_drivers") & F.col("has_laps") & F.col("has_positions") & (F.col("has_pit_stops") | ~pits_needed)
    )
    return out.select("session_key", "session_type", "has_drivers", "has_laps", "has_pit_stops", "has_positions",
                      complete.alias("complete"))


QUARANTINE_MEASURE = {"laps": "lap_duration", "pit_stops": "pit_duration", "positions": "position"}


def silver_quarantine(raw: dict[str, DataFrame]) -> DataFrame:
    """Newest copies that fail the silver rules, with the first rule they fail."""
    frames = []
    for name, measure in QUARANTINE_MEASURE.items():
        spec = ENTITIES[name]
        bad = silver.rejected(raw[name], spec)
        m = F.col(measure)
        reason = F.when(m.isNull(), "null_value").when(m <= 0, "non_positive")
        if name == "pit_stops":
            reason = reason.when(m >= 120, "too_long")
        lap = F.col("lap_number") if "lap_number" in spec.names else F.lit(None).cast("int")
        frames.append(bad.select(
            F.lit(name).alias("entity"), "session_key", "driver_number", lap.alias("lap_number"),
            reason.alias("reason"),
        ))
    return _union(frames)


def orphan_records(sessions: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Silver rows whose session, or else whose driver entry, is missing; counted per session and driver.

    NULL keys match nothing. Rows are counted before the joins, so a busy driver costs one row.
    """
    known = sessions.select("session_key", F.lit(True).alias("_session"))
    entered = tables["drivers"].select("session_key", "driver_number", F.lit(True).alias("_driver"))
    frames = []
    for name, df in tables.items():
        counts = df.groupBy("session_key", "driver_number").agg(F.count(F.lit(1)).alias("rows"))
        found = counts.join(known, "session_key", "left").join(entered, ["session_key", "driver_number"], "left")
        missing = F.when(F.col("_session").isNull(), "session").when(F.col("_driver").isNull(), "driver")
        frames.append(found.withColumn("missing", missing).filter(F.col("missing").isNotNull()).select(
            F.lit(name).alias("entity"), "session_key", "driver_number", "missing", "rows"))
    return _union(frames)

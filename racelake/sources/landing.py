"""Read landed (bronze) records.

Two physical layouts carry the same rows:

* columnar landing tables, one per entity (``raw_{entity}``), each row holding
  the record plus ``ingested_at`` and ``source_file`` lineage;
* JSON landing folders ``{entity}/year=Y/[round=NN/]{stamp}.json`` as written by
  the ingest job (JSON Lines) or by older loaders (one indented array per file).

Both come out with the declared raw schema, so nothing is inferred per run.
A season read keeps only rows landed under ``year={season}``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from racelake.functions.numeric import whole_number
from racelake.functions.paths import batch_stamp, season_predicate
from racelake.specs import ENTITIES, LINEAGE, Entity

RAW_TABLES = {name: f"raw_{name}" for name in ENTITIES}


def read_raw(spark: SparkSession, root: str, entity: str, season: int | None = None) -> DataFrame:
    """One columnar landing table; optionally only one season's landings."""
    df = spark.read.parquet(f"{root.rstrip('/')}/{RAW_TABLES[entity]}.parquet")
    if season is not None:
        df = df.filter(season_predicate("source_file", entity, season))
    return df


def read_raw_tables(spark: SparkSession, root: str, season: int | None = None) -> dict[str, DataFrame]:
    return {name: read_raw(spark, root, name, season) for name in ENTITIES}


COMPACTED_PARTITIONS = [T.StructField("year", T.IntegerType()), T.StructField("round", T.StringType())]


def read_compacted_landing(spark: SparkSession, root: str, entity: str, season: int | None = None) -> DataFrame:
    """Landings rewritten as columnar files under ``{root}/{entity}/year=/round=``.

    A season read is a partition filter on ``year``, so only that season's
    folders are listed and scanned. Partition values keep their text.
    """
    spec = ENTITIES[entity]
    schema = T.StructType(
        spec.raw_schema.fields
        + [T.StructField("ingested_at", T.TimestampType(), True), T.StructField("source_file", T.StringType(), True)]
        + COMPACTED_PARTITIONS
    )
    try:
        df = spark.read.schema(schema).parquet(f"{root.rstrip('/')}/{entity}")
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return empty_raw(spark, spec)
        raise
    if season is not None:
        df = df.filter(F.col("year") == int(season))
    return df.drop("year", "round")


def empty_raw(spark: SparkSession, entity: Entity) -> DataFrame:
    schema = T.StructType(
        entity.raw_schema.fields
        + [T.StructField("ingested_at", T.TimestampType(), True), T.StructField("source_file", T.StringType(), True)]
    )
    return spark.createDataFrame([], schema)


def typed_text(spec: Entity) -> list:
    """Landed text fields cast to the columnar landing types; instants stay text."""
    cols = []
    for field in spec.raw_schema.fields:
        name, dtype = field.name, field.dataType
        if isinstance(dtype, (T.ArrayType, T.StringType)):
            cols.append(F.col(name))
        elif isinstance(dtype, (T.LongType, T.IntegerType)):
            cols.append(whole_number(name, dtype.simpleString()).alias(name))
        elif isinstance(dtype, T.BooleanType):
            cols.append(F.lower(F.col(name)).try_cast("boolean").alias(name))
        else:
            cols.append(F.col(name).try_cast(dtype).alias(name))
    return cols


def read_json_landing(
    spark: SparkSession,
    root: str,
    entity: str,
    season: int | None = None,
    layout: str = "lines",
    infer: bool = False,
) -> DataFrame:
    """Records of one entity from a JSON landing folder, with lineage columns.

    ``layout="lines"`` reads JSON Lines part files (splittable); ``"array"``
    reads one JSON array per ``*.json`` file; ``"both"`` unions the two by
    column name. By default the entity's declared schema is used; with
    ``infer=True`` Spark infers the fields from all records (on the
    executors) and the spec's columns are then aligned by name, absent ones
    as NULL. A missing folder gives an empty typed table. ``source_file`` is the path from the entity folder down and
    ``ingested_at`` the batch stamp, taken from the path: the folder names
    never override record fields.
    """
    spec = ENTITIES[entity]
    if layout == "both":
        lines = read_json_landing(spark, root, entity, season, "lines", infer)
        arrays = read_json_landing(spark, root, entity, season, "array", infer)
        return lines.unionByName(arrays, allowMissingColumns=True)
    base = f"{root.rstrip('/')}/{entity}"
    path = f"{base}/year={int(season)}" if season is not None else base
    reader = spark.read.option("recursiveFileLookup", "true").option("mode", "PERMISSIVE")
    if not infer:
        reader = reader.schema(spec.landing_schema)
    else:
        # Scalars as text, so inference never widens a field the typing step casts anyway.
        reader = reader.option("primitivesAsString", "true")
    if layout == "array":
        reader = reader.option("multiLine", "true").option("pathGlobFilter", "*.json")
    elif layout == "lines":
        reader = reader.option("pathGlobFilter", "part-*")
    else:
        raise ValueError(f"unknown landing layout {layout!r}")
    try:
        df = reader.json(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return empty_raw(spark, spec)
        raise
    if infer:
        present = set(df.columns)
        df = df.select(*[F.col(f.name) if f.name in present else F.lit(None).cast(f.dataType).alias(f.name)
                         for f in spec.landing_schema.fields], "_metadata")
    full_path = F.col("_metadata.file_path")
    rel = F.regexp_extract(full_path, rf"({entity}/year=.*)$", 1)
    return df.select(
        *typed_text(spec),
        F.coalesce(batch_stamp(rel), F.col("_metadata.file_modification_time")).alias("ingested_at"),
        rel.alias("source_file"),
    )


__all__ = [
    "LINEAGE", "RAW_TABLES", "empty_raw", "read_compacted_landing", "read_json_landing", "read_raw", "read_raw_tables",
]

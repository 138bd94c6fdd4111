"""The REST feed as DataFrames: requests, responses and decoded records.

A response row holds ``response_id, endpoint, query, session_key, status,
fetched_at, body``. Bodies of successful calls are JSON arrays of records.
Decoding is done by Spark's JSON functions on the executors:

* ``from_json(body, array<string>)`` splits an array into its elements, each
  re-encoded as compact JSON with every field (nested ones included);
* typed decoding reads every scalar as text first and then casts it, so an
  integer sent as ``3.0`` reads as 3 and a missing or explicit null is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from racelake.functions.numeric import whole_number
from racelake.functions.timefmt import parse_instant
from racelake.specs import BY_ENDPOINT, DETAIL_ENDPOINTS, ENTITIES, Entity

RESPONSE_SCHEMA = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("endpoint", T.StringType()),
    T.StructField("query", T.StringType()),
    T.StructField("session_key", T.LongType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

OK = 200


def entity_of(endpoint: Column) -> Column:
    """Feed endpoint to entity name: ``pit`` lands as ``pit_stops``, ``position`` as ``positions``."""
    expr = F.lit(None).cast("string")
    for ep, spec in BY_ENDPOINT.items():
        expr = F.when(endpoint == ep, F.lit(spec.name)).otherwise(expr)
    return expr


def record_texts(responses: DataFrame) -> DataFrame:
    """One row per array element of every successful body: ``record`` is its compact JSON."""
    ok = responses.filter(F.col("status") == OK)
    elements = F.from_json(F.col("body"), T.ArrayType(T.StringType()))
    return ok.select("*", F.posexplode(elements).alias("element_index", "record")).drop("body")


def typed_fields(record: Column, entity: Entity) -> list[Column]:
    """Typed silver-layout columns decoded from a record's JSON text."""
    parsed = F.from_json(record, entity.landing_schema)
    cols = []
    for name, dtype in entity.columns:
        raw = parsed[name]
        if name in entity.instants:
            cols.append(parse_instant(raw).alias(name))
        elif isinstance(dtype, (T.LongType, T.IntegerType)):
            cols.append(whole_number(raw, dtype.simpleString()).alias(name))
        elif isinstance(dtype, T.BooleanType):
            cols.append(F.lower(raw).try_cast("boolean").alias(name))
        else:
            cols.append(raw.try_cast(dtype).alias(name))
    return cols


def scan_sessions(responses: DataFrame) -> DataFrame:
    """Typed session records from the sessions feed, in response order."""
    recs = record_texts(responses.filter(F.col("endpoint") == ENTITIES["sessions"].endpoint))
    typed = recs.select("response_id", "element_index", *typed_fields(F.col("record"), ENTITIES["sessions"]))
    return typed


def fanout_records(responses: DataFrame) -> DataFrame:
    """Every successful detail response element as a record tagged by entity."""
    recs = record_texts(responses.filter(F.col("endpoint").isin(*DETAIL_ENDPOINTS)))
    return recs.select(
        "response_id",
        entity_of(F.col("endpoint")).alias("entity"),
        whole_number(F.get_json_object("record", "$.session_key")).alias("session_key"),
        whole_number(F.get_json_object("record", "$.driver_number")).alias("driver_number"),
        "record",
    )


def failures(responses: DataFrame) -> DataFrame:
    """Failed requests as rows: the error is the body text (NULL when there is none)."""
    return responses.filter(F.col("status") != OK).select(
        "response_id", "endpoint", "session_key", "status", F.col("body").alias("error")
    )


def lap_records(responses: DataFrame) -> DataFrame:
    """Lap records of successful laps responses, aligned by name whatever fields each record has."""
    recs = record_texts(responses.filter(F.col("endpoint") == ENTITIES["laps"].endpoint))
    return recs.select(*typed_fields(F.col("record"), ENTITIES["laps"]))


def field_types(responses: DataFrame) -> DataFrame:
    """How often each field of the feed's records came with which JSON type, and in which responses.

    One row per entity, field and type; a record without a field that others have counts as ``absent``.
    Records are read as variants, so every field is seen in one pass, whatever its type. A variant takes 3.0 for
    an integer, so numbers are told apart by their text.
    """
    records = record_texts(responses).select(
        "response_id", entity_of(F.col("endpoint")).alias("entity"), F.try_parse_json("record").alias("record"),
        F.from_json("record", "map<string, string>").alias("texts"))
    fields = records.lateralJoin(responses.sparkSession.tvf.variant_explode(F.col("record").outer())).select(
        "response_id", "entity", F.col("key").alias("field"), F.schema_of_variant("value").alias("kind"), F.col("texts")[F.col("key")].alias("text"))
    kind = F.col("kind")
    name = (F.when(kind == "VOID", "null").when(kind == "BOOLEAN", "boolean").when(kind == "STRING", "string")
            .when(kind.startswith("ARRAY"), "array").when(kind.startswith("OBJECT"), "object")
            .when(F.col("text").rlike("[.eE]"), "decimal").otherwise("integer"))
    seen = fields.groupBy("entity", "response_id", "field", name.alias("type")).agg(F.count("*").alias("records"))
    # of each response, the records without a field that the entity has somewhere
    sizes = records.groupBy("entity", "response_id").agg(F.count("*").alias("n"))
    having = seen.groupBy("entity", "response_id", "field").agg(F.sum("records").alias("having"))
    absent = (sizes.join(seen.select("entity", "field").distinct(), "entity").join(having, ["entity", "response_id", "field"], "left")
              .select("entity", "response_id", "field", F.lit("absent").alias("type"), (F.col("n") - F.coalesce("having", F.lit(0))).alias("records"))
              .where("records > 0"))
    return seen.unionByName(absent).groupBy("entity", "field", "type").agg(
        F.sum("records").alias("records"), F.min("response_id").alias("first_response_id"), F.max("response_id").alias("last_response_id"))


def pending_after_failure(responses: DataFrame) -> DataFrame:
    """Per session with a failed call: the first failure and the entities still to fetch.

    A race's detail feeds are fetched in a fixed order, and a failure stops the
    race, so everything from the failed feed onwards is pending. A failed
    sessions call stops the whole run; it is listed with a NULL session key.
    """
    order = F.array(*[F.lit(e) for e in DETAIL_ENDPOINTS])
    failed = responses.filter(F.col("status") != OK)
    first = failed.groupBy("session_key").agg(
        F.min_by(F.struct("endpoint", "status"), F.col("response_id")).alias("_f")
    )
    ep = F.col("_f.endpoint")
    pos = F.array_position(order, ep)
    pending = F.when(
        ep == ENTITIES["sessions"].endpoint, F.concat(F.array(F.lit(ENTITIES["sessions"].endpoint)), order)
    ).otherwise(F.slice(order, F.greatest(pos, F.lit(1)).cast("int"), F.lit(len(DETAIL_ENDPOINTS))))
    return first.select(
        "session_key",
        ep.alias("failed_endpoint"),
        F.col("_f.status").alias("status"),
        pending.alias("pending"),
    )

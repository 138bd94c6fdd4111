"""Ingest a season from the feed into raw JSON landings.

1. one sessions request per season; responses are materialised once
   (checkpointed), because fetching is a side effect;
2. sessions records land under ``sessions/year=Y/``;
3. finished races are picked: typed exactly ``Race`` and ended before
   ``as_of``;
4. each race's detail feeds (drivers, laps, pit, position) are requested in
   that order; a failure stops that race only, and other races go on;
5. detail records land under ``{entity}/year=Y/round=NN/``;
6. every response becomes a report row, failures included.

A failed sessions call aborts the run after reporting it: without the full
calendar no race is fetched.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from racelake.config import checkpoint_root
from racelake.functions.timefmt import finished_before
from racelake.sinks.bronze import land_records
from racelake.sources.feed import OK, entity_of, pending_after_failure, record_texts, typed_fields
from racelake.sources.landing import read_json_landing
from racelake.sources.transport import fetch_resuming
from racelake.specs import BY_ENDPOINT, DETAIL_ENDPOINTS, ENTITIES

REPORT_COLUMNS = ["response_id", "entity", "session_key", "status", "records", "landed"]


def season_requests(spark: SparkSession, seasons: list[int]) -> DataFrame:
    rows = [("sessions", f"year={int(y)}", None, int(y)) for y in seasons]
    return spark.createDataFrame(rows, "endpoint string, query string, session_key bigint, season int")


def detail_requests(races: DataFrame) -> DataFrame:
    """One request per race and detail feed, in fetch order."""
    eps = F.array(*[F.lit(e) for e in DETAIL_ENDPOINTS])
    return races.select(
        "session_key", "year", "meeting_key", F.posexplode(eps).alias("feed_order", "endpoint")
    ).select(
        "endpoint", F.concat(F.lit("session_key="), F.col("session_key").cast("string")).alias("query"),
        "session_key", "year", "meeting_key", "feed_order",
    ).orderBy("session_key", "feed_order")


def finished_race_list(sessions_records: DataFrame, as_of) -> DataFrame:
    typed = sessions_records.select("season", *typed_fields(F.col("record"), ENTITIES["sessions"]))
    races = typed.filter((F.col("session_type") == "Race") & finished_before(F.col("date_end"), as_of))
    return races.filter(F.col("session_key").isNotNull()).groupBy("session_key").agg(
        F.first(F.coalesce("year", "season"), ignorenulls=True).alias("year"),
        F.max("meeting_key").alias("meeting_key"),
    )


def report(responses: DataFrame) -> DataFrame:
    n = F.coalesce(F.size(F.from_json("body", T.ArrayType(T.StringType()))), F.lit(-1))
    records = F.when((F.col("status") == OK) & (n > 0), n).otherwise(F.lit(0)).cast("bigint")
    return responses.select(
        "response_id", entity_of(F.col("endpoint")).alias("entity"), "session_key", "status",
        records.alias("records"), ((F.col("status") == OK) & (records > 0)).alias("landed"),
    )


def ingest_season(
    spark: SparkSession,
    transport,
    seasons: list[int],
    landing_root: str,
    as_of=None,
    batch: str | None = None,
    recorded: DataFrame | None = None,
) -> DataFrame:
    """Run one ingest; returns one report row per response.

    ``recorded`` holds the responses of a past run. Those that this run doesn't ask
    for are landed and reported all the same.
    """
    checkpoint_root(spark)
    batch = batch or datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    sess = transport.fetch(season_requests(spark, seasons)).checkpoint(eager=True)
    sess_recs = record_texts(sess)
    land_records(
        sess_recs.select("record", F.coalesce(
            F.get_json_object("record", "$.year").try_cast("double").cast("int"), F.col("season")
        ).alias("year")),
        landing_root, "sessions", batch,
    )
    races = finished_race_list(sess_recs, as_of)
    if sess.filter(F.col("status") != OK).limit(1).count() > 0:
        # A failed calendar call aborts the run: no race is fetched, the failure is reported.
        races = races.limit(0)
    det = transport.fetch_in_order(detail_requests(races)).checkpoint(eager=True)
    if recorded is not None:
        asked = sess.select("response_id").union(det.select("response_id"))
        calendar = sess_recs.select("season", *typed_fields(F.col("record"), ENTITIES["sessions"])).groupBy("session_key").agg(
            F.max(F.coalesce("year", "season")).alias("year"), F.max("meeting_key").alias("meeting_key"))
        rest = recorded.join(asked, "response_id", "left_anti").join(calendar, "session_key", "left")
        det = det.unionByName(rest.withColumn("year", F.coalesce("year", F.year("fetched_at"))), allowMissingColumns=True).checkpoint()
    det_recs = record_texts(det)
    for endpoint in DETAIL_ENDPOINTS:
        entity = [e for e in ENTITIES.values() if e.endpoint == endpoint][0]
        part = det_recs.filter(F.col("endpoint") == endpoint).select("record", "year", "meeting_key")
        land_records(part, landing_root, entity.name, batch)
    return report(sess.unionByName(det, allowMissingColumns=True)).select(*REPORT_COLUMNS)


def response_label(fetched_at: Column | str = "fetched_at", response_id: Column | str = "response_id") -> Column:
    """The batch of one response: a later response has the greater label."""
    fetched_at, response_id = (F.col(c) if isinstance(c, str) else c for c in (fetched_at, response_id))
    return F.concat(F.date_format(fetched_at, "yyyyMMdd'T'HHmmssSSSSSS"), F.format_string("-%019d", response_id))


def land_responses(spark: SparkSession, responses: DataFrame, landing_root: str) -> None:
    """Land every record of the successful ``responses``, each response as a batch of its own.

    A race's year and meeting come from the session records among them; without one, the year is that of the fetch.
    """
    records = record_texts(responses).withColumn("batch", response_label())
    session = records.filter(F.col("endpoint") == ENTITIES["sessions"].endpoint)
    own_year = F.get_json_object("record", "$.year").try_cast("double").cast("int")
    asked_year = F.regexp_extract("query", r"year=(\d+)", 1).try_cast("int")
    land_records(session.withColumn("year", F.coalesce(own_year, asked_year)), landing_root, "sessions", F.col("batch"))
    calendar = session.select(asked_year.alias("season"), *typed_fields(F.col("record"), ENTITIES["sessions"])).groupBy("session_key").agg(
        F.max(F.coalesce("year", "season")).alias("year"), F.max("meeting_key").alias("meeting_key"))
    details = records.join(calendar, "session_key", "left").withColumn("year", F.coalesce("year", F.year("fetched_at")))
    for endpoint in DETAIL_ENDPOINTS:
        land_records(details.filter(F.col("endpoint") == endpoint), landing_root, BY_ENDPOINT[endpoint].name, F.col("batch"))


def landed_responses(spark: SparkSession, landing_root: str) -> dict[str, DataFrame]:
    """The records that ``land_responses`` landed, by entity; their lineage ranks copies by response."""
    label = F.regexp_extract("source_file", "batch=([^/]+)", 1)
    return {name: read_json_landing(spark, landing_root, name).withColumn("source_file", F.concat(F.lit("~"), label)) for name in ENTITIES}


def seasons_in_feed(responses: DataFrame) -> list[int]:
    """Seasons the recorded feed has a sessions call for (a short list)."""
    years = responses.filter(F.col("endpoint") == ENTITIES["sessions"].endpoint).select(
        F.regexp_extract("query", r"year=(\d+)", 1).try_cast("int").alias("y")
    ).distinct().collect()
    return sorted(r["y"] for r in years if r["y"] is not None)


__all__ = [
    "detail_requests", "ingest_season", "land_responses", "landed_responses", "report", "retry_failed", "retry_requests", "season_requests", "seasons_in_feed",
]


def retry_requests(pending: DataFrame, sessions_records: DataFrame) -> DataFrame:
    """Detail requests for the pending feeds of failed races only, in fetch order.

    ``pending`` is the per-race list of feeds still to fetch; the race's year
    and meeting come from its landed session record.
    """
    races = sessions_records.select(*typed_fields(F.col("record"), ENTITIES["sessions"])).groupBy("session_key").agg(
        F.max("year").alias("year"), F.max("meeting_key").alias("meeting_key")
    )
    order = F.array(*[F.lit(e) for e in DETAIL_ENDPOINTS])
    todo = pending.filter(F.col("session_key").isNotNull()).select(
        "session_key", F.explode("pending").alias("endpoint")
    ).filter(F.col("endpoint").isin(*DETAIL_ENDPOINTS))
    return todo.join(races, "session_key", "left").select(
        "endpoint", F.concat(F.lit("session_key="), F.col("session_key").cast("string")).alias("query"),
        "session_key", "year", "meeting_key", (F.array_position(order, F.col("endpoint")) - 1).alias("feed_order"),
    ).orderBy("session_key", "feed_order")


def retry_failed(
    spark: SparkSession, transport, responses: DataFrame, landing_root: str, batch: str | None = None, attempts: int = 1, wait: float = 2.0
) -> DataFrame:
    """Fetch again only the feeds a previous run did not land, land them and report the latest answer to each.

    Answers are kept under ``{landing_root}/_answers``, so a retry that stops midway can be called again.
    """
    batch = batch or datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    sessions_records = record_texts(responses.filter(F.col("endpoint") == ENTITIES["sessions"].endpoint))
    reqs = retry_requests(pending_after_failure(responses), sessions_records)
    det = fetch_resuming(transport, reqs, f"{landing_root.rstrip('/')}/_answers", attempts, wait)
    det_recs = record_texts(det)
    for endpoint in DETAIL_ENDPOINTS:
        entity = [e for e in ENTITIES.values() if e.endpoint == endpoint][0]
        land_records(det_recs.filter(F.col("endpoint") == endpoint).select("record", "year", "meeting_key"),
                     landing_root, entity.name, batch)
    return report(det).select(*REPORT_COLUMNS)

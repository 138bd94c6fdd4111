"""Feed transports: how request rows become response rows.

``HttpTransport`` calls the live API from the executors with ``mapInPandas``;
the number of request partitions bounds the concurrency, and one race's detail
feeds are fetched in order inside one task, stopping at the first failure.
``RecordedTransport`` answers requests from a table of recorded responses (a
join on endpoint and query), which replays a past run exactly.

Requests are rows of ``endpoint, query, session_key`` (plus any context
columns, which are carried through to the responses).
"""

from __future__ import annotations

import json
import urllib.error
import urllib.request
from datetime import datetime, timezone
from time import sleep

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from racelake.sources.feed import OK, RESPONSE_SCHEMA

DEFAULT_TIMEOUT = 30.0


class RecordedTransport:
    """Replays recorded responses: each request gets the recorded answer to the same call."""

    def __init__(self, responses: DataFrame):
        self.responses = responses

    def fetch(self, requests: DataFrame) -> DataFrame:
        context = [c for c in requests.columns if c not in ("endpoint", "query", "session_key")]
        rec = self.responses.select(*RESPONSE_SCHEMA.names)
        joined = requests.select("endpoint", "query", *context).join(rec, ["endpoint", "query"], "inner")
        return joined.select(*RESPONSE_SCHEMA.names, *context)

    fetch_in_order = fetch


def _http_get(url: str, timeout: float) -> tuple[int, str | None]:
    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8")
    except urllib.error.HTTPError as err:
        body = err.read().decode("utf-8", "replace") if err.fp is not None else None
        return err.code, body or None
    except (urllib.error.URLError, TimeoutError, OSError) as err:
        return 599, json.dumps({"detail": str(err)})


class HttpTransport:
    """Live API calls from the executors.

    ``concurrency`` request partitions run at once at most; ``get`` can be
    replaced (for example in tests) by any function ``url -> (status, body)``.
    """

    def __init__(self, base_url: str, concurrency: int = 8, timeout: float = DEFAULT_TIMEOUT, get=None):
        self.base_url = base_url.rstrip("/")
        self.concurrency = concurrency
        self.timeout = timeout
        self.get = get
        self.fetches = 0

    def _schema(self, requests: DataFrame) -> T.StructType:
        extra = [f for f in requests.schema.fields if f.name not in RESPONSE_SCHEMA.names]
        return T.StructType(RESPONSE_SCHEMA.fields + extra)

    def _caller(self):
        base, timeout, get = self.base_url, self.timeout, self.get

        def call(endpoint: str, query: str) -> tuple[int, str | None, datetime]:
            url = f"{base}/{endpoint}?{query}" if query else f"{base}/{endpoint}"
            try:
                status, body = (get or (lambda u: _http_get(u, timeout)))(url)
            except Exception as err:  # whatever a client raises is a failed call: other answers of the task must not be lost
                status, body = 599, json.dumps({"detail": str(err)})
            return status, body, datetime.now(timezone.utc)

        return call

    def fetch(self, requests: DataFrame) -> DataFrame:
        """One call per request row."""
        return self._run(requests, stop_after_failure=False)

    def fetch_in_order(self, requests: DataFrame) -> DataFrame:
        """Calls grouped by ``session_key`` in row order; a failure skips the rest of that session."""
        return self._run(requests, stop_after_failure=True)

    def _run(self, requests: DataFrame, stop_after_failure: bool) -> DataFrame:
        schema = self._schema(requests)
        call = self._caller()
        names = schema.names
        first_id, self.fetches = self.fetches << 48, self.fetches + 1  # ids of one fetch stay below 2^48
        ordered = requests.withColumn("_seq", F.monotonically_increasing_id())
        if stop_after_failure:
            ordered = ordered.repartition(self.concurrency, "session_key").sortWithinPartitions("session_key", "_seq")
        else:
            ordered = ordered.repartition(self.concurrency)

        def run(batches):
            failed = set()
            for pdf in batches:
                for rec in pdf.to_dict("records"):
                    key = rec.get("session_key")
                    if stop_after_failure and key in failed:
                        continue
                    status, body, at = call(rec["endpoint"], rec["query"])
                    if status != 200:
                        failed.add(key)
                    out = {k: v for k, v in rec.items() if k != "_seq"}
                    out.update(status=status, body=body, fetched_at=at, response_id=first_id + int(rec["_seq"]))
                    yield pd.DataFrame([out])[names]

        return ordered.mapInPandas(run, schema)


REQUEST = ["endpoint", "query"]


def journaled(requests: DataFrame, journal: str) -> DataFrame:
    """The answers that ``journal`` holds to any of ``requests``: the successful one of each, or else the latest failure."""
    context = [c for c in requests.columns if c not in RESPONSE_SCHEMA.names]
    try:
        answers = requests.sparkSession.read.schema(RESPONSE_SCHEMA).parquet(journal)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        answers = requests.sparkSession.createDataFrame([], RESPONSE_SCHEMA)
    best = Window.partitionBy(*REQUEST).orderBy((F.col("status") == OK).desc(), F.col("response_id").desc())
    latest = answers.withColumn("nth", F.row_number().over(best)).where("nth = 1").drop("nth")
    return latest.join(requests.select(*REQUEST, *context).dropDuplicates(REQUEST), REQUEST).select(*RESPONSE_SCHEMA.names, *context)


def fetch_resuming(transport, requests: DataFrame, journal: str, attempts: int = 5, wait: float = 2.0) -> DataFrame:
    """Answers to ``requests``, asking only for what ``journal`` has no successful answer to.

    ``journal`` is a shared folder that outlives the run. Every task adds its answers when it ends, whatever becomes of
    the others, so a run that stops midway is taken up by calling this again; a lost executor costs the races
    it was fetching. Failed requests, and those of the same race that a failure held back, are asked again up
    to ``attempts`` times, after ``wait`` seconds at first and twice as long each time.
    """
    for attempt in range(attempts):
        answered = journaled(requests, journal).where(F.col("status") == OK)
        rest = requests.join(answered.select(*REQUEST), REQUEST, "left_anti").select(*requests.columns)
        order = [c for c in ("session_key", "feed_order") if c in rest.columns]
        if rest.isEmpty():
            break
        if attempt:
            sleep(wait * 2 ** (attempt - 1))
        last = journaled(requests, journal).agg(F.max("response_id")).first()[0]
        found = transport.fetch_in_order(rest.orderBy(*order)).withColumn("response_id", F.col("response_id") + F.lit(0 if last is None else last + 1))
        # the second commit algorithm publishes the files of each task as it ends
        found.select(*RESPONSE_SCHEMA.names).write.option("mapreduce.fileoutputcommitter.algorithm.version", "2").mode("append").parquet(journal)
    return journaled(requests, journal)

"""The live feed as a Spark data source: filters become request parameters.

``read_feed(spark, url, "sessions").where("year = 2024")`` makes one call,
``sessions?year=2024``; ``read_feed(spark, url, "laps").where("session_key in (1, 2)")`` makes one
for each session, in as many tasks. Without such a filter the whole feed is asked for at once.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, Filter, In, InputPartition

from racelake.sources.feed import OK, typed_fields
from racelake.sources.transport import DEFAULT_TIMEOUT, _http_get
from racelake.specs import ENTITIES


class Call(InputPartition):
    """One request: a parameter's value, or None for a call without parameters."""


class FeedReader(DataSourceReader):
    def __init__(self, url: str, endpoint: str, parameter: str, get) -> None:
        self.url, self.endpoint, self.parameter, self.get = url.rstrip("/"), endpoint, parameter, get
        self.values: set[int] | None = None

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for f in filters:
            if isinstance(f, (EqualTo, In)) and f.attribute == (self.parameter,):
                found = {v for v in (f.value if isinstance(f, In) else [f.value]) if v is not None}
                self.values = found if self.values is None else self.values & found
            yield f  # Spark applies every filter to the records as well

    def partitions(self) -> list[InputPartition]:
        return [Call(None)] if self.values is None else [Call(v) for v in sorted(self.values)]

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        query = "" if partition.value is None else f"?{self.parameter}={partition.value}"
        status, body = self.get(f"{self.url}/{self.endpoint}{query}")
        if status != OK:
            raise RuntimeError(f"{self.endpoint}{query} answered {status}: {body}")
        for record in json.loads(body):
            value = record.get(self.parameter)
            yield partition.value if value is None else int(value), json.dumps(record, ensure_ascii=False)


class FeedSource(DataSource):
    """Records of one feed entity as JSON text, beside the value that requests select by."""

    @classmethod
    def name(cls) -> str:
        return "racefeed"

    @staticmethod
    def get(url: str) -> tuple[int, str | None]:
        return _http_get(url, DEFAULT_TIMEOUT)

    def parameter(self) -> str:
        return "year" if self.options["entity"] == "sessions" else "session_key"

    def schema(self) -> str:
        return f"{self.parameter()} long, record string"

    def reader(self, schema) -> DataSourceReader:
        return FeedReader(self.options["url"], ENTITIES[self.options["entity"]].endpoint, self.parameter(), self.get)


def read_feed(spark: SparkSession, url: str, entity: str, source: type[FeedSource] = FeedSource) -> DataFrame:
    """Typed records of ``entity`` from the API at ``url``; filters on ``year`` or ``session_key`` select the requests.

    A failed request fails the query. ``source`` may be a subclass that fetches in another way.
    """
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(source)
    records = spark.read.format(source.name()).option("url", url).option("entity", entity).load()
    parameter = records.columns[0]
    typed = typed_fields(F.col("record"), ENTITIES[entity])
    return records.select(*(F.col(parameter) if name == parameter else column for name, column in zip(ENTITIES[entity].names, typed, strict=True)))

"""Publishing tables into catalog namespaces, at places that any later session finds again.

A table lives at ``{root}/{namespace}/{name}`` (``root`` is the session's warehouse unless
given) and is registered as ``namespace.name``. Its rows lie in one folder below that place,
named after how they are laid out. Spark replaces that folder whole when the write has
succeeded, so a write that stops midway leaves the old rows, and there is never a second copy.

A catalog that doesn't know a table, such as that of a new session, registers it from its
place on first use (``table``, ``attach``), clustering included.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LAYOUT = "layout"
PLAIN = "plain"


def _layout(files: list[str]) -> str | None:
    """How stored rows are laid out: bucket count and columns, or ``PLAIN``; None without files."""
    return files[0].split(f"/{LAYOUT}=")[-1].split("/")[0] if files else None


class TableStore:
    def __init__(self, spark: SparkSession, root: str | None = None, fmt: str = "parquet"):
        self.spark = spark
        self.root = (root or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")
        self.fmt = fmt
        self._registered: set[tuple[str, str]] = set()

    def ensure_namespace(self, namespace: str) -> None:
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}`")

    def location(self, namespace: str, name: str) -> str:
        return f"{self.root}/{namespace}/{name}"

    def publish(self, df: DataFrame, namespace: str, name: str, cluster_by: Sequence[str] = ()) -> int:
        """Replace ``namespace.name``, schema included, with ``df``; returns the rows written.

        With ``cluster_by`` the rows are bucketed and
        sorted by those columns, into as many buckets as the session has shuffle partitions,
        and joins and aggregations on them need no shuffle; ``df`` should come partitioned by
        them, so that one task writes a bucket. Only a change of that layout, or
        an empty ``df``, removes the old rows before the new ones are complete.
        """
        self.ensure_namespace(namespace)
        place, before = self.location(namespace, name), self._files(namespace, name)
        buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        layout = ".".join([str(buckets), *cluster_by]) if cluster_by else PLAIN
        replaced = "dynamic" if _layout(before) in (None, layout) else "static"
        writer = (df.withColumn(LAYOUT, F.lit(layout)).write.format(self.fmt).mode("overwrite")
                  .partitionBy(LAYOUT).option("partitionOverwriteMode", replaced))
        if cluster_by:
            # only a catalog table can be written in buckets: this one is forgotten again, its files stay
            passing = f"`{namespace}`.`{name}__written`"
            self.spark.sql(f"DROP TABLE IF EXISTS {passing}")
            writer.bucketBy(buckets, *cluster_by).sortBy(*cluster_by).option("path", place).saveAsTable(passing)
            self.spark.sql(f"DROP TABLE {passing}")
        else:
            writer.save(place)
        if self._files(namespace, name) in ([], before):  # no row, so no folder was replaced
            layout, empty = PLAIN, self.spark.createDataFrame([], df.schema)
            empty.withColumn(LAYOUT, F.lit(layout)).write.format(self.fmt).mode("overwrite").partitionBy(LAYOUT).save(place)
            empty.write.format(self.fmt).mode("overwrite").save(f"{place}/{LAYOUT}={layout}")
        self._register(namespace, name, f"{place}/{LAYOUT}={layout}", df)
        return self.spark.table(f"`{namespace}`.`{name}`").count()

    def table(self, namespace: str, name: str) -> DataFrame:
        """The published table, as this store wrote it or first found it, whichever session published it."""
        layout = None if (namespace, name) in self._registered else _layout(self._files(namespace, name))
        if layout is not None:
            folder = f"{self.location(namespace, name)}/{LAYOUT}={layout}"
            self._register(namespace, name, folder, self.spark.read.format(self.fmt).load(folder))
        return self.spark.table(f"`{namespace}`.`{name}`")

    def attach(self, namespace: str, names: Iterable[str]) -> list[str]:
        """Make the tables that an earlier session published readable by name; returns those that exist."""
        found = [name for name in names if self._files(namespace, name)]
        for name in found:
            self.table(namespace, name)
        return found

    def _files(self, namespace: str, name: str) -> list[str]:
        """The files that hold the table's rows."""
        try:  # a schema is given, so that no file is opened
            stored = self.spark.read.schema(f"{LAYOUT} string").format(self.fmt).load(self.location(namespace, name))
        except AnalysisException as err:
            if err.getCondition() == "PATH_NOT_FOUND":
                return []
            raise
        return sorted(stored.inputFiles())

    def _register(self, namespace: str, name: str, folder: str, df: DataFrame) -> None:
        """Point the catalog's table at ``folder``; a table that already does only reads its files anew."""
        full = f"`{namespace}`.`{name}`"
        self._registered.add((namespace, name))
        self.ensure_namespace(namespace)
        if self.spark.catalog.tableExists(full):
            self.spark.catalog.refreshTable(full)
            about = {r.col_name: r.data_type for r in self.spark.sql(f"DESCRIBE TABLE EXTENDED {full}").collect()}
            same = [(f.name, f.dataType) for f in self.spark.table(full).schema] == [(f.name, f.dataType) for f in df.schema]
            if same and about.get("Location", "").rstrip("/").endswith(folder.split(":", 1)[-1].lstrip("/")):
                return
            if about.get("Type") == "EXTERNAL":  # the catalog forgets it; files are left alone
                self.spark.sql(f"DROP TABLE {full}")
        count, *columns = folder.rsplit("=", 1)[-1].split(".")
        names = ", ".join(f"`{c}`" for c in columns)
        clustered = f"CLUSTERED BY ({names}) SORTED BY ({names}) INTO {count} BUCKETS" if columns else ""
        fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)
        self.spark.sql(f"CREATE TABLE {full} ({fields}) USING {self.fmt} {clustered} LOCATION '{folder}'")

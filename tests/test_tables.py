"""Published tables: one copy at a fixed place, found by sessions whose catalogs never met."""

from __future__ import annotations

import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from racelake.jobs.tables import TableStore
from tests.helpers import rows

OTHER_SESSION = """
import sys
from racelake.config import local_session
from racelake.jobs.tables import TableStore
spark = local_session(cores=2, shuffle_partitions=4)
store = TableStore(spark, sys.argv[1])
assert store.attach("shared", ["pace", "absent"]) == ["pace"]
assert spark.sql("SELECT count(*), sum(v) FROM shared.pace").first() == (3, 3)
assert store.publish(spark.range(5).selectExpr("id", "cast(id as int) as v"), "shared", "pace", ["id"]) == 5
assert spark.table("shared.pace").count() == 5
spark.stop()
"""


def stored_rows(spark, place):
    return spark.read.parquet(place).count()


def test_sessions_with_separate_catalogs_replace_one_table_in_turn(spark, scratch):
    store = TableStore(spark, scratch)
    first = spark.range(3).selectExpr("id", "cast(id as int) as v")
    assert store.publish(first, "shared", "pace", ["id"]) == 3
    subprocess.run([sys.executable, "-c", OTHER_SESSION, scratch], check=True, cwd=os.getcwd())
    assert TableStore(spark, scratch).attach("shared", ["pace"]) == ["pace"]
    assert rows(spark.sql("SELECT id FROM shared.pace").collect()) == rows((i,) for i in range(5))
    assert stored_rows(spark, store.location("shared", "pace")) == 5
    assert store.publish(first, "shared", "pace", ["id"]) == 3
    assert spark.table("shared.pace").count() == 3 == stored_rows(spark, store.location("shared", "pace"))


def test_a_write_that_fails_leaves_the_old_table(spark, scratch):
    store = TableStore(spark, scratch)
    store.publish(spark.range(10), "kept", "numbers")
    broken = spark.range(0, 100, 1, 4).select(
        F.when(F.col("id") < 90, F.col("id")).otherwise(F.raise_error(F.lit("stopped")).cast("long")).alias("id"))
    with pytest.raises(Exception, match="stopped"):
        store.publish(broken, "kept", "numbers")
    assert store.table("kept", "numbers").count() == 10


def test_schema_and_layout_may_change_and_a_table_may_read_itself(spark, scratch):
    store = TableStore(spark, scratch)
    store.publish(spark.range(10), "free", "t")
    store.publish(store.table("free", "t").selectExpr("id + 1 as id", "'é' as name"), "free", "t")
    assert store.table("free", "t").agg(F.min("id"), F.max("name")).first() == (1, "é")
    store.publish(spark.range(4).selectExpr("id", "id % 2 as k"), "free", "t", ["k"])
    assert spark.table("free.t").columns == ["id", "k"] and stored_rows(spark, store.location("free", "t")) == 4


@pytest.mark.parametrize("cluster", [[], ["id"]])
def test_an_empty_result_replaces_all_rows(spark, scratch, cluster):
    store = TableStore(spark, scratch)
    store.publish(spark.range(10), "emptied", "t", cluster)
    assert store.publish(spark.range(0), "emptied", "t", cluster) == 0
    assert spark.table("emptied.t").count() == 0 == store.table("emptied", "t").count()
    assert stored_rows(spark, store.location("emptied", "t")) == 0
    assert store.publish(spark.range(7), "emptied", "t", cluster) == 7
    assert store.table("emptied", "t").count() == 7 == stored_rows(spark, store.location("emptied", "t"))

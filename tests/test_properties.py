"""Property tests: keyed dedup and exact rounding against Python references on generated rows."""

from __future__ import annotations

import math
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from racelake.functions.numeric import half_up_div
from racelake.operators.dedup import latest_per_key

SCHEMA = "k1 bigint, k2 int, ingested_at timestamp, source_file string, v double"
BASE = datetime(2024, 1, 1)

row = st.tuples(
    st.one_of(st.none(), st.integers(0, 2)),
    st.one_of(st.none(), st.integers(0, 1)),
    st.integers(0, 3).map(lambda h: BASE + timedelta(hours=h)),
    st.sampled_from(["a.json", "b.json"]),
    st.one_of(st.none(), st.just(float("nan")), st.floats(-5, 5, allow_nan=False).map(lambda x: round(x, 3))),
)


def rank(r):
    """Greatest ingested_at, then source_file, then value; NULL lowest, NaN highest."""
    v = r[4]
    vk = (0, 0.0) if v is None else (2, 0.0) if math.isnan(v) else (1, v)
    return (r[2], r[3], vk)


def same(a, b):
    return a == b or (isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b))


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(row, min_size=1, max_size=30), parts=st.integers(1, 4))
def test_latest_per_key_matches_reference(spark, rows, parts):
    df = spark.createDataFrame(rows, SCHEMA).repartition(parts)
    got = {(r.k1, r.k2): r for r in latest_per_key(df, ["k1", "k2"], ["ingested_at", "source_file"]).collect()}
    best = {}
    for r in rows:
        k = (r[0], r[1])
        if k not in best or rank(r) > rank(best[k]):
            best[k] = r
    assert set(got) == set(best)
    for k, r in best.items():
        g = got[k]
        assert (g.ingested_at, g.source_file) == (r[2], r[3]) and same(g.v, r[4])


@settings(max_examples=30, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@example(pairs=[(10**17 + 1, 1), (10**17 + 3, 2), (-(10**17) - 5, 3), (4 * 10**18, 3), (-7, 2), (5, 10)])
@given(pairs=st.lists(st.tuples(st.integers(-10**17, 10**17), st.integers(1, 10**7)), min_size=1, max_size=20))
def test_half_up_division_is_exact(spark, pairs):
    df = spark.createDataFrame(pairs, "s bigint, n bigint")
    got = [r.q for r in df.select(half_up_div(F.col("s"), F.col("n")).alias("q")).collect()]
    expected = [int((Decimal(s) / Decimal(n)).quantize(Decimal(1), rounding=ROUND_HALF_UP)) for s, n in pairs]
    assert got == expected

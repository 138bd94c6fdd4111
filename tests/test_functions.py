"""Column functions: instants, finished flags, rounding, lenient integers, landing paths."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from racelake.functions.numeric import half_up_div, mean_r2, mean_r3_millis, to_millis, whole_number
from racelake.functions.paths import batch_stamp, landing_round, landing_year, round_label
from racelake.functions.timefmt import finished_before, parse_instant


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("out")).first()["out"]


def test_parse_instant_forms(spark):
    cases = {
        "2024-05-03T14:10:00+00:00": datetime(2024, 5, 3, 14, 10),
        "2024-05-03T14:10:00Z": datetime(2024, 5, 3, 14, 10),
        "2024-05-03T16:10:00+02:00": datetime(2024, 5, 3, 14, 10),
        "2024-05-03T14:10:00.250000+00:00": datetime(2024, 5, 3, 14, 10, 0, 250000),
        "2024-05-03T14:10:00": datetime(2024, 5, 3, 14, 10),
        "2024-05-03 14:10": None,
        "": None,
        "not a time": None,
        None: None,
    }
    for text, expected in cases.items():
        assert one(spark, parse_instant(F.col("v")), text) == expected, text


def test_finished_before(spark):
    as_of = "2025-06-01T00:00:00Z"
    cases = {
        "2020-03-15T15:00:00+00:00": True,
        "2099-12-31T15:00:00+00:00": False,
        None: False,
        "": False,
        "garbage": False,
        "2025-06-01T00:00:00+00:00": False,
        "2025-05-31T23:59:59": True,
    }
    for text, expected in cases.items():
        assert one(spark, finished_before(parse_instant(F.col("v")), as_of), text) is expected, text


def test_half_up_rounding_is_exact(spark):
    df = spark.createDataFrame([(180003, 2), (139999, 2), (5, 2), (-5, 2), (1, 3), (7, 0)], "s bigint, n bigint")
    got = [r.out for r in df.select(half_up_div(F.col("s"), F.col("n")).alias("out")).collect()]
    assert got == [90002, 70000, 3, -3, 0, None]
    r = spark.createDataFrame([(161251, 2)], "s bigint, n bigint").select(
        mean_r3_millis(F.col("s"), F.col("n")).alias("a"), mean_r2(F.col("s"), F.col("n")).alias("b")
    ).first()
    assert r.a == 80.626 and r.b == 80625.5


def test_millis_of_three_decimal_seconds(spark):
    vals = [90.001, 0.1, 119.999, 23.5]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    assert [r.m for r in df.select(to_millis("v").alias("m")).collect()] == [90001, 100, 119999, 23500]


def test_whole_number(spark):
    df = spark.createDataFrame([("3",), ("3.0",), ("3.5",), ("NaN",), ("x",), (None,)], "v string")
    assert [r.o for r in df.select(whole_number("v").alias("o")).collect()] == [3, 3, None, None, None, None]


def test_landing_path_parts(spark):
    df = spark.createDataFrame(
        [("laps/year=2025/round=01/20250301T120000.json",), ("sessions/year=2025/20250302T000000.json",),
         ("laps/year=2025/round=50012/batch=20250303T010203/part-0.txt",)],
        "p string",
    )
    got = df.select(landing_year("p").alias("y"), landing_round("p").alias("r"), batch_stamp("p").alias("b")).collect()
    assert [(r.y, r.r) for r in got] == [(2025, "01"), (2025, None), (2025, "50012")]
    assert [r.b for r in got] == [datetime(2025, 3, 1, 12), datetime(2025, 3, 2), datetime(2025, 3, 3, 1, 2, 3)]


def test_round_label_pads_to_two_digits(spark):
    df = spark.createDataFrame([(1,), (9,), (1254,), (None,)], "m bigint")
    assert [r.o for r in df.select(round_label("m").alias("o")).collect()] == ["01", "09", "1254", "00"]

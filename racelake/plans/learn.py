"""Learned models with Spark MLlib: lap time, finishing position, pit strategies.

Training and scoring run as distributed MLlib jobs. Rows are split into
training and held-out sets by a hash of their key, so the split is stable
across runs and partitionings; every job scores all rows and flags the
held-out ones, so accuracy can be measured on rows the model never saw.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.regression import LinearRegression
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from racelake.config import checkpoint_root
from racelake.plans.gold import races


def split_flag(key: list[str], test_share: float = 0.2, seed: int = 7) -> F.Column:
    h = F.pmod(F.xxhash64(F.lit(seed), *[F.col(k) for k in key]), F.lit(1000))
    return h < F.lit(int(test_share * 1000))


def lap_time_model(laps: DataFrame, sessions: DataFrame) -> DataFrame:
    """Predict a lap's duration from circuit, driver, lap number and pit-out flag.

    A linear model on one-hot circuit and driver plus lap number and pit-out.
    The Huber loss keeps the few laps under red flags from bending the fit, so
    it trains on all laps but the held-out ones; every lap is scored.
    """
    circuits = sessions.select("session_key", "circuit_short_name")
    data = laps.join(circuits, "session_key", "inner").select(
        "session_key", "driver_number", "lap_number", "lap_duration",
        F.coalesce("circuit_short_name", F.lit("unknown")).alias("circuit"),
        F.coalesce(F.col("driver_number").cast("string"), F.lit("unknown")).alias("driver"),
        F.coalesce(F.col("lap_number"), F.lit(0)).cast("double").alias("lap_no"),
        F.coalesce(F.col("is_pit_out_lap").cast("double"), F.lit(0.0)).alias("pit_out"),
    ).withColumn("held_out", split_flag(["session_key", "driver_number", "lap_number"]))
    stages = [
        StringIndexer(inputCols=["circuit", "driver"], outputCols=["circuit_i", "driver_i"], handleInvalid="keep"),
        OneHotEncoder(inputCols=["circuit_i", "driver_i"], outputCols=["circuit_v", "driver_v"], handleInvalid="keep"),
        VectorAssembler(inputCols=["circuit_v", "driver_v", "lap_no", "pit_out"], outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="lap_duration", regParam=0.01, loss="huber"),
    ]
    train = data.filter(~F.col("held_out"))
    model = Pipeline(stages=stages).fit(train)
    scored = model.transform(data)
    return scored.select("session_key", "driver_number", "lap_number", "circuit", "lap_duration",
                         F.col("prediction").alias("predicted_seconds"), "held_out")


def finish_position_model(grid: DataFrame, results: DataFrame, drivers: DataFrame | None = None) -> DataFrame:
    """Predict the race finishing position from grid position, team and circuit.

    With ``drivers`` the team is the one entered in that race; else it is that of ``results``.

    A ridge-regularised linear model whose penalty is chosen on a validation
    split of the training rows: with little signal the chosen penalty is large
    and the model stays near the mean finish instead of fitting noise.
    """
    if drivers is not None:
        entry = drivers.select("session_key", "driver_number", F.upper(F.trim("team_name")).alias("team_name"))
        results = results.drop("team_name").join(entry, ["session_key", "driver_number"], "left")
    data = grid.join(
        results.select("session_key", "driver_number", "team_name", "circuit_short_name"),
        ["session_key", "driver_number"], "inner",
    ).select(
        "session_key", "driver_number", F.col("grid").cast("double").alias("grid"),
        F.col("final_position").cast("double").alias("final_position"),
        F.coalesce("team_name", F.lit("unknown")).alias("team"),
        F.coalesce("circuit_short_name", F.lit("unknown")).alias("circuit"),
    ).withColumn("held_out", split_flag(["session_key", "driver_number"]))
    checkpoint_root(data.sparkSession)
    data = data.checkpoint()  # every stage and penalty reads these rows again
    stages = [
        StringIndexer(inputCols=["team", "circuit"], outputCols=["team_i", "circuit_i"], handleInvalid="keep"),
        OneHotEncoder(inputCols=["team_i", "circuit_i"], outputCols=["team_v", "circuit_v"], handleInvalid="keep"),
        VectorAssembler(inputCols=["grid", "team_v", "circuit_v"], outputCol="features"),
    ]
    reg = LinearRegression(featuresCol="features", labelCol="final_position", elasticNetParam=0.0)
    grid_search = TrainValidationSplit(
        estimator=reg,
        estimatorParamMaps=ParamGridBuilder().addGrid(reg.regParam, [0.01, 0.1, 1.0, 10.0, 100.0]).build(),
        evaluator=RegressionEvaluator(labelCol="final_position", metricName="rmse"),
        trainRatio=0.75, seed=13, parallelism=5,
    )
    model = Pipeline(stages=stages + [grid_search]).fit(data.filter(~F.col("held_out")))
    scored = model.transform(data)
    return scored.select("session_key", "driver_number", "grid", "team", "circuit",
                         F.col("final_position").cast("int").alias("final_position"),
                         F.col("prediction").alias("predicted_position"), "held_out")


def strategy_features(stints: DataFrame, stops: DataFrame) -> DataFrame:
    """Per race and driver: stops, stint count and the mean, first and longest stint length."""
    lengths = stints.groupBy("session_key", "driver_number").agg(
        F.avg("laps").alias("mean_stint"),
        F.min_by("laps", "stint").cast("double").alias("first_stint"),
        F.max("laps").cast("double").alias("longest_stint"),
        F.sum("laps").cast("double").alias("race_laps"),
    )
    made = stops.select("session_key", F.col("driver_number").alias("_driver"), F.col("total_pit_stops").cast("double").alias("stops"))
    same = (lengths["session_key"] == made["session_key"]) & F.col("driver_number").eqNullSafe(F.col("_driver"))
    return lengths.join(made, same, "left").select(lengths["*"], F.coalesce("stops", F.lit(0.0)).alias("stops"))


def pit_strategy_clusters(stints: DataFrame, stops: DataFrame, k: int = 4, seed: int = 3) -> DataFrame:
    """Cluster race strategies (stops and stint lengths) with k-means on standardised features."""
    feats = strategy_features(stints, stops)
    cols = ["stops", "mean_stint", "first_stint", "longest_stint"]
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=cols, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(featuresCol="features", k=k, seed=seed, predictionCol="cluster"),
    ])
    model = pipe.fit(feats)
    return model.transform(feats).select("session_key", "driver_number", *cols, "race_laps",
                                         F.col("cluster").cast("int"))


__all__ = ["finish_position_model", "lap_time_model", "pit_strategy_clusters", "races", "split_flag"]

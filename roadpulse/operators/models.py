"""Learned models over readings: a congestion classifier and a next-hour volume forecast.

Both are Spark ML pipelines: features are built with DataFrame expressions and
fitting is distributed by MLlib.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.functions.predicates import is_congested
from roadpulse.functions.timefmt import ntz_micros
from roadpulse.operators.timeseries import hourly_road_volume, timed
from roadpulse.schema import WIRE_FIELDS


def congestion_features(readings: DataFrame, test_percent: int = 20) -> DataFrame:
    """Distinct feature rows with their number of readings, the congested label and the part they belong to.

    The part depends on a hash of the wire fields, so a redelivered copy never
    falls in the other one.
    """
    return (
        timed(readings)
        .filter(F.col("vehicleCount").isNotNull())
        .select(
            F.col("vehicleCount").cast("double").alias("vehicles"),
            F.hour("ts").cast("double").alias("hour"),
            F.coalesce(F.nullif(F.trim(F.lower("zone")), F.lit("")), F.lit("(none)")).alias("zone_key"),
            F.coalesce(F.nullif(F.trim(F.lower("roadType")), F.lit("")), F.lit("(none)")).alias("type_key"),
            is_congested().cast("double").alias("label"),
            (F.pmod(F.xxhash64(*WIRE_FIELDS), F.lit(100)) < test_percent).alias("test"),
        )
        .groupBy("vehicles", "hour", "zone_key", "type_key", "label", "test")
        .agg(F.count(F.lit(1)).cast("double").alias("readings"))
    )


def congestion_pipeline() -> Pipeline:
    """Logistic regression on count, hour of day (one-hot) and one-hot zone and road type."""
    zone = StringIndexer(inputCol="zone_key", outputCol="zone_ix", handleInvalid="keep")
    road_type = StringIndexer(inputCol="type_key", outputCol="type_ix", handleInvalid="keep")
    onehot = OneHotEncoder(
        inputCols=["zone_ix", "type_ix", "hour"], outputCols=["zone_vec", "type_vec", "hour_vec"], handleInvalid="keep"
    )
    features = VectorAssembler(inputCols=["vehicles", "zone_vec", "type_vec", "hour_vec"], outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", weightCol="readings", maxIter=25, regParam=0.001)
    return Pipeline(stages=[zone, road_type, onehot, features, model])


def fit_congestion_model(features: DataFrame) -> PipelineModel:
    """The pipeline fitted on the training part; ``model.transform(features)`` predicts, ``model.save(path)`` keeps it."""
    # The optimiser passes over the distinct rows many times: keep them until it is done.
    train = features.filter(~F.col("test")).persist()
    model = congestion_pipeline().fit(train)
    train.unpersist()
    return model


def congestion_classifier(readings: DataFrame, test_percent: int = 20) -> DataFrame:
    """Fit the classifier and report its quality on the held-out part in one row.

    Columns: rows_train, rows_test, auc, accuracy and the accuracy of always
    predicting the majority class, for comparison.
    """
    features = congestion_features(readings, test_percent)
    scored = fit_congestion_model(features).transform(features.filter("test"))
    auc = BinaryClassificationEvaluator(labelCol="label", weightCol="readings", metricName="areaUnderROC").evaluate(scored)
    rows = F.sum("readings")
    stats = scored.agg(
        rows.cast("bigint").alias("rows_test"),
        (F.sum(F.when(F.col("prediction") == F.col("label"), F.col("readings")).otherwise(0)) / rows).alias("accuracy"),
        (F.sum(F.col("label") * F.col("readings")) / rows).alias("congested_share"),
    )
    rows_train = features.filter(~F.col("test")).agg(rows).first()[0] or 0
    return stats.select(
        F.lit(int(rows_train)).cast("bigint").alias("rows_train"),
        "rows_test",
        F.lit(auc).alias("auc"),
        "accuracy",
        F.greatest(F.col("congested_share"), 1 - F.col("congested_share")).alias("majority_accuracy"),
    )


def volume_features(volume: DataFrame) -> DataFrame:
    """Road-hours with the vehicles 1, 2 and 24 hours earlier (0 when no reading) and hour of day.

    Each road gets one more row, for the hour after its last one, with null ``vehicles``.
    """
    following = volume.groupBy("roadId").agg(F.timestamp_add("HOUR", F.lit(1), F.max("hour")).alias("hour"))
    hours = volume.unionByName(following.withColumn("vehicles", F.lit(None).cast("double"))).withColumn(
        "hour_number", F.floor(ntz_micros("hour") / 3_600_000_000)
    )
    of_road = Window.partitionBy("roadId").orderBy("hour_number")
    lags = {
        f"lag_{back}": F.coalesce(F.sum("vehicles").over(of_road.rangeBetween(-back, -back)), F.lit(0.0)) for back in (1, 2, 24)
    }
    return hours.withColumns(lags).withColumn("hour_of_day", F.hour("hour").cast("double"))


def road_volume_forecast(readings: DataFrame, test_fraction: float = 0.2) -> DataFrame:
    """Forecast each road's vehicles for the hour after its last observed hour.

    A linear model on the previous hour, two hours back, the same hour a day
    earlier and hour of day is fitted on the earlier part of the time span. Its
    error on the later part, ``holdout_rmse``, stands next to each forecast, and
    so does ``last_hour_rmse``, the error of repeating the previous hour.
    """
    volume = hourly_road_volume(readings).select("roadId", "hour", F.coalesce("vehicles", F.lit(0)).cast("double").alias("vehicles"))
    features = volume_features(volume)
    # Splitting, fitting and both errors read the road-hours: keep them until that is done.
    known = features.filter(F.col("vehicles").isNotNull()).persist()
    first_test_hour = known.agg(F.max("hour_number") - test_fraction * (F.max("hour_number") - F.min("hour_number"))).first()[0]
    later = F.col("hour_number") >= F.lit(first_test_hour)
    assembler = VectorAssembler(inputCols=["lag_1", "lag_2", "lag_24", "hour_of_day"], outputCol="features")
    regression = LinearRegression(featuresCol="features", labelCol="vehicles", regParam=0.01)
    model = Pipeline(stages=[assembler, regression]).fit(known.filter(~later))
    error = lambda guess: F.sqrt(F.avg(F.pow(F.col(guess) - F.col("vehicles"), F.lit(2))))
    rmse, last_hour_rmse = model.transform(known.filter(later)).agg(error("prediction"), error("lag_1")).first()
    known.unpersist()
    return model.transform(features.filter(F.col("vehicles").isNull())).select(
        "roadId",
        F.col("hour").alias("forecast_hour"),
        F.greatest(F.col("prediction"), F.lit(0.0)).alias("forecast_vehicles"),
        F.lit(rmse).alias("holdout_rmse"),
        F.lit(last_hour_rmse).alias("last_hour_rmse"),
    )

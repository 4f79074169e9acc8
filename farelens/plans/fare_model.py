"""A fare model learned from past searches, stored for later scoring.

The logarithm of a fare is a linear trend over what is known of a trip, plus
what its itinerary used to cost beyond that trend.  Both parts are stored as
tables, so a model is loaded and applied without the observations it came from.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelens.sources.tables import path_exists

DOUBT = 0.2
"""Weight of the trend against an itinerary's own fares, in observations."""

_LOWEST, _HIGHEST = 0.01, 1e6
"""Predictions lie between these fares."""


def fare_features() -> dict[str, Column]:
    """What the trend knows of a trip; fares are no part of it.  Unknown values count as typical ones."""
    known = lambda value, typical: F.coalesce(value.cast("double"), F.lit(float(typical)))
    total = lambda column: F.aggregate(column, F.lit(0).cast("long"), lambda sum_, x: sum_ + x)
    days = F.greatest(known(F.date_diff("flightDate", "searchDate"), 20), F.lit(0.0))
    minutes = F.greatest(known(F.coalesce("travelDurationMinutes", total("segmentsDurationInSeconds") / 60), 300), F.lit(30.0))
    miles = F.greatest(known(F.coalesce(F.col("totalTravelDistance").cast("long"), total("segmentsDistance")), 2000), F.lit(50.0))
    segments = F.greatest(known(F.size("segmentsCabinCode"), 1), F.lit(1.0))
    cabin = lambda name: known(F.size(F.filter("segmentsCabinCode", lambda x: x == name)), 0) / segments
    flag = lambda name: known(F.col(name).cast("int"), 0)
    steps = {f"within_{k}_days": (days <= k).cast("double") for k in (1, 3, 6, 7, 13, 14, 20, 21)}
    legs = {f"segments_{k}": (segments == k).cast("double") for k in (1, 2, 3)}
    weekdays = {f"weekday_{k}": known((F.dayofweek("flightDate") == k).cast("int"), 0) for k in range(1, 7)}
    return steps | legs | weekdays | {
        "days": days / 60, "log_days": F.log1p(days), "minutes": minutes / 600, "log_minutes": F.log(minutes),
        "miles": miles / 3000, "log_miles": F.log(miles), "first": cabin("first"), "business": cabin("business"),
        "premium": cabin("premium coach"), "basic": flag("isBasicEconomy"), "refundable": flag("isRefundable"), "non_stop": flag("isNonStop"),
    }


def _with_features(it: DataFrame) -> DataFrame:
    features = fare_features()
    rows = it.select("*", F.struct(*(x.alias(name) for name, x in features.items())).alias("known__"))
    flat = rows.select("*", *(F.col(f"known__.{name}").alias(f"{name}__") for name in features))
    assembled = VectorAssembler(inputCols=[f"{name}__" for name in features], outputCol="features__").transform(flat)
    return assembled.drop("known__", *(f"{name}__" for name in features))


def learn_fare_model(it: DataFrame, path: str) -> None:
    """Learn from all observations with a fare and store the model in the new folder ``path``.

    Without any there is nothing to store, and every prediction is the lowest fare.
    """
    fares = _with_features(it.where("totalFare is not null")).withColumn("paid__", F.log(F.greatest(F.col("totalFare").cast("double"), F.lit(_LOWEST))))
    if fares.isEmpty():
        return
    trend = LinearRegression(featuresCol="features__", labelCol="paid__", predictionCol="trend__", regParam=1e-4).fit(fares)
    trend.write().save(f"{path}/trend")
    beyond = F.col("paid__") - F.col("trend__")
    own = trend.transform(fares).groupBy("legId").agg((F.sum(beyond) / (F.count("*") + DOUBT)).alias("beyond"))
    own.where("legId is not null").write.parquet(f"{path}/itineraries")


def predict_fares(it: DataFrame, path: str) -> DataFrame:
    """Predict the fare of every observation with the model stored in ``path``: the input with ``predictedFare``."""
    if not path_exists(it.sparkSession, f"{path}/trend"):
        return it.withColumn("predictedFare", F.lit(_LOWEST))
    own = it.sparkSession.read.parquet(f"{path}/itineraries")
    trend = LinearRegressionModel.load(f"{path}/trend").setPredictionCol("trend__")
    scored = trend.transform(_with_features(it)).join(own, "legId", "left")
    fare = F.exp(F.col("trend__") + F.coalesce("beyond", F.lit(0.0)))
    return scored.select(*it.columns, F.greatest(F.lit(_LOWEST), F.least(F.lit(_HIGHEST), fare)).alias("predictedFare"))

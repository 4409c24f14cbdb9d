"""Dividing the observed hours into segments of similar demand."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourwise.operators.joins import materialize

FEATURES = ["casual_percentage", "total_rentals"]
# One start can end in a poor division; the best of several is taken.
SEEDS = range(8)


def demand_segments(behavior: DataFrame, segments: int = 4) -> DataFrame:
    """``date``, ``hour``, the features and ``segment`` of the hours in ``behavior`` with a casual share.

    Segments are numbered from 1 by their mean rentals.  They are the clusters of least squared distance, over both
    features scaled to a deviation of 1.  Equal hours are clustered once, with their number as weight.
    """
    hours = materialize(behavior.where(F.col("casual_percentage").isNotNull()).select("date", "hour", *FEATURES))
    if hours.isEmpty():
        return hours.withColumn("segment", F.lit(None).cast("int"))
    scaler = Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="raw_features"),
                              StandardScaler(inputCol="raw_features", outputCol="features", withMean=True)]).fit(hours)
    pairs = materialize(hours.groupBy(*FEATURES).agg(F.count("*").cast("double").alias("weight")))
    if pairs.limit(segments + 1).count() <= segments:
        order = F.row_number().over(Window.orderBy("total_rentals", "casual_percentage")).alias("segment")
        return hours.join(F.broadcast(pairs.select(*FEATURES, order)), FEATURES).select(*hours.columns, "segment")
    scaled = scaler.transform(pairs).select("features", "weight").cache()
    models = [KMeans(k=segments, seed=seed, weightCol="weight", maxIter=100).fit(scaled) for seed in SEEDS]
    best = min(models, key=lambda model: model.summary.trainingCost)
    scaled.unpersist()
    found = materialize(best.transform(scaler.transform(hours)).select(*hours.columns, "prediction"))
    means = found.groupBy("prediction").agg(F.avg("total_rentals").alias("mean"))
    numbers = means.select("prediction", F.row_number().over(Window.orderBy("mean", "prediction")).alias("segment"))
    return found.join(F.broadcast(numbers), "prediction").select(*hours.columns, "segment")


def segment_summary(hours: DataFrame) -> DataFrame:
    """Hours and mean rentals per segment."""
    return hours.groupBy("segment").agg(F.count("*").alias("hours"), F.avg("total_rentals").alias("mean_rentals"))

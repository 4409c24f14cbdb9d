"""Hourly demand forecasts from the calendar and the weather.

Demand is a product: a profile of the hours of a working or a free day, times factors for the year, the season and
the weather.  So the logarithm of the count is fitted by least squares on these, in one aggregation over the
training rows.  The fitted pipeline holds every step from raw rows to predictions.  It is saved as a whole, and
scores new rows after `load_model`.

A prediction uses only the columns in `INPUTS`.  Where a calendar code is missing or out of range, the date tells it.
A weather reading that is missing counts as a typical one, and one out of range as the nearest possible.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INPUTS = ["dteday", "season", "yr", "hr", "workingday", "weathersit", "temp", "hum", "windspeed"]
# Typical readings, as shares of their greatest values.
TYPICAL = {"temp": 0.5, "hum": 0.63, "windspeed": 0.19}
RIDGE = 1e-4

# The seasons begin on March 21, June 21, September 23 and December 21.
FEATURES = """
SELECT *,
       2 * CASE WHEN hr BETWEEN 0 AND 23 THEN hr ELSE 24 END
         + CASE WHEN workingday IN (0, 1) THEN workingday ELSE int(weekday(dteday) < 5) END AS f_profile,
       CASE WHEN season BETWEEN 1 AND 4 THEN season
            ELSE 1 + int(date_format(dteday, 'MMdd') BETWEEN '0321' AND '1220') + int(date_format(dteday, 'MMdd') BETWEEN '0621' AND '1220')
                   + int(date_format(dteday, 'MMdd') BETWEEN '0923' AND '1220') END AS f_season,
       CASE WHEN weathersit BETWEEN 1 AND 4 THEN weathersit ELSE 0 END AS f_weather,
       double(CASE WHEN yr IN (0, 1) THEN yr ELSE greatest(0, least(1, year(dteday) - 2011)) END) AS f_year,
""" + ",\n".join(f"       least(greatest(coalesce({name}, {typical}D), 0D), 1D) AS f_{name}" for name, typical in TYPICAL.items()) + "\nFROM __THIS__"
CODES = ["f_profile", "f_season", "f_weather"]

# No forecast exceeds what the exponential of twenty gives, whatever the readings.
PREDICTION = "SELECT *, greatest(exp(least(log_count, 20D)) - 1, 0D) AS predicted_rentals FROM __THIS__"


def fit_demand(training: DataFrame) -> PipelineModel:
    """Learn demand from raw rows with a ``cnt``."""
    rows = training.where("dteday IS NOT NULL AND cnt IS NOT NULL").select(*INPUTS, F.log1p(F.greatest("cnt", F.lit(0))).alias("label"))
    if rows.isEmpty():
        raise ValueError("there are no counted hours to learn from")
    vectors = [f"{code}_vector" for code in CODES]
    return Pipeline(stages=[
        SQLTransformer(statement=FEATURES),
        OneHotEncoder(inputCols=CODES, outputCols=vectors, handleInvalid="keep"),
        VectorAssembler(inputCols=[*vectors, "f_year", *(f"f_{name}" for name in TYPICAL)], outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="label", predictionCol="log_count", solver="normal", regParam=RIDGE),
        SQLTransformer(statement=PREDICTION),
    ]).fit(rows)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def predict_demand(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``record_id``, ``date``, ``hour``, ``total_rentals`` and ``predicted_rentals`` of raw rows with a date."""
    return model.transform(rows).select(
        F.col("instant").alias("record_id"), F.col("dteday").alias("date"), F.col("hr").alias("hour"),
        F.col("cnt").alias("total_rentals"), "predicted_rentals")


def forecast_error(predictions: DataFrame, training: DataFrame) -> DataFrame:
    """One row: ``hours``, the mean error of the predictions and that of predicting the training mean everywhere."""
    mean = F.broadcast(training.agg(F.avg("cnt").alias("mean")))
    off = lambda guess: F.avg(F.abs(F.col(guess) - F.col("total_rentals")))
    return predictions.crossJoin(mean).agg(
        F.count("*").alias("hours"), off("predicted_rentals").alias("mean_error"), off("mean").alias("mean_error_of_mean"))

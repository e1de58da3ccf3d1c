"""How late a flight will arrive, given what is known when it departs.

Flights make up or lose some minutes on their way.  A ridge regression learns
these minutes from past flights: by carrier, both airports, weekday and
distance, and by how late the flight left.  The forecast is the departure
delay plus what the flight is expected to lose.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.sources.files import read_table

#: Flights before this day are learnt from, later ones are forecast.
FORECAST_FROM = date(2024, 10, 1)
#: Features that the names of carriers, airports and weekdays are hashed to, and how far their effects are held back.
HASHED_FEATURES, RIDGE = 1024, 0.1
FORECAST_COLUMNS = ["fl_date", "month", "op_unique_carrier", "op_carrier_fl_num", "origin", "dest", "distance", "dep_delay", "arr_delay"]
_NAMES, _FIGURES = ["op_unique_carrier", "origin", "dest", "weekday"], ["hours_late", "thousand_miles"]


def _known_at_departure(flights: DataFrame) -> DataFrame:
    """Add what the regression reads; a missing value adds nothing to a forecast."""
    def finite(name: str, unit: float):
        value = F.col(name) / unit
        return F.when(F.isnan(value) | (F.abs(value) == float("inf")), 0.0).otherwise(F.coalesce(value, F.lit(0.0)))

    return flights.select("*", F.dayofweek("fl_date").cast("string").alias("weekday"),
                          finite("dep_delay", 60).alias("hours_late"), finite("distance", 1000).alias("thousand_miles"))


def forecast_arrivals(segments: DataFrame, first_day: date = FORECAST_FROM) -> DataFrame:
    """Forecast the arrival delay of all departed flights from ``first_day`` on, learning from those before.

    Learns from rows with both delays.  Returns ``FORECAST_COLUMNS`` and
    ``predicted_arr_delay`` (minutes, negative if early, never NULL) for every
    row with a departure delay, repeats included.  Rows without a date are
    neither learnt from nor forecast.  Without rows to learn from the result
    is empty.

    Tasks add up the moments of the features; only these sums, of a fixed
    size, reach the Spark driver.
    """
    lost = F.col("arr_delay") - F.col("dep_delay")
    past = segments.where((F.col("fl_date") < first_day) & lost.isNotNull() & ~F.isnan(lost) & (F.abs(lost) < float("inf")))
    departed = segments.where((F.col("fl_date") >= first_day) & F.col("dep_delay").isNotNull())
    if past.isEmpty():
        return departed.select(*FORECAST_COLUMNS, F.lit(0.0).alias("predicted_arr_delay")).limit(0)
    hasher = FeatureHasher(inputCols=_NAMES + _FIGURES, outputCol="features", numFeatures=HASHED_FEATURES)
    model = LinearRegression(labelCol="lost", regParam=RIDGE, solver="normal", predictionCol="expected").fit(
        hasher.transform(_known_at_departure(past)).select("features", lost.alias("lost")))
    return model.transform(hasher.transform(_known_at_departure(departed))).select(
        *FORECAST_COLUMNS, (F.col("dep_delay") + F.col("expected")).alias("predicted_arr_delay"))


def run_arrival_delay_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the last three months of the year from the first nine."""
    return forecast_arrivals(read_table(spark, data_dir, "flight_segments"))

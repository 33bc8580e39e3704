"""Forecast of each hotel's bookings for the week after the daily panel ends."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import panel
from ..sources.files import save_model, save_state
from ..sources.tables import read_table
from .common import materialize, report, run_dir
from .panel import DAY, KEY, MIN_HISTORY, collapse_copies

WEEK = 7


def hotel_levels(history: DataFrame) -> DataFrame:
    """Mean bookings of each hotel: ``hotel_id`` and ``level``."""
    return history.groupBy(KEY).agg(F.avg("bookings").alias("level"))


def _inputs(rows: DataFrame, levels: DataFrame) -> DataFrame:
    """The hotel's level in the place of the row's weekday, so that each weekday has a factor of its own."""
    by_day = [F.when(F.weekday(DAY) == day, F.col("level")).otherwise(0.0) for day in range(WEEK)]
    return rows.join(levels, KEY).withColumn("features", array_to_vector(F.array(*by_day)))


def fit_bookings(history: DataFrame, levels: DataFrame) -> LinearRegressionModel:
    """Weekday factors, learned from all rows of all hotels."""
    return LinearRegression(labelCol="bookings", fitIntercept=False, solver="normal").fit(_inputs(history, levels))


def predict_bookings(rows: DataFrame, levels: DataFrame, model: LinearRegressionModel) -> DataFrame:
    """Add ``level`` and ``forecast``, never negative, to rows of a hotel and a day."""
    scored = model.transform(_inputs(rows, levels))
    return scored.withColumn("forecast", F.greatest("prediction", F.lit(0.0))).drop("features", "prediction")


def forecast_bookings(days: DataFrame, out: str, min_rows: int = MIN_HISTORY) -> DataFrame:
    """Expected bookings of every open hotel on each of the 7 days after the panel ends.

    Open hotels are present on the latest day and have at least ``min_rows`` days.  The
    model is first tested on the last 7 days, which it does not see then, beside the
    hotel's mean; both errors, the model and the forecast are written below ``out``.
    """
    clean = collapse_copies(days.select(KEY, DAY, "bookings"))
    rows = materialize(panel.filter_short_series(panel.filter_active_series(clean, KEY, DAY), KEY, min_rows), f"{out}/history")
    week_ago = F.date_sub(F.lit(rows.agg(F.max(DAY)).first()[0]), WEEK)

    earlier = rows.where(F.col(DAY) <= week_ago)
    levels = hotel_levels(earlier)
    tested = predict_bookings(rows.where(F.col(DAY) > week_ago), levels, fit_bookings(earlier, levels))
    errors = [F.avg(F.abs(F.col(c) - F.col("bookings"))).alias(name) for c, name in (("forecast", "mae"), ("level", "mean_mae"))]
    report(tested.agg(*errors), f"{out}/errors", "booking forecast errors, model and hotel mean")

    levels = hotel_levels(rows)
    model = fit_bookings(rows, levels)
    save_model(model, f"{out}/model")
    save_state(levels, f"{out}/levels")
    ahead = F.explode(F.sequence(F.lit(WEEK + 1), F.lit(2 * WEEK))).alias("ahead")
    coming = rows.select(KEY).distinct().select(KEY, ahead).select(KEY, F.date_add(week_ago, F.col("ahead")).alias(DAY))
    return materialize(predict_bookings(coming, levels, model).select(KEY, DAY, "forecast"), f"{out}/forecast")


def booking_forecast_job(spark: SparkSession, folder: str) -> DataFrame:
    """Bookings of every open hotel for the week after the panel ends."""
    return forecast_bookings(read_table(spark, folder, "hotel_days"), run_dir(spark, "booking_forecast"))

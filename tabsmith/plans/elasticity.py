"""How bookings respond to price, from each hotel's own price changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table

UNKNOWN_LABEL = "无"

ELASTICITY_SQL = """
WITH days AS (
  SELECT DISTINCT * FROM hotel_days WHERE price > 0
), logs AS (
  SELECT hotel_id, price, dayofweek(bizday) AS weekday, ln(price) AS x, ln(1 + bookings) AS y FROM days
), moves AS (
  SELECT hotel_id, x - avg(x) OVER same AS x, y - avg(y) OVER same AS y, min(price) OVER same < max(price) OVER same AS moved
  FROM logs WINDOW same AS (PARTITION BY hotel_id, weekday)
)
SELECT coalesce(first_label_code, '无') AS first_label_code, count(DISTINCT hotel_id) AS hotels, count(*) AS days,
       CASE WHEN bool_or(moved) THEN sum(x * y) / sum(x * x) END AS elasticity
FROM moves LEFT JOIN hotel_labels USING (hotel_id) GROUP BY 1
"""


def price_elasticity(days: DataFrame, labels: DataFrame) -> DataFrame:
    """Percentage by which bookings change when the price rises by 1%, per hotel grade.

    Logarithms of price and bookings are compared with their means over the same hotel and
    day of the week, so that lasting differences between these don't count.  Exact repeats
    count once, and days without a price above 0 not at all.  Returns ``first_label_code,
    hotels, days, elasticity``; the last is NULL for a grade whose prices never moved.
    """
    x, y = F.log("price"), F.log1p("bookings")
    # Each weekday of a hotel gives its sums of products around its own means.
    weekdays = days.where("price > 0").distinct().groupBy("hotel_id", F.dayofweek("bizday").alias("weekday")).agg(
        F.count(F.lit(1)).alias("days"),
        (F.covar_pop(x, y) * F.count(F.lit(1))).alias("xy"),
        (F.var_pop(x) * F.count(F.lit(1))).alias("xx"),
        (F.min("price") < F.max("price")).alias("moved"),
    )
    moved = lambda c: F.sum(F.when(F.col("moved"), F.col(c)))
    hotels = weekdays.groupBy("hotel_id").agg(F.sum("days").alias("days"), moved("xy").alias("xy"), moved("xx").alias("xx"))
    graded = hotels.join(labels.select("hotel_id", "first_label_code"), "hotel_id", "left")
    return graded.groupBy(F.coalesce("first_label_code", F.lit(UNKNOWN_LABEL)).alias("first_label_code")).agg(
        F.count(F.lit(1)).alias("hotels"), F.sum("days").alias("days"), F.try_divide(F.sum("xy"), F.sum("xx")).alias("elasticity")
    )


def price_elasticity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Response of bookings to price per hotel grade."""
    return price_elasticity(read_table(spark, folder, "hotel_days"), read_table(spark, folder, "hotel_labels"))

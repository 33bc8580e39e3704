"""Daily hotel panel jobs: cleaning, fills, calendar columns and per-hotel scalers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import dates, numeric
from ..operators import impute, panel, scaling
from ..sources.files import load_state, save_state
from ..sources.tables import read_table
from .common import materialize, run_dir

KEY, DAY = "hotel_id", "bizday"
MIN_HISTORY = 27


def _days(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "hotel_days")


def collapse_copies(df: DataFrame) -> DataFrame:
    """One row per hotel and day: rows equal in (hotel_id, bizday) are exact copies."""
    return df.dropDuplicates([KEY, DAY])


def filter_short_series_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every panel row of hotels with at least 27 rows (copies counted)."""
    return panel.filter_short_series(_days(spark, folder), KEY, MIN_HISTORY)


def filter_active_series_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every panel row of hotels present on the panel's latest business day."""
    return panel.filter_active_series(_days(spark, folder), KEY, DAY)


def lookup_labels_job(spark: SparkSession, folder: str) -> DataFrame:
    """Business label codes for every panel row, '无' for hotels without an entry."""
    labelled = panel.lookup_labels(_days(spark, folder), read_table(spark, folder, "hotel_labels"), KEY, KEY)
    return labelled.select(KEY, DAY, "first_label_code", "second_label_code")


def panel_coverage_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per hotel: panel rows, days present, history span, days without a price and calendar gaps.

    Read before choosing the minimum history length and the price fill: it
    shows how long each hotel's series is and how much of it is missing.
    """
    return panel.series_coverage(_days(spark, folder), KEY, DAY, "price")


def fill_group_mean_job(spark: SparkSession, folder: str) -> DataFrame:
    """Missing prices filled with the hotel's mean price."""
    return impute.fill_group_mean(_days(spark, folder), KEY, "price", "price_filled").select(KEY, DAY, "price", "price_filled")


def fill_group_median_job(spark: SparkSession, folder: str) -> DataFrame:
    """Missing prices filled with the hotel's exact median price."""
    return impute.fill_group_median(_days(spark, folder), KEY, "price", "price_filled").select(KEY, DAY, "price", "price_filled")


def fill_group_median_approx_job(spark: SparkSession, folder: str) -> DataFrame:
    """Missing prices filled with an approximate hotel median (bounded memory per hotel)."""
    return impute.fill_group_median_approx(_days(spark, folder), KEY, "price", "price_filled").select(
        KEY, DAY, "price", "price_filled"
    )


def fill_group_mode_job(spark: SparkSession, folder: str) -> DataFrame:
    """Missing rooms on offer filled with the hotel's most frequent value (smallest on ties)."""
    return impute.fill_group_mode(_days(spark, folder), KEY, "rooms_open", "rooms_filled").select(
        KEY, DAY, "rooms_open", "rooms_filled"
    )


def fill_zero_job(spark: SparkSession, folder: str) -> DataFrame:
    """Zero fills of the panel's price and rooms, and of the labels' theme code ('0')."""
    days = impute.fill_zero(_days(spark, folder), ["price", "rooms_open"]).select(
        F.lit("hotel_days").alias("source"), KEY, DAY, "price", "rooms_open", F.lit(None).cast("string").alias("second_label_code")
    )
    labels = impute.fill_zero(read_table(spark, folder, "hotel_labels"), ["second_label_code"]).select(
        F.lit("hotel_labels").alias("source"),
        KEY,
        F.lit(None).cast("date").alias(DAY),
        F.lit(None).cast("double").alias("price"),
        F.lit(None).cast("bigint").alias("rooms_open"),
        "second_label_code",
    )
    return days.unionByName(labels)


def fill_forward_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each hotel's last known price carried forward through missing days."""
    return impute.fill_forward(collapse_copies(_days(spark, folder)), KEY, DAY, "price", "price_filled").select(
        KEY, DAY, "price", "price_filled"
    )


def fill_backward_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each hotel's next known price carried backward through missing days."""
    return impute.fill_backward(collapse_copies(_days(spark, folder)), KEY, DAY, "price", "price_filled").select(
        KEY, DAY, "price", "price_filled"
    )


CALENDAR_COLUMNS = [
    "dayofweek", "days_in_month", "dayofyear", "weekday", "weekofyear", "month", "is_month_start",
    "is_month_end", "quarter", "is_quarter_start", "is_quarter_end", "year", "is_year_start", "is_year_end",
]


def calendar_features_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fourteen calendar columns for every panel row."""
    cal = dates.calendar_columns(DAY)
    return _days(spark, folder).select(KEY, DAY, *[cal[c].cast("int").alias(c) for c in CALENDAR_COLUMNS])


# --- per-hotel scalers --------------------------------------------------------------


def fitted_group_scaler(df: DataFrame, columns: list[str], kind: str, path: str) -> DataFrame:
    """Fit one scaler per hotel, save it at ``path`` and return the saved table."""
    save_state(scaling.fit_scaler(df, columns, kind, group=[KEY]), path)
    return load_state(df.sparkSession, path)


def group_scale(df: DataFrame, columns: list[str], kind: str, path: str) -> DataFrame:
    state = fitted_group_scaler(df, columns, kind, path)
    return scaling.scale(df, state, columns, group=[KEY])


def group_scale_job(spark: SparkSession, folder: str, kind: str = "standard") -> DataFrame:
    """Per-hotel scaling of price and bookings; the scaler state is saved as a table."""
    out = run_dir(spark, "group_scale")
    scaled = group_scale(_days(spark, folder), ["price", "bookings"], kind, f"{out}/scalers")
    return scaled.select(KEY, DAY, F.col("price").cast("double"), F.col("bookings").cast("double"))


def group_unscale_job(spark: SparkSession, folder: str) -> DataFrame:
    """Scale prices per hotel, then restore them from the saved scalers (a round trip)."""
    out = run_dir(spark, "group_unscale")
    days = _days(spark, folder)
    scaled = materialize(group_scale(days, ["price"], "standard", f"{out}/scalers").select(
        KEY, DAY, F.col("price").alias("price_scaled")
    ), f"{out}/scaled")
    state = load_state(spark, f"{out}/scalers")
    restored = scaling.unscale(
        scaled.withColumnRenamed("price_scaled", "price"), state, ["price"], group=[KEY], outputs={"price": "price_restored"}
    )
    return restored.select(KEY, DAY, "price_restored")


def state_roundtrip_job(spark: SparkSession, folder: str) -> DataFrame:
    """Save category statistics and per-hotel price scalers as tables and read them back."""
    out = run_dir(spark, "state_roundtrip")
    listings = read_table(spark, folder, "listings")
    category = listings.groupBy(F.col("room_type").alias("value")).agg(
        F.avg(numeric.log_target("target")).alias("centre"), F.count(F.lit(1)).cast("double").alias("spread")
    ).select(F.lit("category").alias("kind"), F.lit("room_type").alias("name"), "value", "centre", "spread")
    group = _days(spark, folder).groupBy(F.col(KEY).alias("value")).agg(
        F.avg("price").alias("centre"), F.stddev_pop("price").alias("spread")
    ).select(F.lit("group").alias("kind"), F.lit(KEY).alias("name"), "value", "centre", "spread")
    save_state(category, f"{out}/category")
    save_state(group, f"{out}/group")
    return load_state(spark, f"{out}/category").unionByName(load_state(spark, f"{out}/group"))


# --- prepared panel -----------------------------------------------------------------


def prepare_panel(days: DataFrame, labels: DataFrame, min_rows: int = MIN_HISTORY) -> DataFrame:
    """Collapse copies, keep active hotels with long histories, fill prices, attach labels.

    A missing price takes the latest earlier price of the hotel, and leading
    gaps take the next later one.
    """
    clean = collapse_copies(days)
    kept = panel.filter_short_series(panel.filter_active_series(clean, KEY, DAY), KEY, min_rows)
    filled = impute.fill_forward(kept, KEY, DAY, "price", "__ff")
    filled = impute.fill_backward(filled, KEY, DAY, "__ff", "__fb").withColumn("price", F.col("__fb")).drop("__ff", "__fb")
    return panel.lookup_labels(filled, labels, KEY, KEY)


def hotel_panel_prepare_job(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned daily panel, written as a table."""
    out = run_dir(spark, "hotel_panel_prepare")
    prepared = prepare_panel(_days(spark, folder), read_table(spark, folder, "hotel_labels"))
    cols = [KEY, DAY, "bookings", "price", "first_label_code", "second_label_code"]
    return materialize(prepared.select(*cols), f"{out}/panel")


def panel_calendar_features_job(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned panel with weekday, month, month-end flag and per-hotel standardised price."""
    out = run_dir(spark, "panel_calendar_features")
    prepared = materialize(
        prepare_panel(_days(spark, folder), read_table(spark, folder, "hotel_labels")), f"{out}/panel"
    )
    cal = dates.calendar_columns(DAY)
    with_cal = prepared.withColumns({c: cal[c].cast("int") for c in ("weekday", "month", "is_month_end")})
    state = fitted_group_scaler(with_cal, ["price"], "standard", f"{out}/scalers")
    scaled = scaling.scale(with_cal.withColumn("price_scaled", F.col("price")), state.replace("price", "price_scaled", subset=["column_name"]), ["price_scaled"], group=[KEY])
    return scaled.select(KEY, DAY, "price", "weekday", "month", "is_month_end", "price_scaled", "first_label_code")


# --- reference SQL (DuckDB dialect) ---------------------------------------------------------

PANEL_COVERAGE_SQL = """
WITH d AS (SELECT hotel_id, bizday, count(*) AS n, max(price) AS p FROM hotel_days GROUP BY 1, 2),
s AS (SELECT hotel_id, sum(n) AS rows, count(bizday) AS days, min(bizday) AS first_day, max(bizday) AS last_day,
             count(*) FILTER (WHERE bizday IS NOT NULL AND p IS NULL) AS missing_days
      FROM d GROUP BY 1)
SELECT hotel_id, rows, days, first_day, last_day, CAST(last_day - first_day AS BIGINT) + 1 AS span_days, missing_days,
       CAST(last_day - first_day AS BIGINT) + 1 - days AS gap_days
FROM s
"""

FILTER_SHORT_SERIES_SQL = """
SELECT * FROM hotel_days WHERE hotel_id IN (SELECT hotel_id FROM hotel_days GROUP BY 1 HAVING count(*) >= 27)
"""

FILTER_ACTIVE_SERIES_SQL = """
SELECT * FROM hotel_days
WHERE hotel_id IN (SELECT hotel_id FROM hotel_days WHERE bizday = (SELECT max(bizday) FROM hotel_days))
"""

LOOKUP_LABELS_SQL = """
SELECT d.hotel_id, d.bizday,
       CASE WHEN l.hotel_id IS NULL THEN '无' ELSE l.first_label_code END AS first_label_code,
       CASE WHEN l.hotel_id IS NULL THEN '无' ELSE l.second_label_code END AS second_label_code
FROM hotel_days d LEFT JOIN hotel_labels l ON d.hotel_id = l.hotel_id
"""

FILL_GROUP_MEAN_SQL = """
SELECT hotel_id, bizday, price, coalesce(price, avg(price) OVER (PARTITION BY hotel_id)) AS price_filled FROM hotel_days
"""

FILL_GROUP_MEDIAN_SQL = """
SELECT d.hotel_id, d.bizday, d.price, coalesce(d.price, m.med) AS price_filled
FROM hotel_days d LEFT JOIN (SELECT hotel_id, quantile_cont(price, 0.5) AS med FROM hotel_days GROUP BY 1) m USING (hotel_id)
"""

FILL_GROUP_MODE_SQL = """
SELECT d.hotel_id, d.bizday, d.rooms_open, coalesce(d.rooms_open, m.best) AS rooms_filled
FROM hotel_days d LEFT JOIN (
  SELECT hotel_id, arg_min(rooms_open, (-cnt, rooms_open)) AS best
  FROM (SELECT hotel_id, rooms_open, count(*) AS cnt FROM hotel_days WHERE rooms_open IS NOT NULL GROUP BY 1, 2)
  GROUP BY 1) m USING (hotel_id)
"""

FILL_ZERO_SQL = """
SELECT 'hotel_days' AS source, hotel_id, bizday, coalesce(price, 0.0) AS price, coalesce(rooms_open, 0) AS rooms_open,
       CAST(NULL AS VARCHAR) AS second_label_code
FROM hotel_days
UNION ALL
SELECT 'hotel_labels', hotel_id, CAST(NULL AS DATE), CAST(NULL AS DOUBLE), CAST(NULL AS BIGINT),
       coalesce(second_label_code, '0')
FROM hotel_labels
"""

_ONE_PER_DAY = "(SELECT DISTINCT ON (hotel_id, bizday) * FROM hotel_days)"

FILL_FORWARD_SQL = f"""
SELECT hotel_id, bizday, price,
       last_value(price IGNORE NULLS) OVER (PARTITION BY hotel_id ORDER BY bizday
                                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS price_filled
FROM {_ONE_PER_DAY}
"""

FILL_BACKWARD_SQL = f"""
SELECT hotel_id, bizday, price,
       first_value(price IGNORE NULLS) OVER (PARTITION BY hotel_id ORDER BY bizday
                                             ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS price_filled
FROM {_ONE_PER_DAY}
"""

CALENDAR_FEATURES_SQL = """
SELECT hotel_id, bizday,
       CAST(isodow(bizday) - 1 AS INTEGER) AS dayofweek,
       CAST(day(last_day(bizday)) AS INTEGER) AS days_in_month,
       CAST(dayofyear(bizday) AS INTEGER) AS dayofyear,
       CAST(isodow(bizday) - 1 AS INTEGER) AS weekday,
       CAST(weekofyear(bizday) AS INTEGER) AS weekofyear,
       CAST(month(bizday) AS INTEGER) AS month,
       CAST(day(bizday) = 1 AS INTEGER) AS is_month_start,
       CAST(bizday = last_day(bizday) AS INTEGER) AS is_month_end,
       CAST(quarter(bizday) AS INTEGER) AS quarter,
       CAST(bizday = date_trunc('quarter', bizday) AS INTEGER) AS is_quarter_start,
       CAST(bizday = last_day(bizday) AND month(bizday) % 3 = 0 AS INTEGER) AS is_quarter_end,
       CAST(year(bizday) AS INTEGER) AS year,
       CAST(dayofyear(bizday) = 1 AS INTEGER) AS is_year_start,
       CAST(month(bizday) = 12 AND day(bizday) = 31 AS INTEGER) AS is_year_end
FROM hotel_days
"""

_STD = "CASE WHEN abs({s}) <= 1e-12 * greatest(abs({c}), 1.0) THEN 1.0 ELSE {s} END"

GROUP_SCALE_SQL = f"""
WITH st AS (SELECT hotel_id, avg(price) AS cp, stddev_pop(price) AS sp, avg(bookings) AS cb, stddev_pop(bookings) AS sb
            FROM hotel_days GROUP BY 1)
SELECT d.hotel_id, d.bizday, (d.price - cp) / {_STD.format(s='sp', c='cp')} AS price,
       (d.bookings - cb) / {_STD.format(s='sb', c='cb')} AS bookings
FROM hotel_days d JOIN st USING (hotel_id)
"""

GROUP_UNSCALE_SQL = "SELECT hotel_id, bizday, price AS price_restored FROM hotel_days"

STATE_ROUNDTRIP_SQL = """
SELECT 'category' AS kind, 'room_type' AS name, room_type AS value, avg(ln(1 + target)) AS centre,
       CAST(count(*) AS DOUBLE) AS spread
FROM listings GROUP BY room_type
UNION ALL
SELECT 'group', 'hotel_id', hotel_id, avg(price), stddev_pop(price) FROM hotel_days GROUP BY hotel_id
"""

_PREPARED = f"""
WITH d AS {_ONE_PER_DAY},
kept AS (
  SELECT * FROM d
  WHERE hotel_id IN (SELECT hotel_id FROM d WHERE bizday = (SELECT max(bizday) FROM d))
    AND hotel_id IN (SELECT hotel_id FROM d GROUP BY 1 HAVING count(*) >= 27)
),
filled AS (
  SELECT hotel_id, bizday, bookings,
         coalesce(price,
                  last_value(price IGNORE NULLS) OVER (PARTITION BY hotel_id ORDER BY bizday
                                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                  first_value(price IGNORE NULLS) OVER (PARTITION BY hotel_id ORDER BY bizday
                                                        ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS price
  FROM kept
),
prepared AS (
  SELECT f.*,
         CASE WHEN l.hotel_id IS NULL THEN '无' ELSE l.first_label_code END AS first_label_code,
         CASE WHEN l.hotel_id IS NULL THEN '无' ELSE l.second_label_code END AS second_label_code
  FROM filled f LEFT JOIN hotel_labels l ON f.hotel_id = l.hotel_id
)"""

HOTEL_PANEL_PREPARE_SQL = _PREPARED + """
SELECT hotel_id, bizday, bookings, price, first_label_code, second_label_code FROM prepared
"""

PANEL_CALENDAR_FEATURES_SQL = _PREPARED + f""",
st AS (SELECT hotel_id, avg(price) AS c, stddev_pop(price) AS s FROM prepared GROUP BY 1)
SELECT p.hotel_id, p.bizday, p.price, CAST(isodow(p.bizday) - 1 AS INTEGER) AS weekday,
       CAST(month(p.bizday) AS INTEGER) AS month, CAST(p.bizday = last_day(p.bizday) AS INTEGER) AS is_month_end,
       (p.price - st.c) / {_STD.format(s='st.s', c='st.c')} AS price_scaled, p.first_label_code
FROM prepared p JOIN st USING (hotel_id)
"""

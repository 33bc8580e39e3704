"""Listing jobs: ingest with quarantine, derived features and category statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import dates, numeric
from ..operators import encoding
from ..operators.columns import fill_constant
from ..sources.files import load_state, save_state
from ..sources.tables import LISTING_FEATURE_KEYS, read_table
from .common import materialize, run_dir

DEFAULT_YEAR = 2011

FEATURE_COLUMNS = [
    "id",
    "split",
    "last_review_isnull",
    "last_review_year",
    "days",
    "months",
    "reviews_per_month_count",
    "availability_month",
    "availability_week",
    *[f"{k}_{s}" for k in LISTING_FEATURE_KEYS for s in ("target_mean", "count")],
    "label",
]


def derived_features(df: DataFrame, year_fill: int | None = DEFAULT_YEAR) -> DataFrame:
    """Row-local listing features; one narrow projection, no shuffle.

    ``d`` is the review day read as ``yyyy-MM-dd`` after trimming; a missing or
    unreadable day counts as missing.  ``label`` is ``ln(1 + target)`` when the
    table has a target, else NULL.
    """
    # A column of its own, so that the text is read once for all features.
    df, d = df.withColumn("__day", dates.parse_day("last_review")), F.col("__day")
    year = F.year(d)
    if year_fill is not None:
        year = F.coalesce(year, F.lit(year_fill))
    days = dates.days_since(d)
    label = numeric.log_target("target") if "target" in df.columns else F.lit(None).cast("double")
    return df.withColumns(
        {
            "last_review_isnull": d.isNull(),
            "last_review_year": year.cast("int"),
            "days": days.cast("int"),
            "months": dates.months_since(days),
            "reviews_per_month_count": numeric.product_feature("reviews_per_month", "calculated_host_listings_count"),
            "availability_month": numeric.floor_bucket("availability", 30),
            "availability_week": numeric.floor_bucket("availability", 7),
            "label": label,
        }
    ).drop("__day")


STAT_OUTPUTS = {k: {"measure_mean": f"{k}_target_mean", "count": f"{k}_count"} for k in LISTING_FEATURE_KEYS}


def fit_listing_statistics(train: DataFrame) -> DataFrame:
    """Mean log price and row count per value of each of the six listing keys."""
    return encoding.fit_category_statistics(train, LISTING_FEATURE_KEYS, "label")


def apply_listing_statistics(df: DataFrame, state: DataFrame) -> DataFrame:
    return encoding.apply_category_statistics(df, state, STAT_OUTPUTS)


def fitted_listing_statistics(train: DataFrame, path: str) -> DataFrame:
    """Fit the listing statistics once, save them at ``path`` and return the saved table.

    Applying state reads this small table once per key instead of re-running
    the fitting aggregate for every key.
    """
    save_state(fit_listing_statistics(train), path)
    return load_state(train.sparkSession, path)


def listing_features(train: DataFrame, score: DataFrame, state_path: str) -> tuple[DataFrame, DataFrame]:
    """Feature table for training rows (``split='train'``) and scoring rows (``'score'``).

    Statistics are fitted on the training rows only, saved at ``state_path``
    and returned as state.
    """
    tr = derived_features(train).withColumn("split", F.lit("train"))
    sc = derived_features(score.withColumn("target", F.lit(None).cast("double"))).withColumn("split", F.lit("score"))
    state = fitted_listing_statistics(tr, state_path)
    both = tr.unionByName(sc)
    return apply_listing_statistics(both, state), state


def listing_features_job(spark: SparkSession, folder: str) -> DataFrame:
    """Listing feature table for training and scoring rows; saves the fitted statistics."""
    out = run_dir(spark, "listing_features")
    table, _ = listing_features(
        read_table(spark, folder, "listings"),
        read_table(spark, folder, "scoring_listings"),
        f"{out}/category_statistics",
    )
    return table.select(*FEATURE_COLUMNS)


ENSEMBLE_COLUMNS = [
    *FEATURE_COLUMNS[:6],
    "reviews_per_month",
    *FEATURE_COLUMNS[6:9],
    "neighbourhood_group_room_type",
    "room_type_calculated_host_listings_count",
    "room_type_calculated_host_listings_mean",
    *FEATURE_COLUMNS[9:],
]


def ensemble_features(train: DataFrame, score: DataFrame, state_path: str) -> DataFrame:
    """Feature table of the price ensemble for training (``split='train'``) and scoring rows.

    Beside the listing features it has missing review rates filled with 0, missing review
    years left missing, the cross of area and room type, and host statistics per room type.
    """

    def prepare(df: DataFrame, split: str) -> DataFrame:
        derived = derived_features(fill_constant(df, {"reviews_per_month": 0.0}), year_fill=None)
        cross = numeric.category_cross("neighbourhood_group", "room_type")
        return derived.withColumns({"split": F.lit(split), "neighbourhood_group_room_type": cross})

    tr, sc = prepare(train, "train"), prepare(score.withColumn("target", F.lit(None).cast("double")), "score")
    both = apply_listing_statistics(tr.unionByName(sc), fitted_listing_statistics(tr, state_path))
    return encoding.group_stat_features(tr, both, "room_type", "calculated_host_listings_count")


def ensemble_features_job(spark: SparkSession, folder: str) -> DataFrame:
    """Feature table of the three-model price ensemble; saves the fitted statistics."""
    train, score = (read_table(spark, folder, name) for name in ("listings", "scoring_listings"))
    path = f"{run_dir(spark, 'ensemble_features')}/category_statistics"
    return ensemble_features(train, score, path).select(*ENSEMBLE_COLUMNS)


def ingest_listings(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Validate the review day: returns (all rows with ``last_review_date`` and
    ``review_date_ok``, the quarantined rows as they were read)."""
    d = dates.parse_day("last_review")
    checked = df.withColumns(
        {"last_review_date": d, "review_date_ok": F.col("last_review").isNull() | d.isNotNull()}
    )
    quarantine = checked.where(~F.col("review_date_ok")).select(*df.columns)
    return checked, quarantine


def listing_ingest_job(spark: SparkSession, folder: str) -> DataFrame:
    """Read the listing export with its schema, write the clean table and the quarantine."""
    out = run_dir(spark, "listing_ingest")
    checked, quarantine = ingest_listings(read_table(spark, folder, "listings"))
    result = materialize(checked, f"{out}/listings_checked")
    quarantine.write.parquet(f"{out}/quarantine")
    return result


# --- single-feature queries -----------------------------------------------------


def _listings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "listings")


def date_year_job(spark: SparkSession, folder: str) -> DataFrame:
    """Year of each listing's review day (NULL when missing or unreadable)."""
    return _listings(spark, folder).select("id", dates.date_year("last_review").cast("int").alias("last_review_year"))


def days_since_job(spark: SparkSession, folder: str) -> DataFrame:
    """Days from the review day to the as-of day 2019-07-08; missing days count from 2011-03-28."""
    d = dates.parse_day("last_review")
    return _listings(spark, folder).select("id", dates.days_since(d).cast("int").alias("days"))


def months_since_job(spark: SparkSession, folder: str) -> DataFrame:
    """Days since the review divided by 30, fraction kept."""
    d = dates.parse_day("last_review")
    return _listings(spark, folder).select("id", dates.months_since(dates.days_since(d)).alias("months"))


def floor_bucket_job(spark: SparkSession, folder: str) -> DataFrame:
    """Bookable days as whole months and weeks, rounded down."""
    return _listings(spark, folder).select(
        "id",
        numeric.floor_bucket("availability", 30).alias("availability_month"),
        numeric.floor_bucket("availability", 7).alias("availability_week"),
    )


def product_feature_job(spark: SparkSession, folder: str) -> DataFrame:
    """Review rate times the host's listing count."""
    return _listings(spark, folder).select(
        "id", numeric.product_feature("reviews_per_month", "calculated_host_listings_count").alias("reviews_per_month_count")
    )


def category_cross_job(spark: SparkSession, folder: str) -> DataFrame:
    """Area group and room type combined into one code."""
    return _listings(spark, folder).select(
        "id", numeric.category_cross("neighbourhood_group", "room_type").alias("neighbourhood_group_room_type")
    )


def log_target_job(spark: SparkSession, folder: str) -> DataFrame:
    """Listing prices in log space, ln(1 + price)."""
    return _listings(spark, folder).select("id", numeric.log_target("target").alias("label"))


def restore_target_job(spark: SparkSession, folder: str) -> DataFrame:
    """Log prices moved back to the price scale (a round trip of the label transform)."""
    logged = _listings(spark, folder).select("id", numeric.log_target("target").alias("label"))
    return logged.select("id", numeric.restore_target("label").alias("price"))


# --- reference SQL (DuckDB dialect) -------------------------------------------

# The review day as the features read it: trimmed, exactly yyyy-MM-dd, a real date.
REVIEW_DAY_SQL = r"""CASE WHEN regexp_matches(regexp_replace(last_review, '^\s+|\s+$', '', 'g'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
     THEN try_strptime(regexp_replace(last_review, '^\s+|\s+$', '', 'g'), '%Y-%m-%d')::DATE END"""

_STAT_JOINS = "\n".join(
    f"""LEFT JOIN (SELECT {k} AS k, avg(label) AS m, count(*) AS n FROM feat
               WHERE split = 'train' AND {k} IS NOT NULL GROUP BY {k}) s_{k} ON feat.{k} = s_{k}.k"""
    for k in LISTING_FEATURE_KEYS
)
_STAT_COLS = ",\n       ".join(f"s_{k}.m AS {k}_target_mean, s_{k}.n AS {k}_count" for k in LISTING_FEATURE_KEYS)

LISTING_FEATURES_SQL = f"""
WITH base AS (
  SELECT *, 'train' AS split FROM listings
  UNION ALL BY NAME
  SELECT *, 'score' AS split, CAST(NULL AS DOUBLE) AS target FROM scoring_listings
), parsed AS (
  SELECT *, {REVIEW_DAY_SQL} AS d FROM base
), feat AS (
  SELECT *, d IS NULL AS last_review_isnull,
         CAST(coalesce(year(d), 2011) AS INTEGER) AS last_review_year,
         CAST(date_diff('day', coalesce(d, DATE '2011-03-28'), DATE '2019-07-08') AS INTEGER) AS days,
         reviews_per_month * calculated_host_listings_count AS reviews_per_month_count,
         CAST(floor(availability / 30) AS BIGINT) AS availability_month,
         CAST(floor(availability / 7) AS BIGINT) AS availability_week,
         ln(1 + target) AS label
  FROM parsed
)
SELECT id, split, last_review_isnull, last_review_year, days, days / 30.0 AS months,
       reviews_per_month_count, availability_month, availability_week,
       {_STAT_COLS},
       label
FROM feat
{_STAT_JOINS}
"""

ENSEMBLE_FEATURES_SQL = f"""
WITH base AS (
  SELECT *, 'train' AS split FROM listings
  UNION ALL BY NAME
  SELECT *, 'score' AS split, CAST(NULL AS DOUBLE) AS target FROM scoring_listings
), feat AS (
  SELECT * REPLACE (coalesce(reviews_per_month, 0) AS reviews_per_month), {REVIEW_DAY_SQL} AS d,
         CAST(year(d) AS INTEGER) AS last_review_year, ln(1 + target) AS label
  FROM base
), host AS (
  SELECT room_type AS k, sum(calculated_host_listings_count) AS s, avg(calculated_host_listings_count) AS m
  FROM listings GROUP BY 1
)
SELECT id, split, d IS NULL AS last_review_isnull, last_review_year,
       CAST(date_diff('day', coalesce(d, DATE '2011-03-28'), DATE '2019-07-08') AS INTEGER) AS days, days / 30.0 AS months,
       reviews_per_month, reviews_per_month * calculated_host_listings_count AS reviews_per_month_count,
       CAST(floor(availability / 30) AS BIGINT) AS availability_month,
       CAST(floor(availability / 7) AS BIGINT) AS availability_week,
       neighbourhood_group * 10 + room_type AS neighbourhood_group_room_type,
       host.s AS room_type_calculated_host_listings_count, host.m AS room_type_calculated_host_listings_mean,
       {_STAT_COLS},
       label
FROM feat
LEFT JOIN host ON feat.room_type = host.k
{_STAT_JOINS}
"""

# Listing rows with the review day check.
LISTING_INGEST_SQL = f"""
SELECT *, {REVIEW_DAY_SQL} AS last_review_date,
       last_review IS NULL OR ({REVIEW_DAY_SQL}) IS NOT NULL AS review_date_ok
FROM listings
"""

DATE_YEAR_SQL = f"SELECT id, CAST(year({REVIEW_DAY_SQL}) AS INTEGER) AS last_review_year FROM listings"

DAYS_SINCE_SQL = f"""
SELECT id, CAST(date_diff('day', coalesce({REVIEW_DAY_SQL}, DATE '2011-03-28'), DATE '2019-07-08') AS INTEGER) AS days
FROM listings
"""

MONTHS_SINCE_SQL = f"""
SELECT id, date_diff('day', coalesce({REVIEW_DAY_SQL}, DATE '2011-03-28'), DATE '2019-07-08') / 30.0 AS months
FROM listings
"""

FLOOR_BUCKET_SQL = """
SELECT id, CAST(floor(availability / 30) AS BIGINT) AS availability_month,
       CAST(floor(availability / 7) AS BIGINT) AS availability_week
FROM listings
"""

PRODUCT_FEATURE_SQL = "SELECT id, reviews_per_month * calculated_host_listings_count AS reviews_per_month_count FROM listings"

CATEGORY_CROSS_SQL = "SELECT id, neighbourhood_group * 10 + room_type AS neighbourhood_group_room_type FROM listings"

LOG_TARGET_SQL = "SELECT id, ln(1 + target) AS label FROM listings"

RESTORE_TARGET_SQL = "SELECT id, exp(ln(1 + target)) - 1 AS price FROM listings"

"""Listing-table jobs: profiles, casts, flags, encoders, scalers and splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..functions import dates, numeric
from ..operators import columns as cols
from ..operators import encoding, profile, scaling, splits
from ..sources.files import load_state, save_state
from ..sources.tables import read_table
from .common import run_dir

CATEGORY_COLUMNS = [
    "host_id", "neighbourhood_group", "neighbourhood", "room_type", "region_1_id", "region_2_id", "region_3_id",
]
SCALED_COLUMNS = ["minimum_nights", "availability", "reviews_per_month"]


def _listings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "listings")


def _scoring(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "scoring_listings")


# --- profiles -----------------------------------------------------------------------


def null_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    """Missing values per column of the listing export."""
    return profile.null_profile(_listings(spark, folder))


def value_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Value counts of chosen category columns; columns the table lacks are skipped."""
    asked = ["neighbourhood_group", "room_type", "region_1_id", "region_3_id", "price_band"]
    return profile.value_counts(_listings(spark, folder), asked)


def cardinality_job(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct values per category column (NULL counts as one value)."""
    return profile.cardinality(_listings(spark, folder), CATEGORY_COLUMNS)


def scoring_drift_job(spark: SparkSession, folder: str) -> DataFrame:
    """Missing, unseen and shifted values of the scoring listings, per category column."""
    return profile.share_drift(_listings(spark, folder), _scoring(spark, folder), CATEGORY_COLUMNS)


def cardinality_approx_job(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog estimate of the distinct values per category column."""
    return profile.cardinality_approx(_listings(spark, folder), CATEGORY_COLUMNS)


# --- projections ----------------------------------------------------------------------


def drop_columns_job(spark: SparkSession, folder: str) -> DataFrame:
    """Listings without ids and intermediate columns (absent names are ignored)."""
    return cols.drop_columns(_listings(spark, folder), ["id", "last_review", "region_3_id", "neighbourhood", "price_band"])


def cast_keys_job(spark: SparkSession, folder: str) -> DataFrame:
    """Host, room type and fine region as plain decimal text."""
    return cols.cast_keys(_listings(spark, folder), ["host_id", "room_type", "region_3_id"]).select(
        "id", "host_id", "room_type", "region_3_id"
    )


def mark_categorical_job(spark: SparkSession, folder: str) -> DataFrame:
    """Listings with the category columns marked as nominal in their metadata."""
    return cols.mark_categorical(_listings(spark, folder), CATEGORY_COLUMNS)


def missing_flag_job(spark: SparkSession, folder: str) -> DataFrame:
    """Flags for a missing review day and review rate, before any filling."""
    return cols.missing_flag(_listings(spark, folder), ["last_review", "reviews_per_month"]).select(
        "id", "last_review_isnull", "reviews_per_month_isnull"
    )


def fill_constant_job(spark: SparkSession, folder: str) -> DataFrame:
    """Missing review rates become 0 and missing review days 2011-03-28."""
    filled = cols.fill_constant(
        _listings(spark, folder), {"reviews_per_month": 0.0, "last_review": dates.MISSING_REVIEW_DATE}
    )
    return filled.select("id", "reviews_per_month", "last_review")


PACK_CATEGORIES = ["neighbourhood_group", "room_type", "region_1_id", "region_2_id"]
PACK_NUMERIC = ["minimum_nights", "number_of_reviews", "reviews_per_month", "availability"]


def packed_rows(df: DataFrame) -> DataFrame:
    """Category, numeric and label arrays of every listing (NULL review rate -> 0)."""
    filled = cols.fill_constant(df, {"reviews_per_month": 0.0})
    return cols.pack_training_rows(filled, PACK_CATEGORIES, PACK_NUMERIC, ["target"]).select(
        "id", "category_data", "num_data", "labels"
    )


def pack_training_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    """Listings packed into category, numeric and label arrays for a network."""
    return packed_rows(_listings(spark, folder))


# --- encoders ---------------------------------------------------------------------------


def _both(spark: SparkSession, folder: str) -> DataFrame:
    return _listings(spark, folder).drop("target").unionByName(_scoring(spark, folder))


def _statistics(spark: SparkSession, folder: str, name: str, keys: list[str], measure: str | None) -> DataFrame:
    """Fit statistics on the listings, save them and return the saved table."""
    train = _listings(spark, folder).withColumn("label", numeric.log_target("target"))
    path = f"{run_dir(spark, name)}/statistics"
    save_state(encoding.fit_category_statistics(train, keys, measure), path)
    return load_state(spark, path)


def target_encode_job(spark: SparkSession, folder: str) -> DataFrame:
    """Mean log price per room type and per coarse region, for training and scoring rows."""
    keys = ["room_type", "region_2_id"]
    state = _statistics(spark, folder, "target_encode", keys, "label")
    out = encoding.apply_category_statistics(
        _both(spark, folder), state, {k: {"measure_mean": f"{k}_target_mean"} for k in keys}
    )
    return out.select("id", "room_type_target_mean", "region_2_id_target_mean")


def count_encode_job(spark: SparkSession, folder: str) -> DataFrame:
    """Training row count per neighbourhood and per fine region, for training and scoring rows."""
    keys = ["neighbourhood", "region_3_id"]
    state = _statistics(spark, folder, "count_encode", keys, None)
    out = encoding.apply_category_statistics(_both(spark, folder), state, {k: {"count": f"{k}_count"} for k in keys})
    return out.select("id", "neighbourhood_count", "region_3_id_count")


def apply_statistics_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fine-region statistics fitted on listings looked up for scoring listings."""
    state = _statistics(spark, folder, "apply_statistics", ["region_3_id"], "label")
    out = encoding.apply_category_statistics(
        _scoring(spark, folder), state, {"region_3_id": {"measure_mean": "region_3_id_target_mean", "count": "region_3_id_count"}}
    )
    return out.select("id", "region_3_id", "region_3_id_target_mean", "region_3_id_count")


def group_stat_features_job(spark: SparkSession, folder: str) -> DataFrame:
    """Training sum and mean of host listing counts per room type, for every listing."""
    out = encoding.group_stat_features(_listings(spark, folder), _both(spark, folder), "room_type", "calculated_host_listings_count")
    return out.select("id", "room_type_calculated_host_listings_count", "room_type_calculated_host_listings_mean")


def ordinal_vocabulary(spark: SparkSession, folder: str, path: str) -> DataFrame:
    """Neighbourhood vocabulary fitted on listings, saved at ``path``."""
    save_state(encoding.fit_ordinal_vocabulary(_listings(spark, folder), "neighbourhood"), path)
    return load_state(spark, path)


def ordinal_encode_job(spark: SparkSession, folder: str) -> DataFrame:
    """Neighbourhood codes in byte order of the training texts; unseen values get k."""
    vocab = ordinal_vocabulary(spark, folder, f"{run_dir(spark, 'ordinal_encode')}/vocabulary")
    k = vocab.count()
    coded = encoding.apply_ordinal_vocabulary(_both(spark, folder), vocab, "neighbourhood", "neighbourhood_code", unseen_code=k)
    return coded.select("id", "neighbourhood_code")


# --- scalers -----------------------------------------------------------------------------


def _scaled(spark: SparkSession, folder: str, kind: str, columns: list[str]) -> DataFrame:
    listings = _listings(spark, folder)
    path = f"{run_dir(spark, 'scale_' + kind)}/scaler"
    save_state(scaling.fit_scaler(listings, columns, kind), path)
    state = load_state(spark, path)
    return scaling.scale(listings, state, columns).select("id", *columns)


def scale_min_max_job(spark: SparkSession, folder: str) -> DataFrame:
    """Listing columns scaled by the fitted minimum and range."""
    return _scaled(spark, folder, "min_max", SCALED_COLUMNS)


def scale_standard_job(spark: SparkSession, folder: str) -> DataFrame:
    """Listing columns standardised by the fitted mean and population deviation."""
    return _scaled(spark, folder, "standard", SCALED_COLUMNS)


def scale_robust_job(spark: SparkSession, folder: str) -> DataFrame:
    """Listing columns scaled by the fitted median and interquartile range."""
    return _scaled(spark, folder, "robust", SCALED_COLUMNS)


def scale_robust_approx_job(spark: SparkSession, folder: str) -> DataFrame:
    """Robust scaling with approximate quartiles, in bounded memory for very large tables."""
    return _scaled(spark, folder, "robust_approx", ["minimum_nights", "availability"])


def inverse_transform_job(spark: SparkSession, folder: str) -> DataFrame:
    """Neighbourhood codes and standardised minimum nights restored to their original values."""
    out = run_dir(spark, "inverse_transform")
    listings = _listings(spark, folder)
    vocab = ordinal_vocabulary(spark, folder, f"{out}/vocabulary")
    save_state(scaling.fit_scaler(listings, ["minimum_nights"], "standard"), f"{out}/scaler")
    scaler = load_state(spark, f"{out}/scaler")
    encoded = encoding.apply_ordinal_vocabulary(listings, vocab, "neighbourhood", "neighbourhood_code")
    encoded = scaling.scale(encoded, scaler, ["minimum_nights"])
    restored = encoding.invert_ordinal_vocabulary(encoded, vocab, "neighbourhood_code", "neighbourhood_text")
    restored = scaling.unscale(restored, scaler, ["minimum_nights"], outputs={"minimum_nights": "minimum_nights_restored"})
    return restored.select("id", "neighbourhood_text", "minimum_nights_restored")


# --- splits ---------------------------------------------------------------------------------


def holdout_split_job(spark: SparkSession, folder: str) -> DataFrame:
    """Exactly 80% of distinct listing ids train (seed 2023); copies follow their id."""
    return splits.holdout_split(_listings(spark, folder), "id", 0.8, 2023).select("id", "split")


def kfold_shuffled_job(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct listing ids dealt at random into 5 folds of near-equal size."""
    return splits.kfold_shuffled(_listings(spark, folder), "id", 5, 2023).select("id", "fold")


def kfold_contiguous_job(spark: SparkSession, folder: str) -> DataFrame:
    """Listings in id order cut into 6 consecutive folds."""
    return splits.kfold_contiguous(_listings(spark, folder), ["id"], 6).select("id", "fold")


def sequence_ids_job(spark: SparkSession, folder: str) -> DataFrame:
    """Scoring listings numbered consecutively from 30000 in id order."""
    return splits.sequence_ids(_scoring(spark, folder), ["id"], out="seq", offset=30000).select("id", "seq")


# --- reference SQL (DuckDB dialect) ---------------------------------------------------------

_LISTING_COLUMNS = [
    "id", "host_id", "neighbourhood_group", "neighbourhood", "room_type", "minimum_nights", "number_of_reviews",
    "last_review", "reviews_per_month", "calculated_host_listings_count", "availability", "region_1_id",
    "region_2_id", "region_3_id", "target",
]

NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS nulls, count(*) AS rows FROM listings"
    for c in _LISTING_COLUMNS
)

VALUE_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, count(*) AS count FROM listings GROUP BY {c}"
    for c in ["neighbourhood_group", "room_type", "region_1_id", "region_3_id"]
)

CARDINALITY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) AS distinct_values FROM listings"
    for c in CATEGORY_COLUMNS
)

DROP_COLUMNS_SQL = """
SELECT host_id, neighbourhood_group, room_type, minimum_nights, number_of_reviews, reviews_per_month,
       calculated_host_listings_count, availability, region_1_id, region_2_id, target
FROM listings
"""

CAST_KEYS_SQL = """
SELECT id, CAST(host_id AS VARCHAR) AS host_id, CAST(room_type AS VARCHAR) AS room_type,
       CAST(region_3_id AS VARCHAR) AS region_3_id
FROM listings
"""

MISSING_FLAG_SQL = """
SELECT id, last_review IS NULL AS last_review_isnull, reviews_per_month IS NULL AS reviews_per_month_isnull
FROM listings
"""

FILL_CONSTANT_SQL = """
SELECT id, coalesce(reviews_per_month, 0.0) AS reviews_per_month, coalesce(last_review, '2011-03-28') AS last_review
FROM listings
"""

PACK_TRAINING_ROWS_SQL = """
SELECT id,
       [neighbourhood_group, room_type, region_1_id, region_2_id]::BIGINT[] AS category_data,
       [minimum_nights, number_of_reviews, coalesce(reviews_per_month, 0), availability]::FLOAT[] AS num_data,
       [target]::FLOAT[] AS labels
FROM listings
"""

_BOTH = "(SELECT * EXCLUDE (target) FROM listings UNION ALL SELECT * FROM scoring_listings)"

TARGET_ENCODE_SQL = f"""
SELECT b.id, r.m AS room_type_target_mean, g.m AS region_2_id_target_mean
FROM {_BOTH} b
LEFT JOIN (SELECT room_type AS k, avg(ln(1 + target)) AS m FROM listings WHERE room_type IS NOT NULL GROUP BY 1) r ON b.room_type = r.k
LEFT JOIN (SELECT region_2_id AS k, avg(ln(1 + target)) AS m FROM listings WHERE region_2_id IS NOT NULL GROUP BY 1) g ON b.region_2_id = g.k
"""

COUNT_ENCODE_SQL = f"""
SELECT b.id, n.c AS neighbourhood_count, r.c AS region_3_id_count
FROM {_BOTH} b
LEFT JOIN (SELECT neighbourhood AS k, count(*) AS c FROM listings WHERE neighbourhood IS NOT NULL GROUP BY 1) n ON b.neighbourhood = n.k
LEFT JOIN (SELECT region_3_id AS k, count(*) AS c FROM listings WHERE region_3_id IS NOT NULL GROUP BY 1) r ON b.region_3_id = r.k
"""

APPLY_STATISTICS_SQL = """
SELECT s.id, s.region_3_id, r.m AS region_3_id_target_mean, r.c AS region_3_id_count
FROM scoring_listings s
LEFT JOIN (SELECT region_3_id AS k, avg(ln(1 + target)) AS m, count(*) AS c FROM listings
           WHERE region_3_id IS NOT NULL GROUP BY 1) r ON s.region_3_id = r.k
"""

GROUP_STAT_FEATURES_SQL = f"""
SELECT b.id, CAST(r.s AS BIGINT) AS room_type_calculated_host_listings_count, r.m AS room_type_calculated_host_listings_mean
FROM {_BOTH} b
LEFT JOIN (SELECT room_type AS k, sum(calculated_host_listings_count) AS s, avg(calculated_host_listings_count) AS m
           FROM listings WHERE room_type IS NOT NULL GROUP BY 1) r ON b.room_type = r.k
"""

_VOCAB = """(SELECT v, CAST(row_number() OVER (ORDER BY v) - 1 AS BIGINT) AS code
             FROM (SELECT DISTINCT CAST(neighbourhood AS VARCHAR) AS v FROM listings WHERE neighbourhood IS NOT NULL))"""

ORDINAL_ENCODE_SQL = f"""
SELECT b.id, CASE WHEN b.neighbourhood IS NULL THEN NULL
                  ELSE coalesce(v.code, (SELECT count(*) FROM {_VOCAB})) END AS neighbourhood_code
FROM {_BOTH} b LEFT JOIN {_VOCAB} v ON CAST(b.neighbourhood AS VARCHAR) = v.v
"""

INVERSE_TRANSFORM_SQL = f"""
SELECT l.id, v.v AS neighbourhood_text, CAST(l.minimum_nights AS DOUBLE) AS minimum_nights_restored
FROM listings l LEFT JOIN {_VOCAB} v ON CAST(l.neighbourhood AS VARCHAR) = v.v
"""


def _scale_sql(centre: str, spread: str, columns: list[str]) -> str:
    stats = ", ".join(f"{centre.format(c=c)} AS c_{c}, {spread.format(c=c)} AS s_{c}" for c in columns)
    fixed = ", ".join(
        f"c_{c}, CASE WHEN abs(s_{c}) <= 1e-12 * greatest(abs(c_{c}), 1.0) THEN 1.0 ELSE s_{c} END AS s_{c}" for c in columns
    )
    outs = ", ".join(f"(l.{c} - c_{c}) / s_{c} AS {c}" for c in columns)
    return f"WITH st AS (SELECT {fixed} FROM (SELECT {stats} FROM listings)) SELECT l.id, {outs} FROM listings l, st"


SCALE_MIN_MAX_SQL = _scale_sql("min({c})", "max({c}) - min({c})", SCALED_COLUMNS)
SCALE_STANDARD_SQL = _scale_sql("avg({c})", "stddev_pop({c})", SCALED_COLUMNS)
SCALE_ROBUST_SQL = _scale_sql(
    "quantile_cont({c}, 0.5)", "quantile_cont({c}, 0.75) - quantile_cont({c}, 0.25)", SCALED_COLUMNS
)

# Seeded 60-bit hash of a listing id, as in functions.hashing.
_H = "CAST(('0x' || substr(md5('2023:' || CAST(id AS VARCHAR)), 1, 15)) AS BIGINT)"

HOLDOUT_SPLIT_SQL = f"""
WITH ids AS (SELECT id, row_number() OVER (ORDER BY {_H}, id) - 1 AS pos, count(*) OVER () AS n
             FROM (SELECT DISTINCT id FROM listings))
SELECT l.id, CASE WHEN ids.pos < round_even(0.8 * ids.n, 0) THEN 'train' ELSE 'valid' END AS split
FROM listings l JOIN ids USING (id)
"""


def _fold_of(pos: str, n: str, k: int) -> str:
    q, r = f"({n} // {k})", f"({n} % {k})"
    return (
        f"CAST(CASE WHEN {pos} < {r} * ({q} + 1) THEN {pos} // ({q} + 1) "
        f"ELSE {r} + ({pos} - {r} * ({q} + 1)) // {q} END AS INTEGER)"
    )


KFOLD_SHUFFLED_SQL = f"""
WITH ids AS (SELECT id, row_number() OVER (ORDER BY {_H}, id) - 1 AS pos, count(*) OVER () AS n
             FROM (SELECT DISTINCT id FROM listings))
SELECT l.id, {_fold_of('ids.pos', 'ids.n', 5)} AS fold FROM listings l JOIN ids USING (id)
"""

KFOLD_CONTIGUOUS_SQL = f"""
SELECT id, {_fold_of('pos', 'n', 6)} AS fold
FROM (SELECT id, row_number() OVER (ORDER BY id) - 1 AS pos, count(*) OVER () AS n FROM listings)
"""

SEQUENCE_IDS_SQL = "SELECT id, 30000 + row_number() OVER (ORDER BY id) - 1 AS seq FROM scoring_listings"

_DRIFT_PARTS = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS value, {now} AS now FROM {table}"
    for c in CATEGORY_COLUMNS
    for table, now in (("listings", 0), ("scoring_listings", 1))
)
SCORING_DRIFT_SQL = f"""
WITH c AS (SELECT column_name, value, sum(now) AS now, count(*) - sum(now) AS before FROM ({_DRIFT_PARTS}) GROUP BY 1, 2)
SELECT column_name, CAST(sum(now) AS BIGINT) AS score_rows,
       CAST(coalesce(sum(now) FILTER (WHERE value IS NULL), 0) AS BIGINT) AS missing_rows,
       CAST(coalesce(sum(now) FILTER (WHERE before = 0 AND value IS NOT NULL), 0) AS BIGINT) AS unseen_rows,
       sum(abs(now / (SELECT count(*) FROM scoring_listings) - before / (SELECT count(*) FROM listings))) / 2 AS distance
FROM c GROUP BY column_name
"""

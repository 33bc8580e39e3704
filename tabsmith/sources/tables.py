"""Explicit schemas and readers for the project's tables.

Every table is read with a declared schema instead of inference, so a column
that happens to be empty or oddly typed in one file cannot change the plan.
Projections and filters applied afterwards reach the Parquet scan
(``ReadSchema`` / ``PushedFilters``) because nothing here forces a read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_LISTING_COLUMNS = (
    "id bigint, host_id bigint, neighbourhood_group bigint, neighbourhood bigint, "
    "room_type bigint, minimum_nights bigint, number_of_reviews bigint, "
    "last_review string, reviews_per_month double, "
    "calculated_host_listings_count bigint, availability bigint, "
    "region_1_id bigint, region_2_id bigint, region_3_id bigint"
)

SCHEMAS: dict[str, str] = {
    "listing_files": "file_id bigint, file_name string, content binary",
    "rule_workbooks": "file_id bigint, file_name string, content binary",
    "listings": _LISTING_COLUMNS + ", target double",
    "scoring_listings": _LISTING_COLUMNS,
    "hotel_days": (
        "hotel_id bigint, bizday date, bookings bigint, rooms_open bigint, "
        "price double, recorded_at timestamp"
    ),
    "hotel_labels": "hotel_id bigint, first_label_code string, second_label_code string",
    "rules": "rule_id string, rule_text string, rule_order bigint",
    "rule_vectors": "rule_order bigint, rule_id string, embedding array<float>",
    "utterances": "text_id bigint, text string, rule_id string",
    "new_texts": "text_id bigint, text string, channel string, received_at timestamp",
    "text_vectors": "text_id bigint, embedding array<float>",
    "token_vectors": "text_id bigint, position int, token string, vector array<float>",
}

LISTING_FEATURE_KEYS = (
    "neighbourhood_group",
    "room_type",
    "region_1_id",
    "region_2_id",
    "region_3_id",
    "last_review_year",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of the project's tables from ``folder`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))

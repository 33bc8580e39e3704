"""Choice of tree settings by validation error, and statistics that leave out a row's own price."""

import math

import pytest

from tabsmith.operators import columns
from tabsmith.plans import price
from tabsmith.plans.common import run_dir
from tabsmith.plans.listings import apply_listing_statistics, derived_features, fitted_listing_statistics


def test_own_price_is_left_out(spark, sf0001):
    train = derived_features(spark.read.parquet(f"{sf0001}/listings.parquet"))
    state = fitted_listing_statistics(train, run_dir(spark, "own-price-test"))
    got = price.without_own_price(apply_listing_statistics(train, state)).toPandas()
    known = got.dropna(subset="region_3_id")
    prices = known.groupby("region_3_id")["label"].agg(["count", "sum"])
    assert (prices["count"] == 1).any() and (prices["count"] > 1).any()
    for row in known.itertuples():
        n, total = prices.loc[row.region_3_id]
        if n == 1:
            assert math.isnan(row.region_3_id_target_mean) and math.isnan(row.region_3_id_count)
        else:
            assert row.region_3_id_count == n - 1
            assert row.region_3_id_target_mean == pytest.approx((total - row.label) / (n - 1))

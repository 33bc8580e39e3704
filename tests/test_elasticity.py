"""Response of bookings to price, against SQL and on rows with a known answer."""

import datetime

import pytest

from tabsmith.plans.elasticity import ELASTICITY_SQL, price_elasticity, price_elasticity_job
from tests.helpers import assert_same_rows, data_dir, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, folder):
    path = data_dir(folder)
    assert_same_rows(price_elasticity_job(spark, path), duck(path, ELASTICITY_SQL), tol=1e-6)


def test_known_response(spark):
    monday = datetime.date(2019, 1, 7)
    # Bookings plus one fall with the square of the price; the second hotel never changes its price.
    rows = [(1, monday, 2**10 - 1, 1.0), (1, monday + datetime.timedelta(7), 2**8 - 1, 2.0), (2, monday, 5, 9.0), (1, monday, 7, None)]
    days = spark.createDataFrame(rows + rows[:1], "hotel_id long, bizday date, bookings long, price double")
    labels = spark.createDataFrame([(1, "A")], "hotel_id long, first_label_code string")
    got = {r["first_label_code"]: tuple(r)[1:] for r in price_elasticity(days, labels).collect()}
    assert got == {"A": (1, 2, pytest.approx(-2.0)), "无": (1, 1, None)}

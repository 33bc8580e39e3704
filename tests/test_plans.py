"""Physical plans: native jobs stay in the JVM and prune columns at the scan."""

import pytest

from tabsmith.plans import listings, panel, price, tables
from tests.helpers import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        listings.listing_features_job,
        listings.days_since_job,
        tables.target_encode_job,
        tables.cardinality_job,
        panel.fill_forward_job,
        panel.hotel_panel_prepare_job,
        panel.calendar_features_job,
    ],
)
def test_native_jobs_have_no_python_nodes(spark, job):
    text = plan_text(job(spark, data_dir("sf0.001")))
    assert not any(node in text for node in PYTHON_NODES), text


def test_projection_reaches_the_scan(spark):
    text = plan_text(listings.date_year_job(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<id:bigint,last_review:string>" in text


def test_panel_windows_are_partitioned_by_hotel(spark):
    text = plan_text(panel.fill_backward_job(spark, data_dir("sf0.001")))
    assert "Window" in text and "hotel_id" in text and "SinglePartition" not in text


def test_batch_scoring_is_stable(spark):
    folder = data_dir("sf0.01")
    from tabsmith.plans.common import run_dir
    from tabsmith.sources.tables import read_table

    out = run_dir(spark, "scoring-test")
    state, model = price.fit_price_model(read_table(spark, folder, "listings"), out)
    scoring = read_table(spark, folder, "scoring_listings")
    a = price.score_listings(scoring, state, model)
    b = price.score_listings(scoring.repartition(5), state, model)
    assert a.count() == scoring.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0

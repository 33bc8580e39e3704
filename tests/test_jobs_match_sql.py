"""Every job with reference SQL gives the same rows as DuckDB running that SQL."""

import pytest

from tabsmith.plans import listings, panel, requests, rules, tables
from tabsmith.plans.oracles import LIBRARY_SQL
from tabsmith.streaming import rule_stream
from tests.helpers import assert_same_rows, data_dir, duck

JOB_MODULES = (listings, tables, panel, requests, rules, rule_stream)


def job_for(name):
    for module in JOB_MODULES:
        fn = getattr(module, name + "_job", None)
        if fn is not None:
            return fn
    raise KeyError(name)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(LIBRARY_SQL))
def test_job_matches_reference_sql(spark, name, folder):
    path = data_dir(folder)
    got = job_for(name)(spark, path)
    assert_same_rows(got, duck(path, LIBRARY_SQL[name]), tol=1e-6, columns=list(got.columns))

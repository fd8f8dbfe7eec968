"""Every query with an SQL statement matches it on the shared tables and on the odd tables."""

import os

import pytest

from campaignlake import AS_OF, jobs
from campaignlake.plans.sql import available, statement_sql
from tests.compare import compare, duckdb_over


@pytest.fixture(scope="module")
def connections(data_root):
    return {sf: duckdb_over(os.path.join(data_root, sf)) for sf in ("sf0.01", "odd")}


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", available())
def test_matches_statement_sql(spark, data_root, connections, sf, name):
    df = getattr(jobs, name)(spark, os.path.join(data_root, sf))
    ok, diff = compare(df, statement_sql(name, AS_OF), connections[sf])
    assert ok, diff


def test_results_are_not_empty(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    for name in ("client_profile_scoring", "credit_campaign_target_audience", "campaign_performance_dashboard", "critical_path"):
        assert getattr(jobs, name)(spark, root).count() > 0, name

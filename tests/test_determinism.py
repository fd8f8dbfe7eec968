"""Results do not depend on shuffle partition counts or the session time zone."""

import os

import pytest

from campaignlake import jobs
from tests.compare import rows_match

QUERIES = [
    jobs.client_profile_scoring,
    jobs.app_behavior_offer_recommendation,
    jobs.retention_inactive_clients,
    jobs.campaign_performance_dashboard,
    jobs.normalize_task_metrics,
    jobs.daily_app_users_approx,
]


@pytest.mark.parametrize("job", QUERIES, ids=lambda j: j.__name__)
def test_same_rows_under_other_partitions_and_zone(spark, data_root, job):
    root = os.path.join(data_root, "sf0.01")
    base = job(spark, root).collect()
    old_parts = spark.conf.get("spark.sql.shuffle.partitions")
    old_zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        other = job(spark, root).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old_parts)
        spark.conf.set("spark.sql.session.timeZone", old_zone)
    ok, diff = rows_match(other, base, [])
    assert ok, diff

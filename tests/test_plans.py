"""Physical plans: no Cartesian or nested-loop joins, no Python evaluation, filters reach the scan."""

import os

import pytest

from campaignlake import jobs

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas")
LAZY = [
    "credit_campaign_target_audience", "deposit_campaign_target_audience", "insurance_cross_sell_audience",
    "premium_upgrade_audience", "retention_inactive_clients", "client_profile_scoring", "client_best_channel",
    "app_behavior_offer_recommendation", "transaction_behavior_segmentation", "high_value_clients_top1000",
    "latest_client_contact", "latest_client_segment", "client_activity_features", "campaign_performance_dashboard",
    "product_conversion_analysis", "delivery_failure_analysis", "duplicate_client_offers", "expired_offer_cleanup_candidate",
    "campaign_event_funnel", "offer_status_expiry_merge", "mailing_base", "mailing_schedule_optimization",
    "campaign_readiness_check", "eligible_candidates", "assign_offers", "flat_mailing_base", "offers_by_channel",
    "offers_by_product", "clients_by_segment", "offer_conversion", "delivery_errors", "table_row_counts",
    "contactable_offers", "offers_per_campaign", "top_app_users", "top_spenders", "reference_integrity_report",
    "campaign_reach_approx", "daily_app_users_approx", "turnover_quantiles_approx", "heavy_holdings_approx",
    "latest_task_metrics", "normalize_task_metrics", "etl_metrics_aggregation", "adaptive_parallelism_recommendation",
    "task_duration_forecast", "smoothed_duration", "task_resource_history", "task_sizing_report", "enrich_task_metrics",
    "critical_path", "dependency_levels", "task_load_scores", "task_scaling_metrics", "etl_stage_time", "run_summary",
    "run_report", "host_utilization", "task_runtime_utilization",
]


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LAZY)
def test_plan_has_no_forbidden_operators(spark, data_root, name):
    plan = physical_plan(getattr(jobs, name)(spark, os.path.join(data_root, "sf0.01")))
    assert not [op for op in FORBIDDEN if op in plan], plan


def test_day_window_reaches_the_scan(spark, data_root):
    plan = physical_plan(jobs.client_profile_scoring(spark, os.path.join(data_root, "sf0.01")))
    assert "GreaterThanOrEqual(transaction_date," in plan and "GreaterThanOrEqual(event_time," in plan


def test_top_k_is_a_distributed_take(spark, data_root):
    plan = physical_plan(jobs.high_value_clients_top1000(spark, os.path.join(data_root, "sf0.01")))
    assert "TakeOrderedAndProject" in plan

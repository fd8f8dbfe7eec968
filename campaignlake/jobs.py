"""Runnable jobs: one ``(spark, root) -> DataFrame`` function per query.

``root`` is the folder holding the source tables (``<root>/<table>.parquet``).
Marts are lazy; jobs that write (loads, syncs, reports, batches, streams) put
their output in a fresh folder under the cluster's shared checkpoint folder
and return what they stored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from campaignlake import AS_OF
from campaignlake.plans import (
    archive,
    audiences,
    campaigns,
    clients,
    estimates,
    expiry,
    identity,
    idle,
    mailing,
    model,
    operations,
    pipelines,
    quality,
    reports,
    responses,
    runs,
)
from campaignlake.plans.base import table_job
from campaignlake.sources.io import workspace
from campaignlake.sources.tables import Tables
from campaignlake.streaming import jobs as streams

# Audiences
credit_campaign_target_audience = table_job(audiences.credit_campaign_target_audience)
deposit_campaign_target_audience = table_job(audiences.deposit_campaign_target_audience)
insurance_cross_sell_audience = table_job(audiences.insurance_cross_sell_audience)
premium_upgrade_audience = table_job(audiences.premium_upgrade_audience)
retention_inactive_clients = table_job(audiences.retention_inactive_clients)

# Clients
client_profile_scoring = table_job(clients.client_profile_scoring)
client_best_channel = table_job(clients.client_best_channel)
app_behavior_offer_recommendation = table_job(clients.app_behavior_offer_recommendation)
transaction_behavior_segmentation = table_job(clients.transaction_behavior_segmentation)
high_value_clients_top1000 = table_job(clients.high_value_clients_top1000)
latest_client_contact = table_job(clients.latest_client_contact)
latest_client_segment = table_job(clients.latest_client_segment)
client_activity_features = table_job(clients.client_activity_features)
client_identity_groups = table_job(identity.client_identity_groups)

# Campaigns
campaign_performance_dashboard = table_job(campaigns.campaign_performance_dashboard)
product_conversion_analysis = table_job(campaigns.product_conversion_analysis)
delivery_failure_analysis = table_job(campaigns.delivery_failure_analysis)
duplicate_client_offers = table_job(campaigns.duplicate_client_offers)
expired_offer_cleanup_candidate = table_job(campaigns.expired_offer_cleanup_candidate)
campaign_event_funnel = table_job(campaigns.campaign_event_funnel)
conversion_by_past_segment = table_job(responses.conversion_by_past_segment)
campaign_app_response = table_job(responses.campaign_app_response)

# Mailing
mailing_base = table_job(mailing.mailing_base)
mailing_schedule_optimization = table_job(mailing.mailing_schedule_optimization)
campaign_readiness_check = table_job(mailing.campaign_readiness_check)
eligible_candidates = table_job(mailing.eligible_candidates)
assign_offers = table_job(mailing.assign_offers)

# Reports and ad-hoc queries
flat_mailing_base = table_job(reports.flat_mailing_base)
offers_by_channel = table_job(reports.offers_by_channel)
offers_by_product = table_job(reports.offers_by_product)
clients_by_segment = table_job(reports.clients_by_segment)
offer_conversion = table_job(reports.offer_conversion)
delivery_errors = table_job(reports.delivery_errors)
table_row_counts = table_job(reports.table_row_counts)
contactable_offers = table_job(reports.contactable_offers)
offers_per_campaign = table_job(reports.offers_per_campaign)
top_app_users = table_job(reports.top_app_users)
top_spenders = table_job(reports.top_spenders)
reference_integrity_report = table_job(reports.reference_integrity_report)

# Estimates and model
campaign_reach_approx = table_job(estimates.campaign_reach_approx)
daily_app_users_approx = table_job(estimates.daily_app_users_approx)
turnover_quantiles_approx = table_job(estimates.turnover_quantiles_approx)
heavy_holdings_approx = table_job(estimates.heavy_holdings_approx)
offer_acceptance_model = table_job(model.offer_acceptance_model)

# Quality gates (raise on a failing check)
audience_quality_gate = table_job(quality.audience_quality_gate)
metrics_quality_gate = table_job(quality.metrics_quality_gate)
mailing_quality_gate = table_job(quality.mailing_quality_gate)

# Run history
latest_task_metrics = table_job(operations.latest_task_metrics)
normalize_task_metrics = table_job(operations.normalize_task_metrics)
etl_metrics_aggregation = table_job(operations.etl_metrics_aggregation)
adaptive_parallelism_recommendation = table_job(operations.adaptive_parallelism_recommendation)
task_duration_forecast = table_job(operations.task_duration_forecast)
smoothed_duration = table_job(operations.smoothed_duration)
task_resource_history = table_job(operations.task_resource_history)
task_sizing_report = table_job(operations.task_sizing_report)
enrich_task_metrics = table_job(operations.enrich_task_metrics)
critical_path = table_job(operations.critical_path)
dependency_levels = table_job(operations.dependency_levels)
task_load_scores = table_job(operations.task_load_scores)
task_scaling_metrics = table_job(operations.task_scaling_metrics)
etl_stage_time = table_job(operations.etl_stage_time)
run_summary = table_job(operations.run_summary)
run_report = table_job(operations.run_report)
host_utilization = table_job(operations.host_utilization)
task_runtime_utilization = table_job(operations.task_runtime_utilization)


# Jobs that write: each run gets its own output folder.


def source_table_load(spark: SparkSession, root: str) -> DataFrame:
    return pipelines.source_table_load(spark, root, workspace(spark, "source_table_load"))


def metrics_log_sync(spark: SparkSession, root: str) -> DataFrame:
    return pipelines.metrics_log_sync(spark, root, workspace(spark, "metrics_log_sync"))


def metrics_log_by_day(spark: SparkSession, root: str) -> DataFrame:
    return pipelines.metrics_log_by_day(spark, root, workspace(spark, "metrics_log_by_day"))


def flat_report_run(spark: SparkSession, root: str) -> DataFrame:
    return pipelines.flat_report_run(spark, root, workspace(spark, "flat_report_run"))


def report_outputs_present(spark: SparkSession, root: str) -> DataFrame:
    return pipelines.report_outputs_present(spark, root, workspace(spark, "report_outputs_present"))


def daily_marketing_run(spark: SparkSession, root: str) -> DataFrame:
    return pipelines.daily_marketing_run(spark, root, workspace(spark, "daily_marketing_run"))


def daily_mailing_run(spark: SparkSession, root: str) -> DataFrame:
    return pipelines.daily_mailing_run(spark, root, workspace(spark, "daily_mailing_run"))


def mart_job_run(spark: SparkSession, root: str, **params) -> DataFrame:
    return runs.mart_job_run(spark, root, workspace(spark, "mart_job_run"), **params)


def client_audience_membership(spark: SparkSession, root: str, **params) -> DataFrame:
    return runs.client_audience_membership(spark, root, workspace(spark, "client_audience_membership"), **params)


def client_idle_forecast(spark: SparkSession, root: str, *, as_of: dt.date = idle.FORECAST_FROM) -> DataFrame:
    return idle.client_idle_forecast(Tables(spark, root), as_of=as_of)


def offer_status_expiry_merge(spark: SparkSession, root: str, *, as_of: dt.date = AS_OF) -> DataFrame:
    return expiry.offer_status_expiry_merge(Tables(spark, root), workspace(spark, "offer_status_expiry_merge"), as_of=as_of)


def event_archive_load(spark: SparkSession, root: str) -> DataFrame:
    return archive.event_archive_load(Tables(spark, root), workspace(spark, "event_archive_load"))


def campaign_funnel_stream(spark: SparkSession, root: str) -> DataFrame:
    return streams.campaign_funnel_stream_job(spark, root, workspace(spark, "campaign_funnel_stream"))


def app_screen_views_stream(spark: SparkSession, root: str) -> DataFrame:
    return streams.app_screen_views_stream_job(spark, root, workspace(spark, "app_screen_views_stream"))


def client_turnover_stream(spark: SparkSession, root: str) -> DataFrame:
    return streams.client_turnover_stream_job(spark, root, workspace(spark, "client_turnover_stream"))


def metrics_log_stream(spark: SparkSession, root: str) -> DataFrame:
    return streams.metrics_log_stream_job(spark, root, workspace(spark, "metrics_log_stream"))


def daily_app_activity_windowed(spark: SparkSession, root: str) -> DataFrame:
    return streams.daily_app_activity_windowed_job(spark, root, workspace(spark, "daily_app_activity_windowed"))

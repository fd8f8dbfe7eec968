"""Quality gates of the daily batch, run between its stages.

``post_audience`` checks the audience and campaign marts, ``post_mailing`` the
mailing marts and ``post_metrics`` the run-metrics marts. The ``*_report``
functions return the check rows lazily; the gates evaluate them and raise
``QualityGateError`` when a check fails.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame

from campaignlake.operators.quality import (
    duplicate_keys,
    enforce,
    finish,
    invalid_values,
    max_rows,
    not_empty,
    null_rows,
    out_of_range,
    table_checks,
)
from campaignlake.plans.audiences import credit_campaign_target_audience
from campaignlake.plans.campaigns import campaign_performance_dashboard
from campaignlake.plans.clients import client_profile_scoring, high_value_clients_top1000
from campaignlake.plans.mailing import mailing_base, readiness, schedule_mailings
from campaignlake.plans.operations import etl_metrics_aggregation, recommend_parallelism

READINESS_LABELS = ("blocked", "warning", "ready")


def audience_checks(q01: DataFrame, q06: DataFrame, q08: DataFrame, q13: DataFrame) -> DataFrame:
    g = "post_audience"
    return finish(
        [
            table_checks(q01, g, [("q01_row_count_positive", not_empty())]),
            table_checks(q06, g, [("q06_row_count_positive", not_empty()), ("q06_null_client_or_score", null_rows("client_id", "final_score"))]),
            duplicate_keys(q06, g, "q06_duplicate_client_id", ["client_id"]),
            table_checks(q08, g, [("q08_null_campaign_or_kpi", null_rows("campaign_id", "total_client_offers"))]),
            table_checks(q13, g, [("q13_top1000_not_empty", not_empty()), ("q13_row_limit_1000", max_rows(1000))]),
            duplicate_keys(q13, g, "q13_duplicate_client_id", ["client_id"]),
        ]
    )


def audience_quality_report(tables: Mapping[str, DataFrame], *, as_of: dt.date) -> DataFrame:
    """The eight ``post_audience`` checks over freshly built marts."""
    return audience_checks(
        credit_campaign_target_audience(tables, as_of=as_of),
        client_profile_scoring(tables, as_of=as_of),
        campaign_performance_dashboard(tables),
        high_value_clients_top1000(tables, as_of=as_of),
    )


def audience_quality_gate(tables: Mapping[str, DataFrame], *, as_of: dt.date) -> DataFrame:
    """Evaluate the ``post_audience`` checks; raise when one fails."""
    return enforce(audience_quality_report(tables, as_of=as_of))


def metrics_checks(q18: DataFrame, q19: DataFrame) -> DataFrame:
    g = "post_metrics"
    return finish(
        [
            table_checks(
                q18,
                g,
                [("q18_row_count_positive", not_empty()), ("q18_null_dataset_or_total_time", null_rows("dataset_size", "avg_total_time_sec"))],
            ),
            duplicate_keys(q18, g, "q18_duplicate_dataset_size", ["dataset_size"]),
            table_checks(
                q19,
                g,
                [("q19_row_count_positive", not_empty()), ("q19_invalid_parallelism_range", out_of_range("recommended_parallel_tasks", 1, 8))],
            ),
            duplicate_keys(q19, g, "q19_duplicate_dataset_size", ["dataset_size"]),
        ]
    )


def metrics_quality_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """The six ``post_metrics`` checks over freshly built run-metrics marts."""
    q18 = etl_metrics_aggregation(tables)
    return metrics_checks(q18, recommend_parallelism(q18))


def metrics_quality_gate(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Evaluate the ``post_metrics`` checks; raise when one fails."""
    return enforce(metrics_quality_report(tables))


def mailing_checks(q16: DataFrame, q17: DataFrame, q20: DataFrame) -> DataFrame:
    g = "post_mailing"
    return finish(
        [
            table_checks(
                q16,
                g,
                [
                    ("q16_row_count_positive", not_empty()),
                    ("q16_null_required_fields", null_rows("client_id", "campaign_id", "offer_id", "channel")),
                ],
            ),
            duplicate_keys(q16, g, "q16_duplicate_client_campaign_offer", ["client_id", "campaign_id", "offer_id"]),
            table_checks(
                q17, g, [("q17_row_count_positive", not_empty()), ("q17_null_schedule_fields", null_rows("schedule_hour", "schedule_batch"))]
            ),
            table_checks(q20, g, [("q20_invalid_readiness_status", invalid_values("readiness_status", READINESS_LABELS))]),
        ]
    )


def mailing_quality_report(tables: Mapping[str, DataFrame], *, as_of: dt.date) -> DataFrame:
    """The six ``post_mailing`` checks over the mailing base, schedule and readiness marts."""
    base = mailing_base(tables, as_of=as_of)
    return mailing_checks(base, schedule_mailings(base), readiness(tables, base, as_of))


def mailing_quality_gate(tables: Mapping[str, DataFrame], *, as_of: dt.date) -> DataFrame:
    """Evaluate the ``post_mailing`` checks; raise when one fails."""
    return enforce(mailing_quality_report(tables, as_of=as_of))

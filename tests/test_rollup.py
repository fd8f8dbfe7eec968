"""Marts computed from the batch rollups equal those computed from the raw transactions and app events."""

import os

import pytest

from campaignlake import AS_OF
from campaignlake.operators.activity import APP_ROLLUP, ROLLUP, client_day_screen_activity, holding_day_activity
from campaignlake.plans import audiences, clients, estimates
from campaignlake.sources import Tables
from tests.compare import rows_match

MARTS = [
    audiences.credit_campaign_target_audience,
    audiences.deposit_campaign_target_audience,
    audiences.insurance_cross_sell_audience,
    audiences.premium_upgrade_audience,
    audiences.retention_inactive_clients,
    clients.client_profile_scoring,
    clients.transaction_behavior_segmentation,
    clients.high_value_clients_top1000,
    clients.client_activity_features,
    clients.app_behavior_offer_recommendation,
    estimates.turnover_quantiles_approx,
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_rollup_gives_same_marts(spark, data_root, sf):
    raw = Tables(spark, os.path.join(data_root, sf))
    rollup = holding_day_activity(raw["account_transactions"]).cache()
    app_rollup = client_day_screen_activity(raw["app_clickstream"]).cache()
    rolled = raw.with_table(ROLLUP, rollup).with_table(APP_ROLLUP, app_rollup)
    try:
        for mart in MARTS:
            a = mart(raw, as_of=AS_OF)
            b = mart(rolled, as_of=AS_OF)
            ok, diff = rows_match(b.collect(), a.collect(), a.columns)
            assert ok, (mart.__name__, diff)
    finally:
        rollup.unpersist()
        app_rollup.unpersist()

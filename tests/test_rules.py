"""Hand-computed cases at each threshold and for each unusual rule."""

import pytest

from campaignlake.operators.quality import QualityGateError
from campaignlake.plans import audiences, campaigns, clients, mailing, operations, quality
from tests.tables import AS_OF, bank, day, ts

CLIENT = {"client_id": 1, "person_code": "0000000001", "full_name": "Test Client", "is_active": True}


def holding(cp_id, client_id=1, product_id=10, status="active", balance=0.0, **kw):
    return {"client_product_id": cp_id, "client_id": client_id, "product_id": product_id, "status": status, "balance": balance, **kw}


def tx(tid, cp_id, amount, offset, status="successful", ttype="purchase", category="groceries"):
    return {
        "transaction_id": tid,
        "client_product_id": cp_id,
        "transaction_date": ts(offset),
        "amount": amount,
        "status": status,
        "transaction_type": ttype,
        "merchant_category": category,
        "currency": "UAH",
    }


def by_id(df, key="client_id"):
    return {r[key]: r for r in df.collect()}


def test_window_is_inclusive_with_no_upper_bound(spark):
    t = bank(
        spark,
        bank_clients=[CLIENT],
        client_products=[holding(100)],
        account_transactions=[tx(1, 100, 1.0, -90), tx(2, 100, 10.0, -91), tx(3, 100, 100.0, 1), tx(3, 100, 100.0, 1)],
    )
    row = by_id(clients.client_profile_scoring(t, as_of=AS_OF))[1]
    assert row["total_amount_90d"] == 101.0


@pytest.mark.parametrize("amount,points", [(79999.99, 1), (80000.0, 2), (200000.0, 3)])
def test_turnover_tiers(spark, amount, points):
    t = bank(spark, bank_clients=[CLIENT], client_products=[holding(100, status="closed")], account_transactions=[tx(1, 100, amount, -5)])
    assert by_id(clients.client_profile_scoring(t, as_of=AS_OF))[1]["final_score"] == points


def test_bare_active_client_defaults(spark):
    t = bank(spark, bank_clients=[CLIENT], offers=[{"offer_id": 7, "product_id": 10, "offer_name": "o", "is_active": True, "limit_amount": 1.0}],
             products=[{"product_id": 10, "product_type": "credit_card", "product_name": "p", "product_category": "c", "is_active": True}])
    profile = by_id(clients.client_profile_scoring(t, as_of=AS_OF))[1]
    assert (profile["final_score"], profile["segment_name"], profile["preferred_channel"]) == (1, "unclassified", "email")
    credit = audiences.credit_campaign_target_audience(t, as_of=AS_OF).collect()
    assert [r["channel"] for r in credit] == ["push"]
    idle = by_id(audiences.retention_inactive_clients(t, as_of=AS_OF))[1]
    assert idle["last_activity_date"] == day(-9999)
    assert idle["offer_id"] is None and idle["offer_name"] == "retention_campaign_default"


def test_idle_boundary(spark):
    rows = [dict(CLIENT), dict(CLIENT, client_id=2)]
    clicks = [
        {"app_event_id": 1, "client_id": 1, "event_time": ts(-60), "action_name": "view", "session_id": "s"},
        {"app_event_id": 2, "client_id": 2, "event_time": ts(-61), "action_name": "view", "session_id": "s"},
    ]
    t = bank(spark, bank_clients=rows, app_clickstream=clicks)
    assert set(by_id(audiences.retention_inactive_clients(t, as_of=AS_OF))) == {2}


def test_newest_segment_decides_premium_upgrade(spark):
    segs = [
        {"segment_id": 1, "client_id": 1, "segment_name": "mass", "updated_at": ts(-100)},
        {"segment_id": 2, "client_id": 1, "segment_name": "vip", "updated_at": ts(-1)},
        {"segment_id": 3, "client_id": 2, "segment_name": "vip", "updated_at": None},
        {"segment_id": 4, "client_id": 2, "segment_name": "mass", "updated_at": ts(-300)},
    ]
    hold = [holding(i, client_id=c, balance=200000.0) for i, c in ((1, 1), (2, 1), (3, 2), (4, 2))]
    t = bank(spark, client_segments=segs, client_products=hold)
    assert set(by_id(audiences.premium_upgrade_audience(t, as_of=AS_OF))) == {2}


def test_contact_tie_goes_to_higher_id(spark):
    contacts = [
        {"contact_id": 5, "client_id": 1, "preferred_channel": "sms", "updated_at": ts(-3)},
        {"contact_id": 9, "client_id": 1, "preferred_channel": "push", "updated_at": ts(-3)},
        {"contact_id": 11, "client_id": 1, "preferred_channel": "viber", "updated_at": None},
    ]
    t = bank(spark, client_contacts=contacts)
    assert by_id(clients.latest_client_contact(t))[1]["contact_id"] == 9


def _one_assignment(spark, events, status="accepted", channel="viber"):
    return bank(
        spark,
        campaigns=[{"campaign_id": 50, "campaign_name": "c", "campaign_type": "t", "start_date": day(-10), "status": "active"}],
        client_offers=[{"client_offer_id": 1, "client_id": 1, "offer_id": 7, "campaign_id": 50, "offer_status": status, "channel": channel}],
        mailing_events=[{"event_id": i, "client_offer_id": 1, "event_type": e, "delivery_status_id": s} for i, (e, s) in enumerate(events)],
        client_contacts=[{"contact_id": 1, "client_id": 1, "preferred_channel": "email"}],
    )


def test_fan_out_dashboard_versus_event_funnel(spark):
    t = _one_assignment(spark, [("sent", 1), ("delivered", 1), ("delivered", 1)])
    d = campaigns.campaign_performance_dashboard(t).collect()[0]
    assert (d["sent_count"], d["delivered_count"], d["accepted_count"], d["delivery_rate"]) == (1, 1, 1, 1.0)
    f = campaigns.campaign_event_funnel(t).collect()[0]
    assert (f["total_client_offers"], f["sent_count"], f["delivered_count"], f["accepted_count"]) == (3, 0, 2, 3)
    best = clients.client_best_channel(t).collect()[0]
    assert (best["best_channel"], best["channel_score"]) == ("viber", 3.4)


def test_only_send_attempt_events(spark):
    t = _one_assignment(spark, [("send_attempt", 1), ("delivered", 1)])
    assert clients.client_best_channel(t).count() == 0
    d = campaigns.campaign_performance_dashboard(t).collect()[0]
    assert (d["sent_count"], d["delivery_rate"]) == (0, 0.0)
    assert clients.client_best_channel(t, sent_event="send_attempt").count() == 1


def test_unknown_status_fails_only_in_failure_analysis(spark):
    t = _one_assignment(spark, [("delivered", 6)] * 10)
    t["mailing_events"] = t["mailing_events"].withColumn("event_id", t["mailing_events"]["event_id"] + 0)
    assert campaigns.campaign_performance_dashboard(t).collect()[0]["failed_count"] == 0
    rows = campaigns.delivery_failure_analysis(t).collect()
    assert [(r["total_events"], r["failed_events"]) for r in rows] == [(10, 10)]


def test_failure_rate_threshold(spark):
    offers = [{"client_offer_id": i, "client_id": 1, "offer_id": 7, "campaign_id": 50, "channel": ch} for i, ch in ((1, "sms"), (2, "email"), (3, "push"))]
    events, eid = [], 0
    for co, total, failed in ((1, 10, 1), (2, 10, 2), (3, 9, 9)):
        for k in range(total):
            eid += 1
            events.append({"event_id": eid, "client_offer_id": co, "event_type": "delivered", "delivery_status_id": 2 if k < failed else 1})
    t = bank(spark, client_offers=offers, mailing_events=events)
    assert [r["channel"] for r in campaigns.delivery_failure_analysis(t).collect()] == ["email"]


@pytest.mark.parametrize("n,group", [(24, "low_activity"), (25, "medium_activity"), (60, "high_activity")])
def test_activity_groups(spark, n, group):
    t = bank(spark, client_products=[holding(100)], account_transactions=[tx(i, 100, 1.0, -1) for i in range(n)])
    assert by_id(clients.transaction_behavior_segmentation(t, as_of=AS_OF))[1]["activity_group"] == group


def _mailing_tables(spark, offer_active=True, extra_offers=()):
    return bank(
        spark,
        bank_clients=[CLIENT],
        campaigns=[{"campaign_id": 50, "campaign_name": "c", "campaign_type": "t", "start_date": day(-10), "end_date": day(10), "status": "active"}],
        offers=[{"offer_id": i, "product_id": 10, "offer_name": "o", "is_active": offer_active} for i in (7, 8, 9)],
        # Offer 8 is assigned to nobody, offer 9 has no priority, and campaign 51 isn't running.
        campaign_offers=[
            {"campaign_offer_id": i, "campaign_id": campaign, "offer_id": offer, "priority": priority}
            for i, (campaign, offer, priority) in enumerate([(50, 7, 2), (50, 8, 3), (50, 8, 1), (50, 9, None), (51, 9, 1)])
        ],
        client_offers=[
            {"client_offer_id": 1, "client_id": 1, "offer_id": 7, "campaign_id": 50, "offer_status": "sent", "valid_until": day(30)},
            *extra_offers,
        ],
        client_contacts=[{"contact_id": 1, "client_id": 1, "email": "a@b.c", "is_verified": True, "preferred_channel": "email"}],
    )


def test_readiness_ready_then_warning(spark):
    ready = mailing.campaign_readiness_check(_mailing_tables(spark), as_of=AS_OF).collect()
    assert [(r["readiness_status"], r["offers_count"]) for r in ready] == [("ready", 3)]
    dup = {"client_offer_id": 2, "client_id": 1, "offer_id": 7, "campaign_id": 50, "offer_status": "expired", "valid_until": day(-5)}
    t = _mailing_tables(spark, extra_offers=[dup])
    row = mailing.campaign_readiness_check(t, as_of=AS_OF).collect()[0]
    assert (row["readiness_status"], row["duplicate_count"], row["expired_offer_count"]) == ("warning", 1, 1)
    assert campaigns.expired_offer_cleanup_candidate(t, as_of=AS_OF).count() == 0


def test_the_offer_of_best_priority_is_mailed(spark):
    base = mailing.mailing_base(_mailing_tables(spark), as_of=AS_OF).collect()
    assert [(r["client_id"], r["campaign_id"], r["offer_id"], r["channel"]) for r in base] == [(1, 50, 8, "email")]


def test_inactive_winning_offer_empties_mailing_base_and_fails_gate(spark):
    t = _mailing_tables(spark, offer_active=False)
    assert mailing.mailing_base(t, as_of=AS_OF).count() == 0
    with pytest.raises(QualityGateError):
        quality.mailing_quality_gate(t, as_of=AS_OF)


def test_parallelism_with_zero_loads(spark):
    rows = []
    for i, (size, util) in enumerate((("a", 0.9), ("b", 0.3), ("c", 0.6))):
        rows.append({"metric_id": i, "task_id": "q01_x", "dag_run_id": f"r{i}", "dataset_size": size, "task_load": 0.0,
                     "cpu_utilization": util, "ram_utilization": util, "status": "success", "source_file": "f", "line_no": i})
    t = bank(spark, etl_task_metrics=rows)
    got = {r["dataset_size"]: r["recommended_parallel_tasks"] for r in operations.adaptive_parallelism_recommendation(t).collect()}
    assert got == {"a": 7, "b": 2, "c": 1}


def test_retried_task_keeps_highest_metric_id_then_later_line(spark):
    rows = [
        {"metric_id": 5, "task_id": "q01_x", "dag_run_id": "r", "status": "failed", "source_file": "f1", "line_no": 1},
        {"metric_id": 7, "task_id": "q01_x", "dag_run_id": "r", "status": "success", "source_file": "f1", "line_no": 2},
        {"metric_id": None, "task_id": None, "dag_run_id": "r", "status": None, "source_file": "f1", "line_no": 3},
        {"metric_id": None, "task_id": None, "dag_run_id": "r", "status": "warning", "source_file": "f2", "line_no": 1},
    ]
    got = {r["task_id"]: (r["metric_id"], r["status"]) for r in operations.latest_task_metrics(bank(spark, etl_task_metrics=rows)).collect()}
    assert got == {"q01_x": (7, "success"), "": (None, "warning")}


def test_critical_path_of_fixed_graph(spark):
    seconds = {"q06": 10.0, "q16": 20.0, "q20": 5.0, "q17": 1.0, "q18": 3.0, "q19": 2.0, "q01": 30.0}
    rows = [
        {"metric_id": i, "task_id": f"{k}_task", "dag_run_id": "r", "total_execution_time_sec": v, "source_file": "f", "line_no": i}
        for i, (k, v) in enumerate(seconds.items())
    ] + [{"metric_id": 99, "task_id": "other", "dag_run_id": "empty", "total_execution_time_sec": 50.0, "source_file": "f", "line_no": 99}]
    got = {r["dag_run_id"]: r["critical_path_sec"] for r in operations.critical_path(bank(spark, etl_task_metrics=rows)).collect()}
    assert got == {"r": 10.0 + 20.0 + 5.0 + 3.0 + 2.0, "empty": 0.0}


PRODUCTS = [
    {"product_id": 10, "product_type": "credit_card", "product_name": "card", "product_category": "daily", "is_active": True},
    {"product_id": 11, "product_type": "cash_loan", "product_name": "loan", "product_category": "lending", "is_active": True},
    {"product_id": 12, "product_type": "deposit", "product_name": "dep", "product_category": "investment", "is_active": False},
]


def offer(oid, pid, limit, rate=0.1, active=True, name=None):
    return {"offer_id": oid, "product_id": pid, "offer_name": name or f"offer {oid}", "limit_amount": limit,
            "interest_rate": rate, "is_active": active}


def test_credit_audience_pairs_each_credit_type(spark):
    offers = [offer(1, 10, 1000.0), offer(2, 10, 5000.0), offer(3, 11, None), offer(4, 11, 100.0, rate=0.2), offer(5, 11, 100.0, rate=0.1)]
    t = bank(spark, bank_clients=[CLIENT], products=PRODUCTS, offers=offers)
    got = sorted(r["offer_id"] for r in audiences.credit_campaign_target_audience(t, as_of=AS_OF).collect())
    assert got == [2, 5]


def test_credit_holder_is_excluded(spark):
    t = bank(spark, bank_clients=[CLIENT], products=PRODUCTS, offers=[offer(1, 10, 1.0)], client_products=[holding(100, product_id=11)])
    assert audiences.credit_campaign_target_audience(t, as_of=AS_OF).count() == 0


def test_deposit_audience_needs_an_offer(spark):
    hold = [holding(100, product_id=10, balance=60000.0)]
    t = bank(spark, bank_clients=[CLIENT], products=PRODUCTS, client_products=hold)
    assert audiences.deposit_campaign_target_audience(t, as_of=AS_OF).count() == 0
    # The product's own flag is not checked, only the offer's.
    t = bank(spark, bank_clients=[CLIENT], products=PRODUCTS, client_products=hold,
             offers=[offer(8, 12, 1.0, rate=0.05), offer(9, 12, 1.0, rate=0.07), offer(7, 12, 1.0, rate=None)])
    rows = audiences.deposit_campaign_target_audience(t, as_of=AS_OF).collect()
    assert [(r["offer_id"], r["channel"], r["deposit_score"]) for r in rows] == [(9, "email", 1)]


def test_top_screen_ties_and_null_screen(spark):
    def click(i, c, screen, offset=-1):
        return {"app_event_id": i, "client_id": c, "event_time": ts(offset), "screen_name": screen, "action_name": "view", "session_id": "s"}

    clicks = [click(1, 1, "loans_screen"), click(2, 1, "deposits_screen"), click(3, 2, None), click(4, 2, "cards_screen"),
              click(5, 3, "Loans_Screen"), click(6, 3, "Loans_Screen"), click(6, 3, "Loans_Screen"), click(7, 4, "loans_screen", -31)]
    t = bank(spark, app_clickstream=clicks, products=PRODUCTS, offers=[offer(1, 10, 1.0), offer(3, 11, 2.0)])
    got = {r["client_id"]: (r["top_screen_name"], r["top_screen_views"], r["recommended_product_type"], r["offer_id"])
           for r in clients.app_behavior_offer_recommendation(t, as_of=AS_OF).collect()}
    assert got == {
        1: ("deposits_screen", 1, "deposit", None),
        2: (None, 1, "credit_card", 1),
        3: ("Loans_Screen", 2, "credit_card", 1),
    }


def test_retention_offer_and_last_holding(spark):
    offers = [offer(9, 10, 1.0, name="Spring RETENTION push"), offer(4, 10, 1.0, name="retention old", active=False), offer(12, 10, 1.0, name="x retention")]
    hold = [holding(100, product_id=10, last_activity_date=day(-400)), holding(101, product_id=11, open_date=day(-300)),
            holding(102, product_id=11, status="closed", last_activity_date=day(-1))]
    t = bank(spark, bank_clients=[CLIENT], products=PRODUCTS, offers=offers, client_products=hold,
             account_transactions=[tx(1, 102, 5.0, -100, status="failed")])
    row = audiences.retention_inactive_clients(t, as_of=AS_OF).collect()[0]
    assert (row["offer_id"], row["offer_name"]) == (9, "Spring RETENTION push")
    assert (row["last_transaction_date"], row["last_active_product_type"]) == (day(-100), "cash_loan")


def test_flat_base_keeps_null_status_and_drops_closed(spark):
    from campaignlake.plans import reports

    rows = [{"client_offer_id": i, "client_id": 1, "offer_id": 1, "campaign_id": 5, "offer_status": s, "channel": "sms"}
            for i, s in enumerate([None, "expired", "rejected", "sent", "accepted"])]
    t = bank(spark, bank_clients=[CLIENT], products=PRODUCTS, offers=[offer(1, 10, 1.0)], client_offers=rows)
    assert sorted(r["client_offer_id"] for r in reports.flat_mailing_base(t).collect()) == [0, 3, 4]
    conv = reports.offer_conversion(t).collect()[0]
    assert (conv["accepted"], conv["sent"], conv["offer_conversion"]) == (1, 1, 1.0)
    empty = bank(spark)
    assert [tuple(r) for r in reports.offer_conversion(empty).collect()] == [(0, 0, 0.0)]

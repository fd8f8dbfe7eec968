"""Estimates lie within their stated error of brute-force exact values."""

import os

from pyspark.sql import functions as F

from campaignlake import AS_OF
from campaignlake.plans import estimates
from campaignlake.sources import Tables
from tests.compare import duckdb_over


def test_reach_and_daily_users_within_bounds(spark, data_root):
    for sf in ("sf0.01", "odd"):
        root = os.path.join(data_root, sf)
        t, con = Tables(spark, root), duckdb_over(root)
        got = {r[0]: r[1] for r in estimates.campaign_reach_approx(t).collect()}
        exact = dict(con.sql(
            "SELECT campaign_id, COUNT(DISTINCT client_id) FROM client_offers WHERE client_offer_id IN "
            "(SELECT client_offer_id FROM mailing_events WHERE event_type = 'delivered') GROUP BY 1 HAVING COUNT(DISTINCT client_id) > 0"
        ).fetchall())
        assert set(got) == set(exact)
        assert all(abs(got[k] - v) <= 0.05 * v for k, v in exact.items())
        got = {r[0]: r[1] for r in estimates.daily_app_users_approx(t).collect()}
        exact = dict(con.sql("SELECT CAST(event_time AS DATE), COUNT(DISTINCT client_id) FROM app_clickstream WHERE event_time IS NOT NULL GROUP BY 1").fetchall())
        assert set(got) == set(exact)
        assert all(abs(got[k] - v) <= 0.02 * v for k, v in exact.items())


def test_distinct_estimate_of_small_and_large_groups(spark):
    df = spark.range(200_050).select(F.least(F.col("id") / 100_000, F.lit(2)).cast("int").alias("g"), F.col("id").alias("v"))
    from campaignlake.operators.sketches import distinct_estimate

    got = {r["g"]: r["approx"] for r in distinct_estimate(df.union(df), ["g"], "v").collect()}
    assert round(got[2]) == 50 and all(abs(got[g] - 100_000) <= 0.02 * 100_000 for g in (0, 1))


def test_turnover_quantiles_within_one_percent(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    t, con = Tables(spark, root), duckdb_over(root)
    got = {r["segment_name"]: r for r in estimates.turnover_quantiles_approx(t, as_of=AS_OF).collect()}
    exact = con.sql(f"""
        WITH tx AS (SELECT DISTINCT * FROM account_transactions WHERE status = 'successful'
                    AND CAST(transaction_date AS DATE) >= DATE '{AS_OF}' - 90),
        t AS (SELECT cp.client_id, SUM(amount) AS s FROM tx JOIN client_products cp USING (client_product_id) GROUP BY 1),
        seg AS (SELECT client_id, segment_name FROM client_segments
                QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY updated_at DESC NULLS LAST, segment_id DESC) = 1),
        pop AS (SELECT COALESCE(seg.segment_name, 'unclassified') AS g, COALESCE(t.s, 0) AS v
                FROM bank_clients c LEFT JOIN t USING (client_id) LEFT JOIN seg USING (client_id))
        SELECT g, COUNT(*), quantile_disc(v, 0.5), quantile_disc(v, 0.9), quantile_disc(v, 0.99) FROM pop GROUP BY g
    """).fetchall()
    assert set(got) == {r[0] for r in exact}
    for g, n, p50, p90, p99 in exact:
        assert got[g]["clients"] == n
        for est, ref in ((got[g]["p50"], p50), (got[g]["p90"], p90), (got[g]["p99"], p99)):
            assert abs(est - ref) <= 0.01 * abs(ref) + 1e-9, (g, est, ref)


def test_heavy_holdings_bounds(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    t, con = Tables(spark, root), duckdb_over(root)
    got = {r[0]: r[1] for r in estimates.heavy_holdings_approx(t).collect()}
    exact = dict(con.sql(
        "WITH d AS (SELECT DISTINCT transaction_id, client_product_id FROM account_transactions), "
        "n AS (SELECT COUNT(DISTINCT transaction_id) AS total FROM account_transactions) "
        "SELECT client_product_id, COUNT(*) * 100.0 / (SELECT total FROM n) FROM d WHERE client_product_id IS NOT NULL GROUP BY 1"
    ).fetchall())
    assert {k for k, v in exact.items() if v >= 1.0} <= set(got)
    assert all(exact[k] >= 0.5 and abs(got[k] - exact[k]) <= 0.1 * exact[k] for k in got)

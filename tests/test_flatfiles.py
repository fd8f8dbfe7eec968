"""The flat-file job over its own CSV files, with awkward rows."""

import os

from campaignlake.plans import flatfiles


def write(folder, name, text):
    with open(os.path.join(folder, f"{name}.csv"), "w", encoding="utf-8") as fh:
        fh.write(text)


def test_flat_file_reports(spark, scratch):
    folder = os.path.join(scratch, "raw")
    os.makedirs(folder)
    # Made-up flat rows: a TRUE flag in upper case, a missing status, padded and empty error codes.
    write(folder, "clients", "client_id,person_code,full_name,birth_date,gender,city,registration_date,client_segment,is_active\n"
          "1,0000000001,Ann,1990-01-01,female,Kyiv,2020-01-01,vip,TRUE\n"
          "2,0000000002,Bob,1985-05-05,male,Lviv,2021-01-01,mass,false\n"
          "3,0000000003,Cy,1970-02-02,male,Odesa,2019-01-01,,true\n")
    write(folder, "offers", "offer_id,offer_name,product_type,campaign_name,priority,channel,start_date,end_date,is_active\n"
          "10,card,credit_card,spring,1,sms,2025-01-01,2025-12-31,true\n"
          "11,loan,cash_loan,spring,2,email,2025-01-01,2025-12-31,False\n")
    write(folder, "client_offers", "client_offer_id,client_id,offer_id,assigned_date,score,offer_status,sent_at\n"
          "100,1,10,2025-02-01,0.5,sent,2025-02-02 10:00:00\n"
          "101,1,10,2025-02-01,0.5,,\n"
          "102,1,10,2025-02-01,0.5,rejected,\n"
          "103,3,10,2025-02-01,0.5,accepted,\n"
          "104,2,10,2025-02-01,0.5,sent,\n"
          "105,1,11,2025-02-01,0.5,sent,\n")
    write(folder, "mailing_events", "event_id,client_offer_id,event_type,event_time,delivery_status,error_code\n"
          "1,100,send_attempt,2025-02-02 10:00:00,FAILED, E202 \n"
          "2,100,send_attempt,2025-02-02 11:00:00,failed,\n"
          "3,103,send_attempt,2025-02-02 11:00:00,success,E101\n"
          "4,103,send_attempt,2025-02-02 12:00:00,failed,E202\n")
    reports = flatfiles.flat_file_reports(flatfiles.read_flat_dataset(spark, folder))
    base = reports["mailing_base"]
    assert sorted(r["client_offer_id"] for r in base.collect()) == [100, 101, 103]
    assert {"client_is_active", "offer_is_active", "client_segment", "channel"} <= set(base.columns)
    assert [tuple(r) for r in reports["offers_by_channel"].collect()] == [("sms", 3)]
    assert [tuple(r) for r in reports["clients_by_segment"].collect()] == [("vip", 1)]
    assert [tuple(r) for r in reports["offer_conversion"].collect()] == [(1, 1, 1.0)]
    assert [tuple(r) for r in reports["delivery_errors"].collect()] == [("E202", 2)]
    out = flatfiles.write_flat_file_reports(spark, folder, os.path.join(scratch, "out"))
    assert set(out) == set(reports)

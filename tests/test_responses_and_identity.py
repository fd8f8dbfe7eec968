"""Past segments, app responses and identity groups against brute force, on made-up rows."""

import datetime as dt
import random
from collections import Counter, defaultdict

from campaignlake.plans.identity import client_identity_groups
from campaignlake.plans.responses import campaign_app_response, conversion_by_past_segment
from tests.tables import bank, day, ts


def test_segment_of_the_day_counts(spark):
    pick = random.Random(1)
    segments = [
        dict(segment_id=i, client_id=pick.randint(1, 12), segment_name=pick.choice(["mass", "VIP", "vip", None]), updated_at=pick.choice([None, ts(-pick.randint(1, 9), pick.choice([0, 12]))]))
        for i in range(60)
    ]
    offers = [
        dict(client_offer_id=i, client_id=pick.randint(1, 15), offer_id=1, campaign_id=1, assigned_date=pick.choice([None, *[day(-k) for k in range(1, 10)]]), offer_status=pick.choice(["accepted", "sent", None]))
        for i in range(200)
    ]
    want = defaultdict(Counter)
    for o in offers:
        held = [s for s in segments if s["client_id"] == o["client_id"] and o["assigned_date"] and (s["updated_at"] is None or s["updated_at"].date() <= o["assigned_date"])]
        last = max(held, key=lambda s: (s["updated_at"] or dt.datetime.min, s["segment_id"]), default={"segment_name": None})
        want[last["segment_name"] or "unclassified"][o["offer_status"]] += 1
    got = {r.segment_name: (r.assignments, r.accepted, r.acceptance_rate) for r in conversion_by_past_segment(bank(spark, client_segments=segments, client_offers=offers)).collect()}
    assert got == {s: (c.total(), c["accepted"], c["accepted"] / c.total()) for s, c in want.items()}


def test_app_use_around_deliveries(spark):
    pick, step = random.Random(2), dt.timedelta(microseconds=1)
    offers = [dict(client_offer_id=i, client_id=pick.choice([1, 1, 2, 3]), offer_id=1, campaign_id=pick.randint(1, 3)) for i in range(40)]
    mails = [dict(event_id=i, client_offer_id=pick.randint(0, 45), event_type=pick.choice(["delivered", "delivered", "sent"]), event_time=pick.choice([None, ts(-pick.randint(1, 30))])) for i in range(50)]
    clicks = [dict(app_event_id=i, client_id=pick.choice([1, 1, 1, 2]), event_time=ts(-pick.randint(-5, 40)) + pick.choice([-step, 0 * step, step])) for i in range(400)]
    first = {}
    for m in mails:
        if m["event_type"] == "delivered" and m["event_time"]:
            first[m["client_offer_id"]] = min(m["event_time"], first.get(m["client_offer_id"], m["event_time"]))
    want, week = {c: [0, 0, 0, 0] for c in (1, 2, 3, 4)}, dt.timedelta(days=7)
    for o in offers:
        if at := first.get(o["client_offer_id"]):
            times = [c["event_time"] for c in clicks if c["client_id"] == o["client_id"]]
            after = sum(at < t <= at + week for t in times)
            found = (1, sum(at - week <= t < at for t in times), after, int(after > 0))
            want[o["campaign_id"]] = [a + b for a, b in zip(want[o["campaign_id"]], found, strict=True)]
    tables = bank(spark, campaigns=[dict(campaign_id=c) for c in want], client_offers=offers, mailing_events=mails + mails[:9], app_clickstream=clicks + clicks[:50])
    got = {r.campaign_id: tuple(r)[1:] for r in campaign_app_response(tables).collect()}
    assert got == {c: (*w, w[3] / w[0] if w[0] else 0.0) for c, w in want.items()}


def test_shared_values_chain_clients_together(spark):
    clients = [dict(client_id=i, person_code=f" {i // 2}" if i < 40 else None) for i in range(100)]
    contacts = [dict(contact_id=i, client_id=2 * i + 1 + k, email=f"{'Ab' if k else ' aB'}@{i}") for i in range(15) for k in (0, 1)]
    contacts += [dict(contact_id=100 + i, client_id=i, phone="555 ", email=" ") for i in range(60, 95)]
    contacts += [dict(contact_id=200, client_id=500, phone="7"), dict(contact_id=201, client_id=98, phone="7"), dict(contact_id=202, client_id=99, phone="ab@1")]
    group = {i: 0 if i < 32 else i - i % 2 if i < 40 else 60 if 60 <= i < 95 else i for i in range(100)}
    got = client_identity_groups(bank(spark, bank_clients=clients, client_contacts=contacts)).collect()
    sizes = Counter(group.values())
    assert sorted(map(tuple, got)) == [(i, g, sizes[g]) for i, g in group.items()]
    assert client_identity_groups(bank(spark)).count() == 0

"""Message reports against plain-Python versions.

Messages are decoded with ``json`` one by one; the order fact is checked
against a message-by-message model of a keyed consumer (an order upserts
its row and clears the payment, a payment updates an existing row or is
dead-lettered), run in arrival order.
"""

from __future__ import annotations

import datetime as dt
import decimal
import hashlib
import json
import re
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from keelson.sources.messages import MESSAGE_SCHEMA, parse_profiles, quarantine
from keelson.operators import reconcile
from keelson.plans import messages as m

WHOLE = re.compile(r"^[+-]?[0-9]+$")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, data_root):
    return f"{data_root}/{request.param}"


def unique_messages(data_dir, topic=None):
    seen, out = set(), []
    for r in pq.read_table(f"{data_dir}/broker_messages.parquet").to_pylist():
        k = (r["topic"], r["partition"], r["offset"])
        if (topic is None or r["topic"] == topic) and k not in seen:
            seen.add(k)
            out.append(r)
    return out


def obj(value):
    try:
        v = json.loads(value)
    except (TypeError, ValueError):
        return None
    return v if isinstance(v, dict) else None


def text(v):
    if v is None or isinstance(v, str):
        return v
    return json.dumps(v)


def whole(v):
    t = text(v)
    return int(t) if t is not None and WHOLE.match(t) else None


def ad_events(data_dir):
    out = []
    for r in unique_messages(data_dir, "ad_events"):
        o = obj(r["value"])
        if o is None or o.get("ad_id") is None:
            continue
        try:
            ts = dt.datetime.fromisoformat(str(o.get("timestamp")))
        except ValueError:
            continue
        cost = o.get("cost")
        out.append(dict(ad=text(o["ad_id"]), ts=ts, clicks=whole(o.get("clicks")),
                        views=whole(o.get("views")),
                        cost=None if cost is None else float(np.float32(float(cost))),
                        arrival=r["ts"]))
    return out


def totals(events):
    clicks = [e["clicks"] for e in events if e["clicks"] is not None]
    views = [e["views"] for e in events if e["views"] is not None]
    costs = [e["cost"] for e in events if e["cost"] is not None]
    c = sum(costs) if costs else None
    v = sum(views) if views else None
    return (sum(clicks) if clicks else None, v, c,
            (c / v) if c is not None and v else None)


def close(a, b):
    assert len(a) == len(b)
    for x, y in zip(a, b):
        if isinstance(x, float) or isinstance(y, float):
            assert x == pytest.approx(y, rel=1e-9)
        else:
            assert x == y


def test_ad_metrics(spark, data_dir):
    ev = ad_events(data_dir)
    life = defaultdict(list)
    tumble = defaultdict(list)
    slide = defaultdict(list)
    for e in ev:
        life[e["ad"]].append(e)
        minute = e["ts"].replace(second=0, microsecond=0)
        tumble[(e["ad"], minute)].append(e)
        half = e["ts"].replace(second=30 if e["ts"].second >= 30 else 0, microsecond=0)
        for start in (half, half - dt.timedelta(seconds=30)):
            slide[(e["ad"], start)].append(e)
    got = {r[0]: tuple(r[1:]) for r in m.run_ad_lifetime_totals(spark, data_dir).collect()}
    assert got.keys() == life.keys()
    for k, es in life.items():
        close(got[k], totals(es))
    for runner, want in [(m.run_ad_tumbling_metrics, tumble), (m.run_ad_window_metrics_table, slide)]:
        rows = runner(spark, data_dir).collect()
        got = {(r[0], r[1].replace(tzinfo=None)): tuple(r[3:]) for r in rows}
        assert got.keys() == want.keys()
        for k, es in want.items():
            close(got[k], totals(es))


def calls(data_dir):
    out = []
    for r in unique_messages(data_dir, "call_records"):
        o = obj(r["value"])
        if o is None:
            continue
        out.append((r, {k: text(o.get(k)) for k in
                        ["caller_name", "receiver_name", "caller_id", "receiver_id",
                         "start_datetime", "end_datetime", "call_duration", "network_provider",
                         "total_amount"]}))
    return out


def test_call_records(spark, data_dir):
    cs = calls(data_dir)
    kept = [(r, f) for r, f in cs if (whole(f["call_duration"]) or 0) > 0]
    assert m.run_call_record_load_table(spark, data_dir).count() == len(kept)
    distinct = {tuple(f.values()) for _, f in kept}
    assert m.run_call_record_dedupe(spark, data_dir).count() == len(distinct)

    want = {}
    for r, f in cs:
        d = whole(f["call_duration"])
        s = f["start_datetime"]
        try:
            start = dt.datetime.strptime(s, "%Y-%m-%d %H:%M:%S") if s else None
        except ValueError:
            start = None
        if d is None or start is None:
            continue
        charge = (decimal.Decimal(d) * decimal.Decimal("0.05") / 60).quantize(
            decimal.Decimal("0.01"), rounding=decimal.ROUND_HALF_EVEN)
        want[(r["partition"], r["offset"])] = (start + dt.timedelta(seconds=d), charge)
    got = {(r["partition"], r["offset"]): (r["end_time"].replace(tzinfo=None), r["charge"])
           for r in m.run_call_charge(spark, data_dir).collect()}
    assert got == want


def consumer_model(data_dir):
    """Apply orders and payments one message at a time in arrival order."""
    events = []
    for topic, rank in (("orders", 0), ("payments", 1)):
        for r in unique_messages(data_dir, topic):
            o = obj(r["value"])
            if o is None or whole(o.get("order_id")) is None:
                continue
            events.append(((r["ts"], rank, r["partition"], r["offset"]), topic, o, r))
    events.sort(key=lambda e: e[0])
    fact, dead = {}, set()
    for _, topic, o, r in events:
        oid = whole(o["order_id"])
        if topic == "orders":
            fact[oid] = [oid, whole(o.get("customer_id")), text(o.get("item")),
                         whole(o.get("quantity")),
                         None if o.get("price") is None else float(o["price"]),
                         text(o.get("shipping_address")), text(o.get("order_status")),
                         text(o.get("creation_date")), None, None, None, None, None]
        elif oid in fact:
            fact[oid][8:] = [whole(o.get("payment_id")), text(o.get("payment_method")),
                             text(o.get("card_last_four")), text(o.get("payment_status")),
                             text(o.get("payment_datetime"))]
        else:
            dead.add((r["partition"], r["offset"]))
    return fact, dead


def test_order_payment_fact_and_dead_letters(spark, data_dir):
    fact, dead = consumer_model(data_dir)
    got = {r[0]: list(r) for r in m.run_order_payment_fact_table(spark, data_dir).collect()}
    assert got == fact
    got_dead = {(r[0], r[1]) for r in m.run_payment_dead_letters(spark, data_dir).collect()}
    assert got_dead == dead
    latest = {r[0]: list(r) for r in m.run_order_latest_state(spark, data_dir).collect()}
    assert latest == {k: v[:8] for k, v in fact.items()}


def test_keep_payment_variant(spark):
    # Made-up messages for the test: order 1 sent twice, paid in between.
    rows = [
        ("orders", 0, 0, dt.datetime(2024, 1, 1, 0, 0, 1), '{"order_id": 1, "item": "a"}'),
        ("payments", 0, 0, dt.datetime(2024, 1, 1, 0, 0, 2), '{"payment_id": 7, "order_id": 1}'),
        ("orders", 0, 1, dt.datetime(2024, 1, 1, 0, 0, 3), '{"order_id": 1, "item": "b"}'),
        ("payments", 0, 1, dt.datetime(2024, 1, 1, 0, 0, 0), '{"payment_id": 8, "order_id": 1}'),
        ("payments", 0, 2, dt.datetime(2024, 1, 1, 0, 0, 4), '{"payment_id": 9, "order_id": 2}'),
    ]
    df = spark.createDataFrame(rows, "topic string, partition int, offset long, ts timestamp, "
                                     "value string").withColumn("key", F.lit(None).cast("string"))
    o, p = m.orders(df), m.payments(df)
    plain = reconcile.order_payment_fact(o, p).first()
    kept = reconcile.order_payment_fact(o, p, keep_payment=True).first()
    assert plain["item"] == "b" and plain["payment_id"] is None
    assert kept["item"] == "b" and kept["payment_id"] == 7
    dead = {r["offset"] for r in reconcile.payment_dead_letters(o, p).collect()}
    assert dead == {1, 2}


def test_card_last_four_and_quarantine(spark, data_dir):
    want = {}
    bad = set()
    for r in unique_messages(data_dir):
        o = obj(r["value"])
        t = r["topic"]
        ok = o is not None
        if ok and t == "ad_events":
            try:
                dt.datetime.fromisoformat(str(o.get("timestamp")))
                ok = o.get("ad_id") is not None and o.get("timestamp") is not None
            except ValueError:
                ok = False
        elif ok and t in ("orders", "payments"):
            ok = whole(o.get("order_id")) is not None
        elif ok and t == "user_profiles":
            res = o.get("results")
            ok = isinstance(res, list) and len(res) > 0 and isinstance(res[0], dict)
        if not ok:
            bad.add((t, r["partition"], r["offset"]))
        if t == "payments" and o is not None and o.get("payment_id") is not None:
            c = text(o.get("card_last_four"))
            want[(r["partition"], r["offset"])] = (c, None if c is None else ("0000" + c)[-4:])
    got = {(r[0], r[1]): (r[3], r[4]) for r in m.run_payment_card_last_four(spark, data_dir).collect()}
    assert got == want
    got_bad = {(r[0], r[1], r[2]) for r in m.run_message_quarantine(spark, data_dir).collect()}
    assert got_bad == bad


def test_card_last_four_edge_rows(spark):
    # Made-up payments for the test: numeric, short, long, missing and
    # non-integer ids.
    rows = [("payments", 0, i, dt.datetime(2024, 3, 1), None, v) for i, v in enumerate([
        '{"payment_id": 1, "card_last_four": 42}',
        '{"payment_id": 2, "card_last_four": "123456"}',
        '{"payment_id": 3}',
        '{"payment_id": "x9", "card_last_four": "7"}',
        '{"payment_id": null, "card_last_four": "1"}',
        '{"card_last_four": "1"}'])]
    df = spark.createDataFrame(rows, "topic string, partition int, offset long, ts timestamp, "
                                     "key string, value string")
    got = {r["offset"]: (r["payment_id"], r["card_last_four"], r["card_last_four_norm"])
           for r in m.payment_card_last_four(df).collect()}
    assert got == {0: (1, "42", "0042"), 1: (2, "123456", "3456"), 2: (3, None, None),
                   3: (None, "7", "0007")}


def test_profiles(spark, data_dir):
    want = {}
    for r in unique_messages(data_dir, "user_profiles"):
        o = obj(r["value"])
        res = None if o is None else o.get("results")
        if not isinstance(res, list) or not res or not isinstance(res[0], dict):
            continue
        p = res[0]

        def g(*path, p=p):
            node = p
            for k in path:
                node = node.get(k) if isinstance(node, dict) else None
            return text(node)

        parts = [g("location", "street", "number"), g("location", "street", "name"),
                 g("location", "city"), g("location", "state"), g("location", "country")]
        addr = None if any(x is None for x in parts) else \
            f"{parts[0]} {parts[1]}, {parts[2]}, {parts[3]}, {parts[4]}"
        pid = hashlib.sha256(r["value"].encode("utf-8")).hexdigest()
        want[pid] = (pid, g("name", "first"), g("name", "last"), g("gender"), addr,
                     g("location", "postcode"), g("email"), g("login", "username"),
                     g("registered", "date"), g("phone"), g("picture", "medium"), g("dob", "date"))
    got = {r[0]: tuple(r) for r in m.run_profile_flatten(spark, data_dir).collect()}
    assert got == want


def test_dead_letter_counts(spark, data_dir):
    events = []
    for topic, rank in (("orders", 0), ("payments", 1)):
        for r in unique_messages(data_dir, topic):
            o = obj(r["value"])
            if o is None or whole(o.get("order_id")) is None:
                continue
            events.append(((r["ts"], rank, r["partition"], r["offset"]), topic,
                           whole(o["order_id"]), r["ts"]))
    events.sort(key=lambda e: e[0])
    all_orders = {oid for _, t, oid, _ in events if t == "orders"}
    seen, counts = set(), defaultdict(lambda: [0, 0, 0, 0])
    for _, topic, oid, ts in events:
        if topic == "orders":
            seen.add(oid)
            continue
        c = counts[ts.date()]
        c[0] += 1
        if oid in seen:
            c[1] += 1
        elif oid in all_orders:
            c[2] += 1
        else:
            c[3] += 1
    got = {r[0]: list(r[1:]) for r in m.run_order_dead_letter_counts(spark, data_dir).collect()}
    assert got == {d: c for d, c in counts.items()}


def test_invariants(spark, data_dir):
    counts = m.run_order_dead_letter_counts(spark, data_dir).collect()
    for r in counts:
        assert r["payments"] == r["matched"] + r["dead_order_later"] + r["dead_no_order"]
    dead = m.run_payment_dead_letters(spark, data_dir).count()
    assert dead == sum(r["dead_order_later"] + r["dead_no_order"] for r in counts)

    life = m.run_ad_lifetime_totals(spark, data_dir).agg(
        F.sum("total_clicks"), F.sum("total_views")).first()
    sliding = m.run_ad_window_metrics_table(spark, data_dir).agg(
        F.sum("total_clicks"), F.sum("total_views")).first()
    tumbling = m.run_ad_tumbling_metrics(spark, data_dir).agg(
        F.sum("total_clicks"), F.sum("total_views")).first()
    assert tuple(sliding) == (2 * life[0], 2 * life[1])
    assert tuple(tumbling) == tuple(life)


def test_profile_with_text_after_it_is_set_aside(spark):
    # A made-up payload, once whole and once with text after the JSON object.
    payload = '{"results": [{"gender": "female", "name": {"first": "A"}}]}'
    rows = spark.createDataFrame([("user_profiles", 0, i, None, None, v) for i, v in enumerate([payload, payload + " trailing"])],
                                 MESSAGE_SCHEMA)
    assert [r["offset"] for r in parse_profiles(rows).collect()] == [0]
    assert [r["offset"] for r in quarantine(rows).collect()] == [1]

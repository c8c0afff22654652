"""Landing-feed reports against plain-Python versions of the same rules.

The expected values are computed row by row with the ``csv`` module and
``datetime``; the tracking merge is replayed file by file in landing order,
which is the definition the single-aggregate plan must reproduce.
"""

from __future__ import annotations

import csv
import datetime as dt
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from keelson.plans import health, tracking

WHOLE = re.compile(r"^[+-]?[0-9]+$")


def fields(line: str) -> list[str]:
    return next(csv.reader([line]))


def as_int(s):
    return int(s) if s is not None and WHOLE.match(s) else None


def as_date(s):
    if s is None or not re.match(r"^\d{4}-\d{2}-\d{2}$", s):
        return None
    try:
        return dt.date.fromisoformat(s)
    except ValueError:
        return None


def as_ts(s):
    if s is None or not re.match(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$", s):
        return None
    try:
        return dt.datetime.strptime(s, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def lines(data_dir):
    return pq.read_table(f"{data_dir}/landing_files.parquet").to_pylist()


def feed(rows, prefix, width):
    out = []
    for r in rows:
        if r["file_name"].startswith(prefix) and r["line_number"] > 1:
            f = fields(r["line"])
            if len(f) == width:
                out.append((r, [x if x != "" else None for x in f]))
    return out


def patients(data_dir):
    return [dict(zip(["patient_id", "age_raw", "gender", "code", "desc", "date"], f), row=r)
            for r, f in feed(lines(data_dir), "health/", 6)]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, data_root):
    return f"{data_root}/{request.param}"


def test_gender_ratio(spark, data_dir):
    counts = defaultdict(Counter)
    for p in patients(data_dir):
        counts[(p["code"], p["desc"])][p["gender"]] += 1
    want = {}
    for k, c in counts.items():
        f, m = c.get("F") or None, c.get("M") or None
        want[k] = (f, m, (m / f) if f and m else None)
    got = {(r[0], r[1]): (r[2], r[3], r[4])
           for r in health.run_health_gender_ratio(spark, data_dir).collect()}
    assert got.keys() == want.keys()
    for k in want:
        assert got[k][:2] == want[k][:2]
        assert (got[k][2] is None) == (want[k][2] is None)
        if want[k][2] is not None:
            assert got[k][2] == pytest.approx(want[k][2])


def test_top_diagnoses_age_bands_flags_profiles(spark, data_dir):
    ps = patients(data_dir)
    counts = Counter((p["code"], p["desc"]) for p in ps)
    order = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0][0] is None, kv[0][0] or "",
                                                   kv[0][1] is None, kv[0][1] or ""))
    want_top = [(i + 1, k[0], k[1]) for i, (k, _) in enumerate(order[:3])]
    got_top = sorted(tuple(r) for r in health.run_health_top_diagnoses(spark, data_dir).collect())
    assert got_top == want_top

    def band(a):
        if a is None or a < 30:
            return None
        return "30-40" if a < 40 else "41-50" if a < 50 else "51-60" if a < 60 else "61+"

    bands = Counter((p["code"], p["desc"], band(as_int(p["age_raw"]))) for p in ps)
    got_bands = {(r[0], r[1], r[2]): (r[3], r[4])
                 for r in health.run_health_age_distribution(spark, data_dir).collect()}
    assert {k: v[0] for k, v in got_bands.items()} == dict(bands)
    for (code, _, b), (_, key) in got_bands.items():
        assert key == (None if code is None or b is None else f"{code}_{b}")

    flags = Counter((p["patient_id"], as_int(p["age_raw"]),
                     "Y" if (as_int(p["age_raw"]) or -1) >= 60 else "N") for p in ps)
    got_flags = Counter(tuple(r) for r in health.run_health_senior_flag(spark, data_dir).collect())
    assert got_flags == flags

    nulls = health.run_patient_null_profile(spark, data_dir).first().asDict()
    for key, name in [("patient_id", "patient_id"), ("age_raw", "age"), ("gender", "gender"),
                      ("code", "diagnosis_code"), ("desc", "diagnosis_description"),
                      ("date", "diagnosis_date")]:
        assert nulls[f"{name}_null_count"] == sum(p[key] is None for p in ps)
    types = health.run_patient_type_check(spark, data_dir).first()
    assert types["age_type_errors"] == sum(p["age_raw"] is not None and as_int(p["age_raw"]) is None
                                           for p in ps)
    assert types["diagnosis_date_type_errors"] == sum(
        p["date"] is not None and as_date(p["date"]) is None for p in ps)


def valid_tracking(data_dir):
    out = []
    for r, f in feed(lines(data_dir), "tracking/", 7):
        order_num, tnum, rec, dlv, status, addr, ts = f
        if (as_int(order_num) is None or tnum is None or as_ts(ts) is None
                or (rec is not None and as_date(rec) is None)
                or (dlv is not None and as_date(dlv) is None)):
            continue
        out.append(dict(row=r, key=tnum, ts=as_ts(ts),
                        value=(as_int(order_num), tnum, as_date(rec), as_date(dlv), status, addr,
                               as_ts(ts))))
    return out


def test_tracking_merge_replays_files_in_order(spark, data_dir):
    rows = valid_tracking(data_dir)
    files = sorted({(r["landed_at"], r["file_name"]) for r in lines(data_dir)
                    if r["file_name"].startswith("tracking/")})
    by_file = defaultdict(list)
    for v in rows:
        by_file[v["row"]["file_name"]].append(v)
    target, sizes = {}, {}
    for landed, name in files:
        run = {}
        for v in by_file[name]:
            k = (v["ts"], v["row"]["line_number"])
            if v["key"] not in run or k > run[v["key"]][0]:
                run[v["key"]] = (k, v["value"])
        for key, (_, value) in run.items():
            target[key] = value
        sizes[name] = len(target)

    def norm(r):
        return tuple(x.replace(tzinfo=None) if isinstance(x, dt.datetime) else x for x in r)

    got = {r[1]: norm(r) for r in tracking.run_tracking_daily_merge_table(spark, data_dir).collect()}
    assert got == target
    got_sizes = {r[0]: r[2] for r in tracking.run_tracking_merge_sizes(spark, data_dir).collect()}
    assert got_sizes == sizes
    status = Counter(v[4] for v in target.values())
    got_status = {r[0]: r[1] for r in tracking.run_tracking_status_counts(spark, data_dir).collect()}
    assert got_status == dict(status)


def test_tracking_newer_only(spark, data_dir):
    best = {}
    for v in valid_tracking(data_dir):
        r = v["row"]
        k = (v["ts"], r["landed_at"], r["file_name"], r["line_number"])
        if v["key"] not in best or k > best[v["key"]][0]:
            best[v["key"]] = (k, v["value"])
    got = {r[1]: tuple(x.replace(tzinfo=None) if isinstance(x, dt.datetime) else x for x in r)
           for r in tracking.run_tracking_merge_newer_only(spark, data_dir).collect()}
    assert got == {k: v for k, (_, v) in best.items()}


def test_tracking_quarantine_reasons(spark, data_dir):
    want = {}
    for r in lines(data_dir):
        if not r["file_name"].startswith("tracking/") or r["line_number"] <= 1:
            continue
        f = [x if x != "" else None for x in fields(r["line"])]
        reasons = []
        if len(f) != 7:
            reasons.append("field_count")
        else:
            o, t, rec, dlv, _, _, ts = f
            if as_int(o) is None:
                reasons.append("order_num")
            if t is None:
                reasons.append("tracking_num")
            if as_ts(ts) is None:
                reasons.append("last_update_timestamp")
            if rec is not None and as_date(rec) is None:
                reasons.append("pck_recieved_date")
            if dlv is not None and as_date(dlv) is None:
                reasons.append("package_deliver_date")
        if reasons:
            want[(r["file_name"], r["line_number"])] = reasons
    got = {(r[0], r[1]): list(r[3]) for r in tracking.run_tracking_quarantine(spark, data_dir).collect()}
    assert got == want


def test_patient_drop_profile(spark, data_dir):
    per = defaultdict(list)
    for p in patients(data_dir):
        day = re.search(r"(\d{8})", p["row"]["file_name"]).group(1)
        per[dt.datetime.strptime(day, "%Y%m%d").date()].append(p)
    got = {r["drop_date"]: r for r in health.run_patient_drop_profile(spark, data_dir).collect()}
    assert got.keys() == per.keys()
    for d, ps in per.items():
        r = got[d]
        assert r["patient_rows"] == len(ps)
        assert r["age_null_count"] == sum(p["age_raw"] is None for p in ps)
        assert r["gender_null_count"] == sum(p["gender"] is None for p in ps)
        assert r["age_type_errors"] == sum(p["age_raw"] is not None and as_int(p["age_raw"]) is None
                                           for p in ps)

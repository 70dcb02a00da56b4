"""Readmissions against a brute-force search, with one patient holding many stays."""

import datetime as dt
import random

from clinicflow.plans.admissions import readmissions_30d

SCHEMA = "admission_id long, patient_id long, admitted_at timestamp_ntz, discharged_at timestamp_ntz"


def brute_force(rows):
    out = {}
    for aid, pid, adm, dis in rows:
        if dis is None or dis < adm:
            continue
        cands = [
            (a2, i2) for i2, p2, a2, _ in rows
            if p2 == pid and i2 != aid and dis < a2 <= dis + dt.timedelta(hours=720)
        ]
        if cands:
            a2, i2 = min(cands)
            out[aid] = (pid, True, i2, (a2 - dis).total_seconds() / 86400)
        else:
            out[aid] = (pid, False, None, None)
    return out


def test_readmissions_match_brute_force(spark):
    rng = random.Random(7)
    start = dt.datetime(2023, 1, 1)
    rows, aid = [], 0
    for pid, stays in ((1, 300), (2, 20), (3, 5)):
        t = start
        for _ in range(stays):
            aid += 1
            t += dt.timedelta(hours=rng.choice([0, 1, 100, 719, 720, 721, 1500, 24 * 30]))
            length = dt.timedelta(hours=rng.choice([0, 5, 48, 300]))
            kind = rng.random()
            dis = None if kind < 0.05 else (t - dt.timedelta(hours=1) if kind < 0.1 else t + length)
            rows.append((aid, pid, t, dis))
            # Sometimes the next stay starts exactly at this discharge, or at the same time.
            if dis is not None and rng.random() < 0.2:
                t = dis
    df = spark.createDataFrame(rows, SCHEMA)
    got = {
        r["admission_id"]: (r["patient_id"], r["readmitted"], r["next_admission_id"],
                            None if r["gap_days"] is None else round(r["gap_days"], 9))
        for r in readmissions_30d(df).collect()
    }
    want = {k: (v[0], v[1], v[2], None if v[3] is None else round(v[3], 9)) for k, v in brute_force(rows).items()}
    assert got == want

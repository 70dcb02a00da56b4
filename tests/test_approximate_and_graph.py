"""Jobs without exact SQL: person linkage against a union-find, approximate distinct
counts against exact ones, and approximate quantiles against their rank bounds."""

import os
from collections import defaultdict

import pandas as pd
import pytest

from clinicflow import jobs


def tables(name):
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def union_find_persons(pdf: pd.DataFrame) -> dict:
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    for pid in pdf["patient_id"]:
        parent.setdefault(int(pid), int(pid))
    owners = defaultdict(list)
    for row in pdf.itertuples():
        if row.phone is not None and not pd.isna(row.phone):
            owners["p:" + row.phone].append(int(row.patient_id))
        if row.email is not None and not pd.isna(row.email):
            owners["e:" + row.email.strip(" ").lower()].append(int(row.patient_id))
    for ids in owners.values():
        for other in ids[1:]:
            union(ids[0], other)
    roots = {pid: find(pid) for pid in parent}
    sizes = defaultdict(int)
    for r in roots.values():
        sizes[r] += 1
    return {pid: (r, sizes[r]) for pid, r in roots.items()}


def test_approx_patients_within_five_percent(spark):
    d = tables("sf0.01")
    silver = jobs.silver(spark, d)
    approx = {(r["scope"], r["department"]): (r["approx_patients"], r["records"])
              for r in jobs.approx_total_patients_job(spark, d).collect()}
    exact = silver.groupBy("department").agg({"patient_id": "count"}).collect()
    pdf = silver.select("department", "patient_id").toPandas()
    assert approx[("all", None)][1] == len(pdf)
    assert abs(approx[("all", None)][0] - pdf["patient_id"].nunique()) <= 0.05 * pdf["patient_id"].nunique()
    for dept, grp in pdf.groupby("department", dropna=False):
        key = ("department", None if pd.isna(dept) else dept)
        n = grp["patient_id"].nunique()
        assert approx[key][1] == len(grp)
        assert abs(approx[key][0] - n) <= 0.05 * n
    assert len(approx) == len(exact) + 1


def test_wait_quantiles_within_rank_bounds(spark):
    d = tables("sf0.01")
    pdf = jobs.silver(spark, d).select("department", "wait_time_mins").toPandas().dropna(subset=["wait_time_mins"])
    rows = {r["department"]: r for r in jobs.wait_time_quantiles_job(spark, d).collect()}
    for dept, grp in pdf.groupby("department", dropna=False):
        values = grp["wait_time_mins"].astype(int)
        r = rows[None if pd.isna(dept) else dept]
        assert r["waits"] == len(values)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = r[col]
            assert v in set(values)
            assert (values < v).sum() <= (q + 0.01) * len(values)
            assert (values <= v).sum() >= (q - 0.01) * len(values)

"""The employee mart worked out row by row in plain Python, to check the Spark plan."""

import datetime as dt
from collections import Counter, defaultdict

import pyarrow.parquet as pq


def table(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def greatest(values):
    return max((v for v in values if v is not None), default=None)


def employee_mart(folder, as_of):
    as_of = dt.date.fromisoformat(str(as_of))
    places = defaultdict(list)
    for d in table(folder, "departments"):
        places[d["dept_id"]].append(d)
    edits = Counter(p["last_edited_by"] for p in table(folder, "projects") if p["proj_code"] is not None)
    staffed = defaultdict(list)
    for e in table(folder, "employees"):
        if e["dept_id"] is not None:
            staffed[e["emp_id"]] += [(e, d) for d in places.get(e["dept_id"], [])]
    for emp_id, pairs in staffed.items():
        if pairs:
            people, depts = zip(*pairs)
            hired = [e["hire_date"] for e in people]
            yield (emp_id, greatest(e["emp_name"] for e in people), greatest(e["job"] for e in people), greatest(hired),
                   greatest((as_of - h).days if h else None for h in hired), greatest(d["dept_id"] for d in depts),
                   greatest(d["dept_name"] for d in depts), greatest(d["location"] for d in depts),
                   len(pairs) * edits[emp_id], greatest(e["comm"] for e in people), "9999-12-31", as_of)


def stored_mart(folder, as_of):
    text = lambda v: None if v is None else str(v)
    for r in employee_mart(folder, as_of):
        yield (*r[:3], text(r[3]), text(r[4]), text(r[5]), *r[6:11], text(r[11]))


def projects_by_department(folder, as_of):
    total = Counter()
    for r in stored_mart(folder, as_of):
        total[r[5], r[6]] += r[8]
    return [(*k, n) for k, n in sorted(total.items(), key=lambda kv: [(v is not None, v or "") for v in kv[0]])]


def mart_history(folder, run_dates):
    for day in run_dates:
        for r in employee_mart(folder, day):
            yield (r[-1], *r[:-1])


def bonus_by_job(folder):
    """Bonus totals per job; None where no employee of the job has a bonus."""
    totals = {}
    for e in table(folder, "employees"):
        before = totals.setdefault(e["job"], None)
        totals[e["job"]] = before if e["comm"] is None else (before or 0) + e["comm"]
    return list(totals.items())

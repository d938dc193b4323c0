import math
from collections import defaultdict

import pyarrow.parquet as pq

from churnwise.config import FEATURES, REQUIRED_COLUMNS
from churnwise.operators.validation import validation_summary
from churnwise.sources.tables import table


def null_f(r):
    return any(r[f] is None for f in FEATURES)


def nan_f(r):
    return any(isinstance(r[f], float) and math.isnan(r[f]) for f in FEATURES)


def bad_l(r):
    return r["churned"] not in (0, 1)


def _norm(v):
    return ("nan",) if isinstance(v, float) and math.isnan(v) else v


def brute_summary(rows: list[dict]) -> dict:
    """Validation counts computed row by row, keeping null and NaN apart."""
    by_snap = defaultdict(list)
    for r in rows:
        by_snap[(r["client_id"], r["source_file"])].append(r)
    out = {}
    cols = ["member_id", *FEATURES, "churned"]
    for key, rs in by_snap.items():
        distinct = {}
        for r in rs:
            distinct.setdefault(tuple(_norm(r[c]) for c in cols), r)
        ids = defaultdict(int)
        for r in distinct.values():
            if r["member_id"] is not None:
                ids[r["member_id"]] += 1
        dup = {m for m, n in ids.items() if n > 1}
        valid = [r for r in distinct.values() if r["member_id"] is not None and not null_f(r) and not nan_f(r) and not bad_l(r) and r["member_id"] not in dup]
        missing = ",".join(sorted(c for c in REQUIRED_COLUMNS if all(r[c] is None for r in rs)))
        out[key] = dict(
            rows=len(rs), repeated_rows=len(rs) - len(distinct), null_member_id=sum(r["member_id"] is None for r in rs),
            null_features=sum(null_f(r) for r in rs), nan_features=sum(nan_f(r) for r in rs), bad_labels=sum(bad_l(r) for r in rs),
            duplicate_keys=len(dup), valid_rows=len(valid), missing_columns=missing,
            accepted=missing == "" and sum(r["churned"] == 0 for r in valid) >= 5 and sum(r["churned"] == 1 for r in valid) >= 5,
        )
    return out


def test_validation_summary_matches_a_row_by_row_count(spark, data_dir):
    odd = data_dir.rstrip("/") + "/odd"
    got = {(r.client_id, r.source_file): r.asDict() for r in validation_summary(table(spark, odd, "member_exports")).collect()}
    expect = brute_summary(pq.read_table(f"{odd}/member_exports.parquet").to_pylist())
    assert set(got) == set(expect)
    for k, e in expect.items():
        for name, value in e.items():
            assert got[k][name] == value, (k, name)

import datetime as dt

import pandas as pd
from pyspark.sql import functions as F

from churnwise.operators.ledger import current_ledger, replay
from churnwise.operators.visits import clean_checkins, daily_features, features_as_of, latest_memberships
from churnwise.sources.tables import table


def brute_dedup(checkins: pd.DataFrame, current: pd.DataFrame) -> set:
    known = {}
    for r in current.itertuples():
        key = (r.client_id, r.member_id.lower())
        known[key] = min(known.get(key, r.member_id), r.member_id)
    rows = checkins[checkins.member_id.notna() & checkins.ts.notna()]
    rows = rows[rows.ts >= pd.Timestamp("2020-01-01")].copy()
    rows["member_id"] = rows.member_id.str.strip()
    rows["member_id"] = [known.get((c, m.lower()), m) for c, m in zip(rows.client_id, rows.member_id)]
    kept = set()
    for (c, m), g in rows.groupby(["client_id", "member_id"]):
        prev = None
        for ts in sorted(g.ts):
            if prev is None or (ts - prev).total_seconds() >= 120:
                kept.add((c, m, ts))
            prev = ts
    return kept


def test_checkin_dedup_matches_brute_force_on_odd_rows(spark, data_dir):
    odd = data_dir.rstrip("/") + "/odd"
    current = latest_memberships(table(spark, odd, "memberships"))
    got = {(r.client_id, r.member_id, pd.Timestamp(r.ts)) for r in clean_checkins(table(spark, odd, "checkins"), current).collect()}
    expect = brute_dedup(table(spark, odd, "checkins").toPandas(), current.toPandas())
    assert got == expect


def test_daily_features_equal_features_as_of_each_day(spark, small):
    current = latest_memberships(table(spark, small, "memberships"))
    visits = clean_checkins(table(spark, small, "checkins"), current)
    days = [dt.date(2026, 6, 10), dt.date(2026, 6, 11)]
    daily = daily_features(current, visits, days[0], days[1]).toPandas()
    for d in days:
        as_of = dt.datetime(d.year, d.month, d.day, tzinfo=dt.timezone.utc) + dt.timedelta(days=1)
        one = features_as_of(current, visits, as_of).toPandas().set_index(["client_id", "member_id"])
        mine = daily[daily.day == d].set_index(["client_id", "member_id"])
        assert len(mine) > 0
        for col in ("visits_last_30_days", "visits_prev_30_days", "avg_monthly_visits", "tenure_months"):
            assert (mine[col] == one.loc[mine.index, col]).all()


def naive_ledger(changes: pd.DataFrame):
    state, applied = {}, {}
    for r in changes.sort_values("seq").itertuples():
        if r.op == "insert":
            state[r.id] = [r.filename, r.client_name, r.status, r.timestamp]
        elif r.op == "status":
            applied[r.seq] = (r.id in state, state[r.id][2] if r.id in state else None)
            if r.id in state:
                state[r.id][2] = r.status
        elif r.op == "delete":
            state.pop(r.id, None)
    return state, applied


def test_ledger_views_match_a_replay(spark, data_dir):
    changes = table(spark, data_dir.rstrip("/") + "/odd", "upload_changes")
    state, applied = naive_ledger(changes.toPandas())
    got = {r.id: [r.filename, r.client_name, r.status] for r in current_ledger(changes).collect()}
    assert got == {k: v[:3] for k, v in state.items()}
    rep = replay(changes).where(F.col("op") == "status").collect()
    for r in rep:
        assert (r.had_record, r._prev_status if r.had_record else None) == applied[r.seq]

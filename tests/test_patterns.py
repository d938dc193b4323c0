import datetime as dt

import numpy as np
import pandas as pd

from churnwise.operators.visits import attendance_signals, clean_checkins, latest_memberships, monthly_movement
from churnwise.sources.tables import table

AS_OF = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)


def _inputs(spark, root):
    current = latest_memberships(table(spark, root, "memberships"))
    visits = clean_checkins(table(spark, root, "checkins"), current)
    return current, visits


def test_attendance_signals_match_pandas(spark, small):
    current, visits = _inputs(spark, small)
    got = attendance_signals(current, visits, AS_OF).toPandas().set_index(["client_id", "member_id"])
    v = visits.toPandas()
    v = v[v.known]
    cur = current.toPandas()
    cur = cur[cur.joined_on.notna() & (pd.to_datetime(cur.joined_on) < pd.Timestamp("2026-07-01"))]
    as_of = pd.Timestamp("2026-07-01")
    for r in cur.itertuples():
        mine = got.loc[(r.client_id, r.member_id)]
        s = v[(v.client_id == r.client_id) & (v.member_id == r.member_id)]
        age = (as_of - s.ts)
        weeks = np.zeros(26)
        for a in age:
            if pd.Timedelta(0) <= a < pd.Timedelta(days=182):
                weeks[25 - int(a // pd.Timedelta(days=7))] += 1
        x = np.arange(1, 27)
        slope = np.polyfit(x, weeks, 1)[0]
        assert abs(mine.decay_slope - slope) < 1e-9
        week_no = [26 - int(a // pd.Timedelta(days=7)) if pd.Timedelta(0) <= a < pd.Timedelta(days=182) else None for a in age]
        hours = list(s.ts.dt.hour)
        late = [h for w, h in zip(week_no, hours) if w is not None and w >= 14]
        early = [h for w, h in zip(week_no, hours) if w is not None and w <= 13]
        if late and early:
            expect = sum(h < 12 for h in late) / len(late) - sum(h < 12 for h in early) / len(early)
            assert abs(mine.morning_share_change - expect) < 1e-12
        else:
            assert pd.isna(mine.morning_share_change)
        last = ((s.ts >= pd.Timestamp("2026-06-01")) & (s.ts < as_of)).sum()
        prior = ((s.ts >= pd.Timestamp("2025-06-01")) & (s.ts < pd.Timestamp("2026-06-01"))).sum() / 12
        if prior > 0:
            assert abs(mine.month_vs_mean - last / prior) < 1e-12
        else:
            assert pd.isna(mine.month_vs_mean)


def test_monthly_movement_matches_pandas(spark, small):
    current, visits = _inputs(spark, small)
    got = monthly_movement(visits, current).toPandas()
    v = visits.toPandas()
    v["month"] = v.ts.dt.to_period("M")
    cur = current.toPandas()
    got["month"] = pd.to_datetime(got.month).dt.to_period("M")
    assert set(got.month.astype(str)) == {str(p) for p in pd.period_range("2025-01", "2026-06", freq="M")}
    for r in got.itertuples():
        s = v[(v.client_id == r.client_id) & (v.month == r.month)]
        assert r.scans == len(s) and r.active_members == s.member_id.nunique()
        c = cur[cur.client_id == r.client_id]
        assert r.joiners == (pd.to_datetime(c.joined_on).dt.to_period("M") == r.month).sum()
        assert r.leavers == (pd.to_datetime(c.ended_on).dt.to_period("M") == r.month).sum()

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from churnwise.config import FEATURES
from churnwise.operators import backtest
from churnwise.operators.history import movements
from churnwise.operators.scoring import PINNED_COEFFICIENTS, PINNED_INTERCEPT
from churnwise.sources.tables import table

SCHEMA = "client_id string, list_date date, member_id string, " + ", ".join(f"{f} double" for f in FEATURES) + ", churned int"
JAN, MAR, APR = dt.date(2026, 1, 1), dt.date(2026, 3, 1), dt.date(2026, 4, 1)
# Made-up members: one scores about 97 with a monthly fee of 50, the other about 1.
RISKY = (5.0, 5.0, 0.0, 5.0, 1.0, 40.0, 50.0, 0.0)
SAFE = (5.0, 5.0, 5.0, 0.0, 1.0, 40.0, 50.0, 0.0)


def test_movement_of_every_kind(spark):
    rows = [
        ("c", JAN, "stays", *RISKY, 0), ("c", MAR, "stays", *RISKY, 0),
        ("c", JAN, "recovers", *RISKY, 0), ("c", MAR, "recovers", *SAFE, 0),
        ("c", JAN, "leaves", *RISKY, 0), ("c", MAR, "leaves", *RISKY, 1),
        ("c", JAN, "vanishes", *RISKY, 0), ("c", JAN, "spoilt", *RISKY, 0), ("c", MAR, "spoilt", *RISKY, 2),
        ("c", MAR, "joins", *RISKY, 0), ("c", APR, "late", *RISKY, 0),
        ("c", JAN, "never", *SAFE, 0), ("c", MAR, "never", *SAFE, 0), ("d", JAN, "first", *RISKY, 0),
    ]
    got = {(r.list_date, r.member_id): r for r in movements(spark.createDataFrame(rows + rows[:1], SCHEMA)).collect()}
    march = {m: r.movement for (d, m), r in got.items() if d == MAR}
    assert march == {"stays": "STAYED", "recovers": "RECOVERED", "leaves": "LEFT", "vanishes": "GONE", "spoilt": "GONE", "joins": "NEW"}
    assert got[MAR, "stays"].var_change == 0 and got[MAR, "stays"].previous_level == got[MAR, "stays"].level == "CRITICAL"
    assert got[MAR, "joins"].var_change == -got[MAR, "leaves"].var_change > 40
    # April is compared with March, and the first list of a club has no rows.
    assert {m for d, m in got if d == APR} == {"stays", "joins", "late"} and {d for d, _ in got} == {MAR, APR}


def test_movement_equals_a_comparison_of_the_lists_in_pandas(spark, small):
    history = table(spark, small, "member_history")
    got = {(r.client_id, r.list_date, r.member_id): r.movement for r in movements(history).collect()}
    h = history.toPandas().drop_duplicates()
    keyed = h[h.member_id.notna()]
    single = ~keyed.duplicated(["client_id", "list_date", "member_id"], keep=False)
    v = keyed[single & keyed[list(FEATURES)].notna().all(axis=1) & keyed.churned.isin([0, 1])].copy()
    margin = PINNED_INTERCEPT + (v[list(FEATURES)] * PINNED_COEFFICIENTS).sum(axis=1)
    v["listed"] = (np.rint(1e4 / (1 + np.exp(-margin))) / 100 >= 70) & (v.churned == 0)
    expect = {}
    for club, lists in h.groupby("client_id"):
        dates = sorted(lists.list_date.unique())
        for before, now in zip(dates, dates[1:]):
            a, b = (v[(v.client_id == club) & (v.list_date == d)].set_index("member_id") for d in (before, now))
            old, new = set(a.index[a.listed]), set(b.index[b.listed])
            for m in old | new:
                left = "GONE" if m not in b.index else "LEFT" if b.churned[m] == 1 else "RECOVERED"
                expect[club, now, m] = "NEW" if m not in old else "STAYED" if m in new else left
    assert got == expect and len(set(got.values())) >= 4


def test_backtest_equals_models_fitted_one_by_one(spark, medium):
    history = table(spark, medium, "member_history").where("client_id IN ('velmora_fitness_central', 'belkes_health_club_0009')")
    got = backtest.backtest(history).toPandas()
    ex = backtest.examples(history).toPandas()
    dates = 0
    for (club, day), now in ex.groupby(["client_id", "list_date"]):
        known = ex[(ex.client_id == club) & (ex.next_date <= day)]
        mine = got[(got.client_id == club) & (got.list_date == day)]
        if min((known.y == 1).sum(), (known.y == 0).sum()) < 5:
            assert mine.empty
            continue
        dates += 1
        x, y = np.array(known.x.tolist()), known.y.to_numpy(float)
        mu, sd = x.mean(0), np.where(x.std(0) == 0, 1, x.std(0))
        a = np.c_[np.ones(len(x)), (x - mu) / sd]
        w = np.where(y == 1, len(y) / (2 * y.sum()), len(y) / (2 * (1 - y).sum()))
        b, ridge = np.zeros(9), np.diag([0.0] + [1.0] * 8)
        for _ in range(40):
            p = 1 / (1 + np.exp(-a @ b))
            b -= np.linalg.solve(a.T @ (a * (w * p * (1 - p))[:, None]) + ridge, a.T @ (w * (p - y)) + ridge @ b)
        margin = np.c_[np.ones(len(now)), (np.array(now.x.tolist()) - mu) / sd] @ b
        score = np.rint(1e4 / (1 + np.exp(-margin))) / 100
        left, stayed = score[now.y == 1], score[now.y == 0]
        row = mine.iloc[0]
        assert (row.train_rows, row.train_leavers, row.members, row.leavers) == (len(known), y.sum(), len(now), len(left))
        assert (row.listed, row.caught) == ((score >= 70).sum(), (left >= 70).sum())
        if len(left):
            beats = (left[:, None] > stayed[None]) + 0.5 * (left[:, None] == stayed[None])
            assert abs(row.auc - beats.mean()) < 1e-9
        else:
            assert pd.isna(row.auc)
    assert dates == len(got) > 10


def test_later_lists_and_other_clubs_do_not_change_a_backtest(spark, medium):
    history = table(spark, medium, "member_history")
    club = history.where("client_id = 'velmora_fitness_central'")
    day = dt.date(2026, 3, 1)
    full = {tuple(r) for r in backtest.backtest(club).where(F.col("list_date") < F.lit(day)).collect()}
    # The list of the day itself tells the outcomes of the one before.
    cut = {tuple(r) for r in backtest.backtest(club.where(F.col("list_date") <= F.lit(day))).where(F.col("list_date") < F.lit(day)).collect()}
    assert full == cut and full

import datetime as dt

from churnwise.operators.outcomes import cohort_table, tier_outcomes

DAY = dt.date


def test_outcomes_by_tier(spark):
    name = "c/raw/members_2026_01_10.csv"
    # Made-up scores and memberships; g had left before the file, h has no membership record.
    scored = [("c", name, m, p, 10.0 + i) for i, (m, p) in enumerate([("a", 95.0), ("b", 91.0), ("d", 70.0), ("e", 69.99), ("g", 99.0), ("h", 99.0)])]
    scored.append(("c", "c/raw/no date.csv", "a", 95.0, 10.0))
    ends = [("c", "a", DAY(2026, 4, 10)), ("c", "b", DAY(2026, 4, 11)), ("c", "d", None), ("c", "e", DAY(2026, 1, 11)), ("c", "g", DAY(2026, 1, 10))]
    members = spark.createDataFrame(scored, "client_id string, source_file string, member_id string, churn_probability double, membership_fee double")
    current = spark.createDataFrame(ends, "client_id string, member_id string, ended_on date")
    got = {r.tier: r for r in tier_outcomes(members, current, 90, DAY(2026, 4, 10)).collect()}
    assert set(got) == {"CRITICAL", "MONITOR", "NONE"}
    top = got["CRITICAL"]
    assert (top.members, top.leavers, top.mean_score, top.leaver_pct, top.lost_fees, top.complete) == (2, 1, 93.0, 50.0, 10.0, True)
    assert (got["MONITOR"].leavers, got["MONITOR"].lost_fees) == (0, 0.0) and got["NONE"].lost_fees == 13.0
    early = tier_outcomes(members, current, 90, DAY(2026, 4, 9)).collect()
    assert not any(r.complete for r in early)


def test_cohorts_stop_at_the_as_of_date(spark):
    rows = [
        ("c", DAY(2026, 1, 5), None, 10.0), ("c", DAY(2026, 1, 31), DAY(2026, 2, 1), None), ("c", DAY(2026, 1, 9), DAY(2026, 1, 20), 7.0),
        ("c", DAY(2026, 1, 9), DAY(2026, 1, 8), 7.0), ("c", None, None, 7.0), ("c", DAY(2026, 6, 2), None, 5.0), ("c", DAY(2026, 7, 2), None, 5.0),
    ]
    current = spark.createDataFrame(rows, "client_id string, joined_on date, ended_on date, membership_fee double")
    got = {(r.cohort, r.months): (r.joined, r.kept, r.kept_fees) for r in cohort_table(current, (1, 3, 6, 12), DAY(2026, 7, 1)).collect()}
    january, june = DAY(2026, 1, 1), DAY(2026, 6, 1)
    assert got == {(january, 1): (3, 2, 10.0), (january, 3): (3, 1, 10.0), (january, 6): (3, 1, 10.0), (june, 1): (1, 1, 5.0)}

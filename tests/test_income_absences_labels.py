import datetime as dt

import pytest
from pyspark.sql import functions as F

from churnwise.operators.absences import returns
from churnwise.operators.income import bridge, revenue_bridge
from churnwise.operators.labels import correct_labels, judged, wrong_labels
from churnwise.operators.visits import latest_memberships
from churnwise.sources.tables import table

JAN, FEB, APR = dt.date(2026, 1, 1), dt.date(2026, 2, 1), dt.date(2026, 4, 1)


def test_bridge_names_every_change(spark):
    nan = float("nan")
    # Made-up members, named after what happens to their fee.
    rows = [
        ("c", JAN, "raised", 20.0, 0), ("c", FEB, "raised", 25.5, 0), ("c", APR, "raised", nan, 0),
        ("c", JAN, "lowered", 30.0, 0), ("c", FEB, "lowered", 29.9, 0), ("c", FEB, "lowered", 10.0, None),
        ("c", JAN, "leaves", 40.0, 0), ("c", FEB, "leaves", 40.0, 1), ("c", FEB, "leaves", 40.0, 0),
        ("c", JAN, "vanishes", 7.0, 2), ("c", FEB, "joins", 11.0, 0), ("c", FEB, "free", None, 0), ("c", FEB, None, 99.0, 0),
        ("d", JAN, "alone", 5.0, 0),
    ]
    history = spark.createDataFrame(rows + rows[:4], "client_id string, list_date date, member_id string, membership_fee double, churned int")
    got = {r.list_date: tuple(r)[2:] for r in bridge(history).collect()}
    assert got == {
        FEB: (JAN, 97.0, 2, 11.0, 2, 47.0, 5.5, 0.1, 66.4),
        APR: (FEB, 66.4, 0, 0.0, 3, 40.9, 0.0, 0.0, 25.5),
    }


def test_stored_bridges_add_up_and_follow_each_other(spark, small):
    rows = {(r.client_id, r.list_date): r for r in revenue_bridge(spark, small).collect()}
    lists = table(spark, small, "member_history").where("member_id IS NOT NULL").select("client_id", "list_date").distinct()
    assert len(rows) == lists.count() - lists.select("client_id").distinct().count() > 0
    for r in rows.values():
        assert r.opening_fees + r.joined_fees - r.left_fees + r.raised_fees - r.lowered_fees == pytest.approx(r.closing_fees, abs=1e-6)
        before = rows.get((r.client_id, r.previous_date))
        assert before is None or before.closing_fees == r.opening_fees


def test_absences_and_returns(spark):
    def day(n):
        return dt.datetime(2026, 1, 1, 12, tzinfo=dt.timezone.utc) + dt.timedelta(days=n)

    visits = [("c", "a", day(0), True), ("c", "a", day(7), True), ("c", "a", day(20), True), ("c", "b", day(0), True), ("c", "b", day(43), True)]
    visits += [("c", "gone", day(0), True), ("c", "guest", day(0), False)]
    current = [("c", "a", None), ("c", "b", None), ("c", "gone", dt.date(2026, 1, 8))]
    args = (
        spark.createDataFrame(visits, "client_id string, member_id string, ts timestamp, known boolean"),
        spark.createDataFrame(current, "client_id string, member_id string, ended_on date"),
    )
    got = {r.weeks: tuple(r)[2:] for r in returns(*args, weeks=(1, 2), as_of=day(49)).collect()}
    # After a week: a from day 7 (back on day 20), b from day 0 (back too late); day 20 has no window yet.
    assert got == {1: (2, 2, 1, 50.0), 2: (1, 1, 0, 0.0)}
    got = {r.weeks: tuple(r)[2:] for r in returns(*args, weeks=(1, 2), as_of=day(62)).collect()}
    assert got == {1: (3, 2, 1, 100 / 3), 2: (2, 2, 0, 0.0)}


def test_wrong_labels_are_found_once(spark):
    name = "c/raw/members_2026_01_10.csv"
    labels = [("a", 0), ("a", 0), ("b", 1), ("ok", 1), ("odd", 0), ("none", 1), ("a2", 2), (None, 0)]
    exports = spark.createDataFrame([("c", name, m, x) for m, x in labels] + [("c", "c/raw/undated.csv", "a", 0)], "client_id string, source_file string, member_id string, churned int")
    ends = [("a", JAN, dt.date(2026, 1, 10)), ("b", JAN, dt.date(2026, 1, 11)), ("ok", JAN, JAN), ("odd", FEB, JAN), ("a2", JAN, JAN)]
    current = spark.createDataFrame([("c", *e) for e in ends], "client_id string, member_id string, joined_on date, ended_on date")
    visits = [("c", "b", dt.datetime(2026, 1, d, 23, 59, tzinfo=dt.timezone.utc), True) for d in (10, 11, 11, 12)]
    found = wrong_labels(judged(exports, current), spark.createDataFrame(visits, "client_id string, member_id string, ts timestamp, known boolean"))
    assert {(r.member_id, r.churned, r.corrected, r.visits_after) for r in found.collect()} == {("a", 0, 1, 0), ("b", 1, 0, 3)} and found.count() == 2


def test_corrected_rows_have_no_wrong_labels(spark, small, scratch):
    found = correct_labels(spark, small, f"{scratch}/corrected")
    exports, corrected = table(spark, small, "member_exports"), spark.read.parquet(f"{scratch}/corrected")
    assert found.count() > 0 and corrected.columns == exports.columns and corrected.count() == exports.count()
    again = judged(corrected, latest_memberships(table(spark, small, "memberships")))
    assert again.where(F.col("corrected") != F.col("churned")).count() == 0

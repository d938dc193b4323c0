import os

import pytest
from pyspark.sql import functions as F

from churnwise.operators import explain, kpis, visits, watchlist
from churnwise.sources.tables import table

FIXED_MODEL_JOBS = [
    watchlist.pinned_watchlist, watchlist.ranked_watchlist, kpis.exposure_totals, kpis.client_kpis,
    explain.macro_drivers, explain.watchlist_with_drivers, visits.checkin_dedup, visits.member_features,
]


@pytest.mark.parametrize("job", FIXED_MODEL_JOBS, ids=lambda j: j.__name__)
def test_plans_stay_in_the_jvm_and_windows_are_partitioned(spark, small, job):
    plan = job(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert windows or job is kpis.exposure_totals
    for line in windows:
        # A window with no partition keys is allowed only over the ranking's per-task counts.
        first = line.split("windowspecdefinition(", 1)[1].split(",", 1)[0]
        unpartitioned = first.startswith("specifiedwindowframe") or " ASC " in first or " DESC " in first
        if unpartitioned:
            assert first.startswith("_rk_task")


def test_one_club_never_changes_another(spark, medium, scratch):
    members = table(spark, medium, "member_exports")
    one = members.select("client_id").distinct().orderBy("client_id").first()[0]
    only = os.path.join(scratch, "one")
    os.makedirs(only)
    members.where(F.col("client_id") == one).write.parquet(os.path.join(only, "member_exports.parquet"))
    full = {tuple(r) for r in watchlist.pinned_watchlist(spark, medium).where(F.col("client_id") == one).collect()}
    alone = {tuple(r) for r in watchlist.pinned_watchlist(spark, only).collect()}
    assert full == alone

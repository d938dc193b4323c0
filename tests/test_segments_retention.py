import numpy as np

from churnwise.operators.segments import segment_table
from churnwise.operators.visits import latest_memberships
from churnwise.operators.watchlist import price, scored_members
from churnwise.sources.tables import table


def test_segment_risk_matches_pandas(spark, medium):
    scored = scored_members(spark, medium)
    current = latest_memberships(table(spark, medium, "memberships"))
    got = segment_table(scored, current).toPandas()
    s = price(scored).toPandas()
    c = current.toPandas()
    c["age_range"] = c.age_range.str.strip().str.replace("–", "-").replace("", None)
    c["postcode_district"] = c.postcode_district.str.strip().str.upper().replace("", None)
    m = s.merge(c[["client_id", "member_id", "age_range", "postcode_district"]], on=["client_id", "member_id"], how="left")
    for kind in ("age_range", "postcode_district"):
        m["_seg"] = m[kind].where(m[kind].notna(), "<null>")
        for (cid, f, seg), g in m.groupby(["client_id", "source_file", "_seg"]):
            row = got[(got.client_id == cid) & (got.source_file == f) & (got.kind == kind) & (got.segment.fillna("<null>") == seg)]
            assert len(row) == 1
            r = row.iloc[0]
            listed = g[g.churn_probability >= 70]
            assert r.members == len(g) and r.watchlist_count == len(listed)
            assert r.churn_rate == float(np.round(g.churned.mean() * 100, 2))
            assert r.total_short_term_var == float(np.round(round(listed.short_term_var.sum(), 6), 2))
    assert len(got) == sum(m.groupby(["client_id", "source_file", m[k].fillna("<null>")]).ngroups for k in ("age_range", "postcode_district"))

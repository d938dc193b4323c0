import json
import os
from datetime import date

from pyspark.sql import functions as F

from churnwise.operators.explain import DriverTexts
from churnwise.operators.kpis import churn_rate
from churnwise.operators.validation import validation_summary
from churnwise.plans.audit import report, run_audit
from churnwise.plans.publish import newest_snapshots, write_client_report, write_report
from churnwise.sources.reports import parse_reports
from churnwise.sources.tables import table


def load(*path):
    with open(os.path.join(*path), encoding="utf-8") as f:
        return json.load(f)


def test_published_documents_are_at_their_paths(spark, small, scratch):
    out = os.path.join(scratch, "payloads")
    written = write_client_report(spark, small, out=out).collect()
    assert written and all(r.path == f"{r.client_id}/payloads/results_01_07_2026.json" for r in written)
    write_client_report(spark, small, as_of=date(2026, 8, 1), out=out)
    assert write_client_report(spark, small, out=out).count() == len(written)
    assert sorted(os.listdir(out)) == sorted(r.client_id for r in written)
    for r in written:
        doc = load(out, r.path)
        assert load(out, r.path.replace("01_07", "01_08"))["meta"]["snapshot_date"] == "01/08/2026"
        assert doc["meta"]["snapshot_date"] == "01/07/2026" and doc["meta"]["client_name"] == r.client_id
        assert len(doc["watchlist"]) == doc["summary"]["watchlist_count"] == sum(doc["summary"]["risk_distribution"].values())
        priced = [m["long_term_var"] for m in doc["watchlist"]]
        assert priced == sorted(priced, reverse=True)
    paths = spark.createDataFrame([(r.path, open(os.path.join(out, r.path), encoding="utf-8").read()) for r in written], "path string, body string")
    assert {r.client_id for r in parse_reports(paths).collect()} == {r.client_id for r in written}


def test_local_reports_are_indented_files(spark, small, scratch):
    written = write_report(spark, small, out=os.path.join(scratch, "new", "reports")).collect()
    assert written
    for r in written:
        assert r.path.endswith(f"/new/reports/{r.client_id}/results_2026-07-01.json")
        doc = load(r.path)
        assert len(doc["watchlist"]) == doc["summary"]["watchlist_count"]


def test_audit_publishes_every_accepted_snapshot(spark, medium, scratch):
    out = os.path.join(scratch, "audit")
    churn = {r.source_file: r for r in churn_rate(spark, medium).collect()}
    members = table(spark, medium, "member_exports")
    accepted = validation_summary(members).where("accepted").orderBy("valid_rows", "source_file").limit(3).collect()
    members = members.where(F.col("source_file").isin([r.source_file for r in accepted]))
    ageless = members.limit(1).withColumn("member_id", F.lit("ageless")).withColumn("age", F.lit(None).cast("double"))
    members = members.unionByName(ageless)
    rows = run_audit(members, DriverTexts.load(spark, medium), out=out).collect()
    assert {r.source_file for r in rows} == {r.source_file for r in accepted} and len(rows) == 3
    watch = {r.source_file: r["count"] for r in spark.read.parquet(f"{out}/watchlist").groupBy("source_file").count().collect()}
    for r in rows:
        assert (r.total_members, r.churn_rate) == (churn[r.source_file].total_members, churn[r.source_file].churn_rate)
        assert r.winner in ("Logistic", "Gradient_Boosted_Trees")
        assert r.watchlist_count == watch.get(r.source_file, 0)
        stem = os.path.splitext(r.source_file.split("/")[-1])[0]
        doc = load(out, "reports", r.client_id, "payloads", f"results_01_07_2026_{stem}.json")
        assert len(doc["watchlist"]) == r.watchlist_count and doc["model"]["winner"] == r.winner
        assert all(m["driver_1"] for m in doc["watchlist"])
    assert spark.read.parquet(f"{out}/quarantine").where("member_id = 'ageless'").count() == 1


def test_report_figures_are_consistent(spark, small):
    rows = report(spark, small).collect()
    assert rows
    for r in rows:
        assert r.watchlist_count == sum((r.risk_distribution or {}).values())
        assert r.saveable_members <= r.watchlist_count
        assert (r.avg_risk_score is None) == (r.watchlist_count == 0)


def test_newest_snapshot_takes_all_files_of_the_latest_date(spark, small):
    snap = newest_snapshots(spark, small)
    assert snap.select("client_id").distinct().count() == snap.select("source_file").distinct().count()


def test_audit_with_no_accepted_snapshot_returns_no_rows(spark, small, scratch):
    from churnwise.plans.audit import retention_audit

    out = os.path.join(scratch, "audit")
    assert retention_audit(spark, small, out=out).count() == 0
    assert os.path.isdir(os.path.join(out, "validation"))

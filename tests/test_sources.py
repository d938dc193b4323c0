import datetime as dt

from pyspark.sql import functions as F
from churnwise.sources.reports import parse_reports

HEADER = "member_id,tenure_months,avg_monthly_visits,visits_last_30_days,visits_prev_30_days,contract_type,age,membership_fee,velocity,churned"

# Made-up upload files for the test: reordered columns, quotes, NA cells, a BOM, CRLF and blank lines.
FILES = [
    (1, "c1", "a.csv", dt.datetime(2025, 1, 1), "﻿" + HEADER + ",notes\r\nM1,12,4,3,2,1,30,39.99,0.5,0,\"VIP, corporate\"\r\n\r\nM2,NA,4,3,2,1,n/a,39.99,x,1,\r\n"),
    (2, "c1", "b.csv", dt.datetime(2025, 2, 1), "churned,member_id,velocity,age,membership_fee,contract_type,visits_prev_30_days,visits_last_30_days,avg_monthly_visits,tenure_months\n1, M3 ,-0.25,41,25.5,0,4,3,2.5,7\n\n"),
    (3, "c2", "a.csv", dt.datetime(2025, 3, 1), "member_id,tenure_months,email\nM9,3,someone@example.org\n"),
    (4, "c1", "a.csv", dt.datetime(2025, 4, 1), HEADER + "\nM1,13,4,3,2,1,30,39.99,0.5,0\n"),
]
SCHEMA = "file_id long, client_id string, filename string, uploaded_at timestamp, content string"


def test_reports_skip_unreadable_bodies(spark):
    # Made-up report bodies for the test, deliberately broken: NaN, truncated, empty, error text, wrong suffix.
    docs = [
        ("a/payloads/r1.json", '{"meta":{"total_members":"12","client_name":"a"},"summary":{"churn_rate":NaN},"watchlist":[]}'),
        ("a/payloads/r2.json", '{"meta":{"total_members":12'),
        ("a/payloads/r3.json", ""),
        ("a/payloads/r4.json", "Internal error"),
        ("a/payloads/r5.JSON", '{"meta":{}}'),
        ("b/payloads/r6.json", '{"meta":{"total_members":7,"snapshot_date":"2025-08-14"}}'),
    ]
    df = spark.createDataFrame(docs, "path string, body string").withColumn("modified_at", F.current_timestamp())
    got = {r.path: r for r in parse_reports(df).collect()}
    assert set(got) == {"a/payloads/r1.json", "b/payloads/r6.json"}
    a = got["a/payloads/r1.json"].report
    assert a.meta.total_members is None and a.meta.client_name == "a" and a.summary.churn_rate is None and a.watchlist == []


def test_membership_upsert_is_idempotent(spark, small, scratch):
    from churnwise.operators.visits import membership_current

    path = f"{scratch}/current"
    a = {tuple(r) for r in membership_current(spark, small, table_path=path).collect()}
    b = {tuple(r) for r in membership_current(spark, small, table_path=path).collect()}
    assert a == b == {tuple(r) for r in membership_current(spark, small).collect()}

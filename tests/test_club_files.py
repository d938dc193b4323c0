import pytest
from pyspark.sql import functions as F

from churnwise.config import REQUIRED_COLUMNS
from churnwise.plans.club_files import audit_club_files, bind_columns, map_club_files, mapped_members
from churnwise.sources.tables import table

# Made-up member files in a club's own words: accents, quotes, a repeated header, other orders and gaps.
NAMES = [("c", "member_id", " CARD"), ("c", "age", "Âge"), ("c", "membership_fee", "Fee, monthly")]
REST = "tenure_months,avg_monthly_visits,visits_last_30_days,visits_prev_30_days,contract_type,velocity,churned"
FILES = [
    (1, "c", "a.csv", f'﻿card,âGE,"Fee, monthly",{REST},Home site,card\r\n M1 ,30,9.5,1,2,3,4,1,n/a,0,"North, annex",X\r\n\r\n'),
    (2, "c", "b.csv", f"member_id,age,Fee,{REST}\nM1,30,9.5,1,2,3,4,1,0,0\n"),
    (3, "d", "c.csv", f"{REST},AGE,membership_fee,member_id\n1,2,3,4,1,0.5,1,30,9.5,M2\n"),
    (4, "c", "d.csv", ""),
]


def test_columns_bind_through_the_names_a_club_gives(spark):
    files = spark.createDataFrame(FILES, "file_id long, client_id string, filename string, content string")
    maps = spark.createDataFrame(NAMES + NAMES[:1], "client_id string, field string, header string")
    bound = bind_columns(files, maps)
    missing = {r.file_id: r.missing_fields for r in bound.collect()}
    assert missing == {1: "", 2: "age,member_id,membership_fee", 3: "", 4: ",".join(sorted(REQUIRED_COLUMNS))}
    rows = {r.file_id: r for r in mapped_members(bound.where("missing_fields = ''")).collect()}
    assert (rows[1].member_id, rows[1].age, rows[1].membership_fee, rows[1].velocity, rows[1].churned) == ("M1", 30.0, 9.5, None, 0)
    assert (rows[3].member_id, rows[3].age, rows[3].velocity, rows[3].churned) == ("M2", 30.0, 0.5, 1)


def test_refused_files_have_no_figures_and_accepted_ones_are_stored(spark, medium, scratch):
    got = {r.file_id: r for r in map_club_files(spark, medium, out=scratch).collect()}
    assert len(got) == table(spark, medium, "club_files").count()
    stored = {r.file_id: r["count"] for r in spark.read.parquet(scratch).groupBy("file_id").count().collect()}
    for file_id, r in got.items():
        assert r.accepted == (r.missing_fields == "") == (r.valid_rows is not None)
        assert stored.get(file_id, 0) == (r.data_rows if r.accepted else 0)


def test_auditing_a_refused_file_names_what_it_lacks(spark, medium):
    refused = map_club_files(spark, medium).where(~F.col("accepted")).first()
    with pytest.raises(ValueError, match=refused.missing_fields.split(",")[0]):
        audit_club_files(spark, medium, [refused.file_id])

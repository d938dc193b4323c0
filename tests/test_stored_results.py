import datetime as dt

import pytest
from pyspark.sql import functions as F

from churnwise.operators.validation import quarantine_rows, valid_members, validate_members
from churnwise.plans.audit import stored_watchlist, watchlist_drivers_table
from churnwise.plans.publish import report_roundtrip
from churnwise.sources.tables import replace_partitions, table


def test_named_partitions_are_replaced_and_emptied(spark, scratch):
    path, schema = f"{scratch}/t", "client_id string, name string, v int"

    def rows(*values):
        return spark.createDataFrame(list(values), schema)

    first = [("a", "007", 1), ("a", "x / – y%2F.csv", 2), ("b", "007", 3), ("b", None, 4)]
    replace_partitions(rows(*first), rows(*first).select("client_id", "name"), path)
    scope = rows(("a", "007", 0), ("a", "x / – y%2F.csv", 0), ("b", None, 0)).select("client_id", "name")
    replace_partitions(rows(("a", "007", 5)), scope, path)
    stored = spark.read.schema(schema).parquet(path).select("client_id", "name", "v")
    assert sorted(map(tuple, stored.collect())) == [("a", "007", 5), ("b", "007", 3)]


def test_an_audit_of_one_snapshot_keeps_the_others(spark, medium, scratch):
    exports = table(spark, medium, "member_exports")
    files = [r.source_file for r in watchlist_drivers_table(spark, medium, out=f"{scratch}/all").select("source_file").distinct().orderBy("source_file").collect()]
    before = {tuple(r) for r in stored_watchlist(spark, f"{scratch}/all").collect()}
    assert len(files) > 1 and all(len({r[9], r[12], r[15]}) == 3 for r in before)
    # The first snapshot comes again with too few members to be modelled: its rows go, all others stay.
    exports.where(F.col("source_file") == files[0]).limit(3).write.parquet(f"{scratch}/again/member_exports.parquet")
    table(spark, medium, "driver_texts").write.parquet(f"{scratch}/again/driver_texts.parquet")
    after = {tuple(r) for r in watchlist_drivers_table(spark, f"{scratch}/again", out=f"{scratch}/all").collect()}
    assert after == {r for r in before if r[1] != files[0]}


def test_published_reports_read_back_equal(spark, medium):
    got = report_roundtrip(spark, medium).toPandas()
    assert got.same.all() and got.groupby("client_id").size().eq(15).all() and got.written.notna().mean() > 0.9


def test_quarantined_copies_add_up_to_the_validation_counts(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    rows = quarantine_rows(spark, root).toPandas()
    told = validate_members(spark, root).toPandas()
    assert (rows.reasons != "").all()
    for reason in ("null_member_id", "null_features", "nan_features", "bad_labels"):
        assert rows[rows.reasons.str.split(",").map(lambda r: reason in r)].copies.sum() == told[reason].sum()
    both = rows[rows.reasons.str.contains("duplicate_keys")]
    assert both.groupby(["client_id", "source_file"]).member_id.nunique().sum() == told.duplicate_keys.sum() > 0


def test_missing_columns_are_named(spark, small):
    with pytest.raises(ValueError, match="lack required columns: age, velocity"):
        valid_members(table(spark, small, "member_exports").drop("age", "velocity"))

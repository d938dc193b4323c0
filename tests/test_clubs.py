import datetime as dt

import pytest

from churnwise.operators import clubs
from churnwise.sources.tables import table

CLUB = "velmora_fitness_central"


def test_erasing_a_club_leaves_the_others_and_is_complete(spark, medium, scratch):
    out = f"{scratch}/after"
    first = {r.table_name: r for r in clubs.erase_client_data(spark, medium, out=out).collect()}
    assert len(first) == 10 and all(r.rows_before == r.rows_removed + r.rows_after for r in first.values())
    for name in clubs.CLUB_TABLES:
        old, new = table(spark, medium, name), table(spark, out, name)
        if "client_id" in old.columns:
            assert new.where(f"client_id = '{CLUB}'").isEmpty()
            assert old.where(f"client_id <> '{CLUB}'").exceptAll(new).isEmpty()
            assert first[name].rows_removed == old.where(f"client_id = '{CLUB}'").count()
    assert first["checkins"].rows_removed > 0
    again = clubs.erase_client_data(spark, out, out=f"{scratch}/again").collect()
    assert all(r.rows_removed == r.rows_changed == 0 for r in again)


def test_ledger_changes_belong_to_the_club_of_their_inserts(spark):
    rows = [
        (1, "insert", 1, " ACME "), (2, "status", 1, None), (3, "insert", 2, "acme"), (4, "insert", 2, "other"), (5, "status", 2, None),
        (6, "delete", 3, None), (7, "insert", 4, None), (8, "status", 4, None),
    ]
    changes = spark.createDataFrame(rows, "seq long, op string, id long, client_name string")
    own, rest = clubs.split_table("upload_changes", changes, ["acme"])
    assert sorted(r.seq for r in own.collect()) == [1, 2, 3]
    assert sorted(r.seq for r in rest.collect()) == [4, 5, 6, 7, 8] and rest.columns == changes.columns


def test_grants_keep_their_rows_and_order(spark):
    grants = spark.createDataFrame([("u", ["b", "acme", None, "a"]), ("v", ["ACME"]), ("w", None), ("x", [])], "username string, clients array<string>")
    got = {r.username: (r.clients, r._changed) for r in clubs.without_clubs(grants, ["acme"]).collect()}
    assert got == {"u": (["b", None, "a"], True), "v": (["ACME"], False), "w": (None, False), "x": ([], False)}


@pytest.mark.parametrize("fmt", ["csv", "json"])
def test_export_holds_every_row_of_the_club(spark, small, scratch, fmt):
    out = f"{scratch}/{fmt}"
    told = {r.table_name: r.rows for r in clubs.export_client(spark, small, fmt=fmt, out=out).collect()}
    read = spark.read.option("header", True).option("multiLine", True).option("escape", '"')
    for name, n in told.items():
        if n:
            rows = read.csv(f"{out}/{name}") if fmt == "csv" else spark.read.json(f"{out}/{name}")
            assert rows.count() == n
    assert told["checkins"] == table(spark, small, "checkins").where(f"client_id = '{CLUB}'").count() > 0

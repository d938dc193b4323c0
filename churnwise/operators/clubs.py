"""All that is stored about a club: which rows are its own, exporting them and erasing them."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from ..session import work_dir
from ..sources.reports import client_of
from ..sources.tables import table

#: Tables with a club's data; all but the reports and the ledger name it in ``client_id``.
CLUB_TABLES = (
    "checkins", "memberships", "member_exports", "member_history", "upload_files", "club_files", "column_maps",
    "upload_changes", "report_documents",
)
LARGEST_CLUB = "velmora_fitness_central"


def _of_club(name: str, clubs: Sequence[str]) -> Column:
    key = client_of(F.col("path")) if name == "report_documents" else F.col("client_id")
    return F.coalesce(key.isin(*clubs), F.lit(False))


def mark_changes(changes: DataFrame, clubs: Sequence[str]) -> DataFrame:
    """The upload ledger with ``_own``: whether a change belongs to one of the clubs.

    An insert names its club, in any case and padding.  Other changes carry only the id of an upload:
    they belong to the clubs if all inserts of that id do.
    """
    named = F.lower(F.regexp_replace("client_name", r"^\s+|\s+$", "")).isin(*[c.strip().lower() for c in clubs])
    insert = F.col("op") == "insert"
    own = F.coalesce(named, F.lit(False))
    ids = changes.where(insert).groupBy(F.col("id").alias("_id")).agg(F.bool_and(own).alias("_all")).where("_all")
    marked = changes.join(ids, F.col("id") == F.col("_id"), "left")
    return marked.withColumn("_own", F.when(insert, own).otherwise(F.col("_all").isNotNull())).drop("_id", "_all")


def split_table(name: str, rows: DataFrame, clubs: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """The rows of a stored table that belong to the clubs, and all others."""
    marked = mark_changes(rows, clubs) if name == "upload_changes" else rows.withColumn("_own", _of_club(name, clubs))
    return marked.where("_own").drop("_own"), marked.where("NOT _own").drop("_own")


def export_client(
    spark: SparkSession, root: str, client_id: str = LARGEST_CLUB, fmt: str = "csv", out: str | None = None
) -> DataFrame:
    """Export all data held for one club and count it: rows and distinct members of each table.

    Each table goes to its own new folder ``<out>/<table>`` (in a fresh work folder by default) in CSV
    or JSON; an existing folder is never overwritten.  Access grants describe users and are not exported.
    """
    if fmt not in ("csv", "json"):
        raise ValueError("format must be csv or json")
    out = (out or work_dir(spark, f"export-{fmt}")).rstrip("/")
    counts = []
    for name in CLUB_TABLES:
        own, _ = split_table(name, table(spark, root, name), [client_id])
        if fmt == "csv":
            # CSV has no lists, and plain quotes and line ends must survive.
            flat = [F.to_json(c).alias(c) if isinstance(own.schema[c].dataType, ArrayType) else F.col(c) for c in own.columns]
            own.select(*flat).write.option("header", True).option("escape", '"').csv(f"{out}/{name}")
        else:
            own.write.option("ignoreNullFields", False).json(f"{out}/{name}")
        members = F.count_distinct("member_id") if "member_id" in own.columns else F.lit(None)
        counts.append(own.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows"), members.cast("bigint").alias("members")))
    return reduce(DataFrame.unionByName, counts)


def without_clubs(grants: DataFrame, clubs: Sequence[str]) -> DataFrame:
    """Access grants with the clubs taken out of their lists; ``_changed`` marks lists that held one."""
    kept = F.filter("clients", lambda c: ~F.coalesce(c.isin(*clubs), F.lit(False)))
    return grants.withColumn("_changed", F.coalesce(F.size(kept) < F.size("clients"), F.lit(False))).withColumn("clients", kept)


def erase_client_data(
    spark: SparkSession, root: str, clients: Sequence[str] = (LARGEST_CLUB,), out: str | None = None
) -> DataFrame:
    """Remove clubs from every stored table on their request, and confirm what was deleted.

    What remains is written aside, to ``<out>/<table>.parquet`` (in a fresh work folder by default), and
    the given tables stay as they are: the service switches over once the counts are accepted.  Erasing
    again from ``out`` changes nothing.  Counts before and after come from the files' own row counts.
    """
    if isinstance(clients, str):
        raise TypeError("clients is a list of club ids")
    out = (out or work_dir(spark, "erased")).rstrip("/")
    counts = []
    for name in (*CLUB_TABLES, "access_grants"):
        stored = table(spark, root, name)
        if name == "access_grants":
            marked = without_clubs(stored, clients)
            rest, changed = marked.drop("_changed"), marked.agg(F.count_if("_changed").alias("rows_changed"))
        else:
            rest, changed = split_table(name, stored, clients)[1], None
        rest.write.parquet(f"{out}/{name}.parquet")
        before = stored.agg(F.count(F.lit(1)).alias("rows_before"))
        after = table(spark, out, name).agg(F.count(F.lit(1)).alias("rows_after"))
        # Three single rows side by side.
        row = before.join(after).join(changed) if changed else before.join(after).withColumn("rows_changed", F.lit(0).cast("bigint"))
        removed = F.col("rows_before") - F.col("rows_after")
        counts.append(row.select(F.lit(name).alias("table_name"), "rows_before", removed.alias("rows_removed"), "rows_changed", "rows_after"))
    return reduce(DataFrame.unionByName, counts)

"""Member files under a club's own column names: mapping them to the standard fields and auditing them.

A club tells once what it calls each field.  Its files then come in as they are: columns bind through
that table, in any order, and a file that lacks a field is refused with the name of what is missing.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT_AS_OF, FEATURES, LABEL, REQUIRED_COLUMNS, AuditConfig
from ..functions.csv_text import as_double, as_int, cell_at, split_fields, text_lines
from ..operators.explain import DriverTexts
from ..operators.kpis import snapshot_figures
from ..operators.scoring import score
from ..operators.validation import valid_members
from ..session import work_dir
from ..sources.tables import replace_partitions, table
from .audit import run_audit

PARTITION = ("client_id", "file_id")


def _folded(name: Column) -> Column:
    """A column name as it is compared: trimmed and in lower case, accented letters included."""
    return F.lower(F.trim(name))


def bind_columns(files: DataFrame, maps: DataFrame) -> DataFrame:
    """Files with ``lines``, ``missing_fields`` and ``place_<field>``, the place of each field in the header.

    A field is found under the club's own name for it, or under its standard name if the club gives none.
    The first of several equal headers counts; place 0 means that the file lacks the field.
    """
    named = maps.groupBy("client_id", "field").agg(F.min("header").alias("header"))
    own = named.groupBy("client_id").agg(F.map_from_entries(F.collect_list(F.struct("field", "header"))).alias("_names"))
    read = files.withColumn("lines", text_lines(F.col("content"))).drop("content")
    header = F.transform(split_fields(F.get("lines", 0)), _folded)
    bound = read.join(own, "client_id", "left").withColumn("_header", F.coalesce(header, F.array()))
    places = {}
    for field in REQUIRED_COLUMNS:
        wanted = F.coalesce(F.try_element_at("_names", F.lit(field)), F.lit(field))
        places[f"place_{field}"] = F.array_position("_header", _folded(wanted)).cast("int")
    missing = F.array_compact(F.array(*[F.when(F.col(f"place_{f}") == 0, F.lit(f)) for f in sorted(REQUIRED_COLUMNS)]))
    return bound.withColumns(places).withColumn("missing_fields", F.array_join(missing, ",")).drop("_header", "_names")


def mapped_members(bound: DataFrame) -> DataFrame:
    """Typed member rows of files from ``bind_columns``, under the standard column names."""
    places = [f"place_{f}" for f in REQUIRED_COLUMNS]
    rows = bound.select("file_id", "client_id", "filename", *places, F.posexplode("lines").alias("line_no", "_line")).where("line_no > 0")
    rows = rows.withColumn("_cells", split_fields(F.col("_line")))

    def value(field: str) -> Column:
        return cell_at(F.col("_cells"), F.col(f"place_{field}"))

    return rows.select(
        "client_id", "file_id", "filename", "line_no", F.nullif(value("member_id"), F.lit("")).alias("member_id"),
        *[as_double(value(f)).alias(f) for f in FEATURES], as_int(value(LABEL)).alias(LABEL),
    )


def map_club_files(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Take in member files that keep a club's own column names, name what is missing and price the watchlist.

    The member rows of accepted files are written under the standard column names to ``out`` (a fresh work
    folder by default), by club and file; a file taken in again replaces its rows.  Each accepted file is
    one snapshot, scored with the fixed model.
    """
    out = out or work_dir(spark, "club-files")
    files = table(spark, root, "club_files").select("file_id", "client_id", "filename", "content")
    bound = bind_columns(files, table(spark, root, "column_maps"))
    accepted = F.col("missing_fields") == ""
    rows = mapped_members(bound.where(accepted))
    replace_partitions(rows, files.select(*PARTITION), out)
    stored = spark.read.schema(rows.schema).parquet(out)
    figures = snapshot_figures(score(valid_members(stored, ("file_id",))), snapshot=("file_id",))
    priced = figures.select("file_id", F.col("total_members").alias("valid_rows"), "watchlist_count", "total_short_term_var")
    lines = F.greatest(F.size("lines") - 1, F.lit(0)).cast("bigint")
    told = bound.select("file_id", "client_id", "filename", lines.alias("data_rows"), "missing_fields", accepted.alias("accepted"))
    zero = {"valid_rows": F.lit(0).cast("bigint"), "watchlist_count": F.lit(0).cast("bigint"), "total_short_term_var": F.lit(0.0)}
    return told.join(priced, "file_id", "left").select(
        *told.columns, *[F.when(F.col("accepted"), F.coalesce(c, none)).alias(c) for c, none in zero.items()]
    )


def audit_club_files(
    spark: SparkSession, root: str, file_ids: Iterable[int], as_of: date = DEFAULT_AS_OF.date(), out: str | None = None
) -> DataFrame:
    """Run the retention audit on chosen club files; one that lacks a field stops it with an error that names the field."""
    chosen = spark.createDataFrame([(int(i),) for i in file_ids], "file_id bigint").distinct()
    files = table(spark, root, "club_files").join(chosen, "file_id", "left_semi")
    bound = bind_columns(files, table(spark, root, "column_maps"))
    refused = bound.where("missing_fields <> ''").select("filename", "missing_fields").orderBy("file_id").first()
    if refused:
        raise ValueError(f"{refused.filename} lacks required fields: {refused.missing_fields}")
    source = F.concat(F.col("client_id"), F.lit("/raw/"), F.col("file_id"), F.lit("-"), F.col("filename"))
    members = mapped_members(bound).withColumn("source_file", source)
    return run_audit(members, DriverTexts.load(spark, root), AuditConfig(as_of=as_of), out=out or work_dir(spark, "club-audit"))

"""Publishing club reports as JSON documents.

Each club's newest member files are taken together as one snapshot, figured and listed
with the pinned model, and written as one document per club and run date.
Each document is one file under the club's folder, so a rerun on the same date
replaces that club's document and leaves earlier dates in place.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT_AS_OF, FEATURES, LABEL, SNAPSHOT, AuditConfig
from ..operators.explain import DriverTexts, attach_linear_attributions, attach_top_drivers, wide_drivers
from ..operators.metrics import confusion, fbeta_col, precision_col, recall_col
from ..operators.scoring import score
from ..operators.validation import valid_members
from ..operators.watchlist import build_watchlist, rank_watchlist
from ..session import work_dir
from ..sources.members import read_client_members
from ..sources.reports import REPORT_SCHEMA
from .audit import document, figures_report, write_documents


def newest_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Each club's newest files as one snapshot keyed ``(client_id, <client_id>/raw/latest)``."""
    rows = read_client_members(spark, root)
    return rows.withColumn("source_file", F.concat(F.col("client_id"), F.lit("/raw/latest"))).select(
        *SNAPSHOT, "member_id", *FEATURES, LABEL
    )


def _pinned_model(scored: DataFrame) -> DataFrame:
    c = confusion(scored.withColumn("prediction", (F.col("margin") > 0).cast("int")))
    from ..functions.numeric import r

    return c.select(
        *SNAPSHOT,
        F.struct(
            F.lit("Logistic").alias("winner"),
            F.create_map(F.lit("model"), F.lit("pinned")).alias("best_params"),
            F.lit(None).cast("double").alias("cv_recall"),
            r(F.coalesce(recall_col(), F.lit(0.0)), 4).alias("test_recall"),
            r(F.coalesce(precision_col(), F.lit(0.0)), 4).alias("precision"),
            r(fbeta_col(1.0), 4).alias("f1_score"),
            F.create_map().cast("map<string,struct<cv_recall:double,test_recall:double>>").alias("all_models"),
        ).alias("model"),
    )


def club_documents(spark: SparkSession, root: str, cfg: AuditConfig, date_format: str) -> tuple[DataFrame, DataFrame]:
    """The report document of each club, and the ranked watchlist that goes into it."""
    # The valid rows feed the figures, the drivers and the watchlist; materialise them once.
    valid = valid_members(newest_snapshots(spark, root)).checkpoint(eager=True)
    texts = DriverTexts.load(spark, root)
    scored = score(attach_top_drivers(attach_linear_attributions(valid), cfg.top_n_drivers).drop("attributions"))
    rep = figures_report(scored, texts, cfg, scored)
    watch = build_watchlist(scored, cfg.threshold, cfg.months)
    watch = rank_watchlist(wide_drivers(watch, texts, cfg.top_n_drivers).drop("drivers"))
    return document(rep, _pinned_model(scored), cfg, F.lit("Logistic"), date_format), watch


def write_client_report(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF.date(), out: str | None = None) -> DataFrame:
    """Publish one compact JSON report per club under its payload area, named by the run date."""
    cfg = AuditConfig(as_of=as_of)
    docs, watch = club_documents(spark, root, cfg, "dd/MM/yyyy")
    name = F.format_string("results_%s.json", F.date_format(F.lit(as_of), "dd_MM_yyyy"))
    written = write_documents(docs, watch, out or work_dir(spark, "payloads"), F.concat_ws("/", "client_id", F.lit("payloads"), name))
    return written.select("client_id", "path", F.date_format(F.lit(as_of), "dd/MM/yyyy").alias("snapshot_date"))


def write_report(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF.date(), out: str | None = None) -> DataFrame:
    """Write one indented JSON report per club under a local output folder."""
    cfg = AuditConfig(as_of=as_of)
    base = (out or work_dir(spark, "reports")).rstrip("/")
    docs, watch = club_documents(spark, root, cfg, "yyyy-MM-dd")
    name = F.format_string("results_%s.json", F.date_format(F.lit(as_of), "yyyy-MM-dd"))
    written = write_documents(docs, watch, base, F.concat_ws("/", "client_id", name), pretty=True)
    return written.select("client_id", F.concat_ws("/", F.lit(base), "path").alias("path"), F.date_format(F.lit(as_of), "yyyy-MM-dd").alias("snapshot_date"))


#: The figures of a report document, by their place in it, and what the report calls them.
FIGURES = {
    "meta.total_members": "total_members",
    **{f"summary.{c}": c for c in ("churn_rate", "total_monthly_revenue", "watchlist_count", "avg_risk_score", "total_short_term_var", "total_long_term_var")},
    **{f"recovery_projection.{c}": c for c in ("saveable_members", "monthly_recovery", "annual_recovery")},
    **{f"member_ltv.{c}": c for c in ("avg_monthly_fee", "avg_tenure_months", "avg_ltv")},
}
SECTIONS = ("meta", "summary", "recovery_projection", "member_ltv", "model", "watchlist")


def read_published(spark: SparkSession, written: DataFrame, out: str) -> DataFrame:
    """The compact documents that ``write_client_report`` has written under ``out``, read from their files.

    Returns the club, ``report`` (the document without its listed members) and ``listed``, their number.  A
    file is read line by line, one listed member a line, so no task holds a whole watchlist.  A document
    that lacks a section, or a field that its schema names, stops the job.
    """
    place = F.col("_metadata.file_path")
    lines = spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", "*.json").text(out)
    path = F.concat_ws("/", F.element_at(F.split(place, "/"), -3), F.element_at(F.split(place, "/"), -2), F.element_at(F.split(place, "/"), -1))
    lines = lines.select(F.url_decode(path).alias("path"), "value").join(written.select("client_id", "path"), "path")
    opening = F.col("value").startswith('{"meta"')
    entry = F.get_json_object(F.ltrim(F.regexp_replace("value", "^,", "")), "$.member_id").isNotNull() & ~opening
    documents = lines.groupBy("client_id", "path").agg(F.max(F.when(opening, F.concat("value", F.lit("]}")))).alias("_text"), F.count_if(entry).alias("listed"))
    keys = F.json_object_keys("_text")
    complete = F.size(F.array_intersect(keys, F.array(*[F.lit(s) for s in SECTIONS]))) == len(SECTIONS)
    for place_ in FIGURES:
        section, name = place_.split(".")
        complete = complete & F.array_contains(F.json_object_keys(F.get_json_object("_text", f"$.{section}")), name)
    lacks = F.concat(F.lit("incomplete report document: "), F.col("path"))
    text = F.when(F.coalesce(complete, F.lit(False)), F.col("_text")).otherwise(F.raise_error(lacks))
    return documents.select("client_id", F.from_json(text, REPORT_SCHEMA).alias("report"), "listed")


def report_roundtrip(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF.date(), out: str | None = None) -> DataFrame:
    """Publish every club's report, read the documents back and compare each figure with the computed report.

    One row per club and figure; ``same`` is true when both are null or equal to nine digits.
    """
    out = out or work_dir(spark, "roundtrip")
    published = read_published(spark, write_client_report(spark, root, as_of, out), out)
    valid = valid_members(newest_snapshots(spark, root)).checkpoint(eager=True)
    cfg = AuditConfig(as_of=as_of)
    explained = attach_top_drivers(attach_linear_attributions(valid), cfg.top_n_drivers)
    expected = figures_report(score(valid), DriverTexts.load(spark, root), cfg, explained)
    both = expected.join(published, "client_id", "left")

    def pair(field: str, written: Column, figure: Column) -> Column:
        return F.struct(F.lit(field).alias("field"), written.cast("double").alias("written"), figure.cast("double").alias("expected"))

    pairs = [pair(place, F.col(f"report.{place}"), F.col(name)) for place, name in FIGURES.items()]
    pairs.append(pair("summary.macro_drivers", F.size("report.summary.macro_drivers"), F.size("macro_drivers")))
    pairs.append(pair("watchlist", F.col("listed"), F.col("watchlist_count")))
    rows = both.select("client_id", F.inline(F.array(*pairs)))
    close = F.abs(F.col("written") - F.col("expected")) <= F.lit(1e-9) * F.greatest(F.abs("written"), F.abs("expected"))
    same = F.when(F.col("written").isNull() | F.col("expected").isNull(), F.col("written").isNull() & F.col("expected").isNull()).otherwise(close)
    return rows.select("client_id", "field", "written", "expected", same.alias("same"))

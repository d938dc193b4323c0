"""Stored report documents: listing and parsing.

A report is one JSON document per club and run, stored under
``<client_id>/payloads/results_<date>.json``.  Only keys ending in ``.json`` (case
sensitive) are reports.  A body is readable when it parses as one JSON object; a bare
``NaN`` counts as a number and reads as null.  Parsing uses one explicit schema, so fields
of the wrong JSON type come back null without losing the rest of the document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import table

WATCH_ENTRY = (
    "member_id string, churn_probability double, risk_level string, membership_fee double, "
    "short_term_var double, long_term_var double, "
    "driver_1 string, driver_1_impact double, driver_1_label string, "
    "driver_2 string, driver_2_impact double, driver_2_label string, "
    "driver_3 string, driver_3_impact double, driver_3_label string"
)

REPORT_SCHEMA = (
    "meta struct<generated_at string, pipeline_version string, client_name string, report_name string, "
    "total_members bigint, snapshot_date string, model_type string, drivers_computed boolean, top_n_drivers int>, "
    "summary struct<description string, churn_rate double, total_monthly_revenue double, "
    "macro_drivers array<struct<feature string, count bigint, avg_impact double, label string, prevalence_pct double>>, "
    "watchlist_count bigint, watchlist_threshold_pct double, avg_risk_score double, total_short_term_var double, "
    "total_long_term_var double, risk_distribution map<string, bigint>>, "
    "recovery_projection struct<assumed_save_rate double, saveable_members bigint, monthly_recovery double, "
    "annual_recovery double, long_term_months int>, "
    "member_ltv struct<avg_monthly_fee double, avg_tenure_months double, avg_ltv double>, "
    "model struct<winner string, best_params map<string, string>, cv_recall double, test_recall double, "
    "precision double, f1_score double, all_models map<string, struct<cv_recall double, test_recall double>>>, "
    f"watchlist array<struct<{WATCH_ENTRY}>>"
)

NAN_TOKEN = r"([:\[,]\s*)NaN(?=\s*[,}\]])"


def is_report_key(path: Column) -> Column:
    return path.endswith(".json")


def client_of(path: Column) -> Column:
    """The path up to the first ``/``."""
    return F.substring_index(path, "/", 1)


def parse_reports(docs: DataFrame) -> DataFrame:
    """Readable reports under ``.json`` keys, with the parsed document in ``report``.

    ``total_members_text`` is the member count as written, which some reports give as text.
    """
    body = F.regexp_replace(F.col("body"), NAN_TOKEN, "$1null")
    keyed = docs.where(is_report_key(F.col("path")))
    parsed = keyed.select(
        "*",
        F.get_json_object(body, "$.meta.total_members").alias("total_members_text"),
        F.json_object_keys(body).isNotNull().alias("_object"),
        F.from_json(body, REPORT_SCHEMA).alias("report"),
        client_of(F.col("path")).alias("client_id"),
    )
    return parsed.where("_object").drop("_object")


def read_reports(spark: SparkSession, root: str) -> DataFrame:
    """One typed row per readable report document."""
    reports = parse_reports(table(spark, root, "report_documents"))
    m, s = F.col("report.meta"), F.col("report.summary")
    return reports.select(
        "path",
        "client_id",
        m["client_name"].alias("client_name"),
        m["pipeline_version"].alias("pipeline_version"),
        m["snapshot_date"].alias("snapshot_date_text"),
        m["total_members"].alias("total_members"),
        s["churn_rate"].alias("churn_rate"),
        s["watchlist_count"].alias("watchlist_count"),
        s["avg_risk_score"].alias("avg_risk_score"),
        s["total_short_term_var"].alias("total_short_term_var"),
        F.col("report.recovery_projection.annual_recovery").alias("annual_recovery"),
        F.col("report.model.winner").alias("winner"),
        F.size(F.col("report.watchlist")).alias("_n"),
        F.col("report.watchlist").isNull().alias("_absent"),
    ).select("*", F.when(~F.col("_absent"), F.col("_n")).cast("int").alias("watchlist_size")).drop("_n", "_absent")


def list_report_files(spark: SparkSession, root: str, prefix: str = "") -> DataFrame:
    """Report keys under a prefix that end in ``.json``; bodies are not read."""
    docs = table(spark, root, "report_documents").select("path", "modified_at")
    keys = docs.where(F.col("path").startswith(prefix) & is_report_key(F.col("path")))
    return keys.select("path", client_of(F.col("path")).alias("client_id"), F.substring_index("path", "/", -1).alias("filename"), "modified_at")

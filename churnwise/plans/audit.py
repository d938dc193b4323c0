"""The retention audit: validate, tune and choose a model, score, explain, report, publish.

One run covers every snapshot.  Invalid rows are quarantined with their reasons, the
model search fits all snapshots' models together, and the figures, the watchlist and the
report documents are per-snapshot plans over the scored members.  Nothing about members
is collected to the driver.
"""

from __future__ import annotations

from datetime import date, datetime
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT_AS_OF, FEATURES, LABEL, MEMBER_KEY, SNAPSHOT, AuditConfig
from ..functions.numeric import r
from ..operators.chosen import chosen_scores, explain_chosen
from ..operators.explain import (
    DriverTexts,
    attach_linear_attributions,
    attach_top_drivers,
    long_drivers,
    macro_from,
    risk_raising,
    wide_drivers,
)
from ..operators.kpis import snapshot_figures, tier_counts
from ..operators.scoring import score
from ..operators.selection import SearchConfig, champions, model_search
from ..operators.validation import flag_rows, rejected, verdicts
from ..operators.watchlist import build_watchlist, rank_watchlist
from ..session import ensure_checkpoint_dir, work_dir
from ..sources.reports import WATCH_ENTRY
from ..sources.tables import path_exists, place_files, replace_partitions, table

PIPELINE_VERSION = "churnwise-0.1.0"


def report_name(as_of: Column) -> Column:
    return F.concat(F.lit("Retention audit – "), F.date_format(as_of, "MMMM dd, yyyy"))


def _macro_count(longd: DataFrame, scored: DataFrame, n: int) -> DataFrame:
    members = scored.groupBy(*SNAPSHOT).agg(F.count(F.lit(1)).alias("_members"))
    return macro_from(risk_raising(longd), members, n)


def figures_report(scored: DataFrame, texts: DriverTexts, cfg: AuditConfig, explained: DataFrame) -> DataFrame:
    """One row per snapshot with the report figures, the risk mix map and the macro drivers.

    ``explained`` holds the members with their top ``drivers``.
    """
    figs = snapshot_figures(scored, cfg.threshold, cfg.months, cfg.save_rate)
    tiers = tier_counts(scored, cfg.threshold).groupBy(*SNAPSHOT).agg(
        F.map_from_entries(F.collect_list(F.struct("risk_level", "members"))).alias("risk_distribution")
    )
    longd = long_drivers(explained, texts)
    macro = _macro_count(longd, scored, cfg.top_n_macro)
    macro_arr = macro.groupBy(*SNAPSHOT).agg(
        F.sort_array(F.collect_list(F.struct("position", "feature", "count", "avg_impact", "label", "prevalence_pct"))).alias("_macro")
    )
    out = figs.join(tiers, list(SNAPSHOT), "left").join(macro_arr, list(SNAPSHOT), "left")
    return out.withColumn("risk_distribution", F.coalesce("risk_distribution", F.create_map().cast("map<string,bigint>"))).withColumn(
        "macro_drivers", F.coalesce(F.transform("_macro", lambda m: m.dropFields("position")), F.array())
    ).drop("_macro")


def report(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF.date(), threshold: float = 70.0, save_rate: float = 0.30, months: int = 12) -> DataFrame:
    """Per-snapshot report figures under the pinned model."""
    from ..operators.validation import load_valid_members

    cfg = AuditConfig(threshold=threshold, save_rate=save_rate, months=months)
    # The valid rows feed the figures, the risk mix and the drivers; materialise them once.
    valid = load_valid_members(spark, root).checkpoint(eager=True)
    scored = score(valid)
    texts = DriverTexts.load(spark, root)
    rep = figures_report(scored, texts, cfg, attach_top_drivers(attach_linear_attributions(valid), cfg.top_n_drivers))
    at = F.lit(as_of)
    return rep.select(
        *SNAPSHOT, at.alias("snapshot_date"), report_name(at).alias("report_name"),
        "total_members", "churn_rate", "total_monthly_revenue", "watchlist_count", "avg_risk_score",
        "total_short_term_var", "total_long_term_var", "saveable_members", "monthly_recovery", "annual_recovery",
        "avg_monthly_fee", "avg_tenure_months", "avg_ltv", "risk_distribution",
        F.size("macro_drivers").cast("int").alias("macro_driver_count"),
    )


# ---------------------------------------------------------------- report documents


#: What a report document says of each listed member.
ENTRY_COLUMNS = (
    "member_id", "churn_probability", "risk_level", "membership_fee", "short_term_var", "long_term_var",
    *[f"driver_{k}{s}" for k in (1, 2, 3) for s in ("", "_impact", "_label")],
)


#: The stored watchlist table: who is listed, at what risk and revenue, in which place and why.
LISTED_COLUMNS = (*MEMBER_KEY, *ENTRY_COLUMNS[1:6], "rank", *ENTRY_COLUMNS[6:])


def document(rep: DataFrame, model: DataFrame, cfg: AuditConfig, model_type: Column, date_format: str, legacy: bool = False) -> DataFrame:
    """One JSON-ready report struct per snapshot; its last field, the watchlist, is filled in on writing."""
    joined = rep.join(model, list(SNAPSHOT), "left")
    at = F.lit(cfg.as_of)
    meta = [
        F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").alias("generated_at"),
        F.lit(PIPELINE_VERSION).alias("pipeline_version"),
        F.col("client_id").alias("client_name"),
    ]
    if not legacy:
        meta.append(report_name(at).alias("report_name"))
    meta += [
        F.col("total_members").alias("total_members"),
        F.date_format(at, date_format).alias("snapshot_date"),
        model_type.alias("model_type"),
        F.lit(True).alias("drivers_computed"),
        F.lit(cfg.top_n_drivers).alias("top_n_drivers"),
    ]
    summary = []
    if not legacy:
        summary.append(F.format_string("%d members audited, %d on the watchlist", F.col("total_members"), F.col("watchlist_count")).alias("description"))
    summary += [F.col("churn_rate"), F.col("total_monthly_revenue")]
    if not legacy:
        summary.append(F.col("macro_drivers"))
    summary += [
        F.col("watchlist_count"), F.lit(float(cfg.threshold)).alias("watchlist_threshold_pct"), F.col("avg_risk_score"),
        F.col("total_short_term_var"), F.col("total_long_term_var"), F.col("risk_distribution"),
    ]
    doc = F.struct(
        F.struct(*meta).alias("meta"),
        F.struct(*summary).alias("summary"),
        F.struct("assumed_save_rate", "saveable_members", "monthly_recovery", "annual_recovery", "long_term_months").alias("recovery_projection"),
        F.struct("avg_monthly_fee", "avg_tenure_months", "avg_ltv").alias("member_ltv"),
        F.col("model").alias("model"),
        F.array().cast("array<string>").alias("watchlist"),
    )
    return joined.select(*SNAPSHOT, doc.alias("doc"))


def write_documents(docs: DataFrame, watch: DataFrame, out: str, path: Column, pretty: bool = False) -> DataFrame:
    """Write each report as one JSON file at ``<out>/<path>``; return the club and path of each.

    Listed members are lines of their own, written in rank order, so no row holds a whole
    watchlist.  The files are written aside and then moved into place, which replaces a report
    of the same path and leaves all others alone.  A failed write raises.
    """
    opts = {"ignoreNullFields": "false"}
    if pretty:
        opts["pretty"] = "true"
    first = watch.groupBy(*SNAPSHOT).agg(F.min("rank").alias("_first"))
    docs = docs.select(*SNAPSHOT, path.alias("path"), F.to_json("doc", opts).alias("_text"))
    docs = docs.join(first, list(SNAPSHOT), "left").withColumn("_file", F.xxhash64("path")).checkpoint(eager=True)
    opening = F.regexp_replace("_text", r"\]\s*\}$", "")
    ends = docs.select("_file", F.explode(F.array(
        F.struct(F.lit(-1).cast("bigint").alias("line"), opening.alias("value")),
        F.struct(F.lit(2**63 - 1).alias("line"), F.lit("]}").alias("value")),
    )).alias("_end")).select("_file", "_end.*")
    comma = F.when(F.col("rank") == F.col("_first"), "").otherwise(",")
    entries = watch.join(docs.select(*SNAPSHOT, "_file", "_first"), list(SNAPSHOT)).select(
        "_file", F.col("rank").cast("bigint").alias("line"), F.concat(comma, F.to_json(F.struct(*ENTRY_COLUMNS), opts)).alias("value")
    )
    staged = f"{out.rstrip('/')}/_staged-{uuid4().hex}"
    lines = ends.unionByName(entries).repartition("_file").sortWithinPartitions("_file", "line")
    lines.select("_file", "value").write.partitionBy("_file").text(staged)
    names = {f"_file={d['_file']}": d["path"] for d in docs.select("_file", "path").toLocalIterator()}
    place_files(docs.sparkSession, staged, out, names)
    return docs.select("client_id", "path")


# ---------------------------------------------------------------- the audit


def _model_struct(res, winners: DataFrame) -> DataFrame:
    """Report model section: winner, its parameters, CV and holdout metrics, every family's pair."""
    board = res.leaderboard.where("best")
    fam = board.groupBy(*SNAPSHOT).agg(
        F.map_from_entries(F.collect_list(F.struct(
            F.col("family"), F.struct(r("cv_score", 4).alias("cv_recall"), F.col("test_recall").alias("test_recall"))
        ))).alias("all_models")
    )
    win = winners.select(
        *SNAPSHOT, F.col("family").alias("winner"), F.col("params"), r("cv_score", 4).alias("cv_recall"),
        "test_recall", F.col("test_precision").alias("precision"), F.col("test_f1").alias("f1_score"),
    )
    params_map = F.map_from_entries(F.transform(F.split("params", ","), lambda kv: F.struct(F.substring_index(kv, "=", 1), F.substring_index(kv, "=", -1))))
    j = win.join(fam, list(SNAPSHOT), "left")
    return j.select(*SNAPSHOT, F.struct("winner", params_map.alias("best_params"), "cv_recall", "test_recall", "precision", "f1_score", "all_models").alias("model"))


def run_audit(
    members: DataFrame,
    texts: DriverTexts,
    cfg: AuditConfig = AuditConfig(),
    search: SearchConfig | None = None,
    champion_rule: str = "cv",
    out: str | None = None,
    date_format: str = "dd/MM/yyyy",
    file_format: str = "results_%s.json",
    file_date_format: str = "dd_MM_yyyy",
    pretty: bool = False,
    legacy: bool = False,
    linear: str = "plain",
    from_files: bool = True,
) -> DataFrame:
    """Audit every snapshot of ``members``; with ``out``, write quarantine, watchlist and reports there.

    A rerun replaces what was stored for the snapshots in ``members``, also where nothing is left to
    store, and keeps all others.  Without ``from_files`` a club has one snapshot that comes from no
    file: stored rows have a null ``source_file`` and its report is named by the date alone.
    """
    search = search or SearchConfig(audit=cfg, refuse_small_folds=False)
    ensure_checkpoint_dir(members.sparkSession)
    flagged = flag_rows(members).checkpoint(eager=True)
    verdict = verdicts(flagged, min_class_rows=cfg.min_class_rows).checkpoint(eager=True)
    accepted = verdict.where("accepted").select(*SNAPSHOT)
    valid = flagged.where("is_valid").select(*SNAPSHOT, "member_id", *FEATURES, LABEL).join(accepted, list(SNAPSHOT), "left_semi")
    valid = valid.checkpoint(eager=True)
    res = model_search(valid, search)
    winners = champions(res.leaderboard, champion_rule).checkpoint(eager=True)
    probs = chosen_scores(res, winners)
    # Both sides have a row per member, so neither may be sent whole to every task.  Stored once for
    # the figures, the explanations and the reports.
    scored = valid.join(probs.select(*MEMBER_KEY, "churn_probability").hint("merge"), list(MEMBER_KEY)).checkpoint(eager=True)
    figs = snapshot_figures(scored, cfg.threshold, cfg.months, cfg.save_rate)
    summary = figs.join(winners.select(*SNAPSHOT, F.col("family").alias("winner"), "cv_score", "test_recall"), list(SNAPSHOT)).select(
        *SNAPSHOT, F.lit(cfg.as_of).alias("snapshot_date"), "total_members", "churn_rate", "total_monthly_revenue", "avg_ltv",
        "winner", r("cv_score", 4).alias("cv_score"), F.col("test_recall"), F.col("watchlist_count"),
    )
    if out:
        def keep(rows: DataFrame, name: str) -> None:
            source = F.col("source_file") if from_files else F.lit(None).cast("string")
            scope = verdict.select("client_id", source.alias("source_file"))
            replace_partitions(rows.withColumn("source_file", source), scope, f"{out}/{name}")

        keep(rejected(flagged), "quarantine")
        keep(verdict, "validation")
        explained = attach_top_drivers(explain_chosen(scored, res, winners, linear), cfg.top_n_drivers)
        explained = explained.drop("attributions").checkpoint(eager=True)
        watch = build_watchlist(explained, cfg.threshold, cfg.months)
        watch = rank_watchlist(wide_drivers(watch, texts, cfg.top_n_drivers).drop("drivers")).checkpoint(eager=True)
        keep(watch.select(*LISTED_COLUMNS), "watchlist")
        rep = figures_report(scored, texts, cfg, explained)
        docs = document(rep, _model_struct(res, winners), cfg, F.col("model.winner"), date_format, legacy)
        # A club may send several member files, so the report is named by its file as well as the date.
        source = F.regexp_replace(F.substring_index("source_file", "/", -1), r"\.[^.]*$", "")
        parts = [F.date_format(F.lit(cfg.as_of), file_date_format), *([source] if from_files else [])]
        name = F.format_string(file_format, F.concat_ws("_", *parts))
        write_documents(docs, watch, f"{out}/reports", F.concat_ws("/", "client_id", F.lit("payloads"), name), pretty)
    return summary


def retention_audit(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF.date(), out: str | None = None) -> DataFrame:
    """Audit every member snapshot file; reports, watchlist and quarantine go to ``out`` (or a fresh work folder)."""
    cfg = AuditConfig(as_of=as_of)
    return run_audit(table(spark, root, "member_exports"), DriverTexts.load(spark, root), cfg, out=out or work_dir(spark, "audit"))


def watchlist_drivers_table(
    spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF.date(), out: str | None = None
) -> DataFrame:
    """The watchlist table that the audit writes: listed members with score, revenue at risk and drivers.

    The audit runs first and stores the table under ``<out>/watchlist`` (or in a fresh work folder).
    """
    out = out or work_dir(spark, "audit")
    retention_audit(spark, root, as_of, out)
    return stored_watchlist(spark, out)


def stored_watchlist(spark: SparkSession, out: str) -> DataFrame:
    """The watchlist rows that audits have stored under ``out``, empty if none ever listed a member."""
    schema = f"client_id string, source_file string, {WATCH_ENTRY}, rank int"
    path = f"{out.rstrip('/')}/watchlist"
    rows = spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)
    return rows.select(*LISTED_COLUMNS)


def legacy_retention_audit(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF.date(), out: str | None = None) -> DataFrame:
    """The oldest audit variant: 3 unshuffled folds tuned on recall, champion by holdout recall,
    correlation-aware linear attribution, year-first snapshot dates, indented local files."""
    cfg = AuditConfig(as_of=as_of, folds=3)
    search = SearchConfig(grid="legacy", folds=3, shuffle=False, metric="recall", refuse_small_folds=False, audit=cfg)
    summary = run_audit(
        table(spark, root, "member_exports"), DriverTexts.load(spark, root), cfg, search, champion_rule="holdout",
        out=out or work_dir(spark, "legacy-audit"), date_format="yyyy-MM-dd", file_date_format="yyyy-MM-dd", pretty=True, legacy=True,
        linear="correlated",
    )
    return summary.withColumn("snapshot_date_text", F.date_format("snapshot_date", "yyyy-MM-dd"))


def raw_retention_audit(
    spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF, window_days: int = 30, out: str | None = None
) -> DataFrame:
    """Audit each club from raw check-ins and membership exports instead of a prepared member file.

    Members with a missing feature are set aside under ``<out>/quarantine`` with the reason.
    """
    from ..operators.visits import clean_checkins, features_as_of, latest_memberships

    current = latest_memberships(table(spark, root, "memberships"))
    visits = clean_checkins(table(spark, root, "checkins"), current)
    out = out or work_dir(spark, "raw-audit")
    feats = features_as_of(current, visits, as_of, window_days).withColumn("source_file", F.lit("checkins"))
    # Stored once, so that check-ins are cleaned once for all steps of the audit.
    ensure_checkpoint_dir(spark)
    feats = feats.checkpoint(eager=True)
    summary = run_audit(feats, DriverTexts.load(spark, root), AuditConfig(as_of=as_of.date()), out=out, from_files=False)
    totals = feats.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("_n"), F.avg(F.col("churned").cast("double")).alias("_c"),
        F.sum(F.col("membership_fee").cast("decimal(28,6)")).cast("double").alias("_rev"),
    )
    j = summary.join(totals, "client_id")
    return j.select(
        "client_id", F.lit(as_of).cast("timestamp").alias("as_of"), F.col("_n").alias("total_members"),
        r(F.col("_c") * F.lit(100.0), 2).alias("churn_rate"), r("_rev", 2).alias("total_monthly_revenue"),
        "winner", "cv_score", "test_recall", "watchlist_count",
    )

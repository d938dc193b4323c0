"""Door scans and membership exports: cleaning, current memberships, features as of a moment.

Check-ins are the largest table.  Every job here aggregates scans per member *before*
joining them to memberships, and windows only over one member's scans, so no task ever
holds more than one member's history; clubs of any size spread over all tasks.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..config import DEFAULT_AS_OF, FEATURES
from ..functions.ranking import number_rows
from ..sources.tables import table

EARLIEST_SCAN = datetime(2020, 1, 1, tzinfo=timezone.utc)
DOUBLE_SCAN_SECONDS = 120
MEMBERSHIP_COLUMNS = (
    "client_id", "member_id", "contract", "joined_on", "ended_on", "membership_fee", "age",
    "age_range", "postcode_district", "exported_at",
)


def ts_lit(value: datetime | date | str) -> Column:
    """A timestamp literal; naive values are read as UTC."""
    if isinstance(value, str):
        return F.to_timestamp(F.lit(value))
    if not isinstance(value, datetime):
        value = datetime(value.year, value.month, value.day)
    if value.tzinfo is not None:
        value = value.astimezone(timezone.utc).replace(tzinfo=None)
    return F.to_timestamp(F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f") + "Z"))


# ---------------------------------------------------------------- memberships


def latest_memberships(exports: DataFrame) -> DataFrame:
    """One current row per (client_id, member_id): the latest export wins.

    Ties on ``exported_at`` go to the greatest (fee, ended_on, joined_on, contract, age),
    nulls lowest.  A maximum is order free, so replaying exports changes nothing.
    """
    cols = list(MEMBERSHIP_COLUMNS)
    order = F.struct(
        "exported_at",
        *[F.struct(F.col(c).isNotNull().alias("p"), F.col(c).alias("v")) for c in ("membership_fee", "ended_on", "joined_on", "contract", "age")],
    )
    best = exports.select(*cols).groupBy("client_id", "member_id").agg(F.max_by(F.struct(*cols), order).alias("_m"))
    return best.select("_m.*")


def membership_current(spark: SparkSession, root: str, table_path: str | None = None) -> DataFrame:
    """Current membership row of every member, from all exports.

    The exports are merged into the current membership table kept at ``table_path`` (a
    fresh work folder by default; a new version per merge, see ``upsert_memberships``)
    and that table is returned.
    """
    from ..session import work_dir
    from ..sources.tables import path_exists

    exports = table(spark, root, "memberships")
    table_path = table_path or work_dir(spark, "memberships")
    versions = None
    if path_exists(spark, table_path):
        versions = spark.read.parquet(table_path)
        latest = versions.agg(F.max("version")).first()[0]
        versions = versions.where(F.col("version") == latest).drop("version")
    return upsert_memberships(versions, exports, table_path)


def upsert_memberships(current: DataFrame | None, exports: DataFrame, path: str) -> DataFrame:
    """Merge new exports into the current membership table; writes a new version and returns it.

    The merge reduces the union of the old table and the new exports with the same
    latest-wins rule, so applying the same exports twice leaves the content as it was.
    Versions go to ``<path>/version=<n>``; earlier versions are kept.
    """
    from ..sources.tables import next_version

    rows = exports.select(*MEMBERSHIP_COLUMNS)
    if current is not None:
        rows = current.select(*MEMBERSHIP_COLUMNS).unionByName(rows)
    target = next_version(exports.sparkSession, path)
    latest_memberships(rows).write.mode("errorifexists").parquet(target)
    return exports.sparkSession.read.parquet(target)


# ---------------------------------------------------------------- check-ins


def resolve_ids(scans: DataFrame, current: DataFrame) -> DataFrame:
    """Trim member ids and take a membership's spelling when they match ignoring case.

    Memberships are shuffled, never sent whole to every task: stored compactly, a table of millions looks small.
    """
    spelled = current.groupBy("client_id", F.lower("member_id").alias("_lid")).agg(F.min("member_id").alias("_known_id"))
    trimmed = scans.withColumn("member_id", F.trim("member_id")).withColumn("_lid", F.lower("member_id"))
    joined = trimmed.join(spelled.hint("merge"), ["client_id", "_lid"], "left")
    return joined.withColumn("known", F.col("_known_id").isNotNull()).withColumn(
        "member_id", F.coalesce("_known_id", "member_id")
    ).drop("_known_id")


def usable_scans(scans: DataFrame) -> DataFrame:
    return scans.where(F.col("member_id").isNotNull() & F.col("ts").isNotNull() & (F.col("ts") >= ts_lit(EARLIEST_SCAN)))


def collapse_double_scans(scans: DataFrame, gap_seconds: int = DOUBLE_SCAN_SECONDS) -> DataFrame:
    """Keep a scan when it is a member's first or comes ``gap_seconds`` after the previous scan.

    When the scans carry ``_lid`` (the lower-cased id used to resolve them), the window
    also partitions on it; ``_lid`` is a function of the member id, so the groups are the
    same, and the window reuses the partitioning of the id-resolution join.
    """
    part = ["client_id", "_lid", "member_id"] if "_lid" in scans.columns else ["client_id", "member_id"]
    w = Window.partitionBy(*part).orderBy("ts", "ingested_at", "door")
    prev = F.lag(F.unix_micros("ts")).over(w)
    keep = prev.isNull() | ((F.unix_micros("ts") - prev) >= F.lit(gap_seconds * 1_000_000))
    return scans.withColumn("_keep", keep).where("_keep").drop("_keep")


def clean_checkins(checkins: DataFrame, current: DataFrame) -> DataFrame:
    """One row per visit: usable scans, resolved ids, double scans collapsed."""
    base = usable_scans(checkins.select("client_id", "member_id", "ts", "door", "ingested_at"))
    resolved = resolve_ids(base, current)
    return collapse_double_scans(resolved).select("client_id", "member_id", "ts", "door", "ingested_at", "known")


def checkin_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Door scans cleaned into one row per visit, member ids resolved against memberships."""
    return clean_checkins(table(spark, root, "checkins"), latest_memberships(table(spark, root, "memberships")))


# ---------------------------------------------------------------- features as of a moment


def window_counts(visits: DataFrame, as_of: Column, window_days: int = 30) -> DataFrame:
    """Per member: scans in the last window, the window before, and the last 365 days (all ending at as_of)."""
    w_us = window_days * 86_400_000_000
    year_us = 365 * 86_400_000_000
    age = F.unix_micros(as_of) - F.unix_micros("ts")
    return visits.groupBy("client_id", "member_id").agg(
        F.count_if((age >= 0) & (age < w_us)).alias("_last"),
        F.count_if((age >= w_us) & (age < 2 * w_us)).alias("_prev"),
        F.count_if((age >= 0) & (age < year_us)).alias("_year"),
    )


def contract_code(contract: Column) -> Column:
    c = F.lower(F.trim(contract))
    return F.when(c == "monthly", F.lit(1.0)).when(c == "annual", F.lit(0.0))


def tenure_months(as_of: Column, joined_on: Column) -> Column:
    months = (F.year(as_of) - F.year(joined_on)) * 12 + (F.month(as_of) - F.month(joined_on))
    return F.greatest(months, F.lit(0)).cast("double")


def features_as_of(current: DataFrame, visits: DataFrame, as_of: datetime = DEFAULT_AS_OF, window_days: int = 30) -> DataFrame:
    """The eight model features and the churn label of every member joined before ``as_of``."""
    at = ts_lit(as_of)
    members = current.where(F.col("joined_on").isNotNull() & (F.col("joined_on").cast("timestamp") < at))
    counts = window_counts(visits.where("known"), at, window_days)
    joined = members.join(counts.hint("merge"), ["client_id", "member_id"], "left")
    last = F.coalesce("_last", F.lit(0)).cast("double")
    prev = F.coalesce("_prev", F.lit(0)).cast("double")
    return joined.select(
        "client_id",
        "member_id",
        tenure_months(at, F.col("joined_on")).alias("tenure_months"),
        (F.coalesce("_year", F.lit(0)).cast("double") / F.lit(12.0)).alias("avg_monthly_visits"),
        last.alias("visits_last_30_days"),
        prev.alias("visits_prev_30_days"),
        contract_code(F.col("contract")).alias("contract_type"),
        F.col("age").cast("double").alias("age"),
        F.col("membership_fee").cast("double").alias("membership_fee"),
        ((last - prev) / (prev + F.lit(1.0))).alias("velocity"),
        F.when(F.col("ended_on").isNotNull() & (F.col("ended_on").cast("timestamp") < at), 1).otherwise(0).cast("int").alias("churned"),
    )


def member_features(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF, window_days: int = 30) -> DataFrame:
    """Model features and label of every current member, derived from check-ins as of a moment."""
    current = latest_memberships(table(spark, root, "memberships"))
    visits = clean_checkins(table(spark, root, "checkins"), current)
    return features_as_of(current, visits, as_of, window_days)


# ---------------------------------------------------------------- behavioural patterns

WEEKS = 26
WEEK_US = 7 * 86_400_000_000


def attendance_signals(current: DataFrame, visits: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Weekly trend, morning-share shift and last month against the usual, per member.

    The least-squares slope of zero-filled weekly counts ``y_w`` on ``w = 1..26`` is
    ``sum_w (w - 13.5) y_w / sum_w (w - 13.5)^2``; the numerator is a plain sum over scans,
    so no zero rows are materialised.
    """
    at = ts_lit(as_of)
    month_end = F.date_trunc("month", at)
    last_month = F.add_months(month_end, -1).cast("timestamp")
    year_start = F.add_months(month_end, -13).cast("timestamp")
    members = current.where(F.col("joined_on").isNotNull() & (F.col("joined_on").cast("timestamp") < at)).select("client_id", "member_id")
    age = F.unix_micros(at) - F.unix_micros("ts")
    week = F.lit(WEEKS) - F.floor(age / F.lit(WEEK_US)).cast("int")
    v = visits.where("known").withColumn("_week", F.when((age >= 0) & (age < WEEKS * WEEK_US), week))
    morning = F.hour("ts") < 12
    late, early = F.col("_week") >= 14, F.col("_week").between(1, 13)
    per = v.groupBy("client_id", "member_id").agg(
        F.sum(F.when(F.col("_week").isNotNull(), F.col("_week") - F.lit(13.5))).alias("_slope_num"),
        F.count_if(late).alias("_late"),
        F.count_if(late & morning).alias("_late_am"),
        F.count_if(early).alias("_early"),
        F.count_if(early & morning).alias("_early_am"),
        F.count_if((F.col("ts") >= last_month) & (F.col("ts") < month_end)).alias("_month"),
        F.count_if((F.col("ts") >= year_start) & (F.col("ts") < last_month)).alias("_year"),
    )
    sxx = sum((w - 13.5) ** 2 for w in range(1, WEEKS + 1))
    joined = members.join(per, ["client_id", "member_id"], "left")

    def share(a: str, n: str) -> Column:
        return F.col(a).cast("double") / F.col(n).cast("double")

    mean_month = F.coalesce("_year", F.lit(0)).cast("double") / F.lit(12.0)
    return joined.select(
        "client_id",
        "member_id",
        (F.coalesce("_slope_num", F.lit(0.0)) / F.lit(sxx)).alias("decay_slope"),
        F.when((F.col("_late") > 0) & (F.col("_early") > 0), share("_late_am", "_late") - share("_early_am", "_early")).alias("morning_share_change"),
        F.when(mean_month > 0, F.coalesce("_month", F.lit(0)).cast("double") / mean_month).alias("month_vs_mean"),
    )


def attendance_patterns(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Behavioural churn signals of every current member as of a moment."""
    current = latest_memberships(table(spark, root, "memberships"))
    visits = clean_checkins(table(spark, root, "checkins"), current)
    return attendance_signals(current, visits, as_of)


# ---------------------------------------------------------------- monthly movement


def monthly_movement(visits: DataFrame, current: DataFrame, first: date = date(2025, 1, 1), last: date = date(2026, 6, 1)) -> DataFrame:
    """Scans, active members, joiners and leavers per club and calendar month, zero filled."""
    lo, hi = F.lit(first), F.add_months(F.lit(last), 1)
    scans = (
        visits.withColumn("month", F.trunc(F.to_date("ts"), "month"))
        .where((F.col("month") >= lo) & (F.col("month") < hi))
        .groupBy("client_id", "month")
        .agg(F.count(F.lit(1)).alias("scans"), F.count_distinct("member_id").alias("active_members"))
    )
    joins = (
        current.withColumn("month", F.trunc("joined_on", "month"))
        .where((F.col("month") >= lo) & (F.col("month") < hi))
        .groupBy("client_id", "month").agg(F.count(F.lit(1)).alias("joiners"))
    )
    leaves = (
        current.withColumn("month", F.trunc("ended_on", "month"))
        .where((F.col("month") >= lo) & (F.col("month") < hi))
        .groupBy("client_id", "month").agg(F.count(F.lit(1)).alias("leavers"))
    )
    facts = scans.join(joins, ["client_id", "month"], "full").join(leaves, ["client_id", "month"], "full")
    months = F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 MONTH"))
    grid = facts.select("client_id").distinct().select("client_id", F.explode(months).alias("month"))
    out = grid.join(facts, ["client_id", "month"], "left")
    return out.select(
        "client_id",
        "month",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("scans", "active_members", "joiners", "leavers")],
    )


def member_activity_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Monthly attendance and membership movement per club, 2025-01 to 2026-06."""
    current = latest_memberships(table(spark, root, "memberships"))
    visits = clean_checkins(table(spark, root, "checkins"), current)
    return monthly_movement(visits, current)


def approx_active_members(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Exact scans and an approximate distinct-member count per club and month (HyperLogLog++)."""
    scans = usable_scans(table(spark, root, "checkins").select("client_id", "member_id", "ts"))
    keyed = scans.withColumn("_mid", F.lower(F.trim("member_id"))).withColumn("month", F.trunc(F.to_date("ts"), "month"))
    return keyed.groupBy("client_id", "month").agg(
        F.count(F.lit(1)).alias("scans"),
        F.approx_count_distinct("_mid", rsd).cast("double").alias("active_members"),
    )


# ---------------------------------------------------------------- daily watchlist


def daily_features(
    current: DataFrame, visits: DataFrame, first: date, last: date, window_days: int = 30
) -> DataFrame:
    """Member features at ``as_of = d + 1 day`` for every day ``d`` in ``[first, last]``.

    A scan at exactly midnight belongs to the window that ends then, so scans are keyed to
    the day of ``ts - 1 microsecond``; each window is then a whole number of days and the
    rolling counts are range windows over one member's daily counts.
    """
    lo = first - timedelta(days=364)
    day_key = F.to_date(F.col("ts") - F.expr("INTERVAL 1 MICROSECOND"))
    daily = (
        visits.where("known")
        .withColumn("day", day_key)
        .where((F.col("day") >= F.lit(lo)) & (F.col("day") <= F.lit(last)))
        .groupBy("client_id", "member_id", "day")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    members = current.where(F.col("joined_on").isNotNull())
    targets = members.select(
        "client_id", "member_id", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day")
    ).withColumn("n", F.lit(0).cast("bigint")).withColumn("_target", F.lit(True))
    series = daily.withColumn("_target", F.lit(False)).unionByName(targets).withColumn("_dn", F.datediff("day", F.lit(date(1970, 1, 1))))
    w = Window.partitionBy("client_id", "member_id").orderBy("_dn")
    rolled = (
        series.withColumn("_last", F.sum("n").over(w.rangeBetween(-(window_days - 1), 0)))
        .withColumn("_prev", F.sum("n").over(w.rangeBetween(-(2 * window_days - 1), -window_days)))
        .withColumn("_year", F.sum("n").over(w.rangeBetween(-364, 0)))
        .where("_target")
    )
    joined = rolled.join(members, ["client_id", "member_id"], "inner").where(
        (F.col("joined_on") <= F.col("day")) & (F.col("ended_on").isNull() | (F.col("ended_on") > F.col("day")))
    )
    at = F.date_add("day", 1).cast("timestamp")
    last_n = F.coalesce("_last", F.lit(0)).cast("double")
    prev_n = F.coalesce("_prev", F.lit(0)).cast("double")
    return joined.select(
        "day",
        "client_id",
        "member_id",
        tenure_months(at, F.col("joined_on")).alias("tenure_months"),
        (F.coalesce("_year", F.lit(0)).cast("double") / F.lit(12.0)).alias("avg_monthly_visits"),
        last_n.alias("visits_last_30_days"),
        prev_n.alias("visits_prev_30_days"),
        contract_code(F.col("contract")).alias("contract_type"),
        F.col("age").cast("double").alias("age"),
        F.col("membership_fee").cast("double").alias("membership_fee"),
        ((last_n - prev_n) / (prev_n + F.lit(1.0))).alias("velocity"),
    )


def daily_watchlist(
    spark: SparkSession,
    root: str,
    first: date = date(2026, 6, 1),
    last: date = date(2026, 6, 30),
    window_days: int = 30,
    threshold: float = 70.0,
    months: int = 12,
) -> DataFrame:
    """A ranked watchlist for every day of a date range, scored from raw check-ins."""
    from .scoring import score
    from .watchlist import build_watchlist

    current = latest_memberships(table(spark, root, "memberships"))
    visits = clean_checkins(table(spark, root, "checkins"), current)
    feats = daily_features(current, visits, first, last, window_days)
    complete = feats
    for f in FEATURES:
        complete = complete.where(F.col(f).isNotNull() & ~F.isnan(F.col(f)))
    watch = build_watchlist(score(complete), threshold, months)
    cols = ["day", "client_id", "member_id", "churn_probability", "risk_level", "short_term_var", "long_term_var"]
    order = [F.col("long_term_var").desc(), F.col("member_id")]
    return number_rows(watch.select(*cols), order, ("day", "client_id"), name="rank")

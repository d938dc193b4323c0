"""Watchlist: members at or above the risk threshold, priced and tiered.

``short_term_var`` is the monthly fee at risk, ``r(p / 100 * fee, 2)``; ``long_term_var``
multiplies the rounded monthly value by the horizon in months, without discounting.  Tiers
compare the rounded probability: above 90 CRITICAL, above 80 HIGH, above 70 ELEVATED,
otherwise MONITOR, so a score of exactly 70.00 is listed but in the MONITOR tier.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import MEMBER_KEY, SNAPSHOT
from ..functions.numeric import r
from ..functions.ranking import number_rows
from .scoring import score
from .validation import load_valid_members


def risk_tier(p: Column | str = "churn_probability") -> Column:
    p = F.col(p) if isinstance(p, str) else p
    return (
        F.when(p > 90, F.lit("CRITICAL"))
        .when(p > 80, F.lit("HIGH"))
        .when(p > 70, F.lit("ELEVATED"))
        .otherwise(F.lit("MONITOR"))
    )


def price(scored: DataFrame, months: int = 12) -> DataFrame:
    """Add ``short_term_var`` and ``long_term_var`` from the rounded probability and the fee."""
    short = r(F.col("churn_probability") / F.lit(100.0) * F.col("membership_fee"), 2)
    return scored.withColumn("short_term_var", short).withColumn(
        "long_term_var", r(F.col("short_term_var") * F.lit(float(months)), 2)
    )


def listed(scored: DataFrame, threshold: float = 70.0) -> DataFrame:
    """Scored rows at or above the threshold.  NaN never reaches here: validation rejects it."""
    return scored.where(F.col("churn_probability") >= F.lit(float(threshold)))


def build_watchlist(scored: DataFrame, threshold: float = 70.0, months: int = 12) -> DataFrame:
    """Filter, price and tier scored members."""
    return price(listed(scored, threshold), months).withColumn("risk_level", risk_tier())


def rank_watchlist(watch: DataFrame, partition=SNAPSHOT, name: str = "rank", dtype: str = "int") -> DataFrame:
    """Number rows by long_term_var descending, then member id ascending, within ``partition``."""
    order = [F.col("long_term_var").desc(), *[F.col(c) for c in ("client_id", "source_file", "member_id") if c not in partition]]
    if "member_id" in partition:
        raise ValueError("member_id cannot partition a ranking of members")
    return number_rows(watch, order, partition, name=name, dtype=dtype)


WATCH_COLUMNS = (*MEMBER_KEY, "churn_probability", "risk_level", "membership_fee", "short_term_var", "long_term_var")


def scored_members(spark: SparkSession, root: str) -> DataFrame:
    return score(load_valid_members(spark, root))


def watchlist_filter(spark: SparkSession, root: str, threshold: float = 70.0) -> DataFrame:
    """Scored members whose rounded probability is at least the threshold."""
    return listed(scored_members(spark, root), threshold).select(*MEMBER_KEY, "churn_probability")


def short_term_var(spark: SparkSession, root: str) -> DataFrame:
    """Monthly revenue at risk of every scored member."""
    return price(scored_members(spark, root)).select(*MEMBER_KEY, "churn_probability", "membership_fee", "short_term_var")


def long_term_var(spark: SparkSession, root: str, months: int = 12) -> DataFrame:
    """Revenue at risk over the horizon, from the rounded monthly value."""
    return price(scored_members(spark, root), months).select(*MEMBER_KEY, "short_term_var", "long_term_var")


def risk_level(spark: SparkSession, root: str) -> DataFrame:
    """Risk tier of every scored member, whatever the threshold."""
    return scored_members(spark, root).select(*MEMBER_KEY, "churn_probability", risk_tier().alias("risk_level"))


def watchlist(spark: SparkSession, root: str, threshold: float = 70.0, months: int = 12) -> DataFrame:
    """The priced and tiered watchlist of each snapshot, unranked."""
    return build_watchlist(scored_members(spark, root), threshold, months).select(*WATCH_COLUMNS)


def pinned_watchlist(
    spark: SparkSession, root: str, threshold: float = 70.0, months: int = 12, active_only: bool = False
) -> DataFrame:
    """Watchlist of each snapshot under the pinned model, ranked by revenue at risk.

    Members who already left are scored and listed like any other; ``active_only`` keeps
    only those who have not.
    """
    scored = scored_members(spark, root)
    if active_only:
        scored = scored.where(F.col("churned") == 0)
    watch = build_watchlist(scored, threshold, months).select(*WATCH_COLUMNS)
    return rank_watchlist(watch)


def ranked_watchlist(spark: SparkSession, root: str, threshold: float = 70.0, months: int = 12) -> DataFrame:
    """One ranking of all listed members of every club and snapshot, and one per club."""
    watch = watchlist(spark, root, threshold, months).select(*MEMBER_KEY, "long_term_var")
    ranked = rank_watchlist(watch, partition=(), name="global_rank", dtype="bigint")
    return rank_watchlist(ranked, partition=("client_id",), name="client_rank", dtype="bigint")


# Reference SQL (DuckDB) for the watchlist of the pinned model over member_exports.
# NaN is tested through its text form: on Parquet views DuckDB's isnan() can miss it.
VALID_MEMBERS_SQL = """
WITH d AS (
  SELECT DISTINCT client_id, source_file, member_id, tenure_months, avg_monthly_visits,
         visits_last_30_days, visits_prev_30_days, contract_type, age, membership_fee, velocity, churned
  FROM member_exports
), k AS (
  SELECT *, COUNT(*) OVER (PARTITION BY client_id, source_file, member_id) AS key_rows FROM d
)
SELECT * EXCLUDE (key_rows) FROM k
WHERE member_id IS NOT NULL AND key_rows = 1 AND churned IN (0, 1)
  AND tenure_months IS NOT NULL AND lower(CAST(tenure_months AS VARCHAR)) <> 'nan'
  AND avg_monthly_visits IS NOT NULL AND lower(CAST(avg_monthly_visits AS VARCHAR)) <> 'nan'
  AND visits_last_30_days IS NOT NULL AND lower(CAST(visits_last_30_days AS VARCHAR)) <> 'nan'
  AND visits_prev_30_days IS NOT NULL AND lower(CAST(visits_prev_30_days AS VARCHAR)) <> 'nan'
  AND contract_type IS NOT NULL AND lower(CAST(contract_type AS VARCHAR)) <> 'nan'
  AND age IS NOT NULL AND lower(CAST(age AS VARCHAR)) <> 'nan'
  AND membership_fee IS NOT NULL AND lower(CAST(membership_fee AS VARCHAR)) <> 'nan'
  AND velocity IS NOT NULL AND lower(CAST(velocity AS VARCHAR)) <> 'nan'
"""

PINNED_WATCHLIST_SQL = f"""
WITH v AS ({VALID_MEMBERS_SQL}),
s AS (
  SELECT *, round_even(100.0 / (1.0 + exp(-(-2.0 + 0.009e0 * tenure_months + 0.237e0 * avg_monthly_visits
           + -1.618e0 * visits_last_30_days + 0.729e0 * visits_prev_30_days + 1.637e0 * contract_type
           + 0.006e0 * age + 0.006e0 * membership_fee + 0.583e0 * velocity))) * 100, 0) / 100 AS churn_probability
  FROM v
), w AS (
  SELECT client_id, source_file, member_id, churn_probability,
         CASE WHEN churn_probability > 90 THEN 'CRITICAL' WHEN churn_probability > 80 THEN 'HIGH'
              WHEN churn_probability > 70 THEN 'ELEVATED' ELSE 'MONITOR' END AS risk_level,
         membership_fee,
         round_even(churn_probability / 100.0 * membership_fee * 100, 0) / 100 AS short_term_var
  FROM s WHERE churn_probability >= 70
)
SELECT *, round_even(short_term_var * 12.0 * 100, 0) / 100 AS long_term_var,
       CAST(ROW_NUMBER() OVER (PARTITION BY client_id, source_file
            ORDER BY round_even(short_term_var * 12.0 * 100, 0) / 100 DESC, member_id) AS INTEGER) AS rank
FROM w
"""


def _scored_members_sql() -> str:
    from .scoring import PINNED_MARGIN_SQL

    return f"""
WITH v AS ({VALID_MEMBERS_SQL}),
s AS (
  SELECT *, {PINNED_MARGIN_SQL} AS margin,
         round_even(100.0e0 / (1.0e0 + exp(-{PINNED_MARGIN_SQL})) * 100, 0) / 100 AS churn_probability
  FROM v
), p AS (
  SELECT *, churn_probability >= 70 AS listed,
         round_even(churn_probability / 100.0e0 * membership_fee * 100, 0) / 100 AS short_term_var,
         CASE WHEN churn_probability > 90 THEN 'CRITICAL' WHEN churn_probability > 80 THEN 'HIGH'
              WHEN churn_probability > 70 THEN 'ELEVATED' ELSE 'MONITOR' END AS risk_level
  FROM s
), l AS (
  SELECT *, round_even(short_term_var * 12.0e0 * 100, 0) / 100 AS long_term_var FROM p
)
"""


# Reference SQL (DuckDB) for the per-member watchlist queries of the pinned model.
SCORED_MEMBERS_SQL = _scored_members_sql()

WATCHLIST_FILTER_SQL = SCORED_MEMBERS_SQL + "SELECT client_id, source_file, member_id, churn_probability FROM l WHERE listed"

SHORT_TERM_VAR_SQL = SCORED_MEMBERS_SQL + "SELECT client_id, source_file, member_id, churn_probability, membership_fee, short_term_var FROM l"

LONG_TERM_VAR_SQL = SCORED_MEMBERS_SQL + "SELECT client_id, source_file, member_id, short_term_var, long_term_var FROM l"

RISK_LEVEL_SQL = SCORED_MEMBERS_SQL + "SELECT client_id, source_file, member_id, churn_probability, risk_level FROM l"

WATCHLIST_SQL = SCORED_MEMBERS_SQL + """
SELECT client_id, source_file, member_id, churn_probability, risk_level, membership_fee, short_term_var, long_term_var
FROM l WHERE listed
"""

RANKED_WATCHLIST_SQL = SCORED_MEMBERS_SQL + """
SELECT client_id, source_file, member_id, long_term_var,
       ROW_NUMBER() OVER (ORDER BY long_term_var DESC, client_id, source_file, member_id) AS global_rank,
       ROW_NUMBER() OVER (PARTITION BY client_id ORDER BY long_term_var DESC, source_file, member_id) AS client_rank
FROM l WHERE listed
"""

RISK_SHARES_SQL = SCORED_MEMBERS_SQL + """, d AS (
  SELECT client_id, source_file, risk_level, COUNT(*) AS members FROM l WHERE listed GROUP BY 1, 2, 3
)
SELECT client_id, source_file, risk_level, members,
       round_even(members::DOUBLE / SUM(members) OVER (PARTITION BY client_id, source_file) * 100 * 10, 0) / 10 AS share_pct,
       CAST(ROW_NUMBER() OVER (PARTITION BY client_id, source_file ORDER BY
            CASE risk_level WHEN 'CRITICAL' THEN 1 WHEN 'HIGH' THEN 2 WHEN 'ELEVATED' THEN 3 ELSE 4 END) AS INTEGER) AS position
FROM d
"""

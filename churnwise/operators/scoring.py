"""Scoring with a logistic model held as a coefficient list.

The pinned model below is a rounded logistic fit on unscaled features.  Its
margin starts at the intercept and adds the terms in feature order, in double precision.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import FEATURES, LABEL, MEMBER_KEY
from ..functions.numeric import r
from .validation import load_valid_members

# Pinned logistic model: intercept, then one coefficient per feature in FEATURES order.
PINNED_INTERCEPT = -2.0
PINNED_COEFFICIENTS = (0.009, 0.237, -1.618, 0.729, 1.637, 0.006, 0.006, 0.583)


def linear_margin(
    coefficients: Sequence[float] = PINNED_COEFFICIENTS,
    intercept: float = PINNED_INTERCEPT,
    features: Sequence[str] = FEATURES,
) -> Column:
    """``intercept + c_1 x_1 + ... + c_8 x_8``, added left to right."""
    m = F.lit(float(intercept))
    for c, f in zip(coefficients, features):
        m = m + F.lit(float(c)) * F.col(f)
    return m


def probability_pct(margin: Column) -> Column:
    """``r(100 / (1 + exp(-margin)), 2)``: the churn probability on a 0-100 scale."""
    return r(F.lit(100.0) / (F.lit(1.0) + F.exp(-margin)), 2)


def score(valid: DataFrame, margin: Column | None = None) -> DataFrame:
    """Add ``margin`` and ``churn_probability`` to valid member rows."""
    m = linear_margin() if margin is None else margin
    return valid.withColumn("margin", m).withColumn("churn_probability", probability_pct(F.col("margin")))


def score_members(spark: SparkSession, root: str) -> DataFrame:
    """Churn probability (0-100) of every valid member under the pinned model."""
    return score(load_valid_members(spark, root)).select(*MEMBER_KEY, "margin", "churn_probability", LABEL)


def predict_class(spark: SparkSession, root: str) -> DataFrame:
    """Class 1 when the unrounded probability exceeds one half, that is margin > 0."""
    scored = score(load_valid_members(spark, root))
    return scored.select(*MEMBER_KEY, (F.col("margin") > 0).cast("int").alias("prediction"), LABEL)


# Margin of the pinned model as DuckDB SQL, for the SQL of the KPI queries.
PINNED_MARGIN_SQL = (
    "(-2.0e0 + 0.009e0 * tenure_months + 0.237e0 * avg_monthly_visits + -1.618e0 * visits_last_30_days"
    " + 0.729e0 * visits_prev_30_days + 1.637e0 * contract_type + 0.006e0 * age + 0.006e0 * membership_fee"
    " + 0.583e0 * velocity)"
)

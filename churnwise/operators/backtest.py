"""Would the churn model have found the leavers?  Month by month, it is trained on the past only.

An example is a member on one monthly list whose outcome the club's next list tells.  The model of a
list date learns from the outcomes known on that date and scores the members of that list.  The
training sets of a club grow with time, but each example is stored once: it meets the models that may
learn from it while their sums are taken.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..config import LABEL
from ..session import ensure_checkpoint_dir
from ..sources.tables import table
from .history import LIST, list_dates
from .scoring import probability_pct
from .training import class_weight, feature_array, fit_logistic_models, logistic_margin, with_statistics
from .validation import valid_members

#: The outcomes a list date's model may learn from are those told by a list of that date or earlier.
KNOWN_BY_THEN = "r.next_date <= m.list_date"


def examples(history: DataFrame) -> DataFrame:
    """Members who had not left by a list and stand on the club's next one, with their outcome there.

    Returns ``client_id, list_date, next_date, x, y``.
    """
    rows = valid_members(history, LIST).join(list_dates(history).drop("previous_date"), list(LIST))
    # One member's rows, one for each list, form a window.
    later = Window.partitionBy("client_id", "member_id").orderBy("list_date")
    seen = rows.withColumn("_then", F.lead("list_date").over(later)).withColumn("y", F.lead(LABEL).over(later))
    return seen.where((F.col(LABEL) == 0) & (F.col("_then") == F.col("next_date"))).select(*LIST, "next_date", feature_array().alias("x"), "y")


def ranking_quality(scores: DataFrame) -> DataFrame:
    """Per list: the chance that a leaver outscores a stayer, ties counting half; null without both.

    ``scores`` has ``churn_probability``, to two places, and ``y``.  Members are counted by score first, so
    a window holds at most 10,001 rows, however large the club.
    """
    counts = scores.groupBy(*LIST, "churn_probability").agg(
        F.count_if(F.col("y") == 1).alias("left"), F.count_if(F.col("y") == 0).alias("stayed")
    )
    below = Window.partitionBy(*LIST).orderBy("churn_probability").rowsBetween(Window.unboundedPreceding, -1)
    beaten = F.coalesce(F.sum("stayed").over(below), F.lit(0)) + F.col("stayed") / F.lit(2.0)
    won = counts.withColumn("_won", F.col("left") * beaten)
    return won.groupBy(*LIST).agg(F.try_divide(F.sum("_won"), F.sum("left") * F.sum("stayed")).alias("auc"))


def backtest(history: DataFrame, threshold: float = 70.0, min_class_rows: int = 5, C: float = 1.0) -> DataFrame:
    """Fit, score and judge one model per club and list date; see ``churn_backtest``."""
    ensure_checkpoint_dir(history.sparkSession)
    rows = examples(history).checkpoint(eager=True)
    known = with_statistics(rows, rows.select(*LIST).distinct(), ["client_id"], KNOWN_BY_THEN)
    models = known.where((F.col("n0") >= min_class_rows) & (F.col("n1") >= min_class_rows)).select(
        "*", F.lit(float(C)).alias("C"), F.lit(False).alias("pen"), *class_weight(F.lit(True))
    )
    fitted = fit_logistic_models(rows, models, ["client_id"], KNOWN_BY_THEN)
    scored = rows.join(fitted, list(LIST)).select(*LIST, "n0", "n1", "y", probability_pct(logistic_margin()).alias("churn_probability"))
    listed = F.col("churn_probability") >= F.lit(float(threshold))
    counts = scored.groupBy(*LIST, "n0", "n1").agg(
        F.count(F.lit(1)).alias("members"), F.count_if(F.col("y") == 1).alias("leavers"),
        F.count_if(listed).alias("listed"), F.count_if(listed & (F.col("y") == 1)).alias("caught"),
    )
    return counts.join(ranking_quality(scored), list(LIST)).select(
        *LIST, (F.col("n0") + F.col("n1")).alias("train_rows"), F.col("n1").alias("train_leavers"), "members", "leavers", "listed", "caught", "auc"
    )


def churn_backtest(spark: SparkSession, root: str, threshold: float = 70.0) -> DataFrame:
    """Month by month, train each club's model on the past only and see how well it found who then left.

    One row per club and list date with at least five known examples of each outcome to learn from.
    Classes are weighted equally in training, since few members leave in a month.  Later lists and other
    clubs never change a row.
    """
    return backtest(table(spark, root, "member_history"), threshold)

"""Monthly member lists compared: who came onto the watchlist, stayed, recovered or left.

A snapshot of the member history is ``(client_id, list_date)``.  Lists follow each other in the
order of their dates, whatever the gaps: a club that skipped a month is compared with the list
before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..config import LABEL
from ..functions.numeric import r
from ..sources.tables import table
from .scoring import score
from .validation import valid_members
from .watchlist import price, risk_tier

LIST = ("client_id", "list_date")


def list_dates(history: DataFrame) -> DataFrame:
    """Each stored list with the dates of the club's lists before and after it.

    Only the distinct dates of a club meet in a task, never its members.
    """
    order = Window.partitionBy("client_id").orderBy("list_date")
    return history.select(*LIST).distinct().select(
        *LIST, F.lag("list_date").over(order).alias("previous_date"), F.lead("list_date").over(order).alias("next_date")
    )


def movements(history: DataFrame, threshold: float = 70.0) -> DataFrame:
    """One row per list and member who is on its watchlist or was on that of the list before.

    Each valid row counts for its own list and, if its member was listed, once more for the next
    one, so both sides of a comparison meet in one aggregation by member.
    """
    priced = price(score(valid_members(history, LIST)))
    # Those who have left need no watching.
    on_list = (F.col("churn_probability") >= F.lit(float(threshold))) & (F.col(LABEL) == 0)
    rows = priced.select(
        *LIST, "member_id", LABEL, F.when(on_list, risk_tier()).alias("level"), F.when(on_list, F.col("short_term_var")).alias("var")
    ).join(list_dates(history), list(LIST))
    now = F.when(F.col("previous_date").isNotNull(), F.struct(F.col("list_date").alias("at"), F.lit(True).alias("now"), "level", "var", LABEL))
    before = F.when(
        F.col("next_date").isNotNull() & F.col("level").isNotNull(),
        F.struct(F.col("next_date").alias("at"), F.lit(False).alias("now"), "level", "var", LABEL),
    )
    sides = rows.select("client_id", "member_id", F.inline(F.array_compact(F.array(now, before))))
    meet = sides.groupBy("client_id", F.col("at").alias("list_date"), "member_id").agg(
        F.max(F.when(~F.col("now"), F.col("level"))).alias("previous_level"),
        F.max(F.when(F.col("now"), F.col("level"))).alias("level"),
        F.max(F.when(~F.col("now"), F.col("var"))).alias("_before"),
        F.max(F.when(F.col("now"), F.col("var"))).alias("_now"),
        F.max(F.when(F.col("now"), F.col(LABEL))).alias("_left"),
    )
    movement = (
        F.when(F.col("previous_level").isNull(), "NEW")
        .when(F.col("level").isNotNull(), "STAYED")
        .when(F.col("_left") == 1, "LEFT")
        .when(F.col("_left").isNull(), "GONE")
        .otherwise("RECOVERED")
    )
    change = F.coalesce("_now", F.lit(0.0)) - F.coalesce("_before", F.lit(0.0))
    return meet.where("previous_level IS NOT NULL OR level IS NOT NULL").select(
        *LIST, "member_id", "previous_level", "level", movement.alias("movement"), r(change, 2).alias("var_change")
    )


def watchlist_movement(spark: SparkSession, root: str, threshold: float = 70.0) -> DataFrame:
    """From each monthly member list to the next: who is new on the watchlist, stayed, recovered or left.

    Members are scored with the fixed model.  A member listed before is LEFT once marked as having
    left, GONE when the list no longer has a valid row of theirs, and RECOVERED otherwise.
    """
    return movements(table(spark, root, "member_history"), threshold)

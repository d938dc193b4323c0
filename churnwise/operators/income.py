"""How a club's monthly fee income moves from one member list to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..config import LABEL
from ..functions.numeric import exact_sum
from ..sources.tables import table
from .history import LIST, list_dates
from .kpis import MONEY_SCALE


def fees_by_list(history: DataFrame) -> DataFrame:
    """Per list and member, the fee they pay then: null once they have left.

    Repeated rows count once, with the highest fee.  A missing fee is taken from the member's latest
    earlier list that gives one, else it is 0.
    """
    fee = F.max(F.when(~F.isnan("membership_fee"), F.col("membership_fee")))
    members = history.groupBy(*LIST, "member_id").agg(fee.alias("fee"), F.coalesce(F.max(F.col(LABEL) == 1), F.lit(False)).alias("left"))
    so_far = Window.partitionBy("client_id", "member_id").orderBy("list_date")
    known = F.coalesce(F.last("fee", ignorenulls=True).over(so_far), F.lit(0.0))
    return members.withColumn("fee", known).select(*LIST, "member_id", F.when(~F.col("left"), F.col("fee")).alias("fee"))


def bridge(history: DataFrame) -> DataFrame:
    """One row per list that has one before it, with the members and fees that made the difference."""
    history = history.where("member_id IS NOT NULL AND list_date IS NOT NULL").select(*LIST, "member_id", "membership_fee", LABEL)
    dates = list_dates(history)
    rows = fees_by_list(history).join(dates, list(LIST))
    none = F.lit(None).cast("double")
    # Each member counts for their own list and for the one that follows it.
    now = F.struct(F.col("list_date").alias("at"), none.alias("before"), F.col("fee").alias("now"))
    then = F.struct(F.col("next_date").alias("at"), F.col("fee").alias("before"), none.alias("now"))
    sides = rows.select("client_id", "member_id", F.inline(F.array(now, then))).where("at IS NOT NULL")
    change = sides.groupBy("client_id", F.col("at").alias("list_date"), "member_id").agg(F.max("before").alias("before"), F.max("now").alias("now"))
    joined, left = F.col("before").isNull() & F.col("now").isNotNull(), F.col("now").isNull() & F.col("before").isNotNull()

    def total(condition, amount):
        return F.coalesce(exact_sum(F.when(condition, amount), MONEY_SCALE), F.lit(0.0))

    # Amounts are subtracted as decimals, so that the bridge adds up.
    before, paid = (F.col(c).cast(f"decimal(20,{MONEY_SCALE})") for c in ("before", "now"))
    sums = change.groupBy(*LIST).agg(
        total(F.lit(True), before).alias("opening_fees"),
        F.count_if(joined).alias("joiners"),
        total(joined, paid).alias("joined_fees"),
        F.count_if(left).alias("leavers"),
        total(left, before).alias("left_fees"),
        total(paid > before, paid - before).alias("raised_fees"),
        total(paid < before, before - paid).alias("lowered_fees"),
        total(F.lit(True), paid).alias("closing_fees"),
    )
    previous = dates.where("previous_date IS NOT NULL").select(*LIST, "previous_date")
    return previous.join(sums, list(LIST)).select(*LIST, "previous_date", *sums.columns[2:])


def revenue_bridge(spark: SparkSession, root: str) -> DataFrame:
    """Why each club's fee income changed between member lists: joiners, leavers, fees raised or lowered.

    ``opening_fees + joined_fees - left_fees + raised_fees - lowered_fees = closing_fees``, which is
    what the next list opens with.
    """
    return bridge(table(spark, root, "member_history"))

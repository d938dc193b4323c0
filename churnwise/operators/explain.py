"""Explanations: per-member attributions, top drivers, their labels and club-wide drivers.

Attributions are in log-odds; a positive impact pushes a member towards leaving.  Each
member row carries its attributions as an array of ``(feature, feature_index, value,
impact)`` structs, so ranking a member's drivers is an array sort inside the row and
needs no shuffle.  Only per-snapshot statistics (feature means, covariances) are
aggregated and joined back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..config import FEATURES, MEMBER_KEY, SNAPSHOT
from ..functions.numeric import exact_mean, r
from ..sources.tables import table
from .scoring import PINNED_COEFFICIENTS
from .validation import load_valid_members

ATTRIBUTION = "attributions"


def feature_means(valid: DataFrame, snapshot=SNAPSHOT) -> DataFrame:
    """Mean of each feature over a snapshot's rows (the attribution background)."""
    return valid.groupBy(*snapshot).agg(*[F.avg(f).alias(f"_mean_{f}") for f in FEATURES])


def attach_linear_attributions(
    valid: DataFrame, coefficients: Sequence[float] = PINNED_COEFFICIENTS, snapshot=SNAPSHOT
) -> DataFrame:
    """Add ``attributions``: ``beta_j * (x_j - mean_j)`` for each feature of a linear model."""
    means = feature_means(valid, snapshot)
    joined = valid.join(means, list(snapshot), "inner")
    items = [
        F.struct(
            F.lit(f).alias("feature"),
            F.lit(i).alias("feature_index"),
            F.col(f).alias("value"),
            (F.lit(float(c)) * (F.col(f) - F.col(f"_mean_{f}"))).alias("impact"),
        )
        for i, (f, c) in enumerate(zip(FEATURES, coefficients))
    ]
    return joined.withColumn(ATTRIBUTION, F.array(*items)).drop(*[f"_mean_{f}" for f in FEATURES])


def long_attributions(df: DataFrame, keys=MEMBER_KEY) -> DataFrame:
    """One row per member and feature."""
    return df.select(*keys, F.inline(F.col(ATTRIBUTION)))


def linear_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Each feature's log-odds contribution for every valid member under the fixed model."""
    attributed = attach_linear_attributions(load_valid_members(spark, root))
    return long_attributions(attributed).select(*MEMBER_KEY, "feature", F.col("feature_index").cast("int"), "value", "impact")


# ---------------------------------------------------------------- top drivers and labels


def attach_top_drivers(df: DataFrame, n: int = 3) -> DataFrame:
    """Add ``drivers``: the ``n`` largest attributions by absolute impact, higher feature index first on ties."""
    keyed = F.transform(
        F.col(ATTRIBUTION),
        lambda a: F.struct(
            F.abs(a["impact"]).alias("abs_impact"),
            a["feature_index"].alias("feature_index"),
            a["feature"].alias("feature"),
            a["impact"].alias("impact"),
            a["value"].alias("value"),
        ),
    )
    top = F.slice(F.sort_array(keyed, asc=False), 1, n)
    return df.withColumn("drivers", top)


MAX_TEXT_ROWS = 1000


class DriverTexts:
    """Driver wording: a label per (feature, raises_risk) and three actions per feature.

    The wording table is fixed configuration (one row per feature and sign), so it is read
    once, checked to be small, and turned into literal maps that Catalyst folds into the
    member plans; no member row is joined to it.
    """

    def __init__(self, rows):
        self.labels: dict[str, str] = {}
        self.actions: dict[str, list[str]] = {}
        for row in rows:
            self.labels.setdefault(f"{row['feature']}|{str(bool(row['raises_risk'])).lower()}", row["label"])
            if row["raises_risk"]:
                self.actions.setdefault(row["feature"], list(row["actions"]))

    @classmethod
    def load(cls, spark: SparkSession, root: str) -> "DriverTexts":
        texts = table(spark, root, "driver_texts").select("feature", "raises_risk", "label", "actions")
        rows = texts.limit(MAX_TEXT_ROWS + 1).collect()
        if len(rows) > MAX_TEXT_ROWS:
            raise ValueError("driver_texts is configuration and must stay small")
        return cls(rows)

    def label(self, feature: Column, raises: Column) -> Column:
        """Label of (feature, sign); features without their own rows use the ``*`` wording."""
        m = F.create_map(*[x for k, v in sorted(self.labels.items()) for x in (F.lit(k), F.lit(v))])
        own = F.try_element_at(m, F.concat_ws("|", feature, raises.cast("string")))
        generic = F.try_element_at(m, F.concat_ws("|", F.lit("*"), raises.cast("string")))
        return F.coalesce(own, F.replace(generic, F.lit("{feature}"), feature))

    def action_list(self, feature: Column) -> Column:
        """The three suggested actions of a risk-raising feature, else those of ``*``."""
        m = F.create_map(
            *[x for k, v in sorted(self.actions.items()) for x in (F.lit(k), F.array(*[F.lit(a) for a in v]))]
        )
        return F.coalesce(F.try_element_at(m, feature), F.try_element_at(m, F.lit("*")))


def driver_text_table(spark: SparkSession, root: str) -> DriverTexts:
    return DriverTexts.load(spark, root)


def long_drivers(df: DataFrame, texts: DataFrame, keys=MEMBER_KEY) -> DataFrame:
    """One row per member and driver rank, with rounded impact, sign and label."""
    stacked = df.select(*keys, F.posexplode(F.col("drivers")).alias("_pos", "_d"))
    flat = stacked.select(
        *keys,
        (F.col("_pos") + 1).cast("int").alias("rank"),
        F.col("_d.feature").alias("feature"),
        F.col("_d.impact").alias("raw_impact"),
        r(F.col("_d.impact"), 4).alias("impact"),
        (F.col("_d.impact") > 0).alias("raises_risk"),
        F.col("_d.value").alias("value"),
    )
    return flat.withColumn("label", texts.label(F.col("feature"), F.col("raises_risk")))


def explained_members(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    """Valid members with linear attributions and top drivers under the fixed model."""
    return attach_top_drivers(attach_linear_attributions(load_valid_members(spark, root)), n)


def top_drivers(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    """The three strongest drivers of each member, signed, impacts to 4 places."""
    df = explained_members(spark, root, n)
    cols = []
    for k in range(n):
        d = F.get(F.col("drivers"), k)
        cols += [d["feature"].alias(f"driver_{k + 1}"), r(d["impact"], 4).alias(f"driver_{k + 1}_impact")]
    return df.select(*MEMBER_KEY, *cols)


def driver_labels(spark: SparkSession, root: str) -> DataFrame:
    """Plain-language label of each member's top drivers, by feature and sign of the attribution."""
    longd = long_drivers(explained_members(spark, root), driver_text_table(spark, root))
    return longd.select(*MEMBER_KEY, "rank", "feature", "raises_risk", "label")


def drivers_long(spark: SparkSession, root: str) -> DataFrame:
    """One row per member and ranked driver: feature, rounded impact, label and the member's value."""
    longd = long_drivers(explained_members(spark, root), driver_text_table(spark, root))
    return longd.select(*MEMBER_KEY, "rank", "feature", "impact", "label", "value")


def risk_raising(longd: DataFrame) -> DataFrame:
    """Drivers whose rounded impact is above zero."""
    return longd.where(F.col("impact") > 0)


def churn_drivers(spark: SparkSession, root: str) -> DataFrame:
    """Only the drivers that push a member towards leaving."""
    longd = long_drivers(explained_members(spark, root), driver_text_table(spark, root))
    return risk_raising(longd).select(*MEMBER_KEY, "rank", "feature", "impact", "label")


# ---------------------------------------------------------------- club-wide drivers


def feature_counts(raising: DataFrame, snapshot=SNAPSHOT) -> DataFrame:
    """Per snapshot and feature: count, mean rounded impact and modal label (smallest on ties)."""
    return raising.groupBy(*snapshot, "feature").agg(
        F.count(F.lit(1)).alias("count"),
        exact_mean("impact", 4).alias("avg_impact"),
        F.mode("label", True).alias("label"),
    )


def rank_features(counts: DataFrame, snapshot=SNAPSHOT, name: str = "position") -> DataFrame:
    """Number features by count descending, then name.  At most eight rows per snapshot."""
    w = Window.partitionBy(*snapshot).orderBy(F.col("count").desc(), F.col("feature"))
    return counts.withColumn(name, F.row_number().over(w).cast("int"))


def macro_from(raising: DataFrame, members_per_snapshot: DataFrame, n: int = 5, snapshot=SNAPSHOT) -> DataFrame:
    counts = feature_counts(raising, snapshot).join(members_per_snapshot, list(snapshot), "inner")
    prevalence = r(F.col("count").cast("double") / F.col("_members").cast("double") * F.lit(100.0), 1)
    ranked = rank_features(counts.withColumn("prevalence_pct", prevalence), snapshot)
    return ranked.where(F.col("position") <= n).select(
        *snapshot, "position", "feature", F.col("count").cast("bigint"), "avg_impact", "label", "prevalence_pct"
    )


def _explained_long(spark: SparkSession, root: str):
    explained = explained_members(spark, root)
    texts = driver_text_table(spark, root)
    return explained, texts, long_drivers(explained, texts)


def macro_drivers(spark: SparkSession, root: str, n: int = 5, scope: str = "all", threshold: float = 70.0) -> DataFrame:
    """The features that most often raise members' risk, per snapshot, with prevalence.

    ``scope="all"`` counts every valid member; ``scope="watchlist"`` only the listed ones.
    """
    explained, _, longd = _explained_long(spark, root)
    if scope == "watchlist":
        from .scoring import score

        listed = score(explained).where(F.col("churn_probability") >= F.lit(float(threshold))).select(*MEMBER_KEY)
        explained = explained.join(listed, list(MEMBER_KEY), "left_semi")
        longd = longd.join(listed, list(MEMBER_KEY), "left_semi")
    elif scope != "all":
        raise ValueError("scope must be 'all' or 'watchlist'")
    members = explained.groupBy(*SNAPSHOT).agg(F.count(F.lit(1)).alias("_members"))
    return macro_from(risk_raising(longd), members, n)


def top_macro_drivers(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """Features ranked by how many members they drive towards leaving, top ``n`` per snapshot."""
    _, _, longd = _explained_long(spark, root)
    counts = risk_raising(longd).groupBy(*SNAPSHOT, "feature").agg(F.count(F.lit(1)).alias("count"))
    ranked = rank_features(counts, name="rank")
    return ranked.where(F.col("rank") <= n).select(*SNAPSHOT, "feature", F.col("count").cast("bigint"), "rank")


def modal_label(spark: SparkSession, root: str) -> DataFrame:
    """The most common label of each risk-raising feature per snapshot, smallest on ties."""
    _, _, longd = _explained_long(spark, root)
    per_label = risk_raising(longd).groupBy(*SNAPSHOT, "feature", "label").agg(F.count(F.lit(1)).alias("label_rows"))
    w = Window.partitionBy(*SNAPSHOT, "feature").orderBy(F.col("label_rows").desc(), F.col("label"))
    best = per_label.withColumn("_n", F.row_number().over(w)).where(F.col("_n") == 1)
    return best.select(*SNAPSHOT, "feature", "label", F.col("label_rows").cast("bigint"))


def plan_actions(macro: DataFrame, texts: DriverTexts) -> DataFrame:
    """Three actions per macro driver from its feature's risk-raising wording, else the ``*`` row."""
    out = macro.select("*", F.posexplode(texts.action_list(F.col("feature"))).alias("_i", "action"))
    return out.select(
        *SNAPSHOT, "feature", "prevalence_pct", "label", (F.col("_i") + 1).cast("int").alias("action_no"), "action"
    )


def action_plan(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """Suggested retention actions for each club-wide churn driver."""
    explained, texts, longd = _explained_long(spark, root)
    members = explained.groupBy(*SNAPSHOT).agg(F.count(F.lit(1)).alias("_members"))
    return plan_actions(macro_from(risk_raising(longd), members, n), texts)


def wide_drivers(df: DataFrame, texts: DriverTexts, n: int = 3) -> DataFrame:
    """Add ``driver_k``, ``driver_k_impact`` (4 places) and ``driver_k_label`` columns from ``drivers``."""
    cols = []
    for k in range(n):
        d = F.get(F.col("drivers"), k)
        cols += [
            d["feature"].alias(f"driver_{k + 1}"),
            r(d["impact"], 4).alias(f"driver_{k + 1}_impact"),
            F.when(d.isNotNull(), texts.label(d["feature"], d["impact"] > 0)).alias(f"driver_{k + 1}_label"),
        ]
    return df.select("*", *cols)


def watchlist_with_drivers(spark: SparkSession, root: str, threshold: float = 70.0, months: int = 12) -> DataFrame:
    """The ranked watchlist with each member's three drivers and labels on the same row."""
    from .scoring import score
    from .watchlist import WATCH_COLUMNS, build_watchlist, rank_watchlist

    explained = score(explained_members(spark, root))
    watch = build_watchlist(explained, threshold, months)
    wide = wide_drivers(watch.select(*WATCH_COLUMNS, "drivers"), driver_text_table(spark, root))
    ranked = rank_watchlist(wide.drop("drivers"))
    return ranked.select(
        *WATCH_COLUMNS, "rank", *[f"driver_{k}{s}" for k in (1, 2, 3) for s in ("", "_impact", "_label")]
    )

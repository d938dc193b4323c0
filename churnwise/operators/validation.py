"""Member snapshot validation.

A snapshot is one member file of a club, ``(client_id, source_file)``.  Exact repeated
rows count once.  A row is valid when it has a member id, eight features that are
neither null nor NaN, a 0/1 label, and no other distinct row of the snapshot shares its
member id.  Invalid rows are quarantined with their reasons rather than dropped silently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..config import FEATURES, LABEL, REQUIRED_COLUMNS, SNAPSHOT
from ..sources.tables import table

MEMBER_COLUMNS = ("client_id", "source_file", "member_id", *FEATURES, LABEL)


#: Why a row is set aside, by the flag that says so, in the order they are listed.
REASONS = {
    "null_member_id": "null_member_id",
    "null_feature": "null_features",
    "nan_feature": "nan_features",
    "bad_label": "bad_labels",
    "duplicate_key": "duplicate_keys",
}


def require_columns(members: DataFrame, snapshot=SNAPSHOT) -> None:
    """Raise an error that names the columns ``members`` lacks."""
    missing = sorted({*snapshot, *REQUIRED_COLUMNS} - set(members.columns))
    if missing:
        raise ValueError(f"member rows lack required columns: {', '.join(missing)}")


def flag_rows(members: DataFrame, snapshot=SNAPSHOT) -> DataFrame:
    """Distinct rows of each snapshot with their copy count and validity flags.

    Rows are shuffled once, on (snapshot, member key): grouping exact copies and counting
    the distinct rows of a member id both run on that partitioning.  Rows without a member
    id take a hash of their content as key, so they spread over tasks instead of meeting
    in one.
    """
    require_columns(members, snapshot)
    cols = [*snapshot, "member_id", *FEATURES, LABEL]
    content = F.xxhash64(*[F.col(c) for c in cols]).cast("string")
    keyed = members.select(*cols).withColumn("_pk", F.coalesce(F.col("member_id"), F.concat(F.lit("\u0000"), content)))
    spread = keyed.repartition(*[F.col(c) for c in snapshot], F.col("_pk"))
    distinct = spread.groupBy(*snapshot, "_pk", *cols[len(snapshot):]).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = Window.partitionBy(*snapshot, "_pk")
    key_rows = F.when(F.col("member_id").isNotNull(), F.count(F.lit(1)).over(per_key)).otherwise(F.lit(1))
    null_feature = F.lit(False)
    nan_feature = F.lit(False)
    for f in FEATURES:
        null_feature = null_feature | F.col(f).isNull()
        nan_feature = nan_feature | (F.col(f).isNotNull() & F.isnan(F.col(f)))
    flagged = (
        distinct.withColumn("_key_rows", key_rows)
        .drop("_pk")
        .withColumn("null_member_id", F.col("member_id").isNull())
        .withColumn("null_feature", null_feature)
        .withColumn("nan_feature", nan_feature)
        .withColumn("bad_label", F.col(LABEL).isNull() | ~F.col(LABEL).isin(0, 1))
        .withColumn("duplicate_key", F.col("_key_rows") > 1)
    )
    return flagged.withColumn(
        "is_valid",
        ~(F.col("null_member_id") | F.col("null_feature") | F.col("nan_feature") | F.col("bad_label") | F.col("duplicate_key")),
    )


def valid_members(members: DataFrame, snapshot=SNAPSHOT) -> DataFrame:
    """One row per distinct valid member row of each snapshot."""
    return flag_rows(members, snapshot).where("is_valid").select(*snapshot, "member_id", *FEATURES, LABEL)


def rejected(flagged: DataFrame, snapshot=SNAPSHOT) -> DataFrame:
    """Distinct invalid rows of ``flag_rows`` with their number of copies and all reasons, comma-separated."""
    found = F.array_compact(F.array(*[F.when(F.col(flag), F.lit(reason)) for flag, reason in REASONS.items()]))
    columns = [*snapshot, "member_id", *FEATURES, LABEL, F.col("_copies").alias("copies")]
    return flagged.where(~F.col("is_valid")).select(*columns, F.array_join(found, ",").alias("reasons"))


def quarantine(members: DataFrame, snapshot=SNAPSHOT) -> DataFrame:
    """Distinct invalid rows with the reasons that rejected each."""
    return rejected(flag_rows(members, snapshot), snapshot)


def validation_summary(members: DataFrame, snapshot=SNAPSHOT, min_class_rows: int = 5) -> DataFrame:
    """One row per snapshot with the counts of each kind of bad row and the verdict."""
    return verdicts(flag_rows(members, snapshot), snapshot, min_class_rows)


def verdicts(flagged: DataFrame, snapshot=SNAPSHOT, min_class_rows: int = 5) -> DataFrame:
    """The summary of rows that ``flag_rows`` has marked.

    ``rows`` and the per-kind counts count stored rows (copies included); ``valid_rows``
    counts distinct valid rows and ``duplicate_keys`` member ids.
    """
    present = [
        F.max(F.col(c).isNotNull().cast("int")).alias(f"_has_{c}") for c in sorted(REQUIRED_COLUMNS)
    ]
    counts = flagged.groupBy(*snapshot).agg(
        F.sum("_copies").alias("rows"),
        F.sum(F.col("_copies") - 1).alias("repeated_rows"),
        *[
            F.sum(F.when(F.col(flag), F.col("_copies")).otherwise(F.lit(0))).alias(name)
            for flag, name in (
                ("null_member_id", "null_member_id"),
                ("null_feature", "null_features"),
                ("nan_feature", "nan_features"),
                ("bad_label", "bad_labels"),
            )
        ],
        F.count_distinct(F.when(F.col("duplicate_key"), F.col("member_id"))).alias("duplicate_keys"),
        F.count_if(F.col("is_valid")).alias("valid_rows"),
        F.count_if(F.col("is_valid") & (F.col(LABEL) == 1)).alias("_valid_pos"),
        F.count_if(F.col("is_valid") & (F.col(LABEL) == 0)).alias("_valid_neg"),
        *present,
    )
    missing = F.array_join(
        F.array_compact(F.array(*[F.when(F.col(f"_has_{c}") == 0, F.lit(c)) for c in sorted(REQUIRED_COLUMNS)])),
        ",",
    )
    return counts.select(
        *snapshot,
        *[F.col(c).cast("bigint") for c in ("rows", "repeated_rows", "null_member_id", "null_features", "nan_features", "bad_labels", "duplicate_keys", "valid_rows")],
        missing.alias("missing_columns"),
        ((missing == "") & (F.col("_valid_pos") >= min_class_rows) & (F.col("_valid_neg") >= min_class_rows)).alias("accepted"),
    )


def load_valid_members(spark: SparkSession, root: str) -> DataFrame:
    return valid_members(table(spark, root, "member_exports"))


def validate_members(spark: SparkSession, root: str, quarantine_path: str | None = None) -> DataFrame:
    """Per snapshot file: counts of each kind of bad row and whether it can be modelled.

    The invalid rows, with their reasons, are written to ``quarantine_path`` (a fresh work
    folder by default), partitioned by club.
    """
    from ..session import work_dir

    members = table(spark, root, "member_exports")
    quarantine(members).write.mode("errorifexists").partitionBy("client_id").parquet(quarantine_path or work_dir(spark, "quarantine"))
    return validation_summary(members)


def quarantine_rows(spark: SparkSession, root: str) -> DataFrame:
    """The member rows that validation sets aside, each with every reason, so the club can correct them."""
    return quarantine(table(spark, root, "member_exports"))


def select_features(spark: SparkSession, root: str) -> DataFrame:
    """The eight model features, in their fixed order, and the label of every valid member row."""
    valid = load_valid_members(spark, root)
    return valid.select(
        "client_id", "source_file", "member_id", F.array(*[F.col(f) for f in FEATURES]).alias("features"), F.col(LABEL).alias("label")
    )

from pyspark.sql import functions as F

from churnwise.config import FEATURES
from churnwise.operators.visits import member_features
from churnwise.plans.audit import raw_retention_audit


def test_members_with_a_missing_feature_are_set_aside(spark, small, tmp_path):
    raw_retention_audit(spark, small, out=str(tmp_path))
    aside = spark.read.parquet(f"{tmp_path}/quarantine")
    missing = member_features(spark, small).where(" OR ".join(f"{f} IS NULL" for f in FEATURES))
    assert aside.where(F.col("reasons").contains("null_features")).count() == missing.count() > 0


def test_memberships_are_not_sent_whole_to_every_task(spark, small):
    assert "Broadcast" not in member_features(spark, small)._jdf.queryExecution().executedPlan().toString()

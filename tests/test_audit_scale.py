from pyspark.sql import functions as F

from churnwise.config import FEATURES, LABEL
from churnwise.operators.explain import DriverTexts
from churnwise.plans import audit


def test_an_audit_explains_each_member_once(spark, small, tmp_path, monkeypatch):
    # A made-up club of 60 members, a third of whom left.
    features = [F.expr(f"double(id * {i + 3} % 17)").alias(f) for i, f in enumerate(FEATURES)]
    ids = [F.lit("club").alias("client_id"), F.lit("members.csv").alias("source_file"), F.concat(F.lit("M"), "id").alias("member_id")]
    members = spark.range(60).select(*ids, *features, F.expr("int(id % 3 = 0)").alias(LABEL))
    explained = spark.sparkContext.accumulator(0)
    explain = audit.explain_chosen

    def counted(*args):
        def count(batches):
            for batch in batches:
                explained.add(batch.num_rows)
                yield batch

        rows = explain(*args)
        return rows.mapInArrow(count, rows.schema)

    monkeypatch.setattr(audit, "explain_chosen", counted)
    summary = audit.run_audit(members, DriverTexts.load(spark, small), out=str(tmp_path))
    assert summary.first()["total_members"] == explained.value == 60

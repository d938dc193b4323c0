"""Uploads sent again, oversized numbers and long files."""

from churnwise.operators.ledger import ledger_append
from churnwise.streaming.uploads import streaming_watchlist


def test_appending_twice_to_a_new_log_adds_nothing(spark, medium, scratch):
    log = f"{scratch}/log"
    first = ledger_append(spark, medium, log).count()
    assert ledger_append(spark, medium, log).count() == 0
    assert spark.read.parquet(log).count() == first


def test_watchlist_keeps_the_type_of_file_ids(spark, small):
    assert dict(streaming_watchlist(spark, small).dtypes)["file_id"] == "bigint"

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from churnwise.operators.ledger import current_ledger
from churnwise.operators.visits import clean_checkins, latest_memberships
from churnwise.sources.tables import table
from churnwise.streaming.ledger import LedgerStream, run_ledger_stream
from churnwise.streaming.uploads import IngestStream, run_ingest_stream, run_watchlist_stream
from churnwise.streaming.visits import run_weekly_visits, weekly


def split_by(df, col, parts, folder):
    """Write ``df`` as several Parquet files in ``col`` order, to feed a stream one file per batch."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(col)))
    for i in range(1, parts + 1):
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(os.path.join(folder, f"part{i:02d}"))
    return folder


def as_set(df, cols):
    return {tuple(r) for r in df.select(*cols).collect()}


def test_weekly_visits_stream_equals_batch_and_survives_restart(spark, small, scratch):
    src = split_by(table(spark, small, "checkins"), "ingested_at", 4, os.path.join(scratch, "in"))
    files = os.path.join(scratch, "files")
    os.makedirs(files)
    for i, d in enumerate(sorted(os.listdir(src))):
        for f in os.listdir(os.path.join(src, d)):
            if f.endswith(".parquet"):
                os.link(os.path.join(src, d, f), os.path.join(files, f"{i:02d}-{f}"))
    current = latest_memberships(table(spark, small, "memberships"))
    base = os.path.join(scratch, "state")
    job = run_weekly_visits(spark, files, current, base, max_files=1)
    first = as_set(job.result(), ["client_id", "member_id", "week", "visits", "known"])
    checkins = table(spark, small, "checkins")
    timely = checkins.where(~((F.unix_micros("ingested_at") - F.unix_micros("ts")) > F.lit(14 * 86_400_000_000)) | F.col("ts").isNull())
    expect = as_set(weekly(clean_checkins(timely, current)), ["client_id", "member_id", "week", "visits", "known"])
    assert first == expect
    again = run_weekly_visits(spark, files, current, base, max_files=1)
    assert as_set(again.result(), ["client_id", "member_id", "week", "visits", "known"]) == first
    assert job.late_rows().agg(F.sum("late_rows")).first()[0] > 0


def test_ledger_stream_equals_batch_view(spark, data_dir, scratch):
    odd = data_dir.rstrip("/") + "/odd"
    changes = table(spark, odd, "upload_changes")
    src = split_by(changes, "seq", 3, os.path.join(scratch, "in"))
    files = os.path.join(scratch, "files")
    os.makedirs(files)
    for i, d in enumerate(sorted(os.listdir(src))):
        for f in os.listdir(os.path.join(src, d)):
            if f.endswith(".parquet"):
                os.link(os.path.join(src, d, f), os.path.join(files, f"{i:02d}-{f}"))
    job = run_ledger_stream(spark, files, os.path.join(scratch, "state"), max_files=1)
    cols = ["id", "filename", "client_name", "status", "timestamp"]
    assert as_set(job.result(), cols) == as_set(current_ledger(changes), cols)
    again = run_ledger_stream(spark, files, os.path.join(scratch, "state"), max_files=1)
    assert as_set(again.result(), cols) == as_set(current_ledger(changes), cols)


def test_upload_streams_process_each_file_once(spark, small, scratch):
    path = f"{small}/upload_files.parquet"
    ingest = run_ingest_stream(spark, path, os.path.join(scratch, "ingest"))
    first = ingest.result().collect()
    again = run_ingest_stream(spark, path, os.path.join(scratch, "ingest"))
    assert sorted(again.result().collect()) == sorted(first)
    assert len(first) == table(spark, small, "upload_files").count()
    watch = run_watchlist_stream(spark, path, os.path.join(scratch, "watch"))
    n = watch.result().count()
    assert run_watchlist_stream(spark, path, os.path.join(scratch, "watch")).result().count() == n


def test_a_later_delete_empties_the_ledger(spark, scratch):
    job = LedgerStream(spark, os.path.join(scratch, "ledger"))
    columns = "seq long, op string, id long, filename string, client_name string, status string, timestamp timestamp"
    job.on_batch(spark.createDataFrame([(1, "insert", 7, "a.csv", "club", "PENDING", None)], columns), 0)
    assert [r.id for r in job.result().collect()] == [7]
    job.on_batch(spark.createDataFrame([(2, "delete", 7, None, None, None, None)], columns), 1)
    assert job.result().count() == 0
    job.on_batch(spark.createDataFrame([(3, "insert", 7, "b.csv", "club", "PENDING", None)], columns), 2)
    assert [r.filename for r in job.result().collect()] == ["b.csv"]


def test_files_of_one_name_stay_apart_and_inserts_are_numbered(spark, scratch):
    job = IngestStream(spark, os.path.join(scratch, "ingest"), last_seq=40)
    columns = "file_id long, client_id string, filename string, uploaded_at timestamp, content string"
    text = "member_id,age\nm1,30\nm2,40"  # invented members
    for batch, file_id in enumerate((1, 2, 2)):
        job.on_batch(spark.createDataFrame([(file_id, "club", "a.csv", None, text)], columns), batch)
    assert spark.read.parquet(job.landed).groupBy("file_id").count().orderBy("file_id").collect() == [(1, 2), (2, 2)]
    assert [tuple(r) for r in spark.read.parquet(job.changes).select("seq", "id").orderBy("seq").collect()] == [(41, 1), (42, 2)]

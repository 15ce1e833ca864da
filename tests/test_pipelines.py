"""Merges, streaming restarts and the dashboard refresh."""

import datetime as dt
import os
import uuid
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillroll.operators.quality import clean_transactions
from tillroll.plans import dashboard, ingest, jobs
from tillroll.sources.merge import merge_batch, read_current
from tillroll.sources.schemas import TRANSACTIONS
from tillroll.sources.tables import read_table
from tillroll.streaming import ingest as stream_ingest
from tillroll.streaming import monitor
from tillroll.streaming.runs import run_with_restart


def _tx_rows(ids, channel=" Website "):
    return [
        (i, 1000 + i, 7, 1, dt.datetime(2026, 1 + i % 12, 1, 10), channel, "Cash ", "Completed",
         Decimal("10.00"), Decimal("0.00"))
        for i in ids
    ]


def _bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture()
def database():
    return f"shop_{uuid.uuid4().hex}"


def test_upsert_is_idempotent_and_order_free(spark, database):
    a = spark.createDataFrame(_tx_rows([1, 2, 3]), TRANSACTIONS)
    b = spark.createDataFrame(_tx_rows([3, 4]), TRANSACTIONS)  # 3 is re-sent
    first = _bag(ingest.upsert_transactions(spark, database, "t1", [a, b]))
    again = _bag(ingest.upsert_transactions(spark, database, "t1", [a, b]))
    other = ingest.upsert_transactions(spark, database, "t2", [b, a])
    assert first == again == _bag(other)
    assert [r[0] for r in first] == [1, 2, 3, 4]
    assert {r["channel"] for r in other.collect()} == {"Website"}


def test_a_grown_feed_reaches_an_existing_table(spark, scratch, database):
    target = os.path.join(scratch, "transactions.parquet")
    spark.createDataFrame(_tx_rows([1, 2]), TRANSACTIONS).write.parquet(target)
    assert jobs.upsert_transactions(spark, scratch, database, "t").count() == 2
    assert jobs.upsert_transactions(spark, scratch, database, "t").count() == 2
    spark.createDataFrame(_tx_rows([2, 3]), TRANSACTIONS).write.mode("append").parquet(target)
    assert sorted(r[0] for r in jobs.upsert_transactions(spark, scratch, database, "t").collect()) == [1, 2, 3]


def test_a_merge_that_stopped_half_way_is_repeated(spark, database, monkeypatch):
    old, new = (spark.createDataFrame(_tx_rows(ids), TRANSACTIONS) for ids in ([1, 11, 21], [1, 2, 12, 22]))
    merge_batch(spark, database, "t", old, "transaction_id", width=10)
    real, seen = type(spark).sql, []

    def fails(self, query, *args, **more):
        seen.extend([query] if "SET LOCATION" in query else [])
        if len(seen) == 2:  # one range points at its new rows, two don't
            raise RuntimeError("stopped")
        return real(self, query, *args, **more)

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(type(spark), "sql", fails)
        merge_batch(spark, database, "t", new, "transaction_id", width=10)
    spark.catalog.refreshTable(f"{database}.t")
    assert {1, 11, 21} <= {r[0] for r in read_current(spark, database, "t").collect()}
    merge_batch(spark, database, "t", new, "transaction_id", width=10)
    assert sorted(r[0] for r in read_current(spark, database, "t").collect()) == [1, 2, 11, 12, 21, 22]


def test_a_merge_keeps_the_width_of_ranges(spark, database):
    batch = spark.createDataFrame(_tx_rows([1]), TRANSACTIONS)
    merge_batch(spark, database, "t", batch, "transaction_id", width=10)
    with pytest.raises(ValueError, match="another width"):
        merge_batch(spark, database, "t", batch, "transaction_id", width=20)


def test_stream_ingest_survives_restart(spark, scratch):
    source = os.path.join(scratch, "feed")
    for part, ids in enumerate([[1, 2], [2, 3]]):  # id 2 is re-sent
        spark.createDataFrame(_tx_rows(ids), TRANSACTIONS).coalesce(1).write.parquet(os.path.join(source, f"part{part}"))
    target, ckpt = os.path.join(scratch, "clean"), os.path.join(scratch, "ckpt")
    reader_glob = os.path.join(source, "*")
    stream_ingest.stream_ingest_transactions(spark, reader_glob, target, ckpt, max_files_per_trigger=1)
    spark.createDataFrame(_tx_rows([4]), TRANSACTIONS).coalesce(1).write.parquet(os.path.join(source, "part2"))
    out = stream_ingest.stream_ingest_transactions(spark, reader_glob, target, ckpt, max_files_per_trigger=1)
    batch = clean_transactions(spark.read.schema(TRANSACTIONS).parquet(reader_glob))
    assert _bag(out) == _bag(batch)
    assert out.count() == 5


def test_revenue_monitor_equals_batch_after_restart(spark, scratch, golden):
    source = os.path.join(scratch, "feed")
    golden["tx"].filter("transaction_id <= 6").coalesce(1).write.parquet(os.path.join(source, "a"))
    out, ckpt = os.path.join(scratch, "mon"), os.path.join(scratch, "ckpt")
    glob = os.path.join(source, "*")
    monitor.revenue_monitor(spark, glob, out, ckpt, max_files_per_trigger=1)
    # Late and re-sent rows arrive after the restart.
    golden["tx"].filter("transaction_id > 4").coalesce(1).write.parquet(os.path.join(source, "b"))
    got = monitor.revenue_monitor(spark, glob, out, ckpt, max_files_per_trigger=1)
    both = golden["tx"].unionByName(golden["tx"].filter("transaction_id in (5, 6)"))
    want = monitor.present(monitor.running_totals(both))
    assert _bag(got) == _bag(want)


def test_revenue_monitor_spreads_its_state_over_tasks(spark, scratch, golden):
    source = os.path.join(scratch, "feed")
    golden["tx"].write.parquet(source)
    query = monitor.start_monitor(spark, source, os.path.join(scratch, "mon"), os.path.join(scratch, "ckpt"))
    query.awaitTermination()
    tracker = spark.sparkContext.statusTracker()
    stages = [stage for job in tracker.getJobIdsForGroup(str(query.runId)) for stage in tracker.getJobInfo(job).stageIds]
    tasks = {info.numTasks for info in map(tracker.getStageInfo, stages) if info}
    assert int(spark.conf.get("spark.sql.shuffle.partitions")) in tasks


def test_ingest_transactions_records_audit(spark, scratch, data_root):
    data = os.path.join(data_root, "odd")
    cleaned, audit = ingest.ingest_transactions(spark, data, os.path.join(scratch, "out"))
    raw = read_table(spark, data, "transactions")
    assert audit["total_rows"] == raw.count() == cleaned.count()
    assert audit["invalid_amounts"] == raw.filter("amount < 0 or refund_amount < 0").count()
    assert spark.read.parquet(os.path.join(scratch, "out", "audit")).first()["total_rows"] == audit["total_rows"]
    assert cleaned.filter(F.col("channel") != F.trim("channel")).count() == 0


def test_ingest_customers_one_row_per_id(spark, scratch, data_root):
    data = os.path.join(data_root, "odd")
    dim, repeated = ingest.ingest_customers(spark, data, os.path.join(scratch, "out"))
    raw = read_table(spark, data, "customers")
    assert dim.count() == raw.select("customer_id").distinct().count()
    assert repeated == raw.groupBy("customer_id").count().filter("count > 1").count()


def test_dashboard_refresh_commits_after_all_reports(spark, scratch, data_root):
    root = os.path.join(scratch, "dash")
    summary = dashboard.publish_dashboard_tables(spark, os.path.join(data_root, "odd"), root)
    counts = dict(summary.collect())
    assert set(counts) == set(dashboard.REPORTS)
    current = dashboard.current_refresh(spark, root)
    for name, n in counts.items():
        assert spark.read.parquet(os.path.join(current, name)).count() == n


def test_merge_rewrites_only_touched_key_ranges(spark, database):
    def files():
        return {r[0] for r in read_current(spark, database, "t").select("_metadata.file_path").distinct().collect()}

    merge_batch(spark, database, "t", spark.createDataFrame(_tx_rows([1, 2]), TRANSACTIONS), "transaction_id", width=10)
    before = files()
    merge_batch(spark, database, "t", spark.createDataFrame(_tx_rows([51, 52]), TRANSACTIONS), "transaction_id", width=10)
    assert before < files()


def test_revenue_and_store_reports_read_the_payments_once(spark, scratch, data_root):
    odd = os.path.join(data_root, "odd")
    reports = dashboard.build_reports(spark, odd, scratch, dt.date(2027, 1, 1))
    shared = [name for name, df in reports.items() if any("/sums/" in f for f in df.inputFiles())]
    assert len(shared) == 8
    for name in shared:
        assert not any("/clean/" in f for f in reports[name].inputFiles())
        assert _bag(reports[name]) == _bag(getattr(jobs, name)(spark, odd))


def test_a_run_is_stopped_and_continues_from_its_checkpoint(spark, scratch, golden):
    source = os.path.join(scratch, "feed")
    golden["tx"].repartition(5).write.parquet(source)
    target, ckpt = os.path.join(scratch, "clean"), os.path.join(scratch, "ckpt")
    first, second = run_with_restart(lambda files: stream_ingest.start_ingest(spark, source, target, ckpt, files))
    assert first.id == second.id and first.runId != second.runId
    assert sum(p["numInputRows"] for p in second.recentProgress) < 13
    assert _bag(spark.read.schema(TRANSACTIONS).parquet(target)) == _bag(clean_transactions(golden["tx"]))
    got = monitor.restarted_revenue_monitor(spark, source, os.path.join(scratch, "mon"), os.path.join(scratch, "ckpt2"))
    assert _bag(got) == _bag(monitor.present(monitor.running_totals(golden["tx"])))


def test_a_merge_reads_its_batch_once(spark, database):
    read = spark.sparkContext.accumulator(0)

    def seen(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    for ids in ([1, 2, 3], [4, 5, 5], [3, 6, 14], [0], []):  # 0 stands for no key
        rows = spark.createDataFrame(_tx_rows(ids), TRANSACTIONS)
        batch = rows.withColumn("transaction_id", F.nullif("transaction_id", F.lit(0))).mapInArrow(seen, TRANSACTIONS)
        merge_batch(spark, database, "t", batch, "transaction_id", width=10)
    assert read.value == 10
    assert sorted(r[0] for r in read_current(spark, database, "t").collect()) == [1, 2, 3, 4, 5, 6, 14]


def test_rows_are_copied_where_no_key_can_repeat(spark, database):
    low, high, between = (spark.createDataFrame(_tx_rows(ids), TRANSACTIONS) for ids in ([1, 2, 2], [7, 9], [2, 8]))
    for name, batches in (("up", [low, high, between]), ("down", [high, low, between])):
        for batch in batches:
            merge_batch(spark, database, name, batch, "transaction_id", width=10)
        assert sorted(r[0] for r in read_current(spark, database, name).collect()) == [1, 2, 7, 8, 9]

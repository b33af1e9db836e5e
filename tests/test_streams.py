"""Each stream ends in the same result as its batch job, over several
micro-batches, out-of-order files and a restart from the checkpoint."""

import os

import pytest
from pyspark.sql import functions as F

from souq import jobs
from souq.plans import changes
from souq.sources.snapshot import Snapshot
from souq.streaming import jobs as streams
from tests.compare import rows_of_spark


def _split_feed(spark, snapshot, folder, parts=3):
    """Write the change log as several files whose seq ranges arrive newest first."""
    log = Snapshot(spark, snapshot).change_log
    bucket = F.pmod(F.col("seq"), F.lit(parts))
    paths = []
    for i in reversed(range(parts)):
        path = os.path.join(folder, f"part-{parts - i}")
        log.where(bucket == i).coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _feed_folder(spark, snapshot, scratch, parts=3):
    staging = os.path.join(scratch, "staging")
    feed = os.path.join(scratch, "feed")
    os.makedirs(feed)
    files = []
    for i, path in enumerate(_split_feed(spark, snapshot, staging, parts)):
        for name in os.listdir(path):
            if name.endswith(".parquet"):
                files.append((os.path.join(path, name), os.path.join(feed, f"{i:03d}-{name}")))
    return feed + "/", files


@pytest.fixture(scope="module")
def snap(spark, sf0001):
    return sf0001


def _run_in_two_starts(spark, run, snapshot, scratch, parts=3):
    feed, files = _feed_folder(spark, snapshot, scratch, parts)
    out = os.path.join(scratch, "stream")
    half = len(files) // 2
    for src, dst in files[:half]:
        os.link(src, dst)
    run(spark, snapshot, out=out, source=feed, max_files_per_trigger=1)
    for src, dst in files[half:]:
        os.link(src, dst)
    return run(spark, snapshot, out=out, source=feed, max_files_per_trigger=1)


def test_order_changes_equal_batch(spark, snap, scratch):
    got = _run_in_two_starts(spark, streams.stream_order_changes, snap, scratch)
    s = Snapshot(spark, snap)
    want = changes.order_change_batch(s.shop_orders, s.change_log, s.portal_sessions)["result"]
    assert rows_of_spark(got) == rows_of_spark(want)


def test_ledgers_equal_ledger_refresh(spark, snap, scratch):
    got = _run_in_two_starts(spark, streams.stream_ledgers, snap, scratch)
    assert rows_of_spark(got) == rows_of_spark(jobs.ledger_refresh(spark, snap))


def test_document_sync_routes(spark, snap, scratch):
    got = _run_in_two_starts(spark, streams.stream_document_sync, snap, scratch)
    want = streams.document_routes(Snapshot(spark, snap).change_log)
    assert rows_of_spark(got) == rows_of_spark(want)


def test_document_sync_tables_equal_the_batch_loaders(spark, sf001, scratch):
    from souq.plans import legacy
    from souq.streaming.state import VersionedTable
    feed, files = _feed_folder(spark, sf001, scratch)
    for src, dst in files:
        os.link(src, dst)
    out = os.path.join(scratch, "stream")
    streams.stream_document_sync(spark, sf001, out=out, source=feed, max_files_per_trigger=3)
    s = Snapshot(spark, sf001)
    want = legacy.flatten_customer_documents(s.change_log)
    want |= legacy.load_directory(legacy.directory_rows(s.change_log), s.staff, s.branches, s.settlement_reports)
    for name in ("customers", "orders", "staff", "branches", "settlement_reports"):
        got = VersionedTable(spark, os.path.join(out, name)).read()
        assert rows_of_spark(got) == rows_of_spark(want[name]) and got.count() > 0


def test_stream_courier_ledger_equals_batch(spark, snap, scratch):
    from souq.plans import orders
    from souq.streaming.state import VersionedTable
    feed, files = _feed_folder(spark, snap, scratch)
    for src, dst in files:
        os.link(src, dst)
    out = os.path.join(scratch, "stream")
    streams.stream_ledgers(spark, snap, out=out, source=feed, max_files_per_trigger=1)
    got = VersionedTable(spark, os.path.join(out, "courier_ledger")).read()
    s = Snapshot(spark, snap)
    patched = changes.apply_collections(s.shop_orders, s.change_log)["shop_orders"]
    want = orders.courier_ledger(patched, s.staff, s.settlement_reports)
    assert rows_of_spark(got.select(*want.columns)) == rows_of_spark(want)

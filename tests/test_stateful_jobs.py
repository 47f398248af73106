"""Jobs that write: partitioned ingest, JSON documents, the rollup store and the stream."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from hourglass.operators.rollup import hourly_rollup
from hourglass.plans.documents import dataset_path, run_documents_job
from hourglass.plans.ingest import ingest_page_views, page_view_partitioned_ingest, page_view_partitioned_ingest_sql
from hourglass.plans.upsert import HourlyRollupStore, arrival_hour_batch
from hourglass.sources import read_table
from hourglass.sources.documents import read_documents
from hourglass.sources.schemas import PAGE_VIEWS
from hourglass.streaming.hourly_stream import start_hourly_rollup_stream
from tests.oracle import assert_same, spark_rows

UTC = dt.timezone.utc


def _rows(spark):
    t = dt.datetime(2024, 3, 4, 5, 6, 7, tzinfo=UTC)
    return spark.createDataFrame([
        ("c1", "u1", "r1", "s1", t, "2024", "03", "04", "05"),
        ("c1", "u1", "r1", "s1", t, "2024", "03", "04", "05"),
        (None, "u2", None, None, None, "2024", "03", "04", "07"),
        ("c 2/x", "ü", "", "s2", t - dt.timedelta(hours=30), "2024", "03", "04", "05"),
    ], PAGE_VIEWS)


def test_ingest_keeps_rows_and_padding_and_skips_existing(spark, scratch):
    target = os.path.join(scratch, "pv")
    back = ingest_page_views(spark, _rows(spark), target)
    assert sorted(spark_rows(back), key=str) == sorted(spark_rows(_rows(spark)), key=str)
    assert {r.hour for r in back.collect()} == {"05", "07"}
    again = ingest_page_views(spark, _rows(spark).limit(1), target)
    assert again.count() == 4
    names = set(os.listdir(target))
    assert "year=2024" in names


def test_ingest_query_matches_input(spark, sf0001):
    assert_same(page_view_partitioned_ingest(spark, sf0001), sf0001, page_view_partitioned_ingest_sql)


def test_documents_job_round_trip(spark, sf0001, scratch):
    source_root, out_root = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    pv = read_table(spark, sf0001, "page_views")
    pv.write.parquet(dataset_path(source_root, 100, 1))
    target = run_documents_job(spark, source_root, out_root, 100, 1)
    first_line = spark.read.text(target).first().value
    assert '"ts":"2024-' in first_line and "T" in first_line and ".000" not in first_line
    back = read_documents(spark, target)
    from hourglass.operators.rollup import to_documents
    expected = to_documents(hourly_rollup(pv))
    assert sorted(spark_rows(back), key=str) == sorted(spark_rows(expected), key=str)
    run_documents_job(spark, source_root, out_root, 100, 1)
    assert read_documents(spark, target).count() == expected.count()


def test_store_merges_in_any_order_and_is_idempotent(spark, sf0001, scratch):
    pv = read_table(spark, sf0001, "page_views")
    expected = sorted(spark_rows(hourly_rollup(pv)), key=str)
    first = pv.where(F.col("day") <= "08")
    second = pv.where(F.col("day") > "08")
    store = HourlyRollupStore(spark, os.path.join(scratch, "store"))
    store.merge(second, arrival_hour_batch())
    store.merge(first, arrival_hour_batch())
    store.merge(second, arrival_hour_batch())
    assert sorted(spark_rows(store.read()), key=str) == expected


def test_stream_restart_neither_loses_nor_double_counts(spark, sf0001, scratch):
    pv = read_table(spark, sf0001, "page_views")
    source = os.path.join(scratch, "incoming")
    pv.repartition(4, "day").write.parquet(source)
    store, ckpt = os.path.join(scratch, "store"), os.path.join(scratch, "ckpt")
    q = start_hourly_rollup_stream(spark, source, store, ckpt, max_files_per_trigger=1)
    q.awaitTermination()
    # More files arrive after the stop; the restarted stream picks up only those.
    extra = pv.where(F.col("hour") == "05")
    extra.write.mode("append").parquet(source)
    q = start_hourly_rollup_stream(spark, source, store, ckpt, max_files_per_trigger=2)
    q.awaitTermination()
    both = pv.unionByName(extra)
    got = sorted(spark_rows(HourlyRollupStore(spark, store).read()), key=str)
    assert got == sorted(spark_rows(hourly_rollup(both)), key=str)


def test_two_streams_feed_one_store(spark, sf0001, scratch):
    pv = read_table(spark, sf0001, "page_views")
    store = os.path.join(scratch, "store")
    for name, rows in (("early", pv.where("day <= '08'")), ("late", pv.where("day > '08'"))):
        source = os.path.join(scratch, name)
        rows.write.parquet(source)
        start_hourly_rollup_stream(spark, source, store, os.path.join(scratch, f"{name}-checkpoint")).awaitTermination()
    ids = {r.batch for r in spark.read.parquet(os.path.join(store, "partials")).select("batch").distinct().collect()}
    assert len(ids) == 2
    assert sorted(spark_rows(HourlyRollupStore(spark, store).read()), key=str) == sorted(spark_rows(hourly_rollup(pv)), key=str)


def test_merge_that_failed_between_its_writes_is_repaired_by_running_again(spark, scratch, monkeypatch):
    store = HourlyRollupStore(spark, os.path.join(scratch, "store"))

    def fail(hours):
        raise OSError("no space")

    with monkeypatch.context() as broken:
        broken.setattr(store, "refresh", fail)
        with pytest.raises(OSError):
            store.merge(_rows(spark), "a")
    assert store.read().count() == 0
    store.merge(_rows(spark), "a")
    assert sorted(spark_rows(store.read()), key=str) == sorted(spark_rows(hourly_rollup(_rows(spark))), key=str)

"""Tables that grow by deliveries, evenly filled files, the timed run and the exact median. Rows are made up for the test."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from hourglass.operators.rollup import hourly_rollup
from hourglass.operators.selection import exact_median
from hourglass.plans.share_deliveries import delivered_totals, load_delivery
from hourglass.plans.throughput import timed_documents_run
from hourglass.sinks.files import append_new_rows, write_in_files, write_partitioned_parquet
from hourglass.sources import read_table
from hourglass.sources.release import Counts


def _file(tmp_path, name, text):
    (tmp_path / name).write_text(text)
    return str(tmp_path / name)


def test_each_snapshot_is_stored_once(spark, tmp_path):
    first = _file(tmp_path, "a.csv", (
        'url,ts,service,total\nu,2018-08-15 00:05:00,fb,1\nu,2018-08-15T00:05:00,fb,1\n"u, ""x""\n",15/Aug/2018:00:05:00.25 +0000, fb ,\n'
        'u,unknown,fb,1\nu,,fb,1\nu,2018-08-16 00:00:00,fb,1.5\nu,2018-08-16 00:00:00,fb,""\n'))
    second = _file(tmp_path, "b.csv", "total,service,url,ts\n1,fb,u,15/Aug/2018:00:05:00 +0000\n2,fb,u,2018-08-17 01:00:00.000001\n")
    at = dt.datetime(2018, 8, 15, 0, 5)
    expected = {("u", at, "fb", 1), ('u, "x"\n', at.replace(microsecond=250_000), " fb ", None), ("u", dt.datetime(2018, 8, 16), "fb", None),
                ("u", dt.datetime(2018, 8, 17, 1, 0, 0, 1), "fb", 2)}
    for name, files in {"one": [first, second, first], "other": [second, first, second]}.items():
        store = str(tmp_path / name)
        counts = {file: load_delivery(spark, file, store) for file in files}
        rows = [tuple(r) for r in delivered_totals(spark, store).collect()]
        assert len(rows) == 4 and set(rows) == expected
        assert counts[files[0]].stored == 0 and counts[first].set_aside == 3 and counts[first].records == 7
    assert load_delivery(spark, second, str(tmp_path / "new")) == Counts(stored=2, set_aside=0, records=2)
    aside = spark.read.parquet(str(tmp_path / "one" / "deliveries" / "a.csv")).where("not fits")
    assert {(r.set_aside_record, r.set_aside_reason) for r in aside.collect()} == {
        ("u,unknown,fb,1", "ts"), ("u,,fb,1", "ts"), ("u,2018-08-16 00:00:00,fb,1.5", "total")}


def test_appending_twice_changes_nothing(spark, scratch):
    rows = spark.createDataFrame([(1, dt.datetime(2024, 1, 1)), (1, dt.datetime(2024, 1, 1)), (None, None), (2, dt.datetime(2024, 1, 2))], "n int, at timestamp")
    assert [append_new_rows(rows, f"{scratch}/t", "at") for _ in range(2)] == [3, 0]
    assert append_new_rows(rows.withColumn("n", F.col("n") + 1), f"{scratch}/t", "at") == 2


def test_rows_too_many_to_broadcast_are_counted_too(spark, scratch):
    rows = spark.range(1000).withColumn("at", F.timestamp_seconds(F.col("id") * 600))
    broadcast = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(broadcast)
    spark.conf.set(broadcast, "-1")
    try:
        assert [append_new_rows(rows, f"{scratch}/t", "at") for _ in range(2)] == [1000, 0]
    finally:
        spark.conf.set(broadcast, before)
    assert spark.read.parquet(f"{scratch}/t").count() == 1000


@pytest.mark.parametrize("files", [1, 7, 40])
def test_files_are_filled_evenly(spark, scratch, files):
    write_in_files(spark.range(0, 300, 1, 9).withColumn("n", F.explode(F.sequence(F.lit(1), F.col("id") % 3 + 1))), f"{scratch}/{files}", files)
    written = spark.read.parquet(f"{scratch}/{files}")
    sizes = [r["count"] for r in written.groupBy(F.input_file_name()).count().collect()]
    assert len(sizes) == len(written.inputFiles()) == files and max(sizes) - min(sizes) <= 1 and sum(sizes) == 600


def test_too_few_rows_for_the_files(spark, scratch):
    with pytest.raises(ValueError, match="3 rows"):
        write_in_files(spark.range(3), f"{scratch}/few", 4)


def test_timed_run_counts_what_it_wrote(spark, sf0001, scratch):
    views = read_table(spark, sf0001, "page_views")
    write_in_files(views.union(views), f"{scratch}/views", 5)
    run = timed_documents_run(spark, f"{scratch}/views", f"{scratch}/documents").first()
    assert (run.records, run.input_files) == (2 * views.count(), 5)
    assert (run.documents, run.page_views) == (hourly_rollup(views).count(), 2 * views.where("ts is not null").count())
    assert run.elapsed_seconds > 0 and run.records_per_second == pytest.approx(run.records / run.elapsed_seconds)


def test_median_equals_the_built_in_one(spark):
    draw = random.Random(9)
    cases = [[], [None], [3.0], [1.0, 2.0], [5.0] * 9, [5.0] * 4 + [7.0] * 4, [-1e12, 0.0, 1e-9, 2e-9, 1e12], [1.0, 1.0, 2.0, None],
             [draw.choice([draw.gauss(0, 1e6), 7.0, None]) for _ in range(5001)], [draw.random() for _ in range(3000)]]
    for values in cases:
        df = spark.createDataFrame([(v,) for v in values], "v double")
        assert exact_median(df, "v") == df.agg(F.median("v")).first()[0]


def test_small_folders_are_written_by_many_tasks_and_large_ones_in_parts(spark, tmp_path):
    rows = [(str(i % 40) if i < 400 else None, "x", i) for i in range(1000)]
    write_partitioned_parquet(spark.createDataFrame(rows, "a string, b string, n int"), f"{tmp_path}/t", ["a", "b"], max_records_per_file=300)
    files = [(x.parent.parent.name, x.name.split("-")[1]) for x in (tmp_path / "t").glob("a=*/b=x/*.parquet")]
    small = [task for folder, task in files if "HIVE_DEFAULT" not in folder]
    assert len(small) == 40 and len(set(small)) > 3
    assert len(files) - 40 >= 2
    assert sorted(map(str, spark.read.parquet(f"{tmp_path}/t").select("a", "b", "n").collect())) == sorted(
        map(str, spark.createDataFrame(rows, "a string, b string, n int").collect()))

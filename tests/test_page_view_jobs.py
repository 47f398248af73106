"""Cleaning page views, functions for SQL, files of documents and requests per day. Rows are made up for the test."""

import datetime as dt
import json
import os

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from hourglass.plans import sql_functions
from hourglass.plans.cleaning import Cleaned, clean_page_views, page_view_cleaning, page_view_cleaning_sql, url_host
from hourglass.plans.documents import document_readback_counts, documents_per_customer_sql, write_documents
from hourglass.plans.sql_functions import page_view_sql_functions, page_view_sql_functions_sql, register_functions
from hourglass.plans.weblog import requests_per_local_day
from hourglass.sources.schemas import PAGE_VIEWS
from tests.conftest import data_root
from tests.oracle import assert_same

T = dt.datetime(2024, 3, 4, 5, 6, 7, tzinfo=dt.timezone.utc)


def test_rows_are_kept_repeated_or_set_aside(spark, scratch):
    rows = [("c", "u", "HTTPS://WWW.A.EXAMPLE/x ", "s", T, "2024", "03", "04", "05"), ("c", " u ", "HTTPS://WWW.A.EXAMPLE/x", "s", T, "2024", "03", "04", "06"),
            ("c", "u", None, None, T, "2024", "03", "04", "05"), ("c", "u", "  ", None, T, "2024", "03", "04", "05"),
            ("c", "U", None, None, T, "2024", "03", "04", "05"), ("c", None, None, "s", T, "2024", "03", "04", "05"),
            ("c", "  ", "r", "s", T, "2024", "03", "04", "05"), ("c", "u", "r", "s", None, "2024", "03", "04", "05")]
    assert clean_page_views(spark.createDataFrame(rows, PAGE_VIEWS), scratch) == Cleaned(views=3, repeated=2, set_aside=3)
    aside = spark.read.parquet(f"{scratch}/set-aside")
    assert sorted(r.reason for r in aside.collect()) == ["empty url", "no time", "no url"] and {"  "} <= {r.url for r in aside.collect()}
    views = {(r.url, r.referrer, r.referrer_host, r.session_id) for r in spark.read.parquet(f"{scratch}/views").collect()}
    assert views == {("u", "HTTPS://WWW.A.EXAMPLE/x", "www.a.example", "s"), ("u", None, None, None), ("U", None, None, None)}


def test_hosts(spark):
    hosts = {"http://A.b": "a.b", "http://a?b/c": "a", "x://y#z": "y", "a:///b://c": None, "://": None, "a.b/c": None, "": None, "q\nhttp://É/": "é", None: None}
    df = spark.createDataFrame([(k,) for k in hosts], "url string")
    assert {r.url: r.host for r in df.withColumn("host", url_host("url")).collect()} == hosts


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_queries_match_sql(spark, dataset):
    root = os.path.join(data_root(), dataset)
    assert_same(page_view_cleaning(spark, root), root, page_view_cleaning_sql)
    assert_same(page_view_sql_functions(spark, root), root, page_view_sql_functions_sql)
    assert_same(document_readback_counts(spark, root).drop("files"), root, documents_per_customer_sql)


def test_functions_work_on_any_table(spark):
    register_functions(spark)
    row = spark.sql("""SELECT count_values(x) AS n FROM VALUES ('a'), ('A'), ('a '), ('a'), (null) AS t(x)""").first()
    assert row.n == {"a": 2, "A": 1, "a ": 1}
    assert spark.sql("SELECT count_values(x) AS n FROM VALUES (CAST(null AS STRING)) AS t(x)").first().n == {}
    row = spark.sql("SELECT format_id('c', 'u', TIMESTAMP'2024-01-02 03:04:05.678') AS id, format_id(null, 'u', now()) AS none, "
                    "format_metrics(3, 2) AS m, merge_counts(array(map('a', 1L), map('a', 2L, 'b', 1L))) AS both").first()
    assert (row.id, row.none, row.m, row.both) == ("u|c|2024-01-02T03:04:05", None, {"page_views": 3, "visitors": 2}, {"a": 3, "b": 1})


def test_many_pages_are_counted_in_one_call(spark):
    register_functions(spark)
    rows = [("c", f"u{i}", T, 'r"\\\n' if i % 2 else None, "s") for i in range(500)] + [(None, None, T, "", None)]
    views = spark.createDataFrame(rows, "customer string, url string, ts timestamp, referrer string, session_id string")
    calls = spark.sparkContext.accumulator(0)

    def count(values: pa.Array) -> pa.MapScalar:
        calls.add(1)
        return sql_functions._count_values(values)

    spark.udf.register("count_values", F.arrow_udf(count, "map<string, bigint>"))
    got = {r.url: r.referrers for r in spark.sql(sql_functions.HOURLY_DOCUMENTS, page_views=views).collect()}
    assert got == {f"u{i}": {'r"\\\n': 1} if i % 2 else {} for i in range(500)} | {None: {"": 1}}
    assert calls.value <= 64


def test_files_are_those_written(spark, sf0001, scratch):
    path = write_documents(spark, sf0001, f"{scratch}/documents")
    spark.read.text(path).repartition(5).write.text(f"{scratch}/spread")
    expected = {}
    for name in os.listdir(f"{scratch}/spread"):
        if name.endswith(".txt"):
            with open(f"{scratch}/spread/{name}") as lines:
                for line in lines:
                    expected.setdefault(json.loads(line)["customer"], set()).add(name)
    got = {r.customer: r.files for r in document_readback_counts(spark, sf0001, f"{scratch}/spread").collect()}
    assert got == {customer: len(names) for customer, names in expected.items()}


def test_days_without_requests_and_days_of_23_hours(spark, scratch):
    line = "p || a || - || {} +0000 || GET / || 200 || 1 || - || agent"
    times = ["09/Mar/2024:07:59:59", "10/Mar/2024:09:00:00", "10/Mar/2024:09:00:00", "13/Mar/2024:06:59:59"]
    spark.createDataFrame([(line.format(t),) for t in times] + [("cut off",)], "line string").write.parquet(f"{scratch}/access_log.parquet")
    got = [tuple(r) for r in requests_per_local_day(spark, scratch).orderBy("day").collect()]
    day = [dt.date(2024, 3, n) for n in range(8, 13)]
    assert got == [(day[0], 1, 24, 1 / 24), (day[1], 0, 24, 0), (day[2], 2, 23, 2 / 23), (day[3], 0, 24, 0), (day[4], 1, 24, 1 / 24)]
    spark.createDataFrame([("cut off",)], "line string").where(F.lit(False)).write.parquet(f"{scratch}/none/access_log.parquet")
    assert requests_per_local_day(spark, f"{scratch}/none").count() == 0


def test_documents_in_a_working_folder_are_compressed(spark, sf0001, scratch):
    plain, working = write_documents(spark, sf0001, f"{scratch}/plain"), write_documents(spark, sf0001)
    assert all(name.endswith(".json") for name in spark.read.text(plain).inputFiles())
    assert all(name.endswith(".json.gz") for name in spark.read.text(working).inputFiles())
    assert spark.read.text(plain).exceptAll(spark.read.text(working)).isEmpty()

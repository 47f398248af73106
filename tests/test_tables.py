"""Tables that are replaced in place, opened by name, or invented for load tests."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from hourglass.plans.airports import airport_types_over_threshold, airports_update_home_link, country_airport_types_over_threshold
from hourglass.plans.catalogue import tables_by_name
from hourglass.sinks.files import replace_parquet
from hourglass.sources.generator import MAIN_SITE, invented_page_views


def test_update_takes_the_place_of_the_table(spark, sf0001, scratch):
    path = f"{scratch}/airports.parquet"
    shutil.copy(f"{sf0001}/airports.parquet", path)
    before = {r.ident: r.home_link for r in spark.read.parquet(path).collect()}
    ident = min(before)
    airports_update_home_link(spark, scratch, ident=ident, link="https://new.example", target=path)
    after = {r.ident: r.home_link for r in spark.read.parquet(path).collect()}
    assert after == before | {ident: "https://new.example"}


def test_failed_write_leaves_the_table_whole(spark, scratch):
    path = f"{scratch}/numbers"
    spark.range(5).write.parquet(path)
    with pytest.raises(Exception, match="stop"):
        replace_parquet(spark.read.parquet(path).select(F.raise_error(F.lit("stop")).alias("x")), path)
    assert spark.read.parquet(path).count() == 5


def test_thresholds_that_some_types_pass(spark, sf0001):
    counts = {r.type: r.airports for r in airport_types_over_threshold(spark, sf0001, n=0).collect()}
    limit = sorted(counts.values())[-2]
    assert {r.type for r in airport_types_over_threshold(spark, sf0001, n=limit).collect()} == {k for k, v in counts.items() if v > limit}
    country = spark.read.parquet(f"{sf0001}/airports.parquet").groupBy("iso_country").count().orderBy(F.desc("count")).first()
    rows = country_airport_types_over_threshold(spark, sf0001, country=country.iso_country, n=0).collect()
    assert sum(r.airports for r in rows) == country["count"]
    assert rows == sorted(rows, key=lambda r: (-r.airports, r.type))


def test_tables_can_be_queried_by_name(spark, sf0001):
    rows = {r.table_name: r for r in tables_by_name(spark, sf0001).collect()}
    assert set(rows) == {x.removesuffix(".parquet") for x in os.listdir(sf0001) if x.endswith(".parquet")}
    assert spark.sql("SELECT count(*) FROM airports JOIN countries ON iso_country = code").first()[0] > 0
    assert all(spark.table(name).count() == r.row_count and spark.table(name).columns == r.column_names for name, r in rows.items())


def test_invented_views_have_one_main_site_and_late_rows(spark):
    views = invented_page_views(spark, 5000, tasks=3)
    main, late, direct = views.agg(F.avg((F.col("customer") == MAIN_SITE).cast("int")), F.avg((F.hour("ts") != F.col("hour").cast("int")).cast("int")),
                                   F.avg(F.col("referrer").isNull().cast("int"))).first()
    assert 0.55 < main < 0.65 and 0.005 < late < 0.03 and 0.28 < direct < 0.38
    assert views.exceptAll(invented_page_views(spark, 5000, tasks=5)).count() == 0

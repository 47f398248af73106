"""Relational rewrites with nulls, joins, paging and delimited-file sources on rows built here."""

import datetime as dt
import os

from pyspark.sql import functions as F, types as T

from hourglass.functions.time import daily_range, weekly_sundays
from hourglass.operators import relational as R
from hourglass.sources.delimited import read_delimited, read_delimited_after_preamble


def _airports(spark):
    return spark.createDataFrame([(1, "heliport"), (2, "closed"), (3, None), (4, "balloonport"), (5, "Heliport")],
                                 "id long, type string")


def test_in_and_not_in_partition_the_table(spark):
    df = _airports(spark)
    inside = {r.id for r in R.where_in(df, "type", ["heliport", "balloonport"]).collect()}
    outside = {r.id for r in R.where_not_in_keep_null(df, "type", ["heliport", "balloonport"]).collect()}
    assert inside == {1, 4} and outside == {2, 3, 5}
    assert {r.id for r in R.where_not_equal_keep_null(df, "type", "closed").collect()} == {1, 3, 4, 5}


def test_update_delete_insert(spark):
    df = _airports(spark)
    up = {r.id: r.type for r in R.update_where(df, F.col("type") == "closed", "type", "open").collect()}
    assert up == {1: "heliport", 2: "open", 3: None, 4: "balloonport", 5: "Heliport"}
    assert {r.id for r in R.delete_where(df, F.col("type") == "heliport").collect()} == {2, 3, 4, 5}
    assert R.insert_rows(df, [(6, "seaplane_base")]).count() == 6


def test_delete_positions_and_paging(spark):
    df = spark.createDataFrame([(i, "A") for i in range(10, 0, -1)] + [(100, "B")], "id long, ident string")
    kept = sorted(r.id for r in R.delete_positions(df, ["ident"], "id", [7, 8]).collect())
    assert kept == [1, 2, 3, 4, 5, 6, 9, 10, 100]
    page = R.numbered_top(df, [F.col("id").desc()], 3, offset=2).orderBy("rn").collect()
    assert [(r.rn, r.id) for r in page] == [(3, 9), (4, 8), (5, 7)]
    assert [r.id for r in R.last_n(df, ["id"], 3).collect()] == [9, 10, 100]


def test_delete_positions_equal_numbering_every_row(spark):
    rows = ([(i, "A", f"a{i}") for i in range(40, 0, -3)] + [(i, None, "n") for i in range(9)]
            + [(5, "short", "s"), (6, "short", "s")])
    df = spark.createDataFrame(rows, "id long, ident string, note string")
    got = sorted((r.ident or "", r.id) for r in R.delete_positions(df, ["ident"], "id", [7, 8]).collect())
    expected = []
    for ident in {r[1] for r in rows}:
        ids = sorted(r[0] for r in rows if r[1] == ident)
        expected += [(ident or "", x) for pos, x in enumerate(ids, 1) if pos not in (7, 8)]
    assert got == sorted(expected)
    plan = R.delete_positions(df, ["ident"], "id", [7, 8])._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_full_join_with_source_and_null_safe_join(spark):
    a = spark.createDataFrame([(1, "x"), (2, "y")], "airport_id long, ident string")
    f = spark.createDataFrame([(10, 1), (11, 1), (12, 9)], "freq_id long, airport_ref long")
    got = {(r.airport_id, r.freq_id, r.source) for r in
           R.full_join_with_source(a, f, lambda l, r: l.airport_id == r.airport_ref).collect()}
    assert got == {(1, 10, "both"), (1, 11, "both"), (2, None, "left_only"), (None, 12, "right_only")}
    l = spark.createDataFrame([("a", None, 1), ("b", "x", 2)], "k1 string, k2 string, v int")
    r = spark.createDataFrame([("a", None, 10), ("b", "x", 20), ("b", None, 30)], "k1 string, k2 string, w int")
    joined = sorted((x.k1, x.k2, x.v, x.w) for x in R.join_null_safe(l, r, ["k1", "k2"]).collect())
    assert joined == [("a", None, 1, 10), ("b", "x", 2, 20)]
    assert l.join(r, ["k1", "k2"]).count() == 1
    s = R.join_with_suffixes(l.withColumnRenamed("v", "n"), r.withColumnRenamed("w", "n"), ["k1"])
    assert {"n_x", "n_y"} <= set(s.columns)


def test_date_ranges(spark):
    df = spark.createDataFrame([(dt.datetime(2018, 3, 7, 10, 30),)], "t timestamp")
    days = df.select(F.explode(daily_range("t", 10)).alias("d")).collect()
    assert len(days) == 10 and days[-1].d == dt.datetime(2018, 3, 16, 10, 30)
    end = F.col("t") + F.expr("INTERVAL 30 DAYS")
    sundays = [r.d for r in df.select(F.explode(weekly_sundays("t", end)).alias("d")).collect()]
    assert sundays[0] == dt.datetime(2018, 3, 11, 10, 30) and all(d.weekday() == 6 for d in sundays)
    assert sundays[-1] <= dt.datetime(2018, 4, 6, 10, 30) and len(sundays) == 4


def test_csv_with_tokens_and_tsv_with_preamble(spark, scratch):
    # Small files made up for the test: a CSV with unknown-value tokens and a TSV with notes.
    csv = os.path.join(scratch, "cases.csv")
    with open(csv, "w") as fh:
        fh.write("age_group,death_yn,code\n0 - 9 Years,Missing,NA\n80+ Years,Yes,QA\nUnknown,No,\n")
    schema = T.StructType([T.StructField(n, T.StringType()) for n in ["age_group", "death_yn", "code"]])
    rows = read_delimited(spark, csv, schema, null_tokens=["Missing", "Unknown"]).collect()
    assert [tuple(r) for r in rows] == [("0 - 9 Years", None, "NA"), ("80+ Years", "Yes", "QA"), (None, "No", None)]
    tsv = os.path.join(scratch, "table.tsv")
    with open(tsv, "w", newline="") as fh:
        fh.write('Notes line one\r\n"Source: a note, quoted"\r\n\r\nYear\tMonth\tCount\r\n2021\tJanuary\t"<3"\r\n'
                 "2022\tMay\t17\r\n")
    t = read_delimited_after_preamble(spark, tsv, ["year", "month", "count"], F.col("year").rlike("^[0-9]{4}$"))
    assert [tuple(r) for r in t.collect()] == [("2021", "January", "<3"), ("2022", "May", "17")]

"""Loading comma-separated releases, and documents with nested lists."""

import json

import pytest
from pyspark.sql import functions as F, types as T

from hourglass.plans.airport_release import airport_documents, airport_documents_sql, load_airport_release
from hourglass.sources.release import Counts, load_release
from hourglass.sources.schemas import TABLES
from tests.oracle import assert_same

SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType()),
                       T.StructField("height", T.DoubleType()), T.StructField("code", T.StringType())])


def _write(folder, name, text):
    folder.mkdir(exist_ok=True)
    (folder / f"{name}.csv").write_bytes(text.encode())


def test_values_survive_and_unfit_records_are_set_aside_whole(spark, tmp_path):
    # Made up for the test: header in another order, an unknown column, and records that don't fit.
    _write(tmp_path / "in", "places", (
        'code,more,height,id,name\n'
        'NA,x,1.5,1,"a, ""b"""\n'
        '007,x,,2,""\n'
        '"",x,-3e2,3,"line\nbreak"\n'
        ' lead,x,0,4, é \n'
        ',x,12,5,\\\n'
        'bad,x,tall,6,kept whole\n'
        'bad,x,1,6.5,\n'
        'bad,x,1\n'
        'bad,x,1,7,n,one too many\n'
        'bad,x,1,99999999999999999999,too large\n'))
    counts = load_release(spark, str(tmp_path / "in"), {"places": SCHEMA}, str(tmp_path / "out"))
    assert counts == {"places": Counts(stored=5, set_aside=5, records=10)}
    assert sorted(map(tuple, spark.read.parquet(str(tmp_path / "out" / "places.parquet")).collect())) == [
        (1, 'a, "b"', 1.5, "NA"), (2, "", None, "007"), (3, "line\nbreak", -300.0, ""), (4, " é ", 0.0, " lead"), (5, "\\", 12.0, None)]
    aside = {r.set_aside_record: r.set_aside_reason for r in spark.read.parquet(str(tmp_path / "out" / "set-aside" / "places")).collect()}
    assert sorted(aside.values()) == ["height", "id", "id", "number of fields", "number of fields"]
    assert "bad,x,tall,6,kept whole" in aside and "bad,x,1" in aside and "bad,x,1,7,n,one too many" in aside


def test_a_load_replaces_the_earlier_one(spark, tmp_path):
    for rows in ("1,a,1,b\nx,a,1,b\n", "2,c,1,d\n"):
        _write(tmp_path / "in", "t", "id,name,height,code\n" + rows)
        load_release(spark, str(tmp_path / "in"), {"t": SCHEMA}, str(tmp_path / "out"))
    assert [r.id for r in spark.read.parquet(str(tmp_path / "out" / "t.parquet")).collect()] == [2]
    assert spark.read.parquet(str(tmp_path / "out" / "set-aside" / "t")).count() == 0


def test_a_missing_column_fails(spark, tmp_path):
    _write(tmp_path / "in", "t", "id,name,code\n1,a,b\n")
    with pytest.raises(ValueError, match="height"):
        load_release(spark, str(tmp_path / "in"), {"t": SCHEMA}, str(tmp_path / "out"))


def test_the_loaded_catalogue_can_be_queried(spark, sf0001, scratch):
    for name in ("airports", "airport_freq", "runways", "countries"):
        (spark.read.parquet(f"{sf0001}/{name}.parquet").write.option("header", True).option("escape", '"')
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(f"{scratch}/in/{name}.csv"))
    airports = load_airport_release(spark, f"{scratch}/in", f"{scratch}/out")
    assert airports.schema == TABLES["airports"]
    assert_same(airports, sf0001, "SELECT * FROM airports")
    assert_same(airport_documents(spark, f"{scratch}/out"), sf0001, airport_documents_sql)


def test_documents_hold_every_matching_row_once(spark, sf0001, scratch):
    got = airport_documents(spark, sf0001, f"{scratch}/documents")
    got = airport_documents(spark, sf0001, f"{scratch}/documents")
    ids = spark.read.parquet(f"{sf0001}/airports.parquet").select("id")
    for table, column in (("runways", "runways"), ("airport_freq", "frequencies")):
        matching = spark.read.parquet(f"{sf0001}/{table}.parquet").join(ids, F.col("airport_ref") == ids.id, "left_semi").count()
        assert got.agg(F.sum(F.size(column))).first()[0] == matching > 0
    lines = [json.loads(r.value) for r in spark.read.text(f"{scratch}/documents").collect()]
    assert len(lines) == ids.count() and any(not line["runways"] for line in lines)
    assert all([x["id"] for x in line["runways"]] == sorted(x["id"] for x in line["runways"]) for line in lines)

import datetime as dt

from hourglass.plans.airport_release import update_airport_catalogue
from hourglass.plans.shares import hourly_share_totals
from hourglass.sources.schemas import TABLES


def test_catalogue_equals_the_release_and_changes_are_told(spark, scratch):
    schema = TABLES["airports"]
    row = lambda id, **values: tuple({"id": id, "ident": f"A{id}", "type": "heliport", **values}.get(c) for c in schema.names)
    stored = f"{scratch}/airports"
    spark.createDataFrame([row(1), row(2, name=None), row(3, name="x", home_link=None), row(4)], schema).write.parquet(stored)
    release = spark.createDataFrame([row(1), row(2, name=""), row(3, name="y", ident="B3", home_link="h"), row(5)], schema)
    changes = lambda: sorted(tuple(r) for r in update_airport_catalogue(spark, stored, release).collect())
    assert changes() == [(2, "A2", "changed", ["name"]), (3, "B3", "changed", ["ident", "name", "home_link"]), (4, "A4", "removed", []),
                         (5, "A5", "added", [])]
    assert sorted(spark.read.parquet(stored).collect(), key=lambda r: r.id) == sorted(release.collect(), key=lambda r: r.id)
    assert changes() == []


def test_hours_without_snapshots_keep_the_total(spark, scratch):
    at = lambda hour, minute: dt.datetime(2020, 1, 1, hour, minute)
    rows = [("u", at(10, 10), "fb", 5), ("u", at(12, 0), "tw", 2), ("u", at(12, 0), "tw", 2), ("u", at(13, 0), "fb", 4), ("u", at(14, 0), "fb", None)]
    spark.createDataFrame(rows, TABLES["social_totals"]).write.parquet(f"{scratch}/social_totals.parquet")
    got = sorted((r.hour.hour, r.total, r.gained) for r in hourly_share_totals(spark, scratch).collect())
    assert got == [(10, 5, 5), (11, 5, 0), (12, 7, 2), (13, 6, -1)]

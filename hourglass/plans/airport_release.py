"""Load a published release of the airport catalogue and build documents from it."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, functions as F

from hourglass.operators.relational import changes_between
from hourglass.session import ensure_utc, new_work_dir
from hourglass.sinks.files import replace_parquet, write_json_lines
from hourglass.sources import read_table
from hourglass.sources.release import load_release
from hourglass.sources.schemas import TABLES

RELEASE_TABLES = ["airports", "airport_freq", "runways", "countries"]
log = logging.getLogger(__name__)


def load_airport_release(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Store the release's four files (``airports.csv``, ...) as typed tables; return the airports.

    ``target`` becomes a folder that every query of the catalogue can read; a new one by default. Records that
    don't fit their table are set aside there whole, and counted in the log.
    """
    target = target or new_work_dir(spark, "airport-release")
    for name, found in load_release(spark, source, {name: TABLES[name] for name in RELEASE_TABLES}, target).items():
        log.warning("%s: %d of %d records stored, %d set aside", name, found.stored, found.records, found.set_aside)
    return read_table(spark, target, "airports")


def update_airport_catalogue(spark: SparkSession, stored: str, release: DataFrame, report: str | None = None) -> DataFrame:
    """Make the airports table at ``stored`` equal to ``release``; return what changed, one row per airport.

    Airports are matched by id. The changes are written to ``report`` (a new folder by default) before the
    table is replaced, so a run that fails in between can be repeated. A release without changes leaves the table untouched.
    """
    report = report or new_work_dir(spark, "airport-changes")
    found = changes_between(spark.read.schema(TABLES["airports"]).parquet(stored), release, "id")
    (found.select("id", F.coalesce("new.ident", "stored.ident").alias("ident"), "change", "changed_columns")
     .write.mode("overwrite").parquet(report))
    changes = spark.read.parquet(report)
    counts = {r["change"]: r["count"] for r in changes.groupBy("change").count().collect()}
    if counts:
        log.warning("airports: %s; earlier table kept in %s", counts, replace_parquet(release, stored))
    return changes


def nest(parents: DataFrame, key: str, children: DataFrame, reference: str, columns: list[str], out: str) -> DataFrame:
    """``parents`` with the list of each one's ``children``, ordered by their first column; empty if it has none.

    The children are grouped by their parent before the join, so the join meets at most one row per parent.
    """
    lists = (children.groupBy(F.col(reference).alias("_of"))
             .agg(F.array_sort(F.collect_list(F.struct(*columns))).alias(out)))
    joined = parents.join(lists, parents[key] == lists["_of"], "left").drop("_of")
    return joined.withColumn(out, F.coalesce(out, F.array().cast(lists.schema[out].dataType)))


def airport_documents(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """One document per airport with its runways and radio frequencies, written as JSON lines.

    Matches go by the airport's id, whatever ident a runway or frequency names. A rerun with the same
    ``target`` replaces the documents.
    """
    ensure_utc(spark)
    runways = ["id", "length_ft", "width_ft", "surface", "lighted", "closed"]
    frequencies = ["id", "type", "description", "frequency_mhz"]
    nested = nest(read_table(spark, root, "airports"), "id", read_table(spark, root, "runways"), "airport_ref", runways, "runways")
    nested = nest(nested, "id", read_table(spark, root, "airport_freq"), "airport_ref", frequencies, "frequencies")
    target = target or new_work_dir(spark, "airport-documents")
    write_json_lines(nested, target)
    return spark.read.schema(nested.schema).json(target)


airport_documents_sql = """
WITH r AS (SELECT airport_ref, list({'id': id, 'length_ft': length_ft, 'width_ft': width_ft, 'surface': surface,
                                     'lighted': lighted, 'closed': closed} ORDER BY id) AS runways FROM runways GROUP BY 1),
f AS (SELECT airport_ref, list({'id': id, 'type': type, 'description': description, 'frequency_mhz': frequency_mhz}
                               ORDER BY id) AS frequencies FROM airport_freq GROUP BY 1)
SELECT a.*, coalesce(r.runways, []) AS runways, coalesce(f.frequencies, []) AS frequencies
FROM airports a LEFT JOIN r ON a.id = r.airport_ref LEFT JOIN f ON a.id = f.airport_ref
"""

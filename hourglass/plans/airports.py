"""Airport catalogue queries: lookups, filters with explicit null handling, grouped counts,
HAVING forms, joins with provenance, unions, updates/deletes as rewrites, top-N and paging,
and runway statistics.

Text comparisons are exact (case and blanks matter). Where a query takes an airport ident or a
region and none is given, it is chosen from the data by a stated rule (e.g. the airport with
the most frequency rows), so the query always has something to find.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from hourglass.functions.maps import repeated_sorted
from hourglass.operators import counting, relational as R
from hourglass.operators.reshape import transpose_row
from hourglass.operators.selection import exact_median
from hourglass.session import new_work_dir
from hourglass.sinks.files import replace_parquet
from hourglass.sources import read_table

DEFAULT_EXCLUDED_TYPES = ["heliport", "balloonport"]
DEFAULT_COUNTRIES = ["NA", "QA"]
DEFAULT_THRESHOLD = 1000
DEFAULT_DROP_TYPE = "MISC"
DEFAULT_HOME_LINK = "https://www.example.org/airport"
TOP_N = 10


def _t(spark, root, name):
    return read_table(spark, root, name)


# Parameter rules ---------------------------------------------------------------------------

def busiest_idents(spark: SparkSession, root: str, n: int = 2) -> list[str]:
    """Idents of the ``n`` airports with the most frequency rows (ties by ident): a small,
    bounded lookup that picks a non-trivial airport to query."""
    freq = _t(spark, root, "airport_freq").groupBy("airport_ref").agg(F.count(F.lit(1)).alias("n"))
    ranked = (_t(spark, root, "airports").select("id", "ident").join(freq, F.col("id") == F.col("airport_ref"))
              .orderBy(F.desc("n"), F.asc("ident")).limit(n))
    return [r.ident for r in ranked.collect()]


def busiest_region(spark: SparkSession, root: str, airport_type: str) -> str | None:
    """The iso_region with the most airports of ``airport_type`` (ties by region)."""
    row = (_t(spark, root, "airports").where(F.col("type") == airport_type).groupBy("iso_region")
           .agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), F.asc("iso_region")).first())
    return row.iso_region if row else None


def _ident(spark, root, ident):
    if ident is not None:
        return ident
    found = busiest_idents(spark, root, 1)
    return found[0] if found else ""


# Lookups and filters -----------------------------------------------------------------------

def airport_id_by_ident(spark: SparkSession, root: str, ident: str | None = None) -> DataFrame:
    """Id of the airport(s) with the given ident."""
    return _t(spark, root, "airports").where(F.col("ident") == _ident(spark, root, ident)).select("id")


def airport_types(spark: SparkSession, root: str) -> DataFrame:
    """Distinct airport types (null is a value)."""
    return _t(spark, root, "airports").select("type").distinct()


def seaplane_bases_in_region(spark: SparkSession, root: str, region: str | None = None) -> DataFrame:
    """All columns of the seaplane bases of a region."""
    region = region if region is not None else busiest_region(spark, root, "seaplane_base")
    return _t(spark, root, "airports").where((F.col("iso_region") == region) & (F.col("type") == "seaplane_base"))


def large_airports_in_region(spark: SparkSession, root: str, region: str | None = None) -> DataFrame:
    """Ident, name and town of a region's large airports."""
    region = region if region is not None else busiest_region(spark, root, "large_airport")
    return (_t(spark, root, "airports").where((F.col("iso_region") == region) & (F.col("type") == "large_airport"))
            .select("ident", "name", "municipality"))


def airport_freq_for_ident(spark: SparkSession, root: str, ident: str | None = None) -> DataFrame:
    """Frequencies stored under exactly this ident, ordered by type (nulls last) then id."""
    return (_t(spark, root, "airport_freq").where(F.col("airport_ident") == _ident(spark, root, ident))
            .orderBy(F.asc_nulls_last("type"), F.asc("id")))


def airports_in_types(spark: SparkSession, root: str, types=None) -> DataFrame:
    return R.where_in(_t(spark, root, "airports"), "type", types or DEFAULT_EXCLUDED_TYPES)


def airports_excluding_types(spark: SparkSession, root: str, types=None) -> DataFrame:
    """Airports whose type is not in the list; unknown (null) types kept."""
    return R.where_not_in_keep_null(_t(spark, root, "airports"), "type", types or DEFAULT_EXCLUDED_TYPES)


# Grouped counts ------------------------------------------------------------------------------

def airports_per_type(spark: SparkSession, root: str) -> DataFrame:
    """Airports per type, most common first."""
    counts = counting.count_rows(_t(spark, root, "airports"), ["type"], drop_null_keys=False, out="airports")
    return counts.orderBy(F.desc("airports"), F.asc_nulls_last("type"))


def airports_per_country_type(spark: SparkSession, root: str, countries=None) -> DataFrame:
    """Airports per (country, type) for the chosen countries ('NA' is a code)."""
    df = R.where_in(_t(spark, root, "airports"), "iso_country", countries or DEFAULT_COUNTRIES)
    counts = counting.count_rows(df, ["iso_country", "type"], drop_null_keys=False, out="airports")
    return counts.orderBy(F.asc("iso_country"), F.desc("airports"), F.asc_nulls_last("type"))


def airport_types_over_threshold(spark: SparkSession, root: str, n: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Types with more than ``n`` airports (HAVING count > n)."""
    return counting.groups_over(_t(spark, root, "airports"), ["type"], n, out="airports")


def country_airport_types_over_threshold(spark: SparkSession, root: str, country: str = "NA", n: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Types with more than ``n`` airports in one country, most common first."""
    own = _t(spark, root, "airports").where(F.col("iso_country") == country)
    return counting.groups_over(own, ["type"], n, out="airports").orderBy(F.desc("airports"), F.asc_nulls_last("type"))


def airports_of_big_types(spark: SparkSession, root: str, n: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Airport rows of the types with more than ``n`` airports."""
    return counting.rows_of_groups_over(_t(spark, root, "airports"), ["type"], n)


# Joins ---------------------------------------------------------------------------------------

def frequencies_of_airport(spark: SparkSession, root: str, ident: str | None = None) -> DataFrame:
    """Frequencies reached through the airport's id (the stored ident text may differ)."""
    ids = _t(spark, root, "airports").where(F.col("ident") == _ident(spark, root, ident)).select(F.col("id").alias("_id"))
    freq = _t(spark, root, "airport_freq")
    return (freq.join(ids, freq.airport_ref == ids._id, "left_semi")
            .select("airport_ident", "type", "description", "frequency_mhz"))


def airports_freq_indicator(spark: SparkSession, root: str) -> DataFrame:
    """Full outer match of airports and frequencies by id, with the side each row came from."""
    a = _t(spark, root, "airports").select(F.col("id").alias("airport_id"), "ident")
    f = _t(spark, root, "airport_freq").select(F.col("id").alias("freq_id"), "airport_ref", "frequency_mhz")
    joined = R.full_join_with_source(a, f, lambda l, r: l.airport_id == r.airport_ref)
    return joined.select("airport_id", "ident", "freq_id", "frequency_mhz", "source")


def airports_runway_counts_left(spark: SparkSession, root: str) -> DataFrame:
    """Every airport with its number of runways (0 when none); counted before the join."""
    per_airport = _t(spark, root, "runways").groupBy("airport_ref").agg(F.count(F.lit(1)).alias("runways"))
    a = _t(spark, root, "airports").select("id", "ident")
    return (a.join(per_airport, a.id == per_airport.airport_ref, "left")
            .select("id", "ident", F.coalesce("runways", F.lit(0)).cast("bigint").alias("runways")))


def airport_counts_with_country_names(spark: SparkSession, root: str) -> DataFrame:
    """Airports per country joined to the country list ('NA' stays text)."""
    per_country = counting.count_rows(_t(spark, root, "airports"), ["iso_country"], drop_null_keys=False,
                                      out="airport_count")
    c = _t(spark, root, "countries").select("code", "name", "continent")
    return (per_country.join(c, per_country.iso_country == c.code, "inner")
            .select("code", "name", "continent", "airport_count"))


# Unions, updates, deletes ------------------------------------------------------------------------

def _names_of(spark, root, ident):
    return _t(spark, root, "airports").where(F.col("ident") == ident).select("name", "municipality")


def _two_idents(spark, root, ident_a, ident_b):
    if ident_a is None or ident_b is None:
        found = busiest_idents(spark, root, 2) + ["", ""]
        ident_a = found[0] if ident_a is None else ident_a
        ident_b = found[1] if ident_b is None else ident_b
    return ident_a, ident_b


def airport_names_union_all(spark: SparkSession, root: str, ident_a: str | None = None,
                            ident_b: str | None = None) -> DataFrame:
    """Name and town of two airports stacked, repeats kept."""
    a, b = _two_idents(spark, root, ident_a, ident_b)
    return _names_of(spark, root, a).unionByName(_names_of(spark, root, b))


def airport_names_union(spark: SparkSession, root: str, ident_a: str | None = None,
                        ident_b: str | None = None) -> DataFrame:
    """Distinct (name, town) pairs of two airports (nulls equal)."""
    return airport_names_union_all(spark, root, ident_a, ident_b).distinct()


def airports_update_home_link(spark: SparkSession, root: str, ident: str | None = None,
                              link: str = DEFAULT_HOME_LINK, target: str | None = None) -> DataFrame:
    """The airports table with one airport's home link set, as stored at ``target``.

    ``target`` may be the table's own path: the update then takes its place, and the old files are kept
    beside it. Without a target the updated table goes to a new folder of the session's shared folder.
    """
    airports = _t(spark, root, "airports")
    updated = R.update_where(airports, F.col("ident") == _ident(spark, root, ident), "home_link", link)
    path = target or new_work_dir(spark, "airports-updated")
    replace_parquet(updated, path)
    return spark.read.schema(airports.schema).parquet(path)


def airport_freq_drop_type(spark: SparkSession, root: str, ident: str | None = None,
                           drop_type: str = DEFAULT_DROP_TYPE) -> DataFrame:
    """One airport's frequencies without those of ``drop_type`` (null types kept)."""
    freq = _t(spark, root, "airport_freq").where(F.col("airport_ident") == _ident(spark, root, ident))
    return R.delete_where(freq, F.col("type") == drop_type)


def airport_freq_drop_positions(spark: SparkSession, root: str, ident: str | None = None) -> DataFrame:
    """One airport's frequencies without the 7th and 8th in id order."""
    freq = _t(spark, root, "airport_freq").where(F.col("airport_ident") == _ident(spark, root, ident))
    return R.delete_positions(freq, ["airport_ident"], "id", [7, 8])


# Top-N and paging ------------------------------------------------------------------------------

def _by_country(spark, root):
    return counting.count_rows(_t(spark, root, "airports"), ["iso_country"], drop_null_keys=False,
                               out="airport_count")


def _country_order():
    return [F.desc("airport_count"), F.asc_nulls_last("iso_country")]


def top_countries_by_airports(spark: SparkSession, root: str) -> DataFrame:
    """The ten countries with most airports, numbered 1..10."""
    return (R.numbered_top(_by_country(spark, root), _country_order(), TOP_N)
            .select("rn", "iso_country", "airport_count").orderBy("rn"))


def countries_by_airports_page_two(spark: SparkSession, root: str) -> DataFrame:
    """Countries ranked 11th to 20th by airports."""
    return (R.numbered_top(_by_country(spark, root), _country_order(), TOP_N, offset=TOP_N)
            .select("rn", "iso_country", "airport_count").orderBy("rn"))


def top_countries_details(spark: SparkSession, root: str) -> DataFrame:
    """Country records of the ten countries with most airports."""
    top = top_countries_by_airports(spark, root).select("iso_country")
    countries = _t(spark, root, "countries")
    return countries.join(top, countries.code == top.iso_country, "left_semi")


# Runways -----------------------------------------------------------------------------------------

def runway_length_stats(spark: SparkSession, root: str) -> DataFrame:
    """Max, min, mean and exact median length of open runways (nulls ignored)."""
    open_runways = _t(spark, root, "runways").where(F.col("closed") == 0)
    length = F.col("length_ft")
    return open_runways.agg(F.max(length).alias("max_length"), F.min(length).alias("min_length"),
                            F.avg(length).alias("mean_length"),
                            F.lit(exact_median(open_runways, "length_ft")).cast("double").alias("median_length"))


def runway_length_stats_long(spark: SparkSession, root: str) -> DataFrame:
    """The runway statistics as one (stat, value) row each."""
    stats = runway_length_stats(spark, root).select(
        F.col("max_length").alias("max"), F.col("min_length").alias("min"),
        F.col("mean_length").alias("mean"), F.col("median_length").alias("median"))
    return transpose_row(stats, "stat", "value")


def runway_lengths_per_airport(spark: SparkSession, root: str) -> DataFrame:
    """Per airport ident: runways, mean length, sorted lengths, lighted runways.

    Rows are counted per (airport, length) first, so an airport with very many runway rows is
    spread over tasks by length; its sorted list is expanded from one count per length.
    """
    counted = (_t(spark, root, "runways").groupBy("airport_ident", "length_ft")
               .agg(F.count(F.lit(1)).alias("n"), F.sum("lighted").alias("lit")))
    length = F.col("length_ft")
    entry = F.when(length.isNotNull(), F.struct(length.alias("value"), "n"))
    return (counted.groupBy("airport_ident")
            .agg(F.sum("n").alias("runways"),
                 (F.sum(length * F.col("n")) / F.sum(F.when(length.isNotNull(), F.col("n")))).alias("mean_length"),
                 repeated_sorted(F.collect_list(entry)).alias("lengths"),
                 F.sum("lit").cast("bigint").alias("lighted")))


# Reference SQL (DuckDB). Default parameters are written as the same rules in SQL.

_busiest_sql = """(SELECT a.ident FROM airports a JOIN airport_freq f ON f.airport_ref = a.id
  GROUP BY a.id, a.ident ORDER BY count(*) DESC, a.ident LIMIT 1 OFFSET {k})"""
_ident0 = _busiest_sql.format(k=0)
_ident1 = _busiest_sql.format(k=1)


def _region_sql(airport_type):
    return (f"(SELECT iso_region FROM airports WHERE type = '{airport_type}' GROUP BY iso_region "
            "ORDER BY count(*) DESC, iso_region LIMIT 1)")


airport_id_by_ident_sql = f"SELECT id FROM airports WHERE ident = {_ident0}"
airport_types_sql = "SELECT DISTINCT type FROM airports"
seaplane_bases_in_region_sql = (f"SELECT * FROM airports WHERE iso_region = {_region_sql('seaplane_base')} "
                                "AND type = 'seaplane_base'")
large_airports_in_region_sql = (f"SELECT ident, name, municipality FROM airports "
                                f"WHERE iso_region = {_region_sql('large_airport')} AND type = 'large_airport'")
airport_freq_for_ident_sql = (f"SELECT * FROM airport_freq WHERE airport_ident = {_ident0} "
                              "ORDER BY type ASC NULLS LAST, id")
airports_in_types_sql = "SELECT * FROM airports WHERE type IN ('heliport', 'balloonport')"
airports_excluding_types_sql = ("SELECT * FROM airports WHERE type NOT IN ('heliport', 'balloonport') "
                                "OR type IS NULL")
airports_per_type_sql = ("SELECT type, count(*)::BIGINT AS airports FROM airports GROUP BY type "
                         "ORDER BY airports DESC, type ASC NULLS LAST")
airports_per_country_type_sql = ("SELECT iso_country, type, count(*)::BIGINT AS airports FROM airports "
                                 "WHERE iso_country IN ('NA', 'QA') GROUP BY iso_country, type "
                                 "ORDER BY iso_country, airports DESC, type ASC NULLS LAST")
airport_types_over_threshold_sql = ("SELECT type, count(*)::BIGINT AS airports FROM airports GROUP BY type "
                                    "HAVING count(*) > 1000")
country_airport_types_over_threshold_sql = ("SELECT type, count(*)::BIGINT AS airports FROM airports WHERE iso_country = 'NA' "
                                            "GROUP BY type HAVING count(*) > 1000 ORDER BY airports DESC, type")
airports_of_big_types_sql = ("SELECT * FROM airports WHERE type IN (SELECT type FROM airports GROUP BY type "
                             "HAVING count(*) > 1000) OR (type IS NULL AND (SELECT count(*) FROM airports "
                             "WHERE type IS NULL) > 1000)")
frequencies_of_airport_sql = (f"SELECT airport_ident, type, description, frequency_mhz FROM airport_freq "
                              f"WHERE airport_ref IN (SELECT id FROM airports WHERE ident = {_ident0})")
airports_freq_indicator_sql = """
SELECT a.id AS airport_id, a.ident, f.id AS freq_id, f.frequency_mhz,
       CASE WHEN a.id IS NOT NULL AND f.id IS NOT NULL THEN 'both'
            WHEN a.id IS NOT NULL THEN 'left_only' ELSE 'right_only' END AS source
FROM airports a FULL OUTER JOIN airport_freq f ON a.id = f.airport_ref
"""
airports_runway_counts_left_sql = """
SELECT a.id, a.ident, count(r.id)::BIGINT AS runways
FROM airports a LEFT JOIN runways r ON r.airport_ref = a.id GROUP BY a.id, a.ident
"""
airport_counts_with_country_names_sql = """
SELECT c.code, c.name, c.continent, b.airport_count
FROM (SELECT iso_country, count(*)::BIGINT AS airport_count FROM airports GROUP BY iso_country) b
JOIN countries c ON b.iso_country = c.code
"""
airport_names_union_all_sql = (f"SELECT name, municipality FROM airports WHERE ident = {_ident0} "
                               f"UNION ALL SELECT name, municipality FROM airports WHERE ident = {_ident1}")
airport_names_union_sql = (f"SELECT name, municipality FROM airports WHERE ident = {_ident0} "
                           f"UNION SELECT name, municipality FROM airports WHERE ident = {_ident1}")
airports_update_home_link_sql = f"""
SELECT id, ident, type, name, latitude_deg, longitude_deg, elevation_ft, continent, iso_country, iso_region,
       municipality, scheduled_service,
       CASE WHEN ident = {_ident0} THEN '{DEFAULT_HOME_LINK}' ELSE home_link END AS home_link
FROM airports
"""
airport_freq_drop_type_sql = (f"SELECT * FROM airport_freq WHERE airport_ident = {_ident0} "
                              "AND type IS DISTINCT FROM 'MISC'")
airport_freq_drop_positions_sql = f"""
SELECT id, airport_ref, airport_ident, type, description, frequency_mhz FROM (
  SELECT *, row_number() OVER (ORDER BY id) AS pos FROM airport_freq WHERE airport_ident = {_ident0})
WHERE pos NOT IN (7, 8)
"""
_by_country_sql = ("SELECT iso_country, count(*)::BIGINT AS airport_count FROM airports GROUP BY iso_country")
top_countries_by_airports_sql = f"""
SELECT row_number() OVER (ORDER BY airport_count DESC, iso_country ASC NULLS LAST)::INTEGER AS rn,
       iso_country, airport_count
FROM ({_by_country_sql}) ORDER BY rn LIMIT 10
"""
countries_by_airports_page_two_sql = f"""
SELECT row_number() OVER (ORDER BY airport_count DESC, iso_country ASC NULLS LAST)::INTEGER AS rn,
       iso_country, airport_count
FROM ({_by_country_sql}) ORDER BY rn LIMIT 10 OFFSET 10
"""
top_countries_details_sql = f"""
SELECT * FROM countries WHERE code IN (SELECT iso_country FROM ({top_countries_by_airports_sql}))
"""
runway_length_stats_sql = """
SELECT max(length_ft) AS max_length, min(length_ft) AS min_length, avg(length_ft) AS mean_length,
       median(length_ft)::DOUBLE AS median_length
FROM runways WHERE closed = 0
"""
runway_length_stats_long_sql = f"""
UNPIVOT (SELECT max_length AS "max", min_length AS "min", mean_length AS "mean", median_length AS "median"
         FROM ({runway_length_stats_sql})) ON "max", "min", "mean", "median" INTO NAME stat VALUE value
"""
runway_lengths_per_airport_sql = """
SELECT airport_ident, count(*)::BIGINT AS runways, avg(length_ft) AS mean_length,
       coalesce(list(length_ft ORDER BY length_ft) FILTER (WHERE length_ft IS NOT NULL), []::DOUBLE[]) AS lengths,
       sum(lighted)::BIGINT AS lighted
FROM runways GROUP BY airport_ident
"""

"""Deaths by vaccination status: parsing suppressed count cells, monthly shares, vaccination
uptake, deaths per 100,000 and wide month tables.

Count cells are text: '<3' is a suppressed count of 0 to 2 and is taken as 2; other text that
is not a whole number becomes null and is counted as rejected, never failing the job.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from hourglass.functions.numbers import count_cell, ratio
from hourglass.functions.time import first_of_month
from hourglass.operators.reshape import pivot_sum
from hourglass.session import new_work_dir
from hourglass.sinks.files import write_rejects
from hourglass.sources import read_table

log = logging.getLogger(__name__)

COVID_CAUSE = "Deaths involving COVID-19"
EVER_VACCINATED = "Ever vaccinated"
UNVACCINATED = "Unvaccinated"
DEFAULT_ISO_CODE = "QXK"
PERIOD_START = dt.date(2022, 1, 1)
PERIOD_END = dt.date(2022, 6, 1)

# European Standard Population 2013 weights of the five-year age bands 0-4, 5-9, ..., 85-89, 90+.
ESP2013_WEIGHTS = [5000, 5500, 5500, 5500, 6000, 6000, 6500, 7000, 7000, 7000, 7000, 6500, 6000, 5500, 5000,
                   4000, 2500, 1500, 1000]


# The vaccination statuses of death_totals; each is a column of deaths_by_age_and_status.
DETAILED_STATUSES = [
    "First dose, at least 21 days ago",
    "First dose, less than 21 days ago",
    "Second dose, at least 6 months ago",
    "Second dose, between 21 days and 6 months ago",
    "Second dose, less than 21 days ago",
    "Third dose or booster, at least 21 days ago",
    "Third dose or booster, less than 21 days ago",
    "Unvaccinated",
]


def _status_column(status: str) -> str:
    return status.lower().replace(",", "").replace(" ", "_")


def deaths_by_age_and_status(spark: SparkSession, root: str) -> DataFrame:
    """COVID-19 deaths of the whole period: a row per age group, a column per vaccination status."""
    deaths = read_table(spark, root, "death_totals")
    return deaths.groupBy("age_group").agg(*(
        F.sum(F.when(F.col("vaccination_status") == status, F.col("covid_deaths"))).alias(_status_column(status)) for status in DETAILED_STATUSES))


deaths_by_age_and_status_sql = "SELECT age_group, " + ", ".join(
    f"(sum(covid_deaths) FILTER (WHERE vaccination_status = '{status}'))::BIGINT AS {_status_column(status)}"
    for status in DETAILED_STATUSES) + " FROM death_totals GROUP BY age_group"


def _deaths_parsed(spark: SparkSession, root: str) -> DataFrame:
    df = read_table(spark, root, "death_counts")
    return df.select("cause_of_death", first_of_month("year", "month").alias("month_start"), "age_group",
                     "vaccination_status", count_cell("count_of_deaths").alias("deaths"), "count_of_deaths")


def death_counts_parsed(spark: SparkSession, root: str, rejects_path: str | None = None) -> DataFrame:
    """Death rows with month_start (first of the named month) and deaths as a number.

    Rejected count cells are written aside and their number logged before the rows are returned.
    """
    parsed = _deaths_parsed(spark, root)
    path = rejects_path or new_work_dir(spark, "death-count-rejects")
    rejected = write_rejects(spark, parsed.where(F.col("deaths").isNull()), path)
    log.warning("death counts: %d rejected count cells written to %s", rejected, path)
    return parsed.drop("count_of_deaths")


def _is_ever_vaccinated():
    return F.col("vaccination_status") == EVER_VACCINATED


def _is_other_status():
    return ~F.col("vaccination_status").eqNullSafe(F.lit(EVER_VACCINATED))


def _in_period(c):
    return (F.col(c) >= F.lit(PERIOD_START)) & (F.col(c) < F.lit(PERIOD_END))


def monthly_covid_death_share(spark: SparkSession, root: str) -> DataFrame:
    """Per month of the period: COVID-19 deaths of ever-vaccinated and other people, and shares."""
    covid = _deaths_parsed(spark, root).where(F.col("cause_of_death") == COVID_CAUSE)
    monthly = (covid.where(_in_period("month_start")).groupBy(F.col("month_start").alias("month"))
               .agg(F.sum(F.when(_is_ever_vaccinated(), F.col("deaths"))).alias("vaccinated"),
                    F.sum(F.when(_is_other_status(), F.col("deaths"))).alias("unvaccinated"))
               .where(F.col("vaccinated").isNotNull() & F.col("unvaccinated").isNotNull()))
    total = F.col("vaccinated") + F.col("unvaccinated")
    return monthly.select("month", "vaccinated", "unvaccinated",
                          ratio(100 * F.col("vaccinated"), total).alias("pct_vaccinated"),
                          ratio(100 * F.col("unvaccinated"), total).alias("pct_unvaccinated"))


def monthly_vaccination_share(spark: SparkSession, root: str, iso_code: str = DEFAULT_ISO_CODE) -> DataFrame:
    """Share of the population vaccinated and not, on the first of each month of the period."""
    df = read_table(spark, root, "vaccination_uptake")
    rows = df.where((F.col("iso_code") == iso_code) & _in_period("date") & (F.dayofmonth("date") == 1))
    perc = ratio(F.col("people_vaccinated") * 100, F.col("population"))
    return rows.select("date", "people_vaccinated", "population", perc.alias("perc_vacc"),
                       (F.lit(100.0) - perc).alias("perc_unvac"))


def deaths_per_100k_by_status(spark: SparkSession, root: str, iso_code: str = DEFAULT_ISO_CODE) -> DataFrame:
    """Monthly COVID-19 deaths per 100,000 vaccinated and per 100,000 unvaccinated people."""
    deaths = monthly_covid_death_share(spark, root)
    vacc = monthly_vaccination_share(spark, root, iso_code)
    joined = deaths.join(vacc, deaths.month == vacc.date, "inner")
    return joined.select(
        "date", F.col("vaccinated").alias("deaths_vacc"), F.col("unvaccinated").alias("deaths_unvac"),
        "people_vaccinated", "population",
        ratio(F.col("vaccinated") * 100000, F.col("people_vaccinated")).alias("deaths_per100k_vacc"),
        ratio(F.col("unvaccinated") * 100000, F.col("population") - F.col("people_vaccinated"))
        .alias("deaths_per100k_unvac"))


def death_share_split_wide(spark: SparkSession, root: str) -> DataFrame:
    """Per (cause, month): deaths of ever-vaccinated people and of every other status."""
    parsed = _deaths_parsed(spark, root).withColumn(
        "side", F.when(_is_ever_vaccinated(), F.lit("vaccinated")).otherwise(F.lit("other")))
    wide = pivot_sum(parsed, ["cause_of_death", F.col("month_start").alias("month")], "side",
                     ["vaccinated", "other"], "deaths")
    return wide.select("cause_of_death", "month", F.coalesce("vaccinated", F.lit(0)).alias("vaccinated"),
                       F.coalesce("other", F.lit(0)).alias("other"))


def _coarse_age_group(c):
    """Five-year groups '10-14' ... '90+' mapped onto the monthly table's groups
    '10-39', '40-49', ..., '80-89', '90+' by their lower bound."""
    lower = F.split(F.col(c), "[-+]").getItem(0).try_cast("int")
    decade = (F.floor(lower / 10) * 10).cast("int")
    return (F.when(F.col(c) == "90+", F.lit("90+"))
            .when(lower < 40, F.lit("10-39"))
            .otherwise(F.concat(decade.cast("string"), F.lit("-"), (decade + 9).cast("string"))))


def _standard_weights(spark: SparkSession) -> DataFrame:
    """Standard-population weight per monthly age group: the sum of its five-year bands."""
    bands = [(i * 5, float(w)) for i, w in enumerate(ESP2013_WEIGHTS)]
    df = spark.createDataFrame(bands, "lower int, weight double")
    group = (F.when(F.col("lower") >= 90, F.lit("90+")).when(F.col("lower") < 40, F.lit("10-39"))
             .otherwise(F.concat((F.floor(F.col("lower") / 10) * 10).cast("int").cast("string"), F.lit("-"),
                                 (F.floor(F.col("lower") / 10) * 10 + 9).cast("int").cast("string"))))
    return df.where(F.col("lower") >= 10).groupBy(group.alias("age_group")).agg(F.sum("weight").alias("weight"))


def spread_over_months(person_years: DataFrame, people: DataFrame) -> DataFrame:
    """Whole-period ``person_years`` (age_group, vaccination_status, person_years) dealt to months.

    ``people`` holds (month_start, vaccination_status, people). A status's months share its person-years in
    proportion to the people of that status, so they add up to the whole again.
    """
    of_status = F.sum("people").over(Window.partitionBy("vaccination_status"))
    shares = people.withColumn("share", ratio(F.col("people"), of_status))
    return (person_years.join(shares, "vaccination_status")
            .select("month_start", "age_group", "vaccination_status", (F.col("person_years") * F.col("share")).alias("person_years")))


def _people_by_status(spark: SparkSession, root: str, iso_code: str) -> DataFrame:
    """Mean number of vaccinated and unvaccinated people in each month."""
    uptake = read_table(spark, root, "vaccination_uptake").where(F.col("iso_code") == iso_code)
    monthly = uptake.groupBy(F.trunc("date", "month").alias("month_start")).agg(
        F.avg("people_vaccinated").alias(EVER_VACCINATED), F.avg(F.col("population") - F.col("people_vaccinated")).alias(UNVACCINATED))
    return monthly.unpivot("month_start", [EVER_VACCINATED, UNVACCINATED], "vaccination_status", "people")


def mortality_rate_wide(spark: SparkSession, root: str, iso_code: str = DEFAULT_ISO_CODE) -> DataFrame:
    """Monthly age-standardised COVID-19 mortality rates per 100,000 person-years, ever
    vaccinated against unvaccinated, one column each.

    Deaths per month, age group and status come from the death counts. Person-years per age
    group and status come from the whole-period totals (detailed statuses other than
    'Unvaccinated' count as ever vaccinated), dealt to the months of the counts by the number of
    vaccinated and unvaccinated people in each; a month without reported uptake has no rate.
    Rates are standardised directly with the European Standard Population 2013 weights over
    the age groups present for a month and status.
    """
    parsed = _deaths_parsed(spark, root).where(F.col("cause_of_death") == COVID_CAUSE)
    status = F.when(F.col("vaccination_status") == UNVACCINATED, F.lit(UNVACCINATED)).otherwise(F.lit(EVER_VACCINATED))
    deaths = (parsed.where(F.col("vaccination_status").isin(EVER_VACCINATED, UNVACCINATED))
              .groupBy("month_start", "age_group", "vaccination_status").agg(F.sum("deaths").alias("deaths")))
    people = _people_by_status(spark, root, iso_code).join(parsed.select("month_start"), "month_start", "left_semi")
    person_years = (read_table(spark, root, "death_totals")
                    .groupBy(_coarse_age_group("age_group").alias("age_group"), status.alias("vaccination_status"))
                    .agg(F.sum("person_years").alias("person_years")))
    rates = (deaths.join(spread_over_months(person_years, people), ["month_start", "age_group", "vaccination_status"])
             .join(F.broadcast(_standard_weights(spark)), "age_group")
             .withColumn("rate", ratio(F.col("deaths") * 100000, F.col("person_years"))))
    standardised = (rates.where(F.col("rate").isNotNull())
                    .groupBy("month_start", "vaccination_status")
                    .agg((F.sum(F.col("rate") * F.col("weight")) / F.sum("weight")).alias("rate")))
    wide = pivot_sum(standardised, [F.col("month_start").alias("month")], "vaccination_status",
                     [EVER_VACCINATED, UNVACCINATED], "rate",
                     ["mort_rate_ever_vaccinated", "mort_rate_unvaccinated"])
    return wide.orderBy("month")


# Reference SQL (DuckDB).

_MONTHS = ("January", "February", "March", "April", "May", "June", "July", "August", "September", "October",
           "November", "December")
_month_case = "CASE month " + " ".join(f"WHEN '{m}' THEN {i}" for i, m in enumerate(_MONTHS, 1)) + " END"
_parsed_sql = f"""
SELECT cause_of_death, make_date(year, {_month_case}, 1) AS month_start, age_group, vaccination_status,
       CASE WHEN trim(count_of_deaths) = '<3' THEN 2
            WHEN regexp_matches(trim(count_of_deaths), '^[0-9]+$') THEN TRY_CAST(trim(count_of_deaths) AS BIGINT)
       END::BIGINT AS deaths
FROM death_counts
"""
death_counts_parsed_sql = _parsed_sql

monthly_covid_death_share_sql = f"""
WITH m AS (
  SELECT month_start AS month,
         sum(deaths) FILTER (WHERE vaccination_status = 'Ever vaccinated')::BIGINT AS vaccinated,
         sum(deaths) FILTER (WHERE vaccination_status IS DISTINCT FROM 'Ever vaccinated')::BIGINT AS unvaccinated
  FROM ({_parsed_sql}) WHERE cause_of_death = 'Deaths involving COVID-19'
    AND month_start >= DATE '2022-01-01' AND month_start < DATE '2022-06-01'
  GROUP BY month_start)
SELECT month, vaccinated, unvaccinated,
       100.0 * vaccinated / nullif(vaccinated + unvaccinated, 0) AS pct_vaccinated,
       100.0 * unvaccinated / nullif(vaccinated + unvaccinated, 0) AS pct_unvaccinated
FROM m WHERE vaccinated IS NOT NULL AND unvaccinated IS NOT NULL
"""

monthly_vaccination_share_sql = """
SELECT date, people_vaccinated, population, people_vaccinated * 100 / nullif(population, 0) AS perc_vacc,
       100 - people_vaccinated * 100 / nullif(population, 0) AS perc_unvac
FROM vaccination_uptake
WHERE iso_code = 'QXK' AND date >= DATE '2022-01-01' AND date < DATE '2022-06-01' AND day(date) = 1
"""

deaths_per_100k_by_status_sql = f"""
SELECT v.date, d.vaccinated AS deaths_vacc, d.unvaccinated AS deaths_unvac, v.people_vaccinated, v.population,
       d.vaccinated * 100000 / nullif(v.people_vaccinated, 0) AS deaths_per100k_vacc,
       d.unvaccinated * 100000 / nullif(v.population - v.people_vaccinated, 0) AS deaths_per100k_unvac
FROM ({monthly_covid_death_share_sql}) d JOIN ({monthly_vaccination_share_sql}) v ON d.month = v.date
"""

death_share_split_wide_sql = f"""
SELECT cause_of_death, month_start AS month,
       coalesce(sum(deaths) FILTER (WHERE vaccination_status = 'Ever vaccinated'), 0)::BIGINT AS vaccinated,
       coalesce(sum(deaths) FILTER (WHERE vaccination_status IS DISTINCT FROM 'Ever vaccinated'), 0)::BIGINT AS other
FROM ({_parsed_sql}) GROUP BY cause_of_death, month_start
"""

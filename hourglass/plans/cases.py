"""Case-surveillance tables: missing-value tokens, fatality per age and race-ethnicity,
and the chance of dying from an infection caught on a flight, as probabilities and odds.

Groups keep unknown (null) keys as group values, and joins of nullable keys treat null as
equal to null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from hourglass.functions.numbers import decimal_or_null
from hourglass.functions.text import odds_text
from hourglass.operators.reshape import stack_measures
from hourglass.sources import read_table
from hourglass.sources.schemas import CASE_REPORTS

# Cell values that stand for an unknown value in the case reports.
MISSING_TOKENS = ["Missing", "Unknown"]
# Reported cases times this factor estimates all infections (allowance for unreported ones).
UNREPORTED_FACTOR = 4.6
ANY_SEAT = "Any seat"


def case_reports_clean(spark: SparkSession, root: str) -> DataFrame:
    """Case reports with 'Missing' and 'Unknown' replaced by null in every column."""
    df = read_table(spark, root, "case_reports")
    return df.select(*[F.when(~F.col(c).isin(*MISSING_TOKENS) | F.col(c).isNull(), F.col(c)).alias(c)
                       for c in CASE_REPORTS.fieldNames()])


def case_fatality_by_age_race(spark: SparkSession, root: str) -> DataFrame:
    """Cases, deaths and estimated infection fatality per (age group, race-ethnicity) with deaths."""
    df = case_reports_clean(spark, root)
    return (df.groupBy("age_group", F.col("race_ethnicity_combined").alias("race_ethnicity"))
            .agg(F.count(F.lit(1)).alias("cases"), F.count(F.when(F.col("death_yn") == "Yes", 1)).alias("deaths"))
            .where(F.col("deaths") > 0)
            .withColumn("prob_death", F.col("deaths") / (F.col("cases") * F.lit(UNREPORTED_FACTOR))))


def overall_case_fatality(spark: SparkSession, root: str) -> DataFrame:
    """Total cases, total deaths and deaths as a percentage of cases."""
    df = case_reports_clean(spark, root)
    return (df.agg(F.count(F.lit(1)).alias("total_cases"),
                   F.count(F.when(F.col("death_yn") == "Yes", 1)).alias("total_deaths"))
            .withColumn("death_pct", F.try_divide(100.0 * F.col("total_deaths"), F.col("total_cases"))))


def flight_death_odds_long(spark: SparkSession, root: str) -> DataFrame:
    """Per known (age group, race-ethnicity): death chance from an in-flight infection for a
    full flight (full = true) and with middle seats empty (full = false), with '1 in N' odds.

    The infection chances come from the single 'Any seat' row of the risk table (its seat
    column holds no value twice), attached by a one-row broadcast join.
    """
    risk = (read_table(spark, root, "flight_risk").where(F.col("seat") == ANY_SEAT)
            .select(decimal_or_null("full_flight").alias("p_full"), decimal_or_null("middle_empty").alias("p_middle")))
    groups = case_fatality_by_age_race(spark, root).dropna(subset=["age_group", "race_ethnicity"])
    both = groups.crossJoin(F.broadcast(risk)).select(
        "age_group", "race_ethnicity",
        (F.col("prob_death") * F.col("p_full")).alias("prob_full"),
        (F.col("prob_death") * F.col("p_middle")).alias("prob_middle"))
    long = stack_measures(both, ["age_group", "race_ethnicity"], {True: ["prob_full"], False: ["prob_middle"]},
                          "full", ["prob_death"])
    return (long.where(F.col("prob_death").isNotNull())
            .select("age_group", "race_ethnicity", "prob_death", odds_text("prob_death").alias("odds"), "full"))


# Reference SQL (DuckDB).

_clean_cols = ", ".join(f"CASE WHEN {c} IN ('Missing', 'Unknown') THEN NULL ELSE {c} END AS {c}"
                        for c in CASE_REPORTS.fieldNames())
case_reports_clean_sql = f"SELECT {_clean_cols} FROM case_reports"

case_fatality_by_age_race_sql = f"""
SELECT age_group, race_ethnicity_combined AS race_ethnicity, count(*)::BIGINT AS cases,
       count(*) FILTER (WHERE death_yn = 'Yes')::BIGINT AS deaths,
       count(*) FILTER (WHERE death_yn = 'Yes') / (count(*) * 4.6) AS prob_death
FROM ({case_reports_clean_sql}) GROUP BY ALL HAVING count(*) FILTER (WHERE death_yn = 'Yes') > 0
"""

overall_case_fatality_sql = f"""
SELECT count(*)::BIGINT AS total_cases, count(*) FILTER (WHERE death_yn = 'Yes')::BIGINT AS total_deaths,
       100.0 * count(*) FILTER (WHERE death_yn = 'Yes') / count(*) AS death_pct
FROM ({case_reports_clean_sql})
"""

flight_death_odds_long_sql = f"""
WITH g AS ({case_fatality_by_age_race_sql}),
r AS (SELECT TRY_CAST(CASE WHEN trim(full_flight) = 'N/A' THEN NULL ELSE trim(full_flight) END AS DOUBLE) AS p_full,
             TRY_CAST(CASE WHEN trim(middle_empty) = 'N/A' THEN NULL ELSE trim(middle_empty) END AS DOUBLE) AS p_middle
      FROM flight_risk WHERE seat = 'Any seat'),
l AS (SELECT age_group, race_ethnicity, prob_death * p_full AS p, true AS "full" FROM g, r
      WHERE age_group IS NOT NULL AND race_ethnicity IS NOT NULL
      UNION ALL
      SELECT age_group, race_ethnicity, prob_death * p_middle AS p, false AS "full" FROM g, r
      WHERE age_group IS NOT NULL AND race_ethnicity IS NOT NULL)
SELECT age_group, race_ethnicity, p AS prob_death, '1 in ' || format('{{:,.0f}}', 1 / p) AS odds, "full"
FROM l WHERE p IS NOT NULL
"""

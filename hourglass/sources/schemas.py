"""Declared schemas of the input tables.

Declaring the schema avoids an inference pass over the data and pins the types
(arrival-hour columns stay zero-padded text, timestamps are UTC instants).
"""

from pyspark.sql import types as T

S, L, D, I, TS = T.StringType(), T.LongType(), T.DoubleType(), T.IntegerType(), T.TimestampType()


def _schema(*fields):
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


PAGE_VIEWS = _schema(("customer", S), ("url", S), ("referrer", S), ("session_id", S), ("ts", TS),
                     ("year", S), ("month", S), ("day", S), ("hour", S))
# Order of the folder levels when page views are stored partitioned by arrival hour and customer.
PAGE_VIEW_PARTITIONS = ["year", "month", "day", "hour", "customer"]

SOCIAL_TOTALS = _schema(("url", S), ("ts", TS), ("service", S), ("total", I))
ACCESS_LOG = _schema(("line", S))
AIRPORTS = _schema(("id", L), ("ident", S), ("type", S), ("name", S), ("latitude_deg", D),
                   ("longitude_deg", D), ("elevation_ft", L), ("continent", S), ("iso_country", S),
                   ("iso_region", S), ("municipality", S), ("scheduled_service", S), ("home_link", S))
AIRPORT_FREQ = _schema(("id", L), ("airport_ref", L), ("airport_ident", S), ("type", S),
                       ("description", S), ("frequency_mhz", D))
RUNWAYS = _schema(("id", L), ("airport_ref", L), ("airport_ident", S), ("length_ft", D), ("width_ft", D),
                  ("surface", S), ("lighted", I), ("closed", I))
COUNTRIES = _schema(("id", L), ("code", S), ("name", S), ("continent", S), ("wikipedia_link", S),
                    ("keywords", S))
CASE_REPORTS = _schema(("current_status", S), ("sex", S), ("age_group", S), ("race_ethnicity_combined", S),
                       ("hosp_yn", S), ("icu_yn", S), ("death_yn", S), ("medcond_yn", S))
FLIGHT_RISK = _schema(("seat", S), ("full_flight", S), ("middle_empty", S))
DEATH_COUNTS = _schema(("cause_of_death", S), ("year", I), ("month", S), ("age_group", S),
                       ("vaccination_status", S), ("count_of_deaths", S))
DEATH_TOTALS = _schema(("age_group", S), ("vaccination_status", S), ("person_years", D),
                       ("covid_deaths", I), ("non_covid_deaths", I), ("all_deaths", I))
VACCINATION_UPTAKE = _schema(("iso_code", S), ("date", T.DateType()), ("people_vaccinated", D),
                             ("population", D))

# Rollup rows and the documents built from them.
COUNT_MAP = T.MapType(S, L)
HOURLY_ROLLUP = _schema(("customer", S), ("url", S), ("ts", TS), ("page_views", L), ("visitors", L),
                        ("referrers", COUNT_MAP))
HOURLY_DOCUMENT = _schema(("_id", S), ("customer", S), ("url", S), ("ts", TS), ("metrics", COUNT_MAP),
                          ("referrers", COUNT_MAP))

TABLES = {
    "page_views": PAGE_VIEWS,
    "social_totals": SOCIAL_TOTALS,
    "access_log": ACCESS_LOG,
    "airports": AIRPORTS,
    "airport_freq": AIRPORT_FREQ,
    "runways": RUNWAYS,
    "countries": COUNTRIES,
    "case_reports": CASE_REPORTS,
    "flight_risk": FLIGHT_RISK,
    "death_counts": DEATH_COUNTS,
    "death_totals": DEATH_TOTALS,
    "vaccination_uptake": VACCINATION_UPTAKE,
}

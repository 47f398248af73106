"""Age-standardised mortality rates against a direct pandas computation of the same definition."""

import os

import pandas as pd
import pytest

from hourglass.plans.mortality import ESP2013_WEIGHTS, mortality_rate_wide, spread_over_months
from tests.conftest import data_root

MONTHS = ["January", "February", "March", "April", "May", "June", "July", "August", "September", "October",
          "November", "December"]


def _coarse(age):
    if age == "90+":
        return "90+"
    lower = int(age.split("-")[0])
    return "10-39" if lower < 40 else f"{lower // 10 * 10}-{lower // 10 * 10 + 9}"


def _expected(root):
    dc = pd.read_parquet(os.path.join(root, "death_counts.parquet"))
    dt_ = pd.read_parquet(os.path.join(root, "death_totals.parquet"))
    dc = dc[dc.cause_of_death == "Deaths involving COVID-19"].copy()
    cell = dc.count_of_deaths.str.strip()
    dc["deaths"] = cell.where(cell != "<3", "2").where(cell.str.fullmatch(r"[0-9]+|<3"), None).astype(float)
    dc = dc[dc.vaccination_status.isin(["Ever vaccinated", "Unvaccinated"])]
    dc["month"] = pd.to_datetime(dc.year.astype(str) + "-" + dc.month.map({m: i for i, m in enumerate(MONTHS, 1)})
                                 .astype(int).astype(str) + "-01").dt.date
    counted = set(dc.month)
    deaths = dc.groupby(["month", "age_group", "vaccination_status"]).deaths.sum(min_count=1).reset_index()
    dt_["age_group"] = dt_.age_group.map(_coarse)
    dt_["vaccination_status"] = dt_.vaccination_status.where(dt_.vaccination_status == "Unvaccinated", "Ever vaccinated")
    py = dt_.groupby(["age_group", "vaccination_status"]).person_years.sum().reset_index()
    weights = {}
    for i, w in enumerate(ESP2013_WEIGHTS):
        if i * 5 >= 10:
            g = "90+" if i * 5 >= 90 else _coarse(f"{i * 5}-{i * 5 + 4}")
            weights[g] = weights.get(g, 0) + w
    m = deaths.merge(py, on=["age_group", "vaccination_status"])
    m["w"] = m.age_group.map(weights)
    m = m[m.w.notna()]
    up = pd.read_parquet(os.path.join(root, "vaccination_uptake.parquet"))
    up = up[up.iso_code == "QXK"]
    up["month"] = pd.to_datetime(up.date).dt.to_period("M").dt.start_time.dt.date
    up["Unvaccinated"] = up.population - up.people_vaccinated
    people = up.groupby("month")[["people_vaccinated", "Unvaccinated"]].mean().rename(columns={"people_vaccinated": "Ever vaccinated"})
    people = people[people.index.isin(counted)]
    share = (people / people.sum()).stack().rename("share").rename_axis(["month", "vaccination_status"]).reset_index()
    m = m.merge(share, on=["month", "vaccination_status"])
    m["rate"] = m.deaths * 100000 / (m.person_years * m.share)
    m = m[m.rate.notna()]
    s = m.groupby(["month", "vaccination_status"]).apply(lambda g: (g.rate * g.w).sum() / g.w.sum(),
                                                         include_groups=False)
    return s.unstack()


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_mortality_rate_wide_matches_direct_computation(spark, dataset):
    root = os.path.join(data_root(), dataset)
    want = _expected(root)
    got = mortality_rate_wide(spark, root).toPandas().set_index("month")
    assert list(got.columns) == ["mort_rate_ever_vaccinated", "mort_rate_unvaccinated"]
    assert len(got) == len(want)
    for month, row in want.iterrows():
        for status, col in [("Ever vaccinated", "mort_rate_ever_vaccinated"), ("Unvaccinated", "mort_rate_unvaccinated")]:
            w, g = row.get(status), got.loc[month, col]
            assert (pd.isna(w) and pd.isna(g)) or abs(w - g) <= 1e-9 * max(1.0, abs(w))


def test_person_years_follow_the_people_of_each_month(spark):
    # Made up: 100 people vaccinated in the first month and 300 in the second; 900 and 700 were not.
    whole = spark.createDataFrame([("90+", "Ever vaccinated", 40.0), ("90+", "Unvaccinated", 160.0)],
                                  "age_group string, vaccination_status string, person_years double")
    people = spark.createDataFrame([("2021-01-01", "Ever vaccinated", 100.0), ("2021-02-01", "Ever vaccinated", 300.0),
                                    ("2021-01-01", "Unvaccinated", 900.0), ("2021-02-01", "Unvaccinated", 700.0)],
                                   "month_start string, vaccination_status string, people double")
    got = {(r.month_start[5:7], r.vaccination_status): r.person_years for r in spread_over_months(whole, people).collect()}
    assert got == pytest.approx({("01", "Ever vaccinated"): 10, ("02", "Ever vaccinated"): 30, ("01", "Unvaccinated"): 90, ("02", "Unvaccinated"): 70})

"""Access-log lines, count cells, month names, odds text and local-time buckets."""

import datetime as dt


from hourglass.functions.columns import lower_case_names, one_decimal_text
from hourglass.functions.numbers import count_cell, decimal_or_null
from hourglass.functions.text import odds_text
from hourglass.functions.time import first_of_month, local_wall_clock, ntz_hour_start, ntz_week_start
from hourglass.sources.access_log import invalid_lines, parse_lines, valid_requests

# Log lines made up for the test: valid ones and broken ones.
GOOD = "/p || 10.0.0.1 || - || 31/Aug/2015:23:49:01 +0000   || GET /x HTTP/1.1 || 200 || 12 || - ||  Agent/1.0  || extra"
LINES = [GOOD, GOOD,
         "/p || 10.0.0.1 || - || 31/aug/2015:23:49:01 +0000 || GET /x || 200 || 12 || - || A",
         "/p || 10.0.0.1 || - || 31/Feb/2015:23:49:01 +0000 || GET /x || 200 || 12 || - || A",
         "/p || 10.0.0.1 || - || 31/Aug/2015:23:49:01 +0100 || GET /x || 200 || 12 || - || A",
         "/p || 10.0.0.1 || - || 31/Aug/2015:23:49:01 +0000 || GET /x || 200 || 12 || -",
         "/p || 10.0.0.1 || - || 04/Mar/20", "", "   "]


def test_access_log_valid_and_invalid_lines(spark):
    parsed = parse_lines(spark.createDataFrame([(x,) for x in LINES], "line string"))
    valid = valid_requests(parsed).collect()
    assert len(valid) == 2
    r = valid[0]
    assert (r.request, r.referrer, r.user_agent) == ("GET /x HTTP/1.1", "-", "Agent/1.0")
    assert r.event_time == dt.datetime(2015, 8, 31, 23, 49, 1)
    assert invalid_lines(parsed).count() == len(LINES) - 2


def test_local_hour_and_week(spark):
    df = spark.createDataFrame([(dt.datetime(2015, 8, 31, 23, 49, 1, tzinfo=dt.timezone.utc),),
                                (dt.datetime(2024, 3, 10, 10, 30, tzinfo=dt.timezone.utc),),
                                (dt.datetime(2024, 3, 10, 9, 30, tzinfo=dt.timezone.utc),)], "t timestamp")
    local = local_wall_clock("t", "America/Los_Angeles")
    got = df.select(ntz_hour_start(local).alias("h"), ntz_week_start(local).alias("w")).collect()
    assert got[0].h == dt.datetime(2015, 8, 31, 16, 0) and got[0].w == dt.datetime(2015, 8, 31)
    # Daylight saving starts 2024-03-10 02:00 local: 10:30 UTC is 03:30 PDT, 09:30 UTC is 01:30 PST.
    assert got[1].h == dt.datetime(2024, 3, 10, 3, 0) and got[2].h == dt.datetime(2024, 3, 10, 1, 0)
    assert got[1].w == dt.datetime(2024, 3, 4)


def test_count_cells_and_months(spark):
    df = spark.createDataFrame([("<3", 2021, "January"), (" 12 ", 2022, "May"), ("x", 2022, "may"),
                                ("1.5", 2021, "Smarch"), ("", 2021, "December")], "c string, y int, m string")
    got = df.select(count_cell("c").alias("n"), first_of_month("y", "m").alias("d")).collect()
    assert [r.n for r in got] == [2, 12, None, None, None]
    assert [r.d for r in got] == [dt.date(2021, 1, 1), dt.date(2022, 5, 1), None, None, dt.date(2021, 12, 1)]


def test_odds_text_rounds_half_to_even(spark):
    df = spark.createDataFrame([(1 / 12344.5,), (1 / 12345.5,), (0.5,), (None,)], "p double")
    got = [r.o for r in df.select(odds_text("p").alias("o")).collect()]
    expected = ["1 in {:,.0f}".format(1 / (1 / 12344.5)), "1 in {:,.0f}".format(1 / (1 / 12345.5)), "1 in 2", None]
    assert got == expected
    risk = spark.createDataFrame([("0.00052",), ("N/A",), (" 0.1 ",)], "s string")
    assert [r.v for r in risk.select(decimal_or_null("s").alias("v")).collect()] == [0.00052, None, 0.1]


def test_lower_case_names_and_one_decimal_text(spark):
    df = spark.createDataFrame([("Jan", 12.345), ("Feb", None), ("Mar", 1234.56), ("Apr", -0.04)],
                               "Month string, `Deaths Vacc` double")
    df = lower_case_names(df)
    assert df.columns == ["month", "deaths vacc"]
    got = [r.label for r in df.select(one_decimal_text("deaths vacc").alias("label")).collect()]
    assert got == ["12.3", None, "1234.6", "-0.0"]

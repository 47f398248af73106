"""Series measures over split series equal plain windows over whole series.

Narrow chunks force every series here to be cut into many pieces, so chunk
edges, empty stretches between chunks, copies and null totals all meet the carried values.
"""

import datetime as dt
import os

from pyspark.sql import functions as F

from hourglass.operators import windows as W
from hourglass.operators.series import series_measures
from hourglass.plans.shares import FIVE_MINUTES, snapshots

SERIES = ["url", "service"]
COLS = ["prev_total", "delta", "prev_or_zero", "delta_or_zero", "running_total", "next_total", "mavg_3rows",
        "closed", "half_open"]
MEANS = {"closed": FIVE_MINUTES, "half_open": FIVE_MINUTES - 1}


def _t(minute, second=0):
    return dt.datetime(2018, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=minute, seconds=second)


def _odd_rows():
    rows = []
    # A long series: a dense burst, a long gap, null totals, copies and a decrease.
    for i in range(30):
        rows.append(("big", "tw", _t(i // 3, 20 * (i % 3)), None if i % 7 == 3 else i * 2))
    rows += [("big", "tw", _t(10, 0), 60), ("big", "tw", _t(10, 0), 60), ("big", "tw", _t(200), 5),
             ("big", "tw", _t(204, 59), None), ("big", "tw", _t(205), 9), ("big", "tw", _t(600), 11)]
    # Short series, one of them only nulls, one of a single row.
    rows += [("small", "fb", _t(0), 3), ("small", "fb", _t(0), 3), ("small", "fb", _t(1), None),
             ("small", "fb", _t(2), 7), ("nulls", "fb", _t(0), None), ("nulls", "fb", _t(9), None),
             ("one", "tw", _t(3), 4)]
    # A second long series with every row five minutes apart, exactly on the frame edge.
    rows += [("edge", "fb", _t(5 * i), i) for i in range(12)]
    return rows


def _plain(df):
    base = W.one_row_per_copy_set(df, SERIES)
    kept = W.previous_and_delta(base, SERIES, "_us", "total", null_previous_as_zero=False)
    kept = W.running_sum(kept, SERIES, "_us", "delta", "running_total")
    zero = W.previous_and_delta(base, SERIES, "_us", "total", null_previous_as_zero=True).select(
        *SERIES, "_us", F.col("prev_total").alias("prev_or_zero"), F.col("delta").alias("delta_or_zero"))
    kept = W.next_value(kept, SERIES, "_us", "total", "next_total")
    kept = W.moving_mean_rows(kept, SERIES, "_us", "total", "mavg_3rows", 3)
    kept = W.moving_mean_time(kept, SERIES, "_us", "total", "closed", 5, include_lower_end=True)
    kept = W.moving_mean_time(kept, SERIES, "_us", "total", "half_open", 5, include_lower_end=False)
    return kept.join(zero, SERIES + ["_us"])


def _rows_by_key(df):
    out = {}
    for r in df.collect():
        key = (r.url, r.service, r._us)
        assert key not in out
        out[key] = tuple(round(r[c], 9) if isinstance(r[c], float) else r[c] for c in COLS) + (r.total,)
    return out


def _check(df, chunk_span):
    split = series_measures(df, SERIES, "_us", "total", time_means=MEANS, chunk_span=chunk_span)
    default = series_measures(df, SERIES, "_us", "total", time_means=MEANS)
    expected = _rows_by_key(_plain(df))
    assert _rows_by_key(split) == expected
    assert _rows_by_key(default) == expected
    return expected


def test_series_over_several_years(spark):
    rows = [("long", "tw", _t(7001 * i), i * i % 50) for i in range(400)] + [("long", None, _t(-10 ** 8), 1), ("long", None, _t(4), 3)]
    df = spark.createDataFrame(rows, "url string, service string, ts timestamp, total int").withColumn("_us", F.unix_micros("ts"))
    got = series_measures(df, SERIES, "_us", "total", time_means=MEANS)
    assert len(_rows_by_key(got)) == 402
    named = df.where("service is not null")
    assert _rows_by_key(got.where("service is not null")) == _rows_by_key(_plain(named))
    assert [r.prev_total for r in got.where("service is null").orderBy("ts").collect()] == [0, 1]


def test_split_series_equal_plain_windows(spark):
    df = spark.createDataFrame(_odd_rows(), "url string, service string, ts timestamp, total int")
    expected = _check(df.withColumn("_us", F.unix_micros("ts")), chunk_span=1)
    assert len(expected) == 30 + 1 + 4 + 3 + 2 + 1 + 12
    edge = [expected[k] for k in sorted(k for k in expected if k[0] == "edge")]
    assert [row[COLS.index("closed")] for row in edge][:3] == [0.0, 0.5, 1.5]
    assert [row[COLS.index("half_open")] for row in edge][:3] == [0.0, 1.0, 2.0]


def test_split_series_equal_plain_windows_on_table(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    _check(snapshots(spark, root), chunk_span=3600 * 1_000_000)

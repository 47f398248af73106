"""The hourly page-view rollup and the document form built from it.

Per (customer, url, UTC hour): page views (rows), visitors (distinct non-null sessions) and a
referrer -> count map. A group of ordinary size is counted in one task, which gets its rows in one shuffle.
A group of more than LARGE_GROUP rows is spread over tasks, in two aggregation levels:

1. one pass over the rows with two grouping sets, (keys, hour, referrer) and
   (keys, hour, session_id), counting rows with map-side partial aggregation;
2. a final aggregate per (keys, hour) that sums the referrer rows into page views, counts
   the distinct session rows and gathers one map entry per distinct referrer.

A hot customer, url or hour is spread over many tasks in step 1 because referrer and session
are part of its shuffle key; step 2 receives at most one row per distinct referrer and session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from hourglass.functions.maps import entries_to_map, repeated_sorted
from hourglass.functions.text import document_id
from hourglass.functions.time import hour_start, utc_day

ROLLUP_KEYS = ["customer", "url", "ts"]
#: A full sketch of visitors has 2^12 registers: 1.6% relative standard deviation.
SKETCH_BITS = 12
#: Rows that a group may have to be counted in one task.
LARGE_GROUP = 100_000


def hourly_base(page_views: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Rows with a timestamp, bucketed to the UTC hour start (column ``ts``)."""
    return (page_views.where(F.col("ts").isNotNull())
            .select("customer", "url", hour_start("ts").alias("ts"), "referrer", "session_id", *extra))


def partial_counts(base: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Level 1: row counts per (keys, referrer) and per (keys, session_id).

    ``per_referrer`` tells the two sets apart; it comes from ``grouping()``, never from a null
    test, because a null referrer or session is a value of its own. ``extra_keys`` (e.g. a
    batch id) are carried in both sets.
    """
    keys = ROLLUP_KEYS + list(extra_keys)
    return (base.groupingSets([keys + ["referrer"], keys + ["session_id"]], *keys, "referrer", "session_id")
            .agg(F.count(F.lit(1)).alias("n"), (F.grouping("session_id") == 1).alias("per_referrer")))


def uncombined_partials(base: DataFrame) -> DataFrame:
    """Level-1 rows without a shuffle: two for each row, to be added up by ``rollup_of_partials``."""
    none = F.lit(None).cast("string")
    sides = F.array(F.struct("referrer", none.alias("session_id"), F.lit(True).alias("per_referrer")),
                    F.struct(none.alias("referrer"), "session_id", F.lit(False).alias("per_referrer")))
    others = [c for c in base.columns if c not in ("referrer", "session_id")]
    return base.select(*others, F.inline(sides)).withColumn("n", F.lit(1).cast("bigint"))


def combine_partials(partials: DataFrame) -> DataFrame:
    """Re-add level-1 rows that describe the same (keys, referrer/session) -- used when partials
    of several batches are stored side by side."""
    return (partials.groupBy(*ROLLUP_KEYS, "referrer", "session_id", "per_referrer")
            .agg(F.sum("n").alias("n")))


def finish_rollup(partials: DataFrame) -> DataFrame:
    """Level 2: one row per (customer, url, hour) from unique level-1 rows."""
    per_referrer = F.col("per_referrer")
    entry = F.when(per_referrer & F.col("referrer").isNotNull(),
                   F.struct(F.col("referrer").alias("key"), F.col("n").alias("value")))
    return (partials.groupBy(*ROLLUP_KEYS)
            .agg(F.sum(F.when(per_referrer, F.col("n"))).alias("page_views"),
                 F.count(F.when(~per_referrer, F.col("session_id"))).alias("visitors"),
                 entries_to_map(F.collect_list(entry)).alias("referrers")))


def _by_group_size(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of groups with more than LARGE_GROUP rows, and all others.

    Groups are counted by a hash of their keys. Groups that share a hash go the same way, which changes no result.
    """
    rows = rows.withColumn("_group", F.xxhash64(*ROLLUP_KEYS))
    large = F.broadcast(rows.groupBy("_group").count().where(F.col("count") > LARGE_GROUP).select("_group"))
    return tuple(rows.join(large, "_group", how).drop("_group") for how in ("left_semi", "left_anti"))


def _whole_groups(base: DataFrame) -> DataFrame:
    """The rollup of groups that each fit in a task: every row is sent once, to the task of its group."""
    entry = F.when(F.col("referrer").isNotNull(), F.struct(F.col("referrer").alias("key"), F.col("n").alias("value")))
    return (base.repartition(*ROLLUP_KEYS).groupBy(*ROLLUP_KEYS, "referrer")
            .agg(F.count(F.lit(1)).alias("n"), F.collect_set("session_id").alias("sessions"))
            .groupBy(*ROLLUP_KEYS)
            .agg(F.sum("n").alias("page_views"),
                 F.size(F.array_distinct(F.flatten(F.collect_list("sessions")))).cast("bigint").alias("visitors"),
                 entries_to_map(F.collect_list(entry)).alias("referrers")))


def hourly_rollup(page_views: DataFrame) -> DataFrame:
    """customer, url, ts (hour start), page_views, visitors, referrers."""
    large, others = _by_group_size(hourly_base(page_views))
    return _whole_groups(others).unionByName(finish_rollup(partial_counts(large)))


def rollup_of_partials(partials: DataFrame) -> DataFrame:
    """The rollup from level-1 rows of which several may describe the same (keys, referrer/session)."""
    large, others = _by_group_size(partials)
    return (finish_rollup(combine_partials(others.repartition(*ROLLUP_KEYS)))
            .unionByName(finish_rollup(combine_partials(large))))


def hourly_group_apply(page_views: DataFrame) -> DataFrame:
    """The list form: row count, non-null session count (not distinct) and every non-null
    referrer of the group, repeats kept, sorted by text.

    Rows are first counted per (group, referrer) -- partial aggregation, and a shuffle keyed by
    the referrer too -- so a large group reaches its final task as one count per distinct
    referrer; the list (whose size is the group's, as the answer requires) is expanded from
    those counts.
    """
    counted = (hourly_base(page_views).groupBy(*ROLLUP_KEYS, "referrer")
               .agg(F.count(F.lit(1)).alias("n"), F.count("session_id").alias("with_session")))
    entry = F.when(F.col("referrer").isNotNull(), F.struct(F.col("referrer").alias("value"), "n"))
    return (counted.groupBy(*ROLLUP_KEYS)
            .agg(F.sum("n").alias("page_views"), F.sum("with_session").alias("sessions"),
                 repeated_sorted(F.collect_list(entry)).alias("referrer_list")))


def daily_lists_from_hourly(hourly: DataFrame) -> DataFrame:
    """The list form of ``hourly_group_apply`` combined per customer, url and UTC day.

    Counts add up; the day's referrer list is the hourly lists joined end to end and sorted.
    A day has at most 24 hourly rows per (customer, url), so each group gathers at most 24
    lists whose total length is the day's number of non-null referrers -- the answer itself.
    """
    return (hourly.groupBy("customer", "url", utc_day("ts").alias("day"))
            .agg(F.sum("page_views").alias("page_views"), F.sum("sessions").alias("sessions"),
                 F.array_sort(F.flatten(F.collect_list("referrer_list"))).alias("referrer_list")))


def hourly_approx_visitors(page_views: DataFrame) -> DataFrame:
    """Exact page views with a HyperLogLog distinct-session estimate (relative sd 2% at most).

    Sketches are merged map-side: no per-session shuffle as in the exact rollup. A sketch grows with its
    group, from a short list of sessions to 4096 registers at most, so the many groups with a few views
    take little memory. A group never has more distinct sessions than rows, so the estimate is capped at
    the exact row count.
    """
    return (hourly_base(page_views).groupBy(*ROLLUP_KEYS)
            .agg(F.count(F.lit(1)).alias("page_views"), F.hll_sketch_agg("session_id", F.lit(SKETCH_BITS)).alias("_sketch"))
            .select(*ROLLUP_KEYS, "page_views",
                    F.least(F.hll_sketch_estimate("_sketch"), F.col("page_views")).alias("visitors_approx")))


def to_documents(rollup: DataFrame) -> DataFrame:
    """Rollup rows as documents: _id, customer, url, ts, metrics{page_views, visitors}, referrers."""
    metrics = F.create_map(F.lit("page_views"), F.col("page_views"), F.lit("visitors"), F.col("visitors"))
    return rollup.select(document_id("url", "customer", "ts").alias("_id"), "customer", "url", "ts",
                         metrics.alias("metrics"), "referrers")

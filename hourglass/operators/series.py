"""Series measures that stay parallel however long a series is.

A plain window partitioned by the series keys sorts a whole series inside one task. Here every
series is cut into consecutive time chunks of one fixed width, and every window runs per
(series, chunk):

1. one shuffle keyed by (series, chunk) removes repeated rows and serves every window;
2. time frames reaching back ``span`` see copies of the previous chunk's last ``span`` of rows
   (chunks are never narrower than the longest span, so a frame never reaches further back);
3. what a chunk needs from earlier chunks -- the last two values before it, the sum of all
   earlier deltas, the next chunk's first value -- comes from a one-row-per-chunk summary,
   ordered per series and joined back on (series, chunk), which keeps the rows' partitioning.

Every result equals the plain window over the whole series (see ``hourglass.operators.windows``).
The order column must be unique within a series.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window, functions as F

#: Width of a chunk in units of the order column: a week of microseconds.
CHUNK_SPAN = 7 * 24 * 3600 * 1_000_000


def _chunked(df: DataFrame, order: str, reach: int, chunk_span: int) -> DataFrame:
    """Rows with ``_chunk`` and ``_ctx`` (a copy placed in the next chunk for time frames)."""
    width = max(chunk_span, reach, 1)
    # Whole-number division that rounds down; rows without an order value come before all chunks.
    chunk = F.expr(f"(`{order}` - pmod(`{order}`, {width}L)) div {width}L")
    rows = df.withColumn("_chunk", F.coalesce(chunk, F.lit(-(1 << 60))))
    if reach <= 0:
        return rows.withColumn("_ctx", F.lit(False))
    copy = F.pmod(F.col(order), F.lit(width)) >= width - reach
    rows = rows.withColumn("_ctx", F.explode(F.when(copy, F.array(F.lit(False), F.lit(True)))
                                             .otherwise(F.array(F.lit(False)))))
    return rows.withColumn("_chunk", F.col("_chunk") + F.col("_ctx").cast("long"))


def series_measures(df: DataFrame, keys: Sequence[str], order: str, value: str, *,
                    time_means: Mapping[str, int] | None = None,
                    chunk_span: int = CHUNK_SPAN) -> DataFrame:
    """Exact repeated rows removed, then per row of each series ordered by ``order``:

    * ``prev_total``: previous value, 0 for the first row (a null previous value stays null);
    * ``prev_or_zero``: previous value with a missing or null one taken as 0;
    * ``delta`` = value - prev_total, ``delta_or_zero`` = value - prev_or_zero;
    * ``running_total``: sum of the non-null deltas so far (0 when none);
    * ``next_total``: the next row's value;
    * ``mavg_3rows``: mean of the non-null values of this row and the two before it;
    * one column per ``time_means`` entry (name -> span): mean of the non-null values with
      order in [order - span, order].
    """
    time_means = dict(time_means or {})
    reach = max(time_means.values(), default=0)
    rows = _chunked(df, order, reach, chunk_span)
    rows = rows.repartition(*keys, "_chunk").dropDuplicates()

    piece = list(keys) + ["_chunk", "_ctx"]
    w = Window.partitionBy(*piece).orderBy(order)
    v = F.col(value)
    rows = (rows.withColumn("_rn", F.row_number().over(w))
            .withColumn("_lag1", F.lag(value, 1).over(w))
            .withColumn("_lag2", F.lag(value, 2).over(w))
            .withColumn("_lead1", F.lead(value, 1).over(w))
            .withColumn("_is_last", F.lead(F.lit(1), 1).over(w).isNull())
            .withColumn("_first", F.first(value).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
            .withColumn("_inner_delta", F.when(F.col("_rn") > 1, v - F.col("_lag1"))))
    rows = rows.withColumn("_inner_run", F.sum("_inner_delta").over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    framed = Window.partitionBy(*keys, "_chunk").orderBy(order)
    for name, span in time_means.items():
        rows = rows.withColumn(name, F.avg(value).over(framed.rangeBetween(-span, Window.currentRow)))
    rows = rows.where(~F.col("_ctx"))

    # One row per chunk: what the following chunks need from it.
    ordered = F.coalesce(F.col(order), F.lit(-(2 ** 63)))
    summary = (rows.groupBy(*keys, "_chunk")
               .agg(F.count(F.lit(1)).alias("_n"), F.min_by(value, ordered).alias("_c_first"),
                    F.max_by(value, ordered).alias("_c_last"), F.max_by("_lag1", ordered).alias("_c_second"),
                    F.sum("_inner_delta").alias("_c_inner")))
    ws = Window.partitionBy(*keys).orderBy("_chunk")
    n1, n2 = F.lag("_n", 1).over(ws), F.lag("_n", 2).over(ws)
    summary = (summary
               .withColumn("_has1", n1.isNotNull())
               .withColumn("_carry1", F.lag("_c_last", 1).over(ws))
               .withColumn("_carry2", F.when(n1 >= 2, F.lag("_c_second", 1).over(ws)).otherwise(F.lag("_c_last", 2).over(ws)))
               .withColumn("_has2", (n1 >= 2) | n2.isNotNull())
               .withColumn("_next_first", F.lead("_c_first", 1).over(ws)))
    first_delta = F.col("_c_first") - F.when(F.col("_has1"), F.col("_carry1")).otherwise(F.lit(0))
    summary = summary.withColumn("_chunk_sum", F.coalesce(first_delta, F.lit(0)) + F.coalesce(F.col("_c_inner"), F.lit(0)))
    summary = summary.withColumn("_before", F.coalesce(
        F.sum("_chunk_sum").over(ws.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    summary = summary.select(*keys, "_chunk", "_has1", "_carry1", "_has2", "_carry2", "_next_first", "_before")
    same = F.col("_chunk") == F.col("_of_chunk")
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_of_{k}"))
    rows = rows.join(summary.withColumnsRenamed({k: f"_of_{k}" for k in keys} | {"_chunk": "_of_chunk"}), same, "left")

    has1 = F.coalesce(F.col("_has1"), F.lit(False))
    has2 = F.coalesce(F.col("_has2"), F.lit(False))
    carry1 = F.when(has1, F.col("_carry1"))
    carry2 = F.when(has2, F.col("_carry2"))
    first_row = F.col("_rn") == 1
    before_chunk = F.when(has1, F.col("_carry1")).otherwise(F.lit(0))
    prev_total = F.when(first_row, before_chunk).otherwise(F.col("_lag1"))
    prev_raw = F.when(first_row, carry1).otherwise(F.col("_lag1"))
    running = (F.coalesce(F.col("_before"), F.lit(0)) + F.coalesce(F.col("_first") - before_chunk, F.lit(0))
               + F.coalesce(F.col("_inner_run"), F.lit(0)))
    one_back = prev_raw
    two_back = (F.when(F.col("_rn") >= 3, F.col("_lag2")).when(F.col("_rn") == 2, carry1).otherwise(carry2))
    window3 = [v, one_back, two_back]
    filled = sum(F.when(x.isNotNull(), F.lit(1)).otherwise(F.lit(0)) for x in window3)
    total3 = sum(F.coalesce(x.cast("double"), F.lit(0.0)) for x in window3)
    return (rows
            .withColumn("prev_total", prev_total.cast("int"))
            .withColumn("delta", (v - F.col("prev_total")).cast("int"))
            .withColumn("prev_or_zero", F.coalesce(prev_raw, F.lit(0)).cast("int"))
            .withColumn("delta_or_zero", (v - F.col("prev_or_zero")).cast("int"))
            .withColumn("running_total", running.cast("bigint"))
            .withColumn("next_total", F.when(F.col("_is_last"), F.col("_next_first")).otherwise(F.col("_lead1")))
            .withColumn("mavg_3rows", F.when(filled > 0, total3 / filled))
            .drop(*[c for c in rows.columns if c.startswith("_") and c not in df.columns]))

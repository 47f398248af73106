"""Running totals over an ordered table that no single task has to sort.

A plain window sorts each of its groups in one task, and a group may hold a third of the table. Here
the rows are dealt to tasks by ranges of the order. Each range is summed, the sums of the earlier
ranges are added up (one short row per range and group), and windows only run within a range.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from hourglass.session import new_work_dir

_RANGE = "_range"


def sums_before(df: DataFrame, group: Sequence[str], order: Sequence[Column], sums: Mapping[str, Column]) -> DataFrame:
    """``df`` with a column for each of ``sums``: its total over the earlier rows of the same group.

    The first row of a group gets 0, so ``{"position": F.lit(1)}`` numbers each group's rows from 0.
    Null is a group of its own. Rows that tie in ``order`` follow each other in any order. The dealt rows
    are written to the session's shared folder once, so ranges stay the same when a task runs again.
    """
    spark, group = df.sparkSession, list(group)
    path = new_work_dir(spark, "ordered-rows")
    (df.repartitionByRange(*[F.col(g).asc_nulls_first() for g in group], *order)
     .withColumns({_RANGE: F.spark_partition_id()} | {f"_v_{name}": value.cast("bigint") for name, value in sums.items()})
     .write.parquet(path))
    dealt = spark.read.parquet(path)
    of_range = dealt.groupBy(*group, _RANGE).agg(*[F.sum(f"_v_{name}").alias(f"_s_{name}") for name in sums])
    earlier = Window.partitionBy(*group).orderBy(_RANGE).rowsBetween(Window.unboundedPreceding, -1)
    starts = of_range.select(*[F.col(c).alias(f"_g_{c}") for c in [*group, _RANGE]],
                             *[F.coalesce(F.sum(f"_s_{name}").over(earlier), F.lit(0)).alias(f"_s_{name}") for name in sums])
    within = Window.partitionBy(*group, _RANGE).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    totals = {name: F.coalesce(F.sum(f"_v_{name}").over(within), F.lit(0)) for name in sums}
    summed = dealt.withColumns({f"_w_{name}": total for name, total in totals.items()})
    same = [summed[c].eqNullSafe(starts[f"_g_{c}"]) for c in [*group, _RANGE]]
    return summed.join(starts, same).select(*df.columns, *[(F.col(f"_w_{n}") + F.col(f"_s_{n}")).alias(n) for n in sums])

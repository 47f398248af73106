"""Open the tables of a data folder to SQL users."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

_ENDING = ".parquet"


def tables_by_name(spark: SparkSession, root: str) -> DataFrame:
    """Register every NAME.parquet of the folder as the view NAME; list names, row counts and columns."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(root)
    found = folder.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(folder)
    names = sorted(x.getPath().getName().removesuffix(_ENDING) for x in found if x.getPath().getName().endswith(_ENDING))
    rows = []
    for name in names:
        table = spark.read.parquet(f"{root.rstrip('/')}/{name}{_ENDING}")
        table.createOrReplaceTempView(f"`{name}`" if not name.isidentifier() else name)
        rows.append(table.agg(F.count("*").alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count", F.array(*map(F.lit, table.columns)).cast("array<string>").alias("column_names")))
    return reduce(DataFrame.unionByName, rows) if rows else spark.createDataFrame([], "table_name string, row_count bigint, column_names array<string>")

"""File sinks."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F

ISO_SECONDS = "yyyy-MM-dd'T'HH:mm:ss"


def write_json_lines(df: DataFrame, path: str, timestamp_format: str = ISO_SECONDS, compression: str = "none") -> None:
    """One JSON object per line; a rerun replaces the earlier output. Null fields are written
    explicitly so every document has the same keys."""
    (df.write.mode("overwrite").option("timestampFormat", timestamp_format)
     .option("ignoreNullFields", "false").option("compression", compression).json(path))


def write_partitioned_parquet(df: DataFrame, path: str, partition_by: Sequence[str], *,
                              compression: str = "gzip", max_records_per_file: int = 2_000_000,
                              mode: str = "ignore") -> None:
    """Parquet folders partitioned by ``partition_by``.

    Small folders cost time by their number, not their size, so they are dealt by hash to all of the session's
    shuffle partitions, however few bytes these hold. A folder is written by one task as one file, except that one
    with more than ``max_records_per_file`` rows is dealt in parts of about that size. The parts follow from the
    rows, so a retried task receives the same ones. ``mode='ignore'`` skips the write when the target exists.
    """
    folder, part = [F.col(f"`{c}`") for c in partition_by], "_part"
    large = df.groupBy(*folder).count().where(F.col("count") > max_records_per_file).select(
        F.struct(*folder).alias("_folder"), F.ceil(F.col("count") / max_records_per_file).alias("_parts"))
    own = F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in df.columns if c not in partition_by]), F.coalesce("_parts", F.lit(1)))
    dealt = df.join(F.broadcast(large), F.struct(*folder).eqNullSafe(F.col("_folder")), "left").withColumn(part, own)
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (dealt.repartition(tasks, *folder, part).select(*[F.col(f"`{c}`") for c in df.columns])
     .write.mode(mode).partitionBy(*partition_by)
     .option("compression", compression).option("maxRecordsPerFile", max_records_per_file)
     .parquet(path))


def write_in_files(df: DataFrame, path: str, files: int) -> None:
    """Write ``df`` as exactly ``files`` Parquet files whose row counts differ by one at most.

    Rows are numbered within their tasks, the tasks' sizes give each task's first number, and every number
    belongs to one file in turn. ``df`` is computed twice and must have at least ``files`` rows.
    """
    numbered = df.withColumns({"_task": F.spark_partition_id(), "_row": F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))})
    sizes = sorted(map(tuple, numbered.groupBy("_task").count().collect()))
    if sum(n for _, n in sizes) < files:
        raise ValueError(f"{sum(n for _, n in sizes)} rows don't fill {files} files")
    starts = [(task, sum(n for _, n in sizes[:i]) % files) for i, (task, n) in enumerate(sizes)]
    first = df.sparkSession.createDataFrame(starts, "_task int, _first long")
    filed = numbered.join(F.broadcast(first), "_task").withColumn("file", (F.col("_first") + F.col("_row")) % files)
    filed.drop("_task", "_row", "_first").repartition("file").write.mode("overwrite").partitionBy("file").parquet(path)


def append_new_rows(rows: DataFrame, path: str, day: str) -> int:
    """Add the rows that the table at ``path`` doesn't hold yet, each once; return how many there were.

    The table is partitioned by the date of the column ``day``, and only the dates of ``rows`` are read. Rows are
    equal if all columns are, null to null. Adding rows again changes nothing, so a load that failed is repaired
    by running it again. One writer at a time.
    """
    spark, date = rows.sparkSession, "stored_date"
    dated = rows.distinct().withColumn(date, F.coalesce(F.to_date(day).cast("string"), F.lit("none")))
    schema, dates = dated.schema, [r[0] for r in dated.select(date).distinct().collect()]
    held = 0
    try:
        stored = spark.read.schema(schema).parquet(path).where(F.col(date).isin(dates))
        held = stored.count()
        dated = dated.join(stored, [dated[c].eqNullSafe(stored[c]) for c in dated.columns], "left_anti")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
    dated.hint("rebalance", date).write.mode("append").partitionBy(date).parquet(path)
    # Counted in the files, because Spark drops an observed step from the plan once it finds that no row reaches it.
    return spark.read.schema(schema).parquet(path).where(F.col(date).isin(dates)).count() - held


def replace_parquet(df: DataFrame, path: str) -> str | None:
    """Write ``df`` in place of the table at ``path``, which ``df`` may read itself.

    The new files are written beside the table and swapped in by renaming, so a failed write leaves the
    table as it was. The old files are kept under the returned name (None if there were none).
    """
    spark, mark = df.sparkSession, uuid.uuid4().hex
    path = path.rstrip("/")
    staged, kept = f"{path}-new-{mark}", f"{path}-replaced-{mark}"
    df.write.parquet(staged)
    of = spark._jvm.org.apache.hadoop.fs.Path
    files = of(path).getFileSystem(spark._jsc.hadoopConfiguration())
    had = files.exists(of(path))
    if had and not files.rename(of(path), of(kept)):
        raise OSError(f"can't move {path} aside; the new table is in {staged}")
    if not files.rename(of(staged), of(path)):
        if had:
            files.rename(of(kept), of(path))
        raise OSError(f"can't move {staged} to {path}")
    return kept if had else None


def write_rejects(spark: SparkSession, rejects: DataFrame, path: str) -> int:
    """Write rejected rows aside (Parquet) and return how many there were.

    The count is read back from the written files, so the rejects are computed only once.
    """
    rejects.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).count()

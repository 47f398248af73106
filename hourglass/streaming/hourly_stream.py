"""Keep the hourly page-view rollup current while page views arrive as a stream.

Exact distinct visitors cannot be kept by Spark's streaming aggregation, and rows arrive up
to 36 hours after their event time, so each micro-batch is merged into the stored rollup
(``plans.upsert.HourlyRollupStore``) from ``foreachBatch``. The merge is idempotent per
micro-batch id: after a stop or a crash, Spark replays the uncommitted micro-batch with the
same id and the same files, which replaces that batch's partials instead of adding them again.
Micro-batch ids restart at 0 with every new checkpoint, so a batch is stored under the stream's own id too
(the one Spark keeps in the checkpoint): several streams may feed one store. Whoever loses a checkpoint
and reads the same files again needs a new store, since a new stream's rows are added to those stored.
Progress lives in the checkpoint folder; results in the store folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from hourglass.plans.upsert import HourlyRollupStore
from hourglass.session import ensure_utc, new_work_dir
from hourglass.sources import table_path
from hourglass.sources.schemas import PAGE_VIEWS


#: Files in a micro-batch, at most; the rest waits for the next one.
FILES_PER_BATCH = 1000


def start_hourly_rollup_stream(spark: SparkSession, source: str, store_path: str, checkpoint: str, *,
                               max_files_per_trigger: int = FILES_PER_BATCH, available_now: bool = True,
                               processing_time: str | None = None) -> StreamingQuery:
    """Start streaming the Parquet page views at ``source`` into the store at ``store_path``."""
    ensure_utc(spark)
    store = HourlyRollupStore(spark, store_path)
    stream = spark.readStream.schema(PAGE_VIEWS).option("maxFilesPerTrigger", max_files_per_trigger).parquet(source)

    def merge_micro_batch(batch: DataFrame, batch_id: int) -> None:
        stream_id = spark.read.json(os.path.join(checkpoint, "metadata")).first()["id"]
        store.merge(batch, f"stream-{stream_id}-{batch_id:012d}")

    writer = stream.writeStream.foreachBatch(merge_micro_batch).option("checkpointLocation", checkpoint)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def exact_name_glob(path: str) -> str:
    """A glob matching exactly ``path``: a file stream source needs a folder or a pattern, and
    a table may be stored as a single file or as a folder."""
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def streaming_hourly_rollup(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Stream the page views under ``root`` through the rollup store until all are consumed,
    then return the stored rollup."""
    work = work or new_work_dir(spark, "hourly-rollup-stream")
    store_path, checkpoint = os.path.join(work, "store"), os.path.join(work, "checkpoint")
    query = start_hourly_rollup_stream(spark, exact_name_glob(table_path(root, "page_views")), store_path,
                                       checkpoint)
    query.awaitTermination()
    return HourlyRollupStore(spark, store_path).read()

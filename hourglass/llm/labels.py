"""Labelled documents for the classifiers that are trained here."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def checksum_fold(doc_id: Column, folds: int) -> Column:
    """A document's fold: the CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def labelled_sample(documents: DataFrame, labels: DataFrame, rows: int) -> DataFrame:
    """At most ``rows`` documents with their ``quality`` (0 or 1), chosen by a hash of the id.

    Labels without an id or a quality are left out. Of several labels of one document the majority
    counts, and of several documents with one id any.
    """
    sure = (labels.where("doc_id is not null and quality is not null").groupBy("doc_id")
            .agg((F.avg("quality") >= 0.5).cast("int").alias("quality")))
    chosen = sure.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    return documents.join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"])

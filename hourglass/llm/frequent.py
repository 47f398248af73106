"""A small filter of word n-grams that very many documents share.

Operators that route text by one of its n-grams would send all documents with a common passage
to one task. They ask this filter first and prefer other n-grams. It only steers routing and never
changes a result, so a bounded sample of documents is enough to build it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourglass.llm.words import split_words, window_starts, windows

#: Documents in the sample, about.
SAMPLE_DOCUMENTS = 4000
#: An n-gram in this share of the sampled documents is frequent.
FREQUENT_SHARE = 0.004
#: Bits of the filter's hash; the filter holds 2^20 flags.
FILTER_BITS = 20


def frequent_ngrams(documents: DataFrame, size: int, lower: bool = False,
                    sample_documents: int = SAMPLE_DOCUMENTS) -> np.ndarray:
    """Flags by the low bits of an n-gram's hash; set for n-grams that many documents share.

    ``documents`` has the columns doc_id and text. A document counts an n-gram once, so at most
    (n-grams per document / share) of them can be frequent, whatever the size of the table.
    """
    total = documents.count()
    step = max(1, total // sample_documents)
    mask = np.uint64((1 << FILTER_BITS) - 1)

    def slots(batches):
        for batch in batches:
            for words in split_words(batch.column("text"), lower=lower):
                ok = window_starts(words.row, size)
                slot = (windows(words.hash, size)[ok] & mask).astype(np.int64)
                row = words.row[: len(ok)][ok].astype(np.int64)
                seen = np.unique((row << FILTER_BITS) | slot) & int(mask)
                slot, count = np.unique(seen, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(slot), pa.array(count)], ["slot", "n"])

    sample = documents.where(F.pmod(F.xxhash64("doc_id"), F.lit(step)) == 0).select("text")
    counts = sample.mapInArrow(slots, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n"))
    least = max(20, int(FREQUENT_SHARE * min(total, sample_documents)))
    flags = np.zeros(1 << FILTER_BITS, bool)
    flags[[row.slot for row in counts.where(F.col("n") >= least).select("slot").collect()]] = True
    return flags


def is_frequent(flags: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return flags[(hashes & np.uint64(len(flags) - 1)).astype(np.int64)]

"""Mix the sources of a corpus to target weights.

Sizes are added up per source, each source gets a target, and target / size is its repetition rate. A
document is taken floor(rate) times, and once more with the fraction as probability.

The draws of a source start at a hash of its name and go on in steps of the fraction, from its longest
document to its shortest. Each draw is uniform, but documents of like length don't all win or all lose, so
the words taken miss the target by about one document's length at most. Reruns and lost tasks draw the same.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourglass.operators.ranges import sums_before
from hourglass.sources.tables import table_path

#: Weights of the sources in the order of their names, repeating.
WEIGHTS = (5, 2, 1)
#: Size of the mix against the size of the corpus, in percent.
MIX_PERCENT = 150
#: No source or document is taken more often than this.
MOST_REPEATS = 2
#: Changes every draw.
SEED = 12


def word_count(text: Column) -> Column:
    """Runs of characters other than blanks and line breaks; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, mix_percent: int = MIX_PERCENT,
                   most_repeats: int = MOST_REPEATS) -> DataFrame:
    """One row per source (source, source_size) with its ``target``.

    The mix is shared by weight. A source gets at most ``most_repeats`` times its size; what it can't take
    is shared by weight among the others, until nobody is above. In the end all others have the same share
    per unit of weight. Walking through the sources from the smallest limit per weight on, and giving the
    rest what those before leave, this share is the largest that is met, so no rounds are needed. The
    windows order one short row per source. ``mix_percent`` must not exceed 100 * ``most_repeats``.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    limited = sizes.withColumn("_weight", weight).withColumn("_limit", F.col("source_size") * most_repeats)
    everyone = Window.partitionBy()
    earlier = (Window.orderBy(F.col("_limit") / F.col("_weight"), F.col("source").asc_nulls_last())
               .rowsBetween(Window.unboundedPreceding, -1))

    def left(column: str, total: Column) -> Column:
        return total - F.coalesce(F.sum(column).over(earlier), F.lit(0))

    mix = F.sum("source_size").over(everyone) * mix_percent / 100
    level = left("_limit", mix) / left("_weight", F.sum("_weight").over(everyone))
    share = F.max("_level").over(everyone) * F.col("_weight")
    return limited.withColumn("_level", level).select(
        "source", "source_size", F.least(F.col("_limit").cast("double"), share).alias("target"))


def mix_sources(documents: DataFrame, seed: int = SEED, **shares) -> DataFrame:
    """``documents`` (with the columns source and size) with source_size, target and ``copies`` of each.

    A null source is one source, the last. Sources of size 0 have the target 0 and no copies. Rows may
    repeat; each is drawn for itself. Other columns are kept, those named as the new ones are replaced. All
    rows are written once on the way, so hand over ids instead of texts and join later. Further arguments
    go to ``source_targets``.
    """
    documents = documents.drop("source_size", "target", "copies")
    sizes = documents.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, **shares).withColumnRenamed("source", "_source")
    order = [F.col("size").desc(), F.xxhash64(F.lit(seed), *[F.col(c) for c in documents.columns])]
    placed = sums_before(documents, ["source"], order, {"_place": F.lit(1)})
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    part = rate - F.floor(rate)
    start = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(1 << 40)) / F.lit(float(1 << 40))
    once_more = F.pmod(start + F.col("_place") * part, F.lit(1.0)) < part
    return (placed.join(targets, placed["source"].eqNullSafe(targets["_source"]))
            .withColumn("copies", (F.floor(rate) + once_more.cast("int")).cast("int")).drop("_place", "_source"))


def repeated(mix: DataFrame) -> DataFrame:
    """The mix itself: every document as often as ``copies`` says."""
    return mix.where("copies > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), "copies"))).drop("_copy")


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Words that the mix takes of every document, with its source's size and target in words."""
    documents = spark.read.parquet(table_path(root, "documents"))
    mix = mix_sources(documents.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))

"""Find all documents whose word n-gram sets have a Jaccard similarity of 0.85 or more.

A document is its set of distinct 4-word shingles. Shingles are hashed into groups, and the number
of a set's shingles in each group makes the set a point. Two sets cannot share more shingles than
the sum, over the groups, of the smaller count. An R-tree over the points keeps the largest count per
group in every leaf, so whole leaves are ruled out by the same sum.

Equal sets are one point from the start. Points are dealt to tasks by their first shingles in one
global order: sets that similar always share one of them. Routes that no other point of similar size
shares are dropped; the others fetch the points' counts. Trees over these small groups give candidate links, which split the points into clusters; the few points that have a cluster then meet
with their whole sets, and a pair counts only after its exact intersection is known. Pairs that are
already connected are not looked at again, so a group of copies costs about one check per copy.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.llm.components import connected_components
from hourglass.llm.frequent import frequent_ngrams, is_frequent
from hourglass.llm.words import binaries, ids_of, mix, runs, split_words, window_starts, windows
from hourglass.session import new_work_dir
from hourglass.sources.tables import table_path

#: Words in a shingle.
SHINGLE = 4
#: Least similarity of two linked sets, in percent.
SIMILAR = 85
#: A point has a group for every 8 to 16 of its set's shingles, and at least this many: with fewer, the
#: counts of large unrelated sets look alike.
LEAST_GROUPS = 16
#: Points in a leaf.
LEAF = 32
#: A cluster with more shingles is cut into cells by size and by hash, compared cell by cell.
CELL_SHINGLES = 3_000_000
#: Points with a cluster are broadcast to the scan of their texts up to this number; more are joined.
BROADCAST_POINTS = 500_000


class Sets:
    """The shingle sets of a slice of texts that have words, each in the global shingle order.

    The order is by hash, with shingles that very many documents share at the end.
    """

    def __init__(self, words, size: int, frequent: np.ndarray | None = None) -> None:
        base = np.searchsorted(words.row, np.arange(words.n_rows + 1))
        count = np.diff(base)
        inside = window_starts(words.row, size)
        hashes = [windows(words.hash, size)[inside]]
        rows = [words.row[: len(inside)][inside]]
        for short in range(1, size):
            row = np.flatnonzero(count == short)
            if len(row):
                hashes.append(mix(windows(words.hash, short)[base[row]], short))
                rows.append(row)
        shingle, row = np.concatenate(hashes), np.concatenate(rows).astype(np.uint64)
        order = shingle >> np.uint64(17)
        if frequent is not None:
            order |= is_frequent(frequent, shingle).astype(np.uint64) << np.uint64(47)
        both = np.unique((row << np.uint64(48)) | order)
        #: All shingles, set after set.
        self.shingles = both & np.uint64((1 << 48) - 1)
        row = (both >> np.uint64(48)).astype(np.int64)
        self.begin = runs(row)
        self.row = row[self.begin]
        self.size = np.diff(np.append(self.begin, len(row)))
        self.member = np.repeat(np.arange(len(self.row)), self.size)
        total = np.add.reduceat(mix(self.shingles & np.uint64((1 << 47) - 1), 1), self.begin) if len(row) else np.empty(0, np.uint64)
        #: Equal sets have equal points.
        self.point = mix(total, 2).view(np.int64)

    def counts(self, level: np.ndarray, chosen: np.ndarray) -> pa.Array:
        """The group counts of each set at its ``level``; null for sets that are not ``chosen``."""
        packed = np.full(len(self.row), None, object)
        for one in np.unique(level[chosen]):
            own = np.flatnonzero(chosen & (level == one))
            place = np.full(len(self.row), -1)
            place[own] = np.arange(len(own))
            inside = place[self.member] >= 0
            groups = _groups(int(one))
            slot = place[self.member[inside]] * groups + (self.shingles[inside] % np.uint64(groups)).astype(np.int64)
            counts = np.minimum(np.bincount(slot, minlength=len(own) * groups), 255).astype(np.uint8).reshape(-1, groups)
            packed[own] = [row.tobytes() for row in counts]
        return pa.array(packed, pa.binary())

    def routes(self, similar: int) -> tuple[np.ndarray, np.ndarray]:
        """The first shingles of each set, of which similar sets share one, and their number; none for repeated sets."""
        once = np.zeros(len(self.point), bool)
        once[np.unique(self.point, return_index=True)[1]] = True
        number = np.where(once, self.size - (similar * self.size + 99) // 100 + 1, 0)
        place = np.arange(len(self.shingles)) - np.repeat(self.begin, self.size)
        return self.shingles[place < np.repeat(number, self.size)], number


def _level(size: np.ndarray) -> np.ndarray:
    """Sets of 2^level and more shingles, up to twice as many, have equally many groups."""
    return np.frexp(size.astype(np.float64))[1].astype(np.int64) - 1


def _groups(level: int) -> int:
    return max(LEAST_GROUPS, (1 << level) // 8)


def _next_level(size: np.ndarray, similar: int) -> tuple[np.ndarray, np.ndarray]:
    """The level of the largest set that can be similar, and whether it is another than the set's own."""
    level = _level(size * 100 // similar)
    return level, level > _level(size)


def _count_sets(frequent: np.ndarray, size: int, similar: int):
    """Per document: its number of shingles, its point, the group counts at its level and the next, and its routing shingles.

    Of equal points in a slice only one has routes.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in split_words(batch.column("text"), lower=True):
                sets = Sets(words, size, frequent)
                n, point = np.zeros(words.n_rows, np.int64), np.zeros(words.n_rows, np.int64)
                n[sets.row], point[sets.row] = sets.size, sets.point
                place = np.full(words.n_rows, -1)
                place[sets.row] = np.arange(len(sets.row))
                place = pa.array(place, mask=place < 0)
                own = sets.counts(_level(sets.size), np.ones(len(sets.row), bool))
                raised = sets.counts(*_next_level(sets.size, similar))
                routes, number = sets.routes(similar), np.zeros(words.n_rows + 1, np.int32)
                number[sets.row + 1] = routes[1]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(words.first_row, words.n_rows), pa.array(n),
                     pa.array(point, mask=n == 0), own.take(place), raised.take(place),
                     pa.ListArray.from_arrays(pa.array(np.cumsum(number, dtype=np.int32)), pa.array(routes[0].view(np.int64)))],
                    ["doc_id", "n_shingles", "point", "counts", "raised_counts", "routes"])
    return count


def _shared_routes(similar: int):
    """Keep routes that another point of similar size shares, from rows sorted by shingle, size and point.

    A route belongs to the level of its set, and also to the next if a similar set may lie there.
    """

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _grouped(batches, ["shingle"]):
            shingle, n, point = (table[x].to_numpy() for x in ("shingle", "n", "point"))
            new = np.ones(len(point), bool)
            new[1:] = (point[1:] != point[:-1]) | (shingle[1:] != shingle[:-1])
            shingle, n, point = shingle[new], n[new].astype(np.int64), point[new]
            near = (shingle[1:] == shingle[:-1]) & (100 * n[:-1] >= similar * n[1:])
            keep = np.append(near, False) | np.append(False, near)
            shingle, n, point = shingle[keep], n[keep], point[keep]
            level, raised = _next_level(n, similar)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(x)) for x in (
                    (_level(n), level[raised]), (shingle, shingle[raised]), (point, point[raised]), (n, n[raised]),
                    (np.zeros(len(n), bool), np.ones(int(raised.sum()), bool)))], ["level", "shingle", "point", "n", "raised"])
    return shared


class CountTree:
    """A packed R-tree over count vectors: points in order of size, leaves with their largest counts."""

    def __init__(self, size: np.ndarray, counts: np.ndarray, similar: int) -> None:
        self.order = np.lexsort((counts.argmax(1), size))
        self.size, self.counts, self.similar = size[self.order], counts[self.order], similar
        begin = np.arange(0, len(size), LEAF)
        self.most = np.maximum.reduceat(self.counts, begin)
        self.least_size = self.size[begin]
        self.open = np.ones(len(size), bool)

    def near(self, at: int) -> np.ndarray:
        """Open points that may share enough shingles with the point at place ``at``."""
        size, counts = self.size[at], self.counts[at]
        low = np.searchsorted(self.size, -(-size * self.similar // 100))
        high = np.searchsorted(self.size, size * 100 // self.similar, side="right")
        leaf = np.arange(low // LEAF, -(-high // LEAF))
        leaf = leaf[self._may(np.minimum(self.most[leaf], counts).sum(1), np.maximum(self.least_size[leaf], self.size[low]) + size)]
        if not len(leaf):
            return leaf
        point = (leaf[:, None] * LEAF + np.arange(LEAF)).reshape(-1)
        point = point[(point >= low) & (point < high)]
        point = point[self.open[point]]
        return point[self._may(np.minimum(self.counts[point], counts).sum(1), self.size[point] + size)]

    def _may(self, shared: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        return shared * (100 + self.similar) >= self.similar * sizes

    def forest(self, check: Callable[[int, np.ndarray], np.ndarray] | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Links that connect what the similar pairs connect, without a link between connected points.

        ``check(one, others)`` tells which of the surviving pairs count; without it, all do.
        """
        ones, others = [], []
        for start in range(len(self.size)):
            if not self.open[start]:
                continue
            self.open[start] = False
            todo = [start]
            while todo:
                one = todo.pop()
                found = self.near(one)
                if check is not None and len(found):
                    found = found[check(self.order[one], self.order[found])]
                if len(found):
                    self.open[found] = False
                    ones.append(np.full(len(found), self.order[one]))
                    others.append(self.order[found])
                    todo.extend(found.tolist())
        if not ones:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        return np.concatenate(ones), np.concatenate(others)


def _grouped(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Tables that hold whole groups, from batches sorted by ``keys``."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        if rest is not None:
            table = pa.concat_tables([rest, table])
        if not table.num_rows:
            continue
        same = np.ones(table.num_rows, bool)
        for key in keys:
            column = table[key].to_numpy()
            same &= column == column[-1]
        cut = table.num_rows - int(np.argmin(same[::-1])) if not same.all() else 0
        if cut:
            yield table.slice(0, cut).combine_chunks()
        rest = table.slice(cut)
    if rest is not None and rest.num_rows:
        yield rest.combine_chunks()


def _candidates(similar: int):
    """Connect the points of each level and routing shingle that may be similar."""

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _grouped(batches, ["level", "shingle"]):
            level = table["level"].to_numpy()
            begin = runs(level)
            for first, last in zip(begin, np.append(begin[1:], len(level))):
                yield from of_level(table.slice(first, last - first), _groups(int(level[first])))

    def of_level(table: pa.Table, groups: int) -> Iterator[pa.RecordBatch]:
        shingle, point = table["shingle"].to_numpy(), table["point"].to_numpy()
        new = np.ones(len(point), bool)
        new[1:] = (point[1:] != point[:-1]) | (shingle[1:] != shingle[:-1])
        size = np.diff(np.append(runs(shingle[new]), new.sum()))
        at = np.flatnonzero(new)[np.repeat(size > 1, size)]
        size = size[size > 1]
        if not len(at):
            return
        point, n = point[at], table["n"].to_numpy()[at].astype(np.int64)
        packed = table["counts"].combine_chunks().take(pa.array(at))
        packed = packed.chunk(0) if isinstance(packed, pa.ChunkedArray) else packed
        begin = np.frombuffer(packed.buffers()[1], np.int32)[packed.offset]
        counts = np.frombuffer(packed.buffers()[2], np.uint8)[begin: begin + len(at) * groups].reshape(-1, groups)
        counts = np.where(counts == 255, 1 << 30, counts.astype(np.int32))
        group = np.repeat(np.arange(len(size)), size)
        small = np.repeat(size <= 8, size)
        a, b = [], []
        for step in range(1, min(8, len(at))):
            one = np.flatnonzero((group[step:] == group[:-step]) & small[step:])
            shared = np.minimum(counts[one], counts[one + step]).sum(1)
            one = one[shared * (100 + similar) >= similar * (n[one] + n[one + step])]
            a.append(point[one])
            b.append(point[one + step])
        end = np.cumsum(size)
        for k in np.flatnonzero(size > 8):
            rows = slice(end[k] - size[k], end[k])
            one, other = CountTree(n[rows], counts[rows], similar).forest()
            a.append(point[rows][one])
            b.append(point[rows][other])
        a, b = np.concatenate(a), np.concatenate(b)
        yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])
    return candidates


def _whole_sets(size: int):
    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = [batch.column(x) for x in ("cluster", "point", "cells")]
            for words in split_words(batch.column("text"), lower=True):
                sets = Sets(words, size)
                row = pa.array(words.first_row + sets.row)
                # Another text with the chosen one's id is not this point.
                same = pa.array(known[1].take(row).to_numpy() == sets.point)
                packed = sets.shingles.view(np.uint8).reshape(-1, 8)[:, :6]
                yield pa.RecordBatch.from_arrays(
                    [*(x.take(row) for x in known), pa.array(sets.size),
                     binaries(packed.reshape(-1), np.append(sets.begin, len(packed)) * 6)],
                    ["cluster", "point", "cells", "n", "shingles"]).filter(same)
    return whole


def _links(similar: int):
    """Connect the points of each cell whose exact intersection is large enough."""

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _grouped(batches, ["cluster", "cell"]):
            cell = mix(table["cluster"].to_numpy().view(np.uint64)) ^ table["cell"].to_numpy().view(np.uint64)
            begin = runs(cell)
            for first, last in zip(begin, np.append(begin[1:], len(cell))):
                if last - first < 2:
                    continue
                part = table.slice(first, last - first)
                point, n = part["point"].to_numpy(), part["n"].to_numpy()
                data = np.frombuffer(b"".join(part["shingles"].to_pylist()), np.uint8).reshape(-1, 6)
                flat = np.zeros((len(data), 8), np.uint8)
                flat[:, :6] = data
                flat = flat.view(np.uint64).reshape(-1)
                stop = np.cumsum(n)
                groups = int(min(max(64, 1 << int(np.median(n) // 16).bit_length()), 512))
                member = np.repeat(np.arange(len(n)), n)
                counts = np.bincount(member * groups + (flat % np.uint64(groups)).astype(np.int64),
                                     minlength=len(n) * groups).reshape(-1, groups).astype(np.int32)

                def check(one: int, others: np.ndarray) -> np.ndarray:
                    mine = flat[stop[one] - n[one]: stop[one]]
                    sizes = n[others]
                    start = np.cumsum(sizes) - sizes
                    theirs = flat[np.repeat(stop[others] - sizes - start, sizes) + np.arange(sizes.sum())]
                    hit = mine[np.minimum(np.searchsorted(mine, theirs), len(mine) - 1)] == theirs
                    shared = np.add.reduceat(hit.astype(np.int64), start)
                    return 100 * shared >= similar * (sizes + n[one] - shared)

                one, other = CountTree(n, counts, similar).forest(check)
                yield pa.RecordBatch.from_arrays([pa.array(point[one]), pa.array(point[other])], ["a", "b"])
    return links


def _cells(points: DataFrame, similar: int) -> DataFrame:
    """Deal each cluster's points (cluster, point, n) to ``cells`` so that every similar pair meets in one.

    A cluster within CELL_SHINGLES is one cell. In a larger one, sets of similar size meet in size
    bands (each set is in its own band and the next); a band that is still too large is cut by hash,
    and each pair of its parts is a cell.
    """
    band = F.floor(F.log(F.col("n").cast("double")) / float(np.log(100 / similar) * 1.0000001)).cast("long")
    sizes = points.groupBy("cluster").agg(F.sum("n").alias("shingles"))
    points = points.join(sizes, "cluster").withColumn(
        "band", F.explode(F.when(F.col("shingles") <= CELL_SHINGLES, F.array(F.lit(0).cast("long"))).otherwise(F.array(band, band + 1))))
    bands = (points.where(F.col("shingles") > CELL_SHINGLES).groupBy("cluster", "band")
             .agg(F.ceil(F.sum("n") / CELL_SHINGLES).alias("parts")))
    points = points.join(bands, ["cluster", "band"], "left").fillna(1, ["parts"])
    part = F.pmod(F.xxhash64("point"), F.col("parts"))
    cells = F.transform(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1),
                        lambda other: F.xxhash64("band", F.least(part, other), F.greatest(part, other)))
    return points.groupBy("cluster", "point", "chosen").agg(F.flatten(F.collect_list(cells)).alias("cells"))


def similar_documents(documents: DataFrame, similar: int = SIMILAR, shingle: int = SHINGLE) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``documents`` (doc_id, text).

    component_id is the smallest doc_id that links reach, itself included; two documents link when
    100 * intersection >= ``similar`` * union. A text of fewer words than a shingle has its whole word
    sequence as the only one. Null and empty texts have no shingles, link with nothing and keep their
    own id. Repeated rows are equal sets and so linked. A null doc_id gets the component of its text.
    """
    spark = documents.sparkSession
    documents = documents.select("doc_id", "text")
    folder = new_work_dir(spark, "similar-documents")
    frequent = frequent_ngrams(documents, shingle, lower=True)
    (documents.mapInArrow(_count_sets(frequent, shingle, similar), "doc_id long, n_shingles long, point long, counts binary, "
                                                                   "raised_counts binary, routes array<long>")
     .write.parquet(f"{folder}/points"))
    counted = spark.read.parquet(f"{folder}/points")
    routes = (counted.select(F.explode("routes").alias("shingle"), F.col("n_shingles").cast("int").alias("n"), "point")
              .repartition("shingle").sortWithinPartitions("shingle", "n", "point")
              .mapInArrow(_shared_routes(similar), "level long, shingle long, point long, n long, raised boolean"))
    vectors = counted.where("point is not null").groupBy("point").agg(
        F.any_value("counts").alias("counts"), F.any_value("raised_counts").alias("raised_counts"))
    candidates = (routes.join(vectors, "point")
                  .select("level", "shingle", "point", "n", F.when(F.col("raised"), F.col("raised_counts")).otherwise(F.col("counts")).alias("counts"))
                  .repartition("level", "shingle").sortWithinPartitions("level", "shingle", "point")
                  .mapInArrow(_candidates(similar), "a long, b long"))
    clusters = connected_components(candidates).select(F.col("node").alias("point"), F.col("component").alias("cluster"))
    # Of equal sets one document stands for all.
    known_id = F.coalesce("doc_id", F.lit(-(1 << 63)))
    chosen = (counted.where("point is not null").groupBy("point").agg(F.min(known_id).alias("chosen"), F.max("n_shingles").alias("n"))
              .join(clusters, "point"))
    _cells(chosen, similar).write.parquet(f"{folder}/cells")
    chosen = spark.read.parquet(f"{folder}/cells")
    if chosen.count() <= BROADCAST_POINTS:
        chosen = F.broadcast(chosen)
    members = (documents.join(chosen, known_id == F.col("chosen")).select("cluster", "point", "cells", "text")
               .mapInArrow(_whole_sets(shingle), "cluster long, point long, cells array<long>, n long, shingles binary"))
    links = (members.withColumn("cell", F.explode("cells")).drop("cells")
             .repartition("cluster", "cell").sortWithinPartitions("cluster", "cell").mapInArrow(_links(similar), "a long, b long"))
    groups = connected_components(links)
    points = counted.where("point is not null").groupBy("point").agg(F.min("doc_id").alias("least"))
    named = points.join(groups, points["point"] == groups["node"], "left").select(
        "point", "least", F.coalesce("component", "point").alias("component"))
    ids = named.groupBy("component").agg(F.min("least").alias("component_id"))
    named = named.join(ids, "component").select("point", "component_id")
    return counted.join(named, "point", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def document_components(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents: each document with the smallest id of its group."""
    return similar_documents(spark.read.parquet(table_path(root, "documents")))

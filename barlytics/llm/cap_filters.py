"""Near-duplicate embeddings by spherical-cap filters.

Filter directions form a product code: a direction joins one random codeword
for each half of the (rotated) vector.  A vector belongs to every filter whose
direction it exceeds a threshold along; sorted half scores list those filters
without looking at all of them.  Vectors meet where they share a filter, and
their cosine decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlytics.llm.components import connected_components
from barlytics.llm.tables import stored
from barlytics.llm.vectors import is_finite

FILTERS_PER_VECTOR = 32  # on average
PART = 1_024  # vectors of one filter compared in one piece


class ProductCode:
    """``words`` codewords per half, and the threshold that gives a vector the wanted number of filters."""

    def __init__(self, length: int, words: int, seed: int = 7):
        rng = np.random.default_rng([seed, length])
        self.rotation = np.linalg.qr(rng.standard_normal((length, length)))[0]
        self.half = (length + 1) // 2
        sides = (self.half, length - self.half)
        self.books = [rng.standard_normal((words, side)) / np.sqrt(length) for side in sides]
        share = min(0.5, FILTERS_PER_VECTOR / words**2)
        self.threshold = -NormalDist().inv_cdf(share) / np.sqrt(length)
        self.words = words

    def decode(self, units: np.ndarray) -> Iterator[np.ndarray]:
        """For each unit vector the sorted numbers of all filters that it exceeds.

        A vector that no filter reaches takes its best one.
        """
        turned = units @ self.rotation
        left = turned[:, : self.half] @ self.books[0].T
        right = turned[:, self.half :] @ self.books[1].T
        order = np.argsort(-right, axis=1)
        for first, second, ranked in zip(left, right, order, strict=True):
            reach = np.searchsorted(-second[ranked], first - self.threshold, side="right")
            if not reach.any():
                reach[np.argmax(first)] = 1
            words = np.flatnonzero(reach)
            counts = reach[words]
            places = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            yield np.sort(np.repeat(words, counts) * self.words + ranked[places])


def _roots(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix the smallest row that links lead to."""
    roots = np.arange(len(linked))
    while True:
        lower = np.minimum(roots, np.where(linked, roots, len(roots)).min(axis=1))
        lower = lower[lower]
        if np.array_equal(lower, roots):
            return roots
        roots = lower


def _link(units: np.ndarray, crossing: np.ndarray | None, smaller: list[np.ndarray], copies: np.ndarray,
          threshold: float) -> tuple[np.ndarray, np.ndarray, np.ndarray] | None:
    """Linked rows of one piece of a filter, the root of each and the copies that each links with.

    ``crossing`` marks the pairs to compare where a piece joins two sides.
    Pairs that also share one of the ``smaller`` filters are counted there.
    """
    linked = units @ units.T >= threshold
    np.fill_diagonal(linked, False)
    if crossing is not None:
        linked &= crossing
    some = np.flatnonzero(linked.any(axis=1))
    if not len(some):
        return None
    linked = linked[np.ix_(some, some)]
    lists = [smaller[row] for row in some]
    numbers, column = np.unique(np.concatenate(lists), return_inverse=True)
    member = np.zeros((len(some), len(numbers)), np.float32)
    member[np.repeat(np.arange(len(some)), [len(x) for x in lists]), column] = 1
    links = (linked & (member @ member.T == 0)) @ copies[some]
    return some, some[_roots(linked)], links


def _compare(threshold: float):
    """A function that links the vectors of every piece in a sorted partition.

    Most pieces hold a few vectors only, so an Arrow batch with many of them is
    turned into arrays at once; the last piece waits for the next batch.
    """
    keys = ["label", "length", "filter", "low", "high"]

    def pieces(table: pa.Table, starts: np.ndarray) -> pa.RecordBatch:
        ids, copies, side = (table[name].to_numpy() for name in ("id", "copies", "side"))
        own, low, high, length = (table[name].to_numpy() for name in ("filter", "low", "high", "length"))
        values = table["v"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
        places = np.concatenate([[0], np.cumsum(length)])
        lists = table["filters"].combine_chunks()
        ends, numbers = np.cumsum(lists.value_lengths().to_numpy()), lists.flatten().to_numpy()
        found = []
        for start, end in zip(starts[:-1], starts[1:], strict=True):
            if end - start < 2:
                continue
            units = values[places[start]:places[end]].reshape(end - start, -1).astype(np.float64)
            units /= np.sqrt((units * units).sum(axis=1, keepdims=True))
            crossing = side[start:end, None] != side[start:end] if low[start] != high[start] else None
            rows = [numbers[ends[i - 1] if i else 0:ends[i]] for i in range(start, end)]
            linked = _link(units, crossing, [x[:np.searchsorted(x, own[start])] for x in rows], copies[start:end], threshold)
            if linked:
                some, roots, links = linked
                found.append((ids[start + some], ids[start + roots], links))
        columns = [np.concatenate(x) for x in zip(*found, strict=True)] if found else [np.zeros(0, np.int64)] * 3
        return pa.record_batch([pa.array(x, pa.int64()) for x in columns], ["a", "b", "links"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.Table] = []
        for batch in batches:
            table = pa.Table.from_batches([batch])
            if not len(table):
                continue
            joined = pa.concat_tables([waiting[-1].slice(len(waiting[-1]) - 1), table]) if waiting else table
            changed = np.zeros(len(joined) - 1, bool)
            for key in keys:
                changed |= pc.not_equal(joined[key][1:], joined[key][:-1]).to_numpy()
            starts = np.flatnonzero(changed) + 1
            if not len(starts):
                waiting.append(table)
                continue
            before = sum(map(len, waiting))
            starts += max(0, before - 1)
            table = pa.concat_tables([*waiting, table])
            yield pieces(table.slice(0, starts[-1]), np.concatenate([[0], starts]))
            waiting = [table.slice(starts[-1])]
        if waiting:
            table = pa.concat_tables(waiting)
            yield pieces(table, np.array([0, len(table)]))

    return compare


def linked_vectors(classes: DataFrame, threshold: float) -> DataFrame:
    """Edges ``a``, ``b`` that span the groups linked in some filter, with ``links`` to add up per ``a``.

    ``classes`` holds ``id``, ``label``, ``length``, ``v`` and ``copies``.  A
    filter with many vectors is compared piece by piece.
    """
    words = int(np.clip(np.sqrt(max(1, classes.count())), 16, 4096))

    @F.arrow_udf("array<int>")
    def filters(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codes: dict[int, ProductCode] = {}
        for vectors in batches:
            found = []
            for vector in vectors:
                values = vector.values.to_numpy(zero_copy_only=False).astype(np.float64)
                if len(values) not in codes:
                    codes[len(values)] = ProductCode(len(values), words)
                found.append(next(codes[len(values)].decode(values[None] / np.linalg.norm(values))))
            yield pa.array(found, pa.list_(pa.int32()))

    decoded = stored(classes.withColumn("filters", filters("v")), "filters")
    keys = ["label", "length", "filter"]
    rows = decoded.select("id", "label", "length", F.explode("filters").alias("filter"))
    shared = rows.groupBy(*keys).count().filter("count > 1")
    shared = shared.select(*keys, F.ceil(F.col("count") / PART).cast("int").alias("parts"))
    sized = rows.join(shared, keys).join(decoded.drop("label", "length"), "id")
    own = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    spread = sized.withColumn("side", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    pieces = spread.withColumns({"low": F.least("side", "other"), "high": F.greatest("side", "other")}).drop("other", "parts")
    parts = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # few bytes, but much work in each
    keys += ["low", "high"]
    pieces = pieces.repartition(parts, *keys).sortWithinPartitions(*keys)
    return pieces.mapInArrow(_compare(threshold), "a bigint, b bigint, links bigint")


def embedding_near_duplicates(vectors: DataFrame, threshold: float = 0.98, vector: str = "embedding",
                              ident: str = "vec_id", label: str = "label") -> DataFrame:
    """Per row: ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Rows link when their labels are equal and not null and their cosine
    reaches ``threshold``.  Equal vectors of one label are compared as one and
    counted by their number.  Null, zero or non-finite vectors and null labels
    link with nothing.
    """
    length = F.aggregate(vector, F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double"))
    usable = F.col(label).isNotNull() & is_finite(F.col(vector))
    rows = vectors.select(F.col(ident).alias("vec_id"), F.col(label).alias("label"), F.col(vector).alias("v"),
                          F.when(usable, F.sqrt(length)).alias("norm"))
    rows = rows.withColumn("key", F.when(F.col("norm") > 0, F.struct(F.xxhash64("label", "v"), F.xxhash64("v", F.lit(1)))))
    grouped = rows.filter("key IS NOT NULL").groupBy("key", "label", "v", "norm").agg(
        F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies"))
    classes = stored(grouped.select("key", "id", "label", F.size("v").alias("length"), "copies", "v"), "vectors")
    edges = stored(linked_vectors(classes.drop("key"), threshold), "links")
    degrees = edges.groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))
    components = connected_components(edges).withColumnRenamed("node", "id")
    found = classes.select("key", "id", "copies").join(degrees, "id", "left").join(components, "id", "left").select(
        "key", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component"))
    result = rows.select("vec_id", "key").join(found, "key", "left")
    return result.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
                         F.coalesce("component", "vec_id").alias("component_id")).withColumn(
        "kept", F.col("vec_id") == F.col("component_id"))
